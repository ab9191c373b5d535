"""Shared helpers of the corpus operators: the documents table, word patterns, written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glidepath.session import run_folder
from glidepath.sources.sink import write_table

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def free_names(columns: list[str], *wanted: str) -> list[str]:
    """``wanted`` names, each with as many underscores after it as it takes to differ from ``columns``."""
    taken = {c.lower() for c in columns}
    return [next(name for n in range(len(taken) + 1) if (name := want + "_" * n).lower() not in taken) for want in wanted]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint root and read it back.

    What is read back no longer depends on the executors that computed it.
    """
    return write_table(df, run_folder(df.sparkSession, job))


def slices(batches, column: str = "text", most: int = 4 << 20):
    """Cut Arrow batches so that each slice holds about ``most`` bytes of ``column``, or one row."""
    import numpy as np
    import pyarrow.compute as pc

    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // most, prepend=0)) if len(ends) else []
        edges = sorted({0, *(int(c) for c in cuts), batch.num_rows})
        for start, end in zip(edges, edges[1:]):
            yield batch.slice(start, end - start)
