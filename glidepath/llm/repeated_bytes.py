"""Remove repeated byte strings: any 200 bytes that occur more than once in the corpus go everywhere."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices
from glidepath.llm.repeats import Tokens, merged, repeated_windows, with_spans
from glidepath.llm.words import byte_hashes

LENGTH = 200
GRAM = 80


def _read(texts):
    encoded = [t.encode() for t in texts]
    data = b"".join(encoded)
    first = np.cumsum([0, *map(len, encoded)])
    return byte_hashes(np.frombuffer(data, dtype=np.uint8)), first, lambda a, b: data[a:b]


def _parse(strings):
    return np.frombuffer(b"".join(strings), dtype=np.uint8)


def repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: the byte ranges that repeated strings of ``length`` cover.

    A string counts if it also starts anywhere else in the corpus, the same text included; matches
    never cross texts, and ranges may overlap. A null text counts as empty. Rows are texts of their
    own, also if they repeat a doc_id. Other columns are dropped.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    return with_spans(docs, repeated_windows(docs, Tokens(length, gram, 1 << 18, _read, _parse), other_document=False)).drop("row")


def _remove(batches):
    for part in slices(batches, most=1 << 20):
        rows = []
        for doc_id, text, spans in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
            data, gone = text.encode(), merged(spans)
            edges = [0, *(x for span in gone for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            rows.append((doc_id, len(data), len(data) - len(kept), len(gone), sha256(kept).hexdigest(), kept))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=[c.split()[0] for c in RESULT.split(", ")])


RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
TYPES = [pa.int64()] * 4 + [pa.string(), pa.binary()]


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every text without its repeated strings: ``kept`` holds the remaining bytes, with their digest."""
    return repeated_strings(docs, length, gram).mapInArrow(_remove, RESULT)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document of the corpus without repeated strings of 200 bytes."""
    return remove_repeated_strings(documents(spark, sf_dir)).drop("kept")
