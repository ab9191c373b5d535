"""Fingerprint texts by content-defined chunks, so that an edit changes only the chunks it touches.

A rolling gear hash over the bytes of a text proposes cut points; normalised chunking asks for a
stricter mark before the usual chunk length and a looser one after it, which keeps lengths close
together. The digests of the chunks, with their lengths, are the fingerprint. Two fingerprints are
as alike as the share of the shorter text that lies in chunks both have.
"""

from __future__ import annotations

from hashlib import blake2b, sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices

LEAST, USUAL, MOST = 32, 96, 384
STRICT, LOOSE = 8, 5  # leading zero bits that mark a cut before and after the usual length
DIGEST_BYTES = 6
BUCKET_BYTES = 16 << 20
LOWEST_ID = -(2**63)
GEAR = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: the last 32 bytes, each shifted by its distance."""
    hashes = GEAR[data]
    for step in (1, 2, 4, 8, 16):
        hashes[step:] = hashes[step:] + (hashes[:-step] << np.uint32(step))
    return hashes


def chunk_ends(data: np.ndarray) -> list[int]:
    """Where the chunks of ``data`` end: at a marked byte, or after ``MOST`` bytes at the latest."""
    hashes = gear_hashes(data)
    loose = np.flatnonzero(hashes < np.uint32(1 << (32 - LOOSE)))
    strict = loose[hashes[loose] < np.uint32(1 << (32 - STRICT))].tolist()
    loose, size = loose.tolist(), len(data)
    ends, start, s, e = [], 0, 0, 0
    while start < size:
        while s < len(strict) and strict[s] < start + LEAST - 1:
            s += 1
        if s < len(strict) and strict[s] < start + USUAL:
            start = strict[s] + 1
        else:
            while e < len(loose) and loose[e] < start + USUAL - 1:
                e += 1
            start = min(loose[e] + 1 if e < len(loose) else size, start + MOST, size)
        ends.append(start)
    return ends


def fingerprint(text: str) -> dict[str, int]:
    """Digest of every distinct chunk with the chunk's length in bytes."""
    data = text.encode()
    start, chunks = 0, {}
    for end in chunk_ends(np.frombuffer(data, dtype=np.uint8)):
        chunks[blake2b(data[start:end], digest_size=DIGEST_BYTES).hexdigest()] = end - start
        start = end
    return chunks


def likeness(one: dict[str, int], other: dict[str, int]) -> float:
    """The share of the lighter fingerprint that the other contains, by length; two empty ones are alike."""
    least = min(sum(one.values()), sum(other.values()))
    if not least:
        return float(one == other)
    return sum(one[c] for c in one.keys() & other.keys()) / least


def as_text(chunks: dict[str, int]) -> str:
    """A fingerprint as sorted ``digest:length`` parts."""
    return " ".join(f"{digest}:{chunks[digest]}" for digest in sorted(chunks))


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with the fingerprint of each text column in ``columns`` under its given name.

    A null text counts as empty, whose fingerprint is empty. Other columns pass through.
    """
    rest = docs.drop(*columns.values())

    def run(batches):
        for part in slices(batches, next(iter(columns))):
            new = [pa.array([as_text(fingerprint(t or "")) for t in part.column(c).to_pylist()], pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *columns.values()])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, ", ".join([schema, *(f"{name} string" for name in columns.values())]))


def with_next_text(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` (doc_id, text) with ``next_text``: the text of the next lower doc_id, and for the lowest the highest's.

    Ids are dealt to buckets at approximate quantiles; the highest id of each bucket heads it. That
    head is also sent to the bucket before, so every document meets its successor after one shuffle.
    Rows of equal doc_id follow one another by text; a null doc_id is the lowest. Null texts count as
    empty, and the only row of a table follows itself.
    """
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit(LOWEST_ID))
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), own.alias("id"))
    stats = docs.agg(F.sum(F.octet_length("text")).alias("bytes"), F.max("id").alias("top")).first()
    if stats["top"] is None:
        return docs.select("doc_id", "text", F.col("text").alias("next_text"))
    parts = int(stats["bytes"] // bucket_bytes) + 1
    cuts = np.unique(docs.approxQuantile("id", [i / parts for i in range(1, parts)], 0.1 / parts)) if parts > 1 else np.zeros(0)

    @F.pandas_udf("int")
    def part(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.to_numpy().astype(float)))

    # Quantiles are doubles, which large ids are not; the heads are ids that exist.
    tops = docs.groupBy(part("id")).agg(F.max("id").alias("top")).collect() if len(cuts) else [stats]
    heads = np.array(sorted(r["top"] for r in tops), dtype=np.int64)  # bucket i holds the ids up to heads[i]

    @F.pandas_udf("array<int>")
    def buckets(ids: pd.Series) -> pd.Series:
        own = np.searchsorted(heads, ids.to_numpy())
        is_head = heads[own] == ids.to_numpy()
        return pd.Series([[int(b), -1 - int((b + 1) % len(heads))] if head else [int(b)] for b, head in zip(own, is_head)])

    # A copy has the bucket as -1 - bucket; it comes last there and is dropped once its text was read.
    placed = docs.select("doc_id", "id", "text", F.explode(buckets("id")).alias("place"))
    placed = placed.withColumn("copy", F.col("place") < 0).withColumn("bucket", F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place")))
    order = Window.partitionBy("bucket").orderBy("copy", F.desc("id"), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).filter(~F.col("copy")).select("doc_id", "text", "next_text")


def edited_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint beside that of an edit, whose second half comes from the next document.

    A null text counts as empty; two empty texts are alike. Rows that repeat a doc_id are documents of
    their own, one after the other by text. An empty table gives an empty result.
    """
    pairs = with_next_text(documents(spark, sf_dir))

    def run(batches):
        for part in slices(batches):
            rows = []
            for doc_id, text, after in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text", "next_text"))):
                half = len(text) // 2
                edited = text[: len(text) - half] + after[:half]
                own, changed = fingerprint(text), fingerprint(edited)
                digest = sha256(edited.encode()).hexdigest()
                rows.append((doc_id, len(text), digest, as_text(own), as_text(changed), likeness(own, changed), likeness(own, fingerprint(after))))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    names = [c.split()[0] for c in schema.split(", ")]
    types = [{"long": pa.int64(), "string": pa.string(), "double": pa.float64()}[c.split()[1]] for c in schema.split(", ")]
    return pairs.mapInArrow(run, schema)
