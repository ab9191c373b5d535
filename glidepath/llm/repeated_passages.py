"""Remove passages of 50 words that an earlier document has already: the first copy stays."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices
from glidepath.llm.repeats import Tokens, merged, repeated_windows, with_spans
from glidepath.llm.words import Words

LENGTH = 50
GRAM = 16


def _read(texts):
    words = Words(texts)
    return words.hashes, words.first, lambda a, b: words.data[words.starts[a] : words.ends[b - 1]]


def _parse(strings):
    return np.unique(Words([s.decode() for s in strings]).hashes, return_inverse=True)[1]


def repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """``docs`` (doc_id, text) with ``spans``: the word ranges that an earlier document's passages cover.

    A passage is a run of ``length`` words; it counts if the same words also start in a document of
    smaller doc_id. Words are split at ASCII white space. A null text has no words. Rows that
    repeat a doc_id never count against each other. Other columns are dropped.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("row", F.xxhash64("doc_id", "text"))
    return with_spans(docs, repeated_windows(docs, Tokens(length, gram, 1 << 19, _read, _parse), other_document=True)).drop("row")


def _remove(batches):
    for part in slices(batches, most=1 << 20):
        rows = []
        found = Words(part.column("text").to_pylist())
        for i, (doc_id, spans) in enumerate(zip(part.column("doc_id").to_pylist(), part.column("spans").to_pylist())):
            first, last = found.first[i], found.first[i + 1]
            words = [found.data[a:b] for a, b in zip(found.starts[first:last], found.ends[first:last])]
            edges = [0, *(x for span in merged(spans) for x in span), len(words)]
            kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
            text = b" ".join(kept)
            rows.append((doc_id, len(words), len(words) - len(kept), sha256(text).hexdigest(), text.decode()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), TYPES)], names=[c.split()[0] for c in RESULT.split(", ")])


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string"
TYPES = [pa.int64()] * 3 + [pa.string(), pa.string()]


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Every text without passages of earlier documents: ``kept`` holds the other words, with their digest."""
    return repeated_passages(docs, length, gram).mapInArrow(_remove, RESULT)


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document of the corpus without 50-word passages of earlier ones."""
    return remove_repeated_passages(documents(spark, sf_dir)).drop("kept")
