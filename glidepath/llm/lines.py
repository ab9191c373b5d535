"""Remove lines that repeat in the same context: overlapping windows of three lines.

A single common line says little; three in a row that occur elsewhere are a copied passage. Every
window of consecutive lines is hashed, windows that occur more than once anywhere in the corpus are
found by one aggregation, and the lines that later occurrences cover are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, free_names

WINDOW_LINES = 3


def _windows(docs: DataFrame, size: int) -> DataFrame:
    """One row per window: 128 bits of hash and its place (doc_id, text hash, first line)."""
    line = lambda i, k: F.get("lines", i + k)
    order = list(range(size))
    key = lambda i: F.struct(
        F.xxhash64(*[line(i, k) for k in order]).alias("h1"), F.xxhash64(F.lit(1), *[line(i, k) for k in reversed(order)]).alias("h2")
    )
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.split("text", "\n").alias("lines")).filter(F.size("lines") >= size)
    keys = F.transform(F.sequence(F.lit(0), F.size("lines") - size), key)
    return lines.select("doc_id", "text_key", F.posexplode(keys).alias("line", "w")).select("w.h1", "w.h2", "doc_id", "text_key", "line")


def dedup_lines(docs: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``docs`` with the lines of repeated windows removed, plus n_lines and n_removed.

    The first occurrence, by doc_id and then by line, stays; every later one, in the same document
    or another, loses all lines its window covers, and overlapping windows are merged. Texts shorter
    than a window never change. A null text stays null with 0 lines; a text of which nothing is
    left becomes empty. Identical rows count as one occurrence and are all kept. Extra columns pass
    through; columns named n_lines or n_removed are replaced.
    """
    windows = _windows(docs, window)
    place = F.struct("doc_id", "text_key", "line")
    firsts = windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(F.col("first") != F.col("last"))
    later = windows.join(firsts, ["h1", "h2"]).filter(F.col("first") != place)
    rest = docs.drop("n_lines", "n_removed")
    in_doc, in_text, covered = free_names(rest.columns, "in_doc", "in_text", "covered")
    gone = (
        later.groupBy("doc_id", "text_key")
        .agg(F.collect_set("line").alias("starts"))
        .select(F.col("doc_id").alias(in_doc), F.col("text_key").alias(in_text), F.flatten(F.transform("starts", lambda s: F.sequence(s, s + (window - 1)))).alias(covered))
    )
    joined = rest.join(gone, F.col("doc_id").eqNullSafe(F.col(in_doc)) & (F.xxhash64("text") == F.col(in_text)), "left")
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(covered))
    text = F.when(F.col(covered).isNull(), F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n"))
    return (
        joined.withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("long"))
        .withColumn("text", text)
        .select(*rest.columns, "n_lines", "n_removed")
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus without passages of three or more lines that occurred before."""
    return dedup_lines(documents(spark, sf_dir)).select("doc_id", "n_lines", "n_removed", "text")
