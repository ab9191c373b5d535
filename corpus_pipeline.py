"""Prepare a training corpus: from raw documents to piece ids, in five stages.

Every stage takes (spark, docs, sf_dir) and works on all that the stage before it kept. All but the
last return the columns of the documents table, with ``n_chars`` brought up to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, stored
from glidepath.llm.languages import UNDETERMINED, identify_languages, train_profiles
from glidepath.llm.lines import dedup_lines
from glidepath.llm.mixing import SHARDS, mix_sources
from glidepath.llm.near_duplicates import near_duplicates
from glidepath.llm.pieces import default_model, encode

# Of two texts that share this much of their shingles, only one is worth training on.
SIMILARITY_PERCENT = 80


def keep_texts_in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters, which are in no language; profiles come from the labelled rows.

    How much a text is like its language's profile decides nothing: short texts in a language of many
    characters are hardly like it. Without labelled rows there are no profiles, only letters count.
    """
    profiles = train_profiles(docs)
    if not profiles:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return identify_languages(docs, profiles).filter(F.col("lang_pred") != UNDETERMINED).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that stood in the same context before, and texts of which no line is left.

    Null and empty texts had no line to lose and stay; repeated rows count as one occurrence.
    """
    left = dedup_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate component.

    Texts without words are like nothing and stay. Rows that share a doc_id stay or go together.
    """
    return docs.join(near_duplicates(docs, SIMILARITY_PERCENT).filter("NOT kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, shuffled within each shard.

    Documents stay whole: one that its source's quota cuts is kept if half of it or more was taken.
    Texts without words go; rows that repeat a doc_id are documents of their own.
    """
    mixed = mix_sources(docs, keep=docs.columns)
    placed = mixed.select("row", "size", F.explode("pieces").alias("p")).filter(2 * F.col("p.words") >= F.col("size"))
    dealt = placed.select("row", F.col("p.shard").alias("shard"), F.col("p.order_key").alias("order_key")).repartition(SHARDS, "shard")
    return dealt.sortWithinPartitions("shard", "order_key").select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The piece ids of every text, each ended by an end id; a null or empty text has only that."""
    return encode(docs, default_model(spark)).select("doc_id", "source", "ids")


STAGES = [
    ("language ID", keep_texts_in_a_language),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("source mixing", mix_to_weights),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
