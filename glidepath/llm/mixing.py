"""Mix sources to target weights: exact block quotas split over output shards by a random tree.

Every source is a stream of its documents in a random but repeatable order, repeated up to
``max_repeats`` times. The mix takes the first ``target`` words of each stream. The streams are cut
into blocks of equal length, a multivariate-hypergeometric splitting tree deals the exact number of
blocks of every source to the output shards, each shard draws its own disjoint blocks, and a random
order key shuffles the documents inside a shard.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.llm.corpus import WORD, documents, stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 16384
SHARDS = 64
SEED = 20250107
# Documents per bucket of a source: a bucket is what one task orders.
BUCKET_DOCS = 50_000
# A prime above any number of blocks, so that multiplying by it permutes the blocks of a source.
BLOCK_STEP = 2**31 - 1


def source_targets(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: its words and how many of them the mix takes.

    Sources in code point order (null last) take the ``weights`` in turn and share all words by
    weight. No target exceeds ``max_repeats`` times its source; what is cut off is shared again among
    the rest by weight. Sorted by the share at which a source is full, the full ones come first, so
    one running sum finds the level that the resharing ends at.
    """
    sums = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.asc_nulls_last("source"))
    by_level = everything.orderBy("full_at", "source_no")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sums.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", cycle[F.col("source_no") % len(weights)])
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("words_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", F.col("words_left") / F.col("weight_left"))
    )
    open_level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source_no", "level"))).over(everything)
    target = F.least(F.col("most"), F.coalesce(open_level["level"], F.lit(math.inf)) * F.col("weight"))
    return ranked.withColumn("target", target).select("source", "source_no", "source_size", "n_docs", "target")


def _ln_factorial(x: str) -> str:
    """SQL for ln(x!) by Stirling's series, exact enough from 2 on."""
    return f"if({x} < 2, 0D, {x} * ln({x}) - {x} + ln(2 * pi() * {x}) / 2 + 1 / (12D * {x}) - 1 / (360D * pow({x}, 3)))"


def _hypergeometric(marked: str, total: str, drawn: str, u: str) -> str:
    """SQL for how many of ``marked`` among ``total`` items are in a random draw of ``drawn``.

    Inverts the distribution at ``u`` over ten standard deviations around the mean.
    """
    ln_choose = lambda n, k: f"({_ln_factorial(n)} - {_ln_factorial(k)} - {_ln_factorial(f'({n} - {k})')})"
    mean = f"(CAST({drawn} AS DOUBLE) * {marked} / {total})"
    spread = f"(10 * sqrt({mean} * (1 - CAST({marked} AS DOUBLE) / {total})) + 2)"
    low = f"greatest(0L, {drawn} - {total} + {marked}, CAST({mean} - {spread} AS BIGINT))"
    high = f"least({drawn}, {marked}, CAST({mean} + {spread} AS BIGINT))"
    return f"""if({total} = 0 OR {marked} = 0 OR {drawn} = 0, 0L, transform(array(struct({low} AS low, sequence({low}, {high}) AS ks)), r ->
        transform(array(transform(r.ks, k -> exp({ln_choose(marked, 'k')} + {ln_choose(f'({total} - {marked})', f'({drawn} - k)')} - {ln_choose(total, drawn)}))), p ->
          transform(array({u} * aggregate(p, 0D, (s, v) -> s + v)), goal ->
            aggregate(p, struct(0D AS mass, r.low AS k), (a, w) -> struct(a.mass + w AS mass, if(a.mass + w < goal, a.k + 1, a.k) AS k)).k)[0]
        )[0])[0])"""


def split_quotas(quotas: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Deal every source's blocks to ``shards`` outputs: one row per source with the running ends.

    ``quotas`` has (source_no, blocks). The root of the tree holds all quotas; each node deals its
    shards into two halves and draws how many blocks of each source go left, source after source,
    given what the earlier ones left over. Every shard gets the same number of blocks, give or take
    one. Returns (source_no, ends): shard i takes the blocks from ends[i - 1] up to ends[i].
    """
    root = quotas.agg(
        F.sort_array(F.collect_list(F.struct("source_no", "blocks"))).alias("quotas"), F.coalesce(F.sum("blocks"), F.lit(0)).alias("total")
    )
    draw = _hypergeometric("q.blocks", "a.total", "a.drawn", f"(pmod(xxhash64({seed}, n.low, n.high, q.source_no), 1000003) + 0.5) / 1000003")
    left = f"""aggregate(n.quotas,
        struct(CAST(array() AS ARRAY<BIGINT>) AS took, aggregate(n.quotas, 0L, (s, q) -> s + q.blocks) AS total, total * mid div {shards} - total * n.low div {shards} AS drawn),
        (a, q) -> transform(array({draw}), k -> struct(concat(a.took, array(k)) AS took, a.total - q.blocks AS total, a.drawn - k AS drawn))[0]).took"""
    halves = f"""transform(array((n.low + n.high) div 2), mid -> transform(array({left}), took -> array(
        struct(n.low AS low, mid AS high, zip_with(n.quotas, took, (q, k) -> struct(q.source_no AS source_no, k AS blocks)) AS quotas),
        struct(mid AS low, n.high AS high, zip_with(n.quotas, took, (q, k) -> struct(q.source_no AS source_no, q.blocks - k AS blocks)) AS quotas)))[0])[0]"""
    levels = math.ceil(math.log2(shards)) if shards > 1 else 0
    leaves = F.expr(f"""aggregate(sequence(1, {max(levels, 1)}), array(struct(0L AS low, {shards}L AS high, quotas)),
        (nodes, level) -> flatten(transform(nodes, n -> if(n.high - n.low <= 1, array(n), {halves}))))""")
    node = root.select(F.explode(leaves).alias("n")).select("n.*")
    shares = node.select("low", F.explode("quotas").alias("q")).select("q.source_no", F.col("low").alias("shard"), "q.blocks")
    upto = F.sum("blocks").over(Window.partitionBy("source_no").orderBy("shard"))
    return (
        shares.withColumn("end", upto)
        .groupBy("source_no")
        .agg(F.sort_array(F.collect_list(F.struct("shard", "end"))).alias("ends"))
        .select("source_no", F.col("ends.end").alias("ends"))
    )


def mix_sources(
    docs: DataFrame,
    weights=WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
    seed: int = SEED,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Plan the mix of ``docs`` (doc_id, text, source): one row per document with its pieces.

    Returns doc_id, source, size, source_size, target and ``pieces``, an array of
    (repeat, words, shard, order_key); writing a shard sorted by order_key gives the shuffled mix.
    Only the last document of a source's quota is cut, so each source gives exactly its target,
    rounded to words. A null or blank text has size 0 and no pieces; a null source is a source of its
    own; rows that repeat a doc_id are documents of their own; an empty table gives an empty plan.
    The columns named in ``keep`` come along in a struct ``row``, all others are left out. Equal input
    and seed give an equal mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    row = [F.struct(*keep).alias("row")] if keep else []
    sized = stored(docs.select("doc_id", "source", size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), *row), "mix-sizes")
    targets = source_targets(sized, weights, max_repeats).withColumn("quota", F.round("target").cast("long"))
    blocks = F.ceil(F.col("quota") / block_words).cast("long")
    ends = split_quotas(targets.select("source_no", blocks.alias("blocks")), shards, seed)
    plan = stored(targets.withColumn("blocks", blocks).join(ends, "source_no"), "mix-quotas").withColumnRenamed("source", "of_source")

    n_buckets = F.ceil(F.col("n_docs") / BUCKET_DOCS)
    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("of_source"))).withColumn("bucket", F.pmod("draw", n_buckets))
    whole = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("bucket_size"))
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = whole.select("source_no", "bucket", F.coalesce(F.sum("bucket_size").over(before), F.lit(0)).alias("bucket_start"))
    inside = Window.partitionBy("source_no", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return (
        placed.join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("bucket_start") + F.sum("size").over(inside) - F.col("size"))
        .withColumn("pieces", _pieces(max_repeats, block_words, seed))
        .select("doc_id", "source", "size", "source_size", "target", "pieces", *["row"][: len(row)])
    )


def _pieces(max_repeats: int, block_words: int, seed: int) -> Column:
    """The parts of a document's repeats that lie before its source's quota ends, each with its shard."""
    return F.expr(f"""transform(
        filter(transform(sequence(0, {max_repeats - 1}), r -> struct(r AS repeat, start + r * source_size AS at)), p -> size > 0 AND p.at < quota),
        p -> struct(p.repeat, least(size, quota - p.at) AS words,
          size(filter(ends, e -> e <= pmod((p.at div {block_words}) * {BLOCK_STEP} + pmod(xxhash64({seed}, source_no), blocks), blocks))) AS shard,
          xxhash64({seed}, draw, p.repeat) AS order_key))""")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the default mix takes from every document of the corpus, repeats counted."""
    plan = mix_sources(documents(spark, sf_dir))
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda a, p: a + p["words"])
    return plan.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source", F.col("pieces.shard").alias("shards"))
