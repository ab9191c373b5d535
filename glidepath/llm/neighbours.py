"""Approximate nearest neighbours by a forest of sorted hash strings.

Every tree writes a vector as a long string of bits, each the side of a random plane it lies on, and
keeps the strings sorted. Vectors whose strings share a long prefix with the query's are probably
near. A query starts at its longest match in each tree and climbs all trees at the same time, one
bit after the other, until enough vectors are found; these are then compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import stored

TREES = 24
BITS = 32
# Share of a block's vectors that the trees must propose for a query, and the least number of them.
SHARE, LEAST = 0.6, 1000
BLOCK_ROWS = 16384
QUERY_ROWS = 1024
# Queries whose scores with a whole block are held at the same time.
SCORED_ROWS = 32


class HashForest:
    """The sorted hash strings of one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, seed: int = 11):
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        self.planes, self.vectors = planes, vectors
        codes = [self._codes(vectors, t) for t in range(trees)]
        self.orders = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.orders)]

    def _codes(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        return ((vectors @ self.planes[tree] > 0) @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))).astype(np.int64)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query a mask of the vectors proposed: at least ``wanted``, or all."""
        own = [self._codes(queries, t) for t in range(len(self.codes))]
        left = np.arange(len(queries))
        masks = np.zeros((len(queries), len(self.vectors)), dtype=bool)
        wanted = min(wanted, len(self.vectors))
        for shift in range(BITS + 1):  # the number of low bits that no longer have to match
            bounds = []
            for codes, query in zip(self.codes, own):
                low = (query[left] >> shift) << shift
                bounds.append((np.searchsorted(codes, low), np.searchsorted(codes, low + (1 << shift))))
            # The unions are only worked out once the ranges together are large enough.
            ready = np.flatnonzero(sum(high - low for low, high in bounds) >= wanted)
            for i in ready:
                for order, (low, high) in zip(self.orders, bounds):
                    masks[left[i], order[low[i] : high[i]]] = True
            left = np.delete(left, [i for i in ready if np.count_nonzero(masks[left[i]]) >= wanted])
            if not len(left):
                break
        return masks


def shortlist(scores: np.ndarray, k: int, error: float) -> np.ndarray:
    """Places of all scores that can be among the ``k`` largest if each may be off by ``error``."""
    if len(scores) <= k:
        return np.arange(len(scores))
    return np.flatnonzero(~(scores < -np.partition(-scores, k - 1)[k - 1] - 2 * error))


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector can be searched: not null, not all zero, all components finite."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = SHARE) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have (vec_id, embedding) of one dimension. Returns query_id, rank from 1, vec_id and score in
    double precision; ties go to the smaller vec_id, and a row is not its own neighbour. Vectors that
    are null, zero or not finite take no part; a query has fewer rows if there are fewer candidates;
    other columns are ignored. Vectors are indexed in blocks of ``BLOCK_ROWS``; all queries pass every
    block in groups, and each block returns its best ``k``.
    """
    rows = stored(usable(vectors).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")), "neighbour-vectors")
    asked = usable(queries).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    parts = lambda df, size: max(1, -(-df.count() // size))
    blocks, groups = parts(rows, BLOCK_ROWS), parts(asked, QUERY_ROWS * 50)
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    indexed = rows.withColumn("block", own(blocks)).withColumn("part", every(groups)).withColumn("is_query", F.lit(False))
    sent = asked.withColumn("part", own(groups)).withColumn("block", every(blocks)).withColumn("is_query", F.lit(True))

    def search(table: pa.Table) -> pa.Table:
        ids, is_query = table.column("vec_id").to_numpy(), table.column("is_query").to_numpy()
        points = table.column("embedding").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        order = np.flatnonzero(~is_query)
        order = order[np.argsort(ids[order], kind="stable")]
        known, asking = ids[order], np.flatnonzero(is_query)
        found = [(ids[:0], ids[:0], points[:0, 0])]
        if len(known) and len(asking):
            forest = HashForest(points[order])
            # Two ways of adding up an inner product differ by no more, for vectors as long as the longest here.
            error = points.shape[1] * np.finfo(float).eps * np.einsum("ij,ij->i", points, points).max()
            for start in range(0, len(asking), QUERY_ROWS):
                batch = asking[start : start + QUERY_ROWS]
                masks = forest.candidates(points[batch], max(LEAST, int(share * len(known))))
                for first in range(0, len(batch), SCORED_ROWS):
                    some = slice(first, first + SCORED_ROWS)
                    # One product for many queries costs less than copying out the proposed vectors of
                    # each. It rounds otherwise than single pairs do, so it only picks whom to compare.
                    products = points[batch[some]] @ forest.vectors.T
                    for name, point, mask, product in zip(ids[batch[some]], points[batch[some]], masks[some], products):
                        near = np.flatnonzero(mask & (known != name))
                        near = near[shortlist(product[near], k, error)]
                        scores = forest.vectors[near] @ point
                        best = np.lexsort((known[near], -scores))[:k]
                        found.append((np.full(len(best), name), known[near][best], scores[best]))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    found = indexed.unionByName(sent).groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("pos", "b"))
    return ranked.select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.away")).alias("score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 20 == 0))
