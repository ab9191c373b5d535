"""Near-duplicate documents: a MinHash LSH forest proposes groups, full shingle sets decide.

A document is the set of its five-word shingles. Texts with equal sets are one class from the start.
The forest keeps several sorted orders of MinHash signatures; classes whose labels share a long
enough prefix are neighbours, and where a region of an order is crowded the prefix grows until it is
not. Neighbours that look alike are joined into groups, and inside a group the full sets are compared
to find the links that really hold. A document's component is all it can reach through such links.
"""

from __future__ import annotations

from hashlib import blake2b
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.components import connected_components
from glidepath.llm.corpus import documents, slices, stored
from glidepath.llm.words import shingle_sets

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85
# Sorted orders, and MinHash values in a label.
TREES, DEPTH = 16, 8
# One byte of every second value estimates the similarity of two classes.
SKETCH = 64
# Chances that a pair just similar enough shares no region, and that its sketches look too different.
APART, UNLIKE = 2e-5, 1e-6
CROWDED = 256
BLOCK = 2048
_MULTIPLIERS = np.random.default_rng(5).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def least_prefix(percent: int) -> int:
    """How many MinHash values neighbours share at least, so that one of the orders joins similar pairs.

    Below 50 percent even one value is too much for some pairs.
    """
    return next((n for n in range(DEPTH // 2, 1, -1) if (1 - (percent / 100) ** n) ** TREES <= APART), 1)


def least_sketch(percent: int) -> int:
    """How many bytes of two sketches agree at least if the sets are similar enough."""
    p, below = percent / 100, 0.0
    for n in range(SKETCH):
        below += comb(SKETCH, n) * p**n * (1 - p) ** (SKETCH - n)
        if below > UNLIKE:
            return n
    return SKETCH


def minhashes(sets: list[np.ndarray]) -> np.ndarray:
    """TREES * DEPTH 16-bit MinHash values of each set; sets must not be empty."""
    members, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), TREES * DEPTH), dtype=np.uint16)
    for i, factor in enumerate(_MULTIPLIERS):
        values[:, i] = np.minimum.reduceat(((members * factor) >> np.uint64(32)).astype(np.uint32), first) * np.uint32(0x9E3779B1) >> np.uint32(16)
    return values


def _sign(batches):
    for part in slices(batches, most=2 << 20):
        sets = shingle_sets(part.column("text").to_pylist(), SHINGLE_WORDS)
        full = [s for s in sets if len(s)]
        signatures = iter(minhashes(full) if full else [])
        rows = [(blake2b(s.tobytes(), digest_size=16).digest(), next(signatures).byteswap().tobytes()) if len(s) else (None, None) for s in sets]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "signature"],
        )


def _roots(alike: np.ndarray) -> np.ndarray:
    """The smallest index each one can reach, for a symmetric matrix of links."""
    roots = np.arange(len(alike))
    while True:
        new = np.where(alike, roots, len(roots)).min(axis=1)
        new = np.minimum(new, roots)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _region(ids: np.ndarray, labels: np.ndarray, sketches: np.ndarray, depth: int, least: int):
    """Pairs that join the alike members of a region, in which labels agree up to ``depth``.

    Members are alike if ``least`` bytes of their sketches agree.

    A crowded region is taken apart by the next value. Its parts stay joined through one pair each,
    so nothing is lost; the comparison of full sets separates what does not belong together.
    """
    if len(ids) <= CROWDED:
        alike = (sketches[:, None, :] == sketches[None, :, :]).sum(axis=2) >= least
        roots = _roots(alike)
        own = np.flatnonzero(roots != np.arange(len(ids)))
        yield ids[own], ids[roots[own]]
        return
    if depth == DEPTH:
        yield ids[1:], ids[:-1]
        return
    cuts = [0, *(np.flatnonzero(np.diff(labels[:, depth].astype(np.int64))) + 1), len(ids)]
    heads = ids[np.array(cuts[:-1])]
    yield heads[1:], np.full(len(heads) - 1, heads[0])
    for start, end in zip(cuts, cuts[1:]):
        if end - start > 1:
            yield from _region(ids[start:end], labels[start:end], sketches[start:end], depth + 1, least)


def _runs(batches, keys: list[str]):
    """Cut a stream of batches sorted by ``keys`` into tables of whole groups, with the group edges."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        changed = np.zeros(table.num_rows - 1, dtype=bool) if table.num_rows else np.zeros(0, dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            changed |= values[1:] != values[:-1]
        edges = np.flatnonzero(changed) + 1
        if len(edges):
            yield table.slice(0, edges[-1]), [0, *edges.tolist()]
            table = table.slice(edges[-1])
        rest = table
    if rest is not None and rest.num_rows:
        yield rest, [0, rest.num_rows]


def _matrix(column, kind, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, width)


def _neighbours(percent: int):
    """Edges between alike classes of each region of the sorted orders."""
    prefix, least = least_prefix(percent), least_sketch(percent)

    def run(batches):
        for table, edges in _runs(batches, ["tree", "region"]):
            crowd = [(a, b) for a, b in zip(edges, edges[1:]) if b - a > 1]
            if not crowd:
                continue
            keep = np.concatenate([np.arange(a, b) for a, b in crowd])
            ids = table.column("rep").to_numpy()[keep]
            labels, sketches = _matrix(table.column("label").take(keep), ">u2", DEPTH), _matrix(table.column("sketch").take(keep), np.uint8, SKETCH)
            found, at = [(ids[:0], ids[:0])], 0
            for a, b in crowd:
                part = slice(at, at := at + b - a)
                found += _region(ids[part], labels[part], sketches[part], prefix, least)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])

    return run


def _links(percent: int):
    """Edges between members of a group whose full sets are similar enough."""

    def run(batches):
        for table, edges in _runs(batches, ["root", "one", "other"]):
            ids = table.column("rep").to_numpy()
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in table.column("shingles")]
            found = [(ids[:0], ids[:0])]
            for a, b in zip(edges, edges[1:]):
                if b - a > 1:
                    alike = similar(sets[a:b], percent)
                    roots = _roots(alike)
                    own = np.flatnonzero(roots != np.arange(b - a))
                    found.append((ids[a:b][own], ids[a:b][roots[own]]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=["a", "b"])

    return run


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets have 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    members, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[column] > 1  # a shingle of one set alone is in no intersection
    row, column = row[shared], (np.cumsum(counts > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common, width = np.zeros((len(sets), len(sets)), dtype=np.float32), max(256, (8 << 20) // len(sets))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), min(width, int(column[-1]) + 1 - start)), dtype=np.float32)
        present[row[part], column[part] - start] = 1
        common += present @ present.T
    return 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked if 100 * |intersection| >= percent * |union| of their shingle sets;
    component_id is the smallest doc_id reachable, kept whether that is the document itself. A null or
    blank text has no shingles and is linked with nothing. Rows that repeat a doc_id are kept apart
    by their texts; other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign, "doc_id long, n_shingles long, set_key binary, signature binary"), "signatures")
    classes = signed.filter("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("rep"), F.min("signature").alias("signature"))
    classes = stored(classes.filter("rep IS NOT NULL"), "shingle-classes")

    tree = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    label = F.expr(f"substring(signature, tree * {2 * DEPTH} + 1, {2 * DEPTH})")
    half = F.unhex(F.concat(*[F.substring(F.hex("signature"), 4 * i * 2 + 3, 2) for i in range(SKETCH)]))
    sketched = classes.select("rep", "signature", half.alias("sketch"))
    rows = sketched.select("rep", "signature", "sketch", tree).select("rep", "tree", label.alias("label"), "sketch")
    rows = rows.withColumn("region", F.xxhash64(F.substring("label", 1, 2 * least_prefix(percent))))
    near = rows.repartition("tree", "region").sortWithinPartitions("tree", "region", "label").mapInArrow(_neighbours(percent), "a long, b long")
    groups = connected_components(near)

    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = groups.join(sizes, "root").join(classes.select(F.col("rep").alias("node"), "set_key"), "node")
    texts = docs.join(members, F.col("doc_id") == F.col("node")).select("root", "blocks", "node", "set_key", "text")

    def collect(batches):
        for part in slices(batches, most=2 << 20):
            sets = shingle_sets(part.column("text").to_pylist(), SHINGLE_WORDS)
            own = [blake2b(s.tobytes(), digest_size=16).digest() == key for s, key in zip(sets, part.column("set_key").to_pylist())]
            full = pa.RecordBatch.from_arrays(
                [part.column("root"), part.column("blocks"), part.column("node"), pa.array([s.tobytes() for s in sets], pa.binary())], names=["root", "blocks", "rep", "shingles"]
            )
            yield full.filter(pa.array(own))

    sets = texts.mapInArrow(collect, "root long, blocks int, rep long, shingles binary")
    # A large group is compared block by block: every member meets every other in one of the pairs.
    block = F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int")
    placed = sets.withColumn("block", block).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("root", "rep", "block", "shingles", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    keys = ["root", "one", "other"]
    links = placed.repartition(*keys).sortWithinPartitions(*keys, "rep").mapInArrow(_links(percent), "a long, b long")
    found = connected_components(links)

    named = classes.join(found, F.col("rep") == F.col("node"), "left").select("set_key", F.coalesce("root", "rep").alias("component"))
    result = signed.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def document_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate component of every document of the corpus."""
    return near_duplicates(documents(spark, sf_dir))
