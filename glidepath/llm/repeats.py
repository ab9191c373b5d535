"""Find every window of tokens that occurs more than once in a corpus.

Shared by the byte-wise and the word-wise removal of repeated passages. Comparing all suffixes of a
corpus in one place is impossible, so they are dealt by content: each window belongs to the smallest
hash among its shorter grams, and equal windows therefore always meet. Neighbouring windows with the
same gram travel together as one string. Grams that occur once are dropped at the start, equal
strings are counted and travel once, and suffix arrays over the rest settle what is repeated. The
strings of a gram that is too frequent for one task are dealt by their whole windows instead.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.corpus import slices, stored
from glidepath.llm.near_duplicates import _runs
from glidepath.llm.suffixes import prefix_classes
from glidepath.llm.words import mix, range_hashes, rolling_hashes

SCREEN_BITS = 27
# A gram is frequent from so many strings on, or from this share of all strings.
FREQUENT, FREQUENT_SHARE = 100_000, 1e-4
PACK_TOKENS = 1 << 18
RUNS = "key long, digest long, doc_id long, row long, start int, n int, twice boolean, content binary"


@dataclass(frozen=True)
class Tokens:
    """How texts become tokens. ``read`` gives for a list of texts: a hash of each token, the first
    token of each text (and the end), and a function from a token range to its bytes; ``parse`` turns
    such bytes back into numbers that are equal for equal tokens."""

    window: int
    gram: int
    slice_bytes: int
    read: Callable
    parse: Callable


class Screen:
    """A bit set of fixed size over hashes: what it rejects is certainly not in the table it was
    built from. Once full it lets everything pass, and the join behind it decides alone."""

    def __init__(self, hashes: DataFrame, column: str):
        low = f"({column} & {(1 << SCREEN_BITS) - 1}L)"
        bits = hashes.selectExpr(f"shiftright({low}, 6) AS word", f"shiftleft(1L, CAST({low} & 63 AS INT)) AS bits")
        table = bits.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        self.words = np.zeros(1 << (SCREEN_BITS - 6), dtype=np.int64)
        self.words[table.column("word").to_numpy()] = table.column("bits").to_numpy()

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        low = hashes.astype(np.int64) & ((1 << SCREEN_BITS) - 1)
        return (self.words[low >> 6] >> (low & 63)) & 1 == 1


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    left, right = np.minimum.accumulate(blocks, axis=1).ravel(), np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: len(values) - width + 1], left[width - 1 : len(values)])


def window_runs(hashes: np.ndarray, first: np.ndarray, window: int, gram: int):
    """Runs of neighbouring windows with the same smallest gram: key, start, number and whether the
    gram stands at more than one place, so that windows of one run may equal each other."""
    total = len(hashes) - window + 1
    if total <= 0:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    grams = rolling_hashes(hashes, gram)
    place = np.uint64((1 << 28) - 1)
    smallest = _sliding_min((grams & ~place) | np.arange(len(grams), dtype=np.uint64), window - gram + 1)
    # Only where the smallest gram changes, or a text starts or has its last window, can a run begin or end.
    at = np.unique(np.concatenate([np.flatnonzero(smallest[1:] != smallest[:-1]) + 1, first[:-1], first[1:] - window + 1]))
    at = at[(at >= 0) & (at < total)]
    inside = at + window <= first[np.searchsorted(first, at, side="right")]
    end = np.append(at[1:], total)[inside]
    at = at[inside]
    if not len(at):
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 2, np.zeros(0, bool))
    where = (smallest[at] & place).astype(np.int64)
    key = grams[where]
    new = np.concatenate([[0], np.flatnonzero((key[1:] != key[:-1]) | (at[1:] != end[:-1])) + 1])
    last = np.append(new[1:], len(at)) - 1
    return key[new], at[new], end[last] - at[new], where[new] != where[last]


def _emit(tokens: Tokens, screen: Screen | None = None, frequent: np.ndarray | None = None, with_content: bool = False):
    """Rows of RUNS for the windows of each text, or for those that pass ``screen``."""

    def run(batches):
        for part in slices(batches, most=tokens.slice_bytes):
            hashes, first, content = tokens.read(part.column("text").to_pylist())
            key, start, n, twice = window_runs(hashes, first, tokens.window, tokens.gram)
            if screen is not None:
                keep = screen.passes(key)
                key, start, n, twice = key[keep], start[keep], n[keep], twice[keep]
            whole = np.zeros(len(key), dtype=bool)
            if frequent is not None and len(frequent):
                whole = np.isin(key.astype(np.int64), frequent)
                times = np.where(whole, n, 1)
                begin = np.repeat(start - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
                whole, key, n, twice = np.repeat(whole, times), np.repeat(key, times), np.repeat(np.where(whole, 1, n), times), np.repeat(twice, times)
                start = np.where(whole, begin, np.repeat(start, times))
            digest = range_hashes(hashes, start, start + n + tokens.window - 1)
            key = np.where(whole, mix(digest), key)
            text = np.searchsorted(first, start, side="right") - 1
            strings = [None if w else content(a, b) for w, a, b in zip(whole, start, start + n + tokens.window - 1)] if with_content else [None] * len(key)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(key.astype(np.int64)),
                    pa.array(digest.astype(np.int64)),
                    part.column("doc_id").take(pa.array(text)),
                    part.column("row").take(pa.array(text)),
                    pa.array((start - first[text]).astype(np.int32)),
                    pa.array(n.astype(np.int32)),
                    pa.array(twice),
                    pa.array(strings, pa.binary()),
                ],
                names=[c.split()[0] for c in RUNS.split(", ")],
            )

    return run


def _settle(tokens: Tokens):
    """For each string the ranges of its windows that are repeated, with copies and first document."""

    def run(batches):
        for table, edges in _runs(batches, ["key"]):
            n, copies = table.column("n").to_numpy(), table.column("copies").to_numpy()
            alone = np.diff(edges) == 1
            # One string that occurs once and cannot repeat itself needs no comparison.
            skip = np.repeat(alone, np.diff(edges)) & (copies == 1) & ~table.column("twice").to_numpy(zero_copy_only=False)
            rows = np.flatnonzero(~skip)
            packs = np.cumsum(n[rows] + tokens.window) // PACK_TOKENS
            group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[rows]
            packs = np.maximum.reduceat(packs, np.flatnonzero(np.diff(group, prepend=-1)))[np.cumsum(np.diff(group, prepend=-1) != 0) - 1] if len(rows) else packs
            for pack in np.unique(packs):
                yield _settled(table.take(pa.array(rows[packs == pack])), tokens)

    return run


def _settled(table: pa.Table, tokens: Tokens) -> pa.RecordBatch:
    n, copies, docs = (table.column(c).to_numpy() for c in ("n", "copies", "first_doc"))
    contents = table.column("content").to_pylist()
    # A single window dealt by its own hash has no text: it is a class of its own.
    sizes = np.array([tokens.window + k - 1 if c is not None else 1 for c, k in zip(contents, n)])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    values = np.empty(starts[-1], dtype=np.int64)
    known = np.repeat([c is not None for c in contents], sizes)
    values[known] = tokens.parse([c for c in contents if c is not None])
    values[~known] = values[known].max(initial=-1) + 1 + np.arange((~known).sum())
    at = np.repeat(starts[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
    owner = np.repeat(np.arange(len(n)), n)
    classes = prefix_classes(values, tokens.window)[at]
    order = np.argsort(classes, kind="stable")
    heads = np.flatnonzero(np.diff(classes[order], prepend=-1))
    spread = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, len(order))))
    total, earliest = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
    total[order] = np.add.reduceat(copies[owner][order], heads)[spread]
    earliest[order] = np.minimum.reduceat(docs[owner][order], heads)[spread]
    repeated = total > 1
    change = (np.diff(owner, prepend=-1) != 0) | (np.diff(earliest, prepend=0) != 0) | (np.diff(repeated, prepend=False) != 0)
    head = np.flatnonzero(change)
    end = np.append(head[1:], len(at))
    keep = repeated[head]
    head, end = head[keep], end[keep]
    offset = np.concatenate([[0], np.cumsum(n)[:-1]])[owner[head]]
    pick = lambda column: table.column(column).take(pa.array(owner[head])).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [pick("key"), pick("digest"), pa.array((head - offset).astype(np.int32)), pa.array((end - offset).astype(np.int32)), pa.array(earliest[head])],
        names=["key", "digest", "low", "high", "earliest"],
    )


def repeated_windows(docs: DataFrame, tokens: Tokens, other_document: bool) -> DataFrame:
    """Ranges of tokens that repeated windows cover: (doc_id, row, spans), for texts that have any.

    ``docs`` has doc_id, row (a hash that tells rows apart) and text. With ``other_document`` a window
    counts if it also starts in a document of smaller doc_id, else if it also starts anywhere else.
    """
    runs = docs.mapInArrow(_emit(tokens), RUNS)
    enough = F.min("doc_id") < F.max("doc_id") if other_document else (F.count("*") > 1) | F.max("twice")
    grams = stored(runs.groupBy("key").agg(F.count("*").alias("strings"), enough.alias("enough")).filter("enough"), "repeated-grams")
    strings = grams.agg(F.coalesce(F.sum("strings"), F.lit(0))).first()[0]
    # At most 1 / FREQUENT_SHARE grams can be this frequent.
    frequent = grams.filter(F.col("strings") > max(FREQUENT, strings * FREQUENT_SHARE)).select("key").toArrow().column("key").to_numpy()
    screen = Screen(grams, "key")

    found = docs.mapInArrow(_emit(tokens, screen, frequent, with_content=True), RUNS)
    distinct = found.groupBy("key", "digest", "n").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_doc"), F.max("twice").alias("twice"), F.first("content").alias("content")
    )
    settled = distinct.repartition("key").sortWithinPartitions("key").mapInArrow(_settle(tokens), "key long, digest long, low int, high int, earliest long")
    places = docs.mapInArrow(_emit(tokens, screen, frequent), RUNS).select("key", "digest", "doc_id", "row", "start")
    hits = places.join(settled, ["key", "digest"])
    if other_document:
        hits = hits.filter(F.col("earliest") < F.col("doc_id"))
    span = F.struct((F.col("start") + F.col("low")).alias("start"), (F.col("start") + F.col("high") + (tokens.window - 1)).alias("end"))
    return stored(hits.groupBy("doc_id", "row").agg(F.sort_array(F.collect_set(span)).alias("spans")), "repeated-windows")


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``docs`` with their ``spans``; only texts that may have some are shuffled."""
    screen = Screen(spans, "row")

    @F.pandas_udf("boolean")
    def may_have(rows):
        return rows.__class__(screen.passes(rows.to_numpy()))

    marked = docs.withColumn("may_have", may_have("row"))
    own = spans.select(F.col("doc_id").alias("in_doc"), F.col("row").alias("in_row"), "spans")
    some = marked.filter("may_have").join(own, (F.col("row") == F.col("in_row")) & F.col("doc_id").eqNullSafe(F.col("in_doc")), "left").drop("in_doc", "in_row", "may_have")
    return some.unionByName(marked.filter("NOT may_have").drop("may_have").withColumn("spans", F.lit(None).cast(spans.schema["spans"].dataType)))


def merged(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Sorted spans with those that overlap or touch joined."""
    joined: list[tuple[int, int]] = []
    for span in spans or []:
        if joined and span["start"] <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(joined[-1][1], span["end"]))
        else:
            joined.append((span["start"], span["end"]))
    return joined
