"""Align the tokens of two tokenizers and count which of them stand for the same text.

Where tokens of both end at the same byte, a text is cut into groups; every token of one side is
linked with every token of the other in its group. How many documents link a pair is counted with
bitmaps: each block of documents keeps, for every pair that it links, a compressed bitmap of its
documents, and further planes of bits for pairs that a document links more than once. The counts
return to the documents through the same bitmaps, so no list of links ever leaves its block.
"""

from __future__ import annotations

from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.llm.byte_pairs import load_tokenizer, pair_encoder, ragged
from glidepath.llm.corpus import documents, slices, stored
from glidepath.llm.pieces import MARK, MODEL, WordTable

BLOCK_BYTES = 2 << 20
# A group with more links than this is first reduced to its distinct tokens and how often each occurs.
LARGE_GROUP = 4096
# One part of a bitmap: 16 documents, of which ``bits`` are set. Plane 0 holds the documents that link
# the pair, plane k those whose number of links less one has the bit k - 1.
PART = np.dtype([("plane", "u1"), ("chunk", "<u2"), ("bits", "<u2")])
_DOC_BITS = 20


class PieceEncoder:
    """SentencePiece ids without an end id, and the bytes that each id stands for."""

    def __init__(self, model: bytes):
        self.table = WordTable(model)
        p = self.table.processor
        as_bytes = lambda i: bytes([int(p.id_to_piece(i)[3:-1], 16)]) if p.is_byte(i) else p.id_to_piece(i).replace(MARK, " ").encode()
        tokens = [as_bytes(i) for i in range(p.get_piece_size())]
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = self.table.encode(texts)
        return np.delete(ids, np.cumsum(lengths) - 1), lengths - 1

    def token_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.lengths[ids]
        return self.data[ragged(self.starts[ids], lengths)], lengths


@lru_cache(maxsize=2)
def _piece_encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=4)
def _names(ids: int, marks: str) -> np.ndarray:
    """Every id as decimal text, once with each mark after it."""
    return np.array([f"{i}{m}" for i in range(ids) for m in (*marks, "")], dtype=object)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``lengths`` values."""
    ends = np.cumsum(lengths)
    total = np.concatenate([[0], np.cumsum(values)])
    return total[ends] - total[ends - lengths]


class Alignment:
    """The aligned tokens of a block of texts: a space and the text by one, the text by the other tokenizer.

    Texts that are null or empty, or that a tokenizer doesn't give back byte by byte, have no tokens.
    """

    def __init__(self, texts: pa.Array, vocabulary: bytes, model: bytes):
        texts = pc.fill_null(texts.cast(pa.string()), "")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        one, other = pair_encoder(vocabulary, False), _piece_encoder(model)
        a, self.n_a = one.encode(spaced)
        b, self.n_b = other.encode(texts)
        (data_a, size_a), (data_b, size_b) = one.token_bytes(a), other.token_bytes(b)
        if not self._same(spaced, data_a, size_a, data_b, size_b):
            a, b = a[np.repeat(self.whole, self.n_a)], b[np.repeat(self.whole, self.n_b)]
            size_a, size_b = size_a[np.repeat(self.whole, self.n_a)], size_b[np.repeat(self.whole, self.n_b)]
            self.n_a, self.n_b = self.n_a * self.whole, self.n_b * self.whole
        self.a, self.b = a, b
        ends_a, ends_b = np.cumsum(size_a), np.cumsum(size_b)
        common = np.zeros((ends_a[-1] if len(a) else 0) + 1, dtype=bool)
        common[ends_a] = True
        shared = ends_b[common[ends_b]]
        common[:] = False
        common[shared] = True
        number = np.cumsum(common)
        # The group of every token, and where the groups begin on either side.
        self.group_a, self.group_b = number[ends_a - 1], number[ends_b - 1]
        groups = int(number[-1])
        self.in_a, self.in_b = np.bincount(self.group_a, minlength=groups), np.bincount(self.group_b, minlength=groups)
        self.first_a, self.first_b = np.cumsum(self.in_a) - self.in_a, np.cumsum(self.in_b) - self.in_b
        self.doc_a = np.repeat(np.arange(len(texts)), self.n_a)
        self.doc = self.doc_a[self.first_a]
        self.n_groups = np.bincount(self.doc, minlength=len(texts))
        self.n_links = _sums(self.in_a * self.in_b, self.n_groups)

    def _same(self, spaced, data_a, size_a, data_b, size_b) -> bool:
        """Whether all texts come back from both sides; ``whole`` tells which do."""
        raw = b"".join(t.encode() for t in spaced.to_pylist())
        data_a, data_b = data_a.tobytes(), data_b.tobytes()
        self.whole = np.ones(len(spaced), dtype=bool)
        if data_a == raw == data_b:
            return True
        sizes = pc.binary_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64), _sums(size_a, self.n_a), _sums(size_b, self.n_b)
        edges = [np.concatenate([[0], np.cumsum(s)]).tolist() for s in sizes]
        for i in range(len(spaced)):
            text, one, two = (d[e[i] : e[i + 1]] for d, e in zip((raw, data_a, data_b), edges))
            self.whole[i] = one == text == two
        return False

    def texts(self) -> list[str]:
        """Each document's groups as ``a1,a2|b1;a3|b2,b3``."""
        last_a = np.append(self.group_a[1:] != self.group_a[:-1], True)[: len(self.a)]
        last_b = np.append(self.group_b[1:] != self.group_b[:-1], True)[: len(self.b)].astype(np.int64)
        last_b[np.cumsum(self.n_b)[self.n_b > 0] - 1] = 2
        parts = np.empty(len(self.a) + len(self.b), dtype=object)
        parts[np.arange(len(self.a)) + self.first_b[self.group_a]] = _names(1 << 17, ",|")[3 * self.a.astype(np.int64) + last_a]
        parts[np.arange(len(self.b)) + (self.first_a + self.in_a)[self.group_b]] = _names(1 << 16, ",;")[3 * self.b.astype(np.int64) + last_b]
        parts, ends = parts.tolist(), np.concatenate([[0], np.cumsum(self.n_a + self.n_b)]).tolist()
        return ["".join(parts[x:y]) for x, y in zip(ends, ends[1:])]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Every linked pair of ids with its document, as one sorted number, and how often it is linked there."""
        links = self.in_a * self.in_b
        usual = links <= LARGE_GROUP
        tokens = np.flatnonzero(usual[self.group_a])
        group = self.group_a[tokens]
        partners = self.b[ragged(self.first_b[group], self.in_b[group])]
        keys = np.sort(self._key(np.repeat(self.a[tokens], self.in_b[group]), partners, np.repeat(self.doc_a[tokens], self.in_b[group])))
        firsts = np.flatnonzero(np.diff(keys, prepend=-1))
        found = [(keys[firsts], np.diff(firsts, append=len(keys)))]
        for g in np.flatnonzero(~usual):
            a, times_a = np.unique(self.a[self.first_a[g] : self.first_a[g] + self.in_a[g]], return_counts=True)
            b, times_b = np.unique(self.b[self.first_b[g] : self.first_b[g] + self.in_b[g]], return_counts=True)
            found.append((self._key(np.repeat(a, len(b)), np.tile(b, len(a)), self.doc[g]), np.outer(times_a, times_b).ravel()))
        if len(found) == 1:
            return found[0]
        keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
        times = np.zeros(len(keys), dtype=np.int64)
        np.add.at(times, which, np.concatenate([t for _, t in found]))
        return keys, times

    @staticmethod
    def _key(a, b, doc) -> np.ndarray:
        return (a.astype(np.int64) << 16 | b) << _DOC_BITS | doc


def bitmaps(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """From ``Alignment.pairs``: each distinct pair, its number of documents, its bitmap parts and their number."""
    pairs, docs = keys >> _DOC_BITS, keys & ((1 << _DOC_BITS) - 1)
    firsts = np.flatnonzero(np.diff(pairs, prepend=-1))
    number = np.cumsum(np.diff(pairs, prepend=-1) != 0) - 1
    found = []
    for plane in range(int(times.max(initial=0) - 1).bit_length() + 1 if len(times) else 0):
        chosen = slice(None) if plane == 0 else np.flatnonzero((times - 1) >> (plane - 1) & 1)
        pair, doc = number[chosen], docs[chosen]
        place = pair << 16 | doc >> 4
        begins = np.flatnonzero(np.diff(place, prepend=-1))
        parts = np.zeros(len(begins), dtype=PART)
        if len(begins):
            parts["plane"], parts["chunk"] = plane, doc[begins] >> 4
            parts["bits"] = np.bitwise_or.reduceat(np.left_shift(1, doc & 15), begins)
        found.append((pair[begins], parts))
    if not found:
        return pairs, pairs, np.zeros(0, PART), pairs
    owners, parts = (np.concatenate(x) for x in zip(*found))
    return pairs[firsts], np.diff(firsts, append=len(pairs)), parts[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(firsts))


def scores(parts: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` documents the sum of ``values``, one for each part, over the links in its bitmaps."""
    total = np.zeros(size, dtype=np.int64)
    values = values << np.maximum(parts["plane"].astype(np.int64) - 1, 0)
    for bit in range(16):
        hit = np.flatnonzero(parts["bits"] >> bit & 1)
        np.add.at(total, parts["chunk"][hit].astype(np.int64) * 16 + bit, values[hit])
    return total


def token_groups(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """``docs`` with ``groups``: the ids of both tokenizers as ``a1,a2|b1;a3|b2,b3``, cut where tokens of both end.

    A text that is null, empty or not given back byte by byte has an empty string. Other columns pass
    through, repeated rows stay, and a column named groups is replaced.
    """
    rest = docs.drop("groups")

    def run(batches):
        for part in slices(batches, most=BLOCK_BYTES):
            found = Alignment(part.column("text"), vocabulary, model).texts()
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.string())], names=[*part.schema.names, "groups"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{schema}, groups string")


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _blocks(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """For each block of texts one row per document and one per linked pair, which has no ``place``."""
    own = docs.schema["doc_id"].dataType.simpleString()
    schema = pa.schema([*((c, pa.int64()) for c in ("block", "place")), ("doc_id", pa.null()), *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()), ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int64()), ("parts", pa.binary())])

    def run(batches):
        for number, part in enumerate(slices(batches, most=BLOCK_BYTES)):
            block = TaskContext.get().partitionId() << 32 | number
            found, size = Alignment(part.column("text"), vocabulary, model), part.num_rows
            digests = [sha256(t.encode()).hexdigest() if t else "" for t in found.texts()]
            typed = schema.set(2, pa.field("doc_id", part.column("doc_id").type))
            rows = {"block": np.full(size, block), "place": np.arange(size), "doc_id": part.column("doc_id"), "groups_sha256": digests} | {c: getattr(found, c) for c in _COUNTS}
            yield _batch(typed, rows, size)
            pairs, counts, parts, sizes = bitmaps(*found.pairs())
            ends = np.concatenate([[0], np.cumsum(sizes) * PART.itemsize]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(ends), pa.py_buffer(parts.tobytes())])
            yield _batch(typed, {"block": np.full(len(pairs), block), "a": pairs >> 16, "b": pairs & 0xFFFF, "docs": counts, "parts": packed}, len(pairs))

    counts = ", ".join(f"{c} long" for c in _COUNTS)
    return docs.select("doc_id", "text").mapInArrow(run, f"block long, place long, doc_id {own}, {counts}, groups_sha256 string, a int, b int, docs long, parts binary")


def _batch(schema: pa.Schema, columns: dict, size: int) -> pa.RecordBatch:
    """A batch of ``schema`` in which the columns not given are null."""
    arrays = [pa.nulls(size, f.type) if f.name not in columns else c if isinstance(c := columns[f.name], pa.Array) else pa.array(c).cast(f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For each pair of ids the number of documents that link it, and whether no partner of ``a`` has more.

    Blocks have no document in common, so the size of the union of their bitmaps is a sum.
    """
    counts = blocks.filter("place IS NULL").groupBy("a", "b").agg(F.sum("docs").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def align_tokenizers(docs: DataFrame, vocabulary: bytes, model: bytes) -> DataFrame:
    """Per document: tokens of both sides, groups, links, and how common its links are in all documents.

    ``count_sum`` adds up the documents that hold each of its links; ``n_best`` counts the links whose
    number is the highest of their first id. Documents without tokens (null, empty or not given back
    byte by byte) have zeros and an empty ``groups_sha256``. Repeated rows are documents of their own;
    an empty table has no result; columns other than doc_id and text are left out.
    """
    blocks = stored(_blocks(docs, vocabulary, model), "tokenizer-alignment")
    pairs = blocks.filter("place IS NULL").select("a", "b", "block", "parts").join(pair_counts(blocks), ["a", "b"])
    rows = blocks.filter("place IS NOT NULL").select("block", "place", "doc_id", *_COUNTS, "groups_sha256")
    both = rows.unionByName(pairs.select("block", "parts", "count", "best"), allowMissingColumns=True)

    def score(table: pa.Table) -> pa.Table:
        found = table.filter(pc.is_valid(table["place"])).sort_by("place")
        linked = table.filter(pc.is_null(table["place"])).combine_chunks()
        parts = np.frombuffer(b"".join(linked["parts"].to_pylist()), dtype=PART)
        each = pc.binary_length(linked["parts"]).to_numpy() // PART.itemsize
        counts, best = linked["count"].to_numpy(), linked["best"].to_numpy().astype(np.int64)
        sums = [pa.array(scores(parts, np.repeat(v, each), found.num_rows)) for v in (best, counts)]
        return pa.table([*(found[c] for c in ("doc_id", *_COUNTS)), *sums, found["groups_sha256"]], names=names)

    names = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]
    own = docs.schema["doc_id"].dataType.simpleString()
    return both.groupBy("block").applyInArrow(score, f"doc_id {own}, {', '.join(f'{c} long' for c in names[1:-1])}, groups_sha256 string")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How byte-level BPE and SentencePiece tokens correspond in every document."""
    return align_tokenizers(documents(spark, sf_dir), load_tokenizer(), load_tokenizer(MODEL))
