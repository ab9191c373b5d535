"""Byte-level BPE encoding and decoding by an index of pair occurrences.

A task cuts its texts into words, keeps the distinct ones it hasn't met before, and merges all of
them together: an index maps each adjacent pair of tokens to every place where it stands, the ranks
that occur are applied in ascending order, each to all its places at once, and the lists of the pairs
that a merge creates are extended. A text's ids are then looked up word by word.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices

VOCABULARY = "byte_bpe_50k.json"
# Distinct words a task remembers before it starts its table anew; only speed depends on it.
TABLE_WORDS = 400_000
LETTER, NUMBER, OTHER, BLANK, UNSEEN = range(5)
_SHIFT = 20  # a pair of ids is one number: left << 20 | right
_GONE = -2


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the place where each text begins, with the end."""
    texts = texts.cast(pa.string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[ends[0] : ends[-1]], ends - ends[0]


class PairEncoder:
    """Encodes and decodes exactly as the tokenizers library does with a byte-level BPE file.

    With ``special`` false, the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, vocabulary: bytes, special: bool = True):
        from tokenizers import Tokenizer

        spec = json.loads(vocabulary)
        model, split = spec["model"], spec["pre_tokenizer"]
        plain = not any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        if not (plain and split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and spec["normalizer"] is None):
            raise ValueError("only byte-level BPE without normalisation, word marks or dropout is supported")
        self.splitter = Tokenizer.from_str(vocabulary.decode()).pre_tokenizer
        alphabet, ids = _byte_alphabet(), model["vocab"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = {text.encode(): i for text, i in added.items()} if special else {}
        by_id = {i: bytes(alphabet[c] for c in token) for token, i in ids.items()} | {i: text.encode() for text, i in added.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)] + [b""]
        self.token_lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.byte_ids = np.array([ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])], dtype=np.int64)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
        self.ranks = {a << _SHIFT | b: rank for rank, (a, b, _) in enumerate(self.merges)}
        made = {new: rank for rank, (_, _, new) in enumerate(self.merges)}
        if any(max(made.get(a, -1), made.get(b, -1)) >= rank for rank, (a, b, _) in enumerate(self.merges)):
            raise ValueError("a merge must come after those that make its parts")
        self.classes = np.full(0x110000, UNSEEN, dtype=np.uint8)
        self._classify(range(128))
        self._forget()

    def _classify(self, points) -> None:
        """Learn from the library's own splitter whether a character is a letter, number, blank or other."""
        for point in points:
            joined = [len(self.splitter.pre_tokenize_str(before + chr(point))) == 1 for before in "a1!"]
            self.classes[point] = joined.index(True) if True in joined else BLANK

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """The class of the character to which each byte belongs."""
        kinds = self.classes[data]
        leads = np.flatnonzero(data >= 0xC0)
        if len(leads):
            size = 2 + (data[leads] >= 0xE0) + (data[leads] >= 0xF0).astype(np.int64)
            points = data[leads].astype(np.int64) & (0x7F >> size)
            for k in (1, 2, 3):
                longer = size > k
                points[longer] = points[longer] << 6 | data[leads[longer] + k] & 0x3F
            found = self.classes[points]
            if (found == UNSEEN).any():
                self._classify(np.unique(points[found == UNSEEN]).tolist())
                found = self.classes[points]
            kinds[ragged(leads, size)] = np.repeat(found, size)
        return kinds

    def _words(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Where words start: runs of letters, numbers or other signs, each with one space before it.

        Of several blanks the last goes with the next run or stands alone; an apostrophe takes the
        English endings s, t, m, d, re, ve and ll with it. ``starts`` are the places that no word spans.
        """
        kinds = self._kinds(data)
        fixed = np.zeros(len(data) + 1, dtype=bool)
        fixed[starts] = fixed[-1] = True
        cut = fixed.copy()
        cut[1:-1] |= kinds[1:] != kinds[:-1]
        runs = np.flatnonzero(cut)
        begins, ends = runs[:-1], runs[1:]
        blank = (kinds[begins] == BLANK) & ~fixed[ends]
        last = ends[blank] - 1
        while (inside := (data[last] & 0xC0) == 0x80).any():
            last[inside] -= 1
        cut[last] = True
        cut[ends[blank][data[last] == 0x20]] = False
        marks = begins[(data[begins] == 0x27) & (ends - begins == 1) & cut[begins] & ~fixed[ends]]
        padded = np.concatenate([data, np.zeros(2, np.uint8)])
        one, two = padded[marks + 1], padded[marks + 2]
        pair = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
        pair &= ~fixed[np.minimum(marks + 2, len(data))]
        size = np.where(np.isin(one, np.frombuffer(b"stmd", np.uint8)), 1, np.where(pair, 2, 0))
        marks, size = marks[size > 0], size[size > 0]
        cut[marks + 1] = False
        cut[marks + 1 + size] = True
        return np.flatnonzero(cut[:-1])

    def _forget(self) -> None:
        self.numbers = {text: i for i, text in enumerate(self.special)}
        self.ids = np.array(list(self.special.values()), dtype=np.int32)
        self.lengths = np.ones(len(self.special), dtype=np.int64)

    def _learn(self, words: list[bytes]) -> None:
        ids, lengths = self._merged(words)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, lengths])

    def _merged(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and the number of ids of each."""
        data = self.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
        size, ends = len(data), np.cumsum([len(w) for w in words])
        before, after = np.arange(-1, size), np.arange(1, size + 2)
        before[np.concatenate([[0], ends[:-1]])] = after[ends - 1] = size
        pairs = np.where(after[:-1] < size, data << _SHIFT | np.append(data[1:], 0), -1)
        distinct, which = np.unique(pairs, return_inverse=True)
        ranks = np.array([self.ranks.get(p, -1) for p in distinct.tolist()])[which]
        order = np.argsort(ranks, kind="stable")
        active, firsts = np.unique(ranks[order], return_index=True)
        places: list[list[int] | None] = [None] * len(self.merges)
        for rank, found in zip(active.tolist(), np.split(order, firsts[1:])):
            if rank >= 0:
                places[rank] = found.tolist()
        # One entry more than there are bytes: the token -1 before the first and after the last of a word.
        tokens, before, after, rank_of = [*data.tolist(), -1], before.tolist(), after.tolist(), self.ranks.get
        queue = active[active >= 0].tolist()
        while queue:
            rank = heappop(queue)
            left, right, new = self.merges[rank]
            spots, places[rank], on_left = sorted(places[rank]), None, new << _SHIFT
            for p in spots:
                q = after[p]
                if tokens[p] != left or tokens[q] != right:
                    continue  # another merge has taken one of the two
                tokens[p], tokens[q] = new, _GONE
                n, o = after[q], before[p]
                after[p], before[n] = n, p
                if (created := rank_of(on_left + tokens[n])) is not None:
                    if places[created] is None:
                        places[created] = [p]
                        heappush(queue, created)
                    else:
                        places[created].append(p)
                if (created := rank_of((tokens[o] << _SHIFT) + new)) is not None:
                    if places[created] is None:
                        places[created] = [o]
                        heappush(queue, created)
                    else:
                        places[created].append(o)
        found = np.array(tokens[:-1], dtype=np.int32)
        kept = np.concatenate([[0], np.cumsum(found != _GONE)])
        return found[found != _GONE], np.diff(kept[ends], prepend=0)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row and the number of ids of each; a null text has none."""
        data, edges = text_bytes(pc.fill_null(texts, ""))
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        begins, ends = self._special_spans(data)
        fixed = np.concatenate([edges, begins, ends])
        starts = self._words(data, fixed[fixed < len(data)])
        if len(begins):
            span = np.searchsorted(begins, starts) - 1  # the last special token that begins before the place
            starts = starts[(span < 0) | (starts >= ends[span])]
        offsets = np.append(starts, len(data))
        words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.numbers) + len(distinct) > TABLE_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.numbers]:
            self._learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        lengths = self.lengths[numbers]
        ids = self.ids[ragged((np.cumsum(self.lengths) - self.lengths)[numbers], lengths)]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        return ids, np.diff(ends[np.searchsorted(starts, edges)])

    def _special_spans(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the strings of special tokens begin and end."""
        if not self.special:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        pattern = re.compile(b"|".join(re.escape(s) for s in self.special))
        spans = np.array([m.span() for m in pattern.finditer(data)], dtype=np.int64).reshape(-1, 2)
        return spans[:, 0], spans[:, 1]

    def token_bytes(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row and the number of bytes of each; unknown ids have none."""
        known = np.where((ids >= 0) & (ids < len(self.token_lengths)), ids, len(self.token_lengths) - 1)
        lengths = self.token_lengths[known]
        return self.token_data[ragged(self.token_starts[known], lengths)], lengths

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[str]:
        """The text of each run of ``lengths`` ids; bytes that are no UTF-8 become U+FFFD."""
        data, sizes = self.token_bytes(ids)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(lengths)])].tolist()
        data = data.tobytes()
        return [data[a:b].decode(errors="replace") for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def pair_encoder(vocabulary: bytes, special: bool = True) -> PairEncoder:
    """The encoder of a vocabulary file, made once in each Python worker."""
    return PairEncoder(vocabulary, special)


def encode(docs: DataFrame, vocabulary: bytes, special: bool = True) -> DataFrame:
    """``docs`` with ``ids``: the ids of ``text`` as little-endian 32-bit numbers, as training files hold them.

    A null text counts as empty and has no ids. Other columns pass through, repeated rows stay, and a
    column named ids is replaced. ``special`` tells whether the strings of special tokens in a text
    become those tokens.
    """
    rest = docs.drop("ids")

    def run(batches):
        encoder = pair_encoder(vocabulary, special)
        for part in slices(batches, most=3 << 20):
            ids, lengths = encoder.encode(part.column("text"))
            ends = np.concatenate([[0], 4 * np.cumsum(lengths)]).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<i4"))])
            yield pa.RecordBatch.from_arrays([*part.columns, packed], names=[*part.schema.names, "ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{schema}, ids binary")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the text that its ``ids`` stand for; null ids give an empty text."""
    rest = encoded.drop("decoded")

    def run(batches):
        encoder = pair_encoder(vocabulary)
        for part in slices(batches, "ids", most=4 << 20):
            column = part.column("ids")
            lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False) // 4
            ids = np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype="<i4")
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(encoder.decode(ids, lengths), pa.string())], names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{schema}, decoded string")


def load_tokenizer(name: str = VOCABULARY, folder: str | None = None) -> bytes:
    """The bytes of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names.

    Read where the job is started and sent to the tasks, so executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_byte_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    vocabulary = load_tokenizer()
    both = decode(encode(documents(spark, sf_dir).select("doc_id", "text"), vocabulary).drop("text"), vocabulary)
    return both.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
