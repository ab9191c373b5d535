"""SentencePiece encoding and decoding by a table of distinct words.

In a vocabulary whose pieces never continue past a white-space marker, the segmentation of a word
does not depend on its neighbours. So each task segments every distinct marked word once, keeps the
result in a table, and joins the ids of a text back by position. Decoding works the same way on runs
of ids that begin with a marked piece.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices

MARK = "▁"
MODEL = "piece_bpe_32k.model"
# Distinct words a task remembers before it starts its table anew; only speed depends on it.
TABLE_WORDS = 200_000


def _marked_words(texts: pa.Array) -> pa.Array:
    """Each text as a list of marked words: leading blanks and what follows up to the next blank.

    Like the library, this puts one blank before a text that isn't empty.
    """
    texts = pc.replace_substring(texts, MARK, " ")
    cut = next(c for c in map(chr, range(0xE000, 0xF8FF)) if not pc.any(pc.match_substring(texts, c)).as_py())
    marked = pc.if_else(pc.equal(texts, ""), None, pc.binary_join_element_wise(" ", texts, ""))
    return pc.split_pattern(pc.replace_substring_regex(marked, "([^ ]) ", rf"\1{cut} "), cut)


class WordTable:
    """Encodes and decodes exactly as the library does, one distinct word at a time."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        vocabulary = [self.processor.id_to_piece(i) for i in range(self.processor.get_piece_size())]
        self.separable = not any(MARK in piece.lstrip(MARK) for piece in vocabulary)
        self.end = self.processor.eos_id()
        self._forget()

    def _forget(self) -> None:
        """Start the table anew: number 0 is the end of a text, 1 a lone marker at its end."""
        self.numbers = {"": 0, " ": 1}
        self.ids = np.array([self.end, self.processor.piece_to_id(MARK)], dtype=np.int32)
        self.lengths = np.array([1, 1], dtype=np.int64)

    def _learn(self, chunks: list[str]) -> None:
        # The library marks the start of a text with one blank of its own, so one is taken off.
        found = self.processor.encode([c[1:] for c in chunks], num_threads=1)
        self.numbers.update(zip(chunks, range(len(self.numbers), len(self.numbers) + len(chunks))))
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text with an end id, and the number of ids of each."""
        texts = pc.fill_null(texts, "")
        if not self.separable:
            found = self.processor.encode(texts.to_pylist(), add_eos=True, num_threads=1)
            return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(f) for f in found], dtype=np.int64)
        chunks = _marked_words(texts)
        words = chunks.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if len(self.numbers) + len(distinct) > TABLE_WORDS:
            self._forget()
        if new := [w for w in distinct if w not in self.numbers]:
            self._learn(new)
        numbers = np.fromiter(map(self.numbers.__getitem__, distinct), np.int64, len(distinct))[words.indices.to_numpy()]
        # Every text ends with entry 0, the end id.
        word_ends = np.cumsum(pc.fill_null(chunks.value_lengths(), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        numbers = np.insert(numbers, word_ends, 0)
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        starts = (np.cumsum(self.lengths) - self.lengths)[numbers]
        ids = self.ids[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])]
        return ids, np.diff(ends[word_ends + np.arange(len(word_ends))], prepend=0)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids."""
        return self.processor.decode([i.tolist() for i in ids], num_threads=1) if ids else []


@lru_cache(maxsize=2)
def _table(model: bytes) -> WordTable:
    return WordTable(model)


def load_model(spark: SparkSession, path: str) -> bytes:
    """The bytes of a model file, read through Spark so that any store works."""
    return bytes(spark.read.format("binaryFile").load(path).select("content").first()["content"])


def encode(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``: the piece ids of ``text`` and an end id.

    A null text counts as empty and has the end id alone. Other columns pass through; a column named
    ids is replaced.
    """
    rest = docs.drop("ids")

    def run(batches):
        table = _table(model)
        for part in slices(batches, most=3 << 20):
            found, lengths = table.encode(part.column("text"))
            ids = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths], dtype=np.int32)), pa.array(found))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[*part.schema.names, "ids"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{schema}, ids array<int>")


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the text that its ``ids`` stand for; null ids give an empty text."""
    rest = encoded.drop("decoded")

    def run(batches):
        table = _table(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                column = part.column("ids").fill_null([]) if part.column("ids").null_count else part.column("ids")
                values, ends = column.flatten().to_numpy(zero_copy_only=False), np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
                texts = table.decode(np.split(values, ends[:-1])) if part.num_rows else []
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(run, f"{schema}, decoded string")


def default_model(spark: SparkSession) -> bytes:
    """The model in the folder that TOKENIZER_DIR names."""
    import os

    return load_model(spark, f"file://{os.environ['TOKENIZER_DIR']}/{MODEL}")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    model = default_model(spark)
    both = decode(encode(documents(spark, sf_dir).select("doc_id", "text"), model).drop("text"), model)
    return both.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
