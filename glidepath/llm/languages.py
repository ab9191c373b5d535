"""Tell a document's language by rank-order profiles of its most frequent letter n-grams.

A language is described by its most frequent one- to three-letter sequences in order of frequency. A
document gets the same kind of list, and the language whose list puts the n-grams at the most
similar ranks wins ("out-of-place" distance). Blanks stand for the ends of words.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents, slices

PROFILE_SIZE = 400
UNDETERMINED = "und"
BLANK = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point itself if it is a letter, else the blank."""
    return np.array([i if chr(i).isalpha() else BLANK for i in range(0x110000)], dtype=np.int64)


def ngrams(text: str) -> np.ndarray:
    """All letter n-grams of ``text``, one number each: 21 bits a character."""
    marks = _letters()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)]
    letter = marks != BLANK
    pairs = (marks[:-1] << 21) | marks[1:]
    triples = (pairs[:-1] << 21) | marks[2:]
    return np.concatenate([marks[letter], pairs[letter[:-1] | letter[1:]], triples[letter[1:-1]]])


def _merged(codes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, weight = np.concatenate(codes), np.concatenate(counts)
    order = np.argsort(every, kind="stable")
    every, weight = every[order], weight[order]
    first = np.flatnonzero(np.diff(every, prepend=-1))
    return every[first], np.add.reduceat(weight, first) if len(first) else weight


def _count(batches):
    """Count the n-grams of each language over all texts of a task."""
    totals: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    for part in slices(batches):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            by_lang.setdefault(lang, []).append(text)
        for lang, texts in by_lang.items():
            codes, counts = np.unique(ngrams(" ".join(texts)), return_counts=True)
            old = totals.get(lang, (codes[:0], counts[:0]))
            totals[lang] = _merged([old[0], codes], [old[1], counts])
    for lang, (codes, counts) in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "gram", "n"])


def train_profiles(samples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each ``lang``, counted over all texts of (lang, text).

    Rows without text or language are ignored. Only the finished profiles reach the driver.
    """
    known = samples.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top = counts.withColumn("rank", rank).filter(F.col("rank") <= size).orderBy("lang", "rank").collect()
    profiles: dict[str, list[int]] = {}
    for row in top:
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class Ranker:
    """Out-of-place distances of a text to every profile."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.languages, self.size = sorted(profiles), size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], dtype=np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, dtype=np.int64)  # the last row: in no profile
        for column, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), column] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        codes, counts = np.unique(ngrams(text or ""), return_counts=True)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        top = codes[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.searchsorted(self.grams, top)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != top)] = len(self.grams)
        ranks = self.ranks[at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(away.argmin())
        return self.languages[best], float(1 - away[best] / (self.size * len(top)))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the likeness of the best profile from 0 to 1.

    Only ``text`` is looked at. A null text, or one without a letter, is ``und`` with score 0, and so
    is every text if there are no profiles. Ties go to the first language by name. Other columns
    pass through; columns named like the results are replaced.
    """
    rest = docs.drop("lang_pred", "score")

    def predict(batches):
        ranker = Ranker(profiles, size)
        for part in slices(batches):
            found = [ranker.predict(text) for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*part.schema.names, "lang_pred", "score"],
            )

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return rest.mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(doc_id="doc_id"):
    """Whether a document is in the fifth that no profile is trained on."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 5 == 0


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document; profiles come from the labels of the other four fifths."""
    docs = documents(spark, sf_dir)
    profiles = train_profiles(docs.filter(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), profiles).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
