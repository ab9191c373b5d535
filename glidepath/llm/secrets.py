"""Find secrets in texts: fixed rules plus character Markov models of random strings.

The rules catch values assigned to telling names, access key ids and long hexadecimal runs. Random
strings without such a mark are told from ordinary identifiers by two first-order Markov models over
characters, one trained on random strings and one on identifiers: a token whose log-likelihood ratio
is high enough was hardly written by a person.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.llm.corpus import documents

# kind, pattern, group that holds the value, least length of the value; in the order of their rank.
# The lookbehind in the last one only saves time: a run of such characters matches from its start.
RULES = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}+", 0, 32),
)
RANDOM = "random"
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_-"
MIN_TOKEN = 16
TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{MIN_TOKEN},}}+"
# Natural-log likelihood ratio per character above which a token counts as random.
THRESHOLD = 0.5
# Random strings that the model learns from.
SAMPLES, SAMPLE_LENGTH, SAMPLE_SEED = 6000, 32, 11


def _may_match(text: Column, kind: str, pattern: str) -> Column:
    """Whether a rule matches at all; the cheapest necessary condition comes first."""
    if kind == "assign":
        return (F.contains(text, F.lit("=")) | F.contains(text, F.lit(":"))) & text.rlike(pattern)
    return F.contains(text, F.lit("AKIA")) & text.rlike(pattern) if kind == "access" else text.rlike(pattern)


def labelled_tokens(spark: SparkSession) -> DataFrame:
    """Training samples (token, is_random): random strings over the whole alphabet and known identifiers.

    The identifiers are names and paths from the source of Python's standard library (PSF licence). Tokens of the
    texts to be searched are no samples: nobody knows which of them are secrets.
    """
    draw = random.Random(SAMPLE_SEED)
    strings = ["".join(draw.choices(ALPHABET, k=SAMPLE_LENGTH)) for _ in range(SAMPLES)]
    known = files(__package__).joinpath("identifiers.txt").read_text("ascii").split()
    return spark.createDataFrame([*((s, True) for s in strings), *((s, False) for s in known)], "token string, is_random boolean")


@dataclass(frozen=True)
class MarkovRatio:
    """Log-likelihood ratio of every pair of characters, row by first character."""

    ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Mean ratio over the token's character pairs."""
        table = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        places = [str(ALPHABET.find(chr(i))) for i in range(128)]
        codes = F.split(F.lit(",".join(places)), ",").cast("array<int>")
        # Of a binary value any byte is read at once; of a string, all characters before it are counted.
        code = lambda i: F.get(codes, F.ascii(F.substring(token.cast("binary"), i, F.lit(1)).cast("string")))
        total = F.aggregate(F.sequence(F.lit(1), F.length(token) - 1), F.lit(0.0), lambda a, i: a + F.get(table, code(i) * len(ALPHABET) + code(i + 1)))
        return total / (F.length(token) - 1)


def train(samples: DataFrame) -> MarkovRatio:
    """Fit both models on (token, is_random) samples with add-one smoothing.

    Only pair counts reach the driver: at most two per pair of alphabet characters. A class without
    samples is a model in which all characters are equally likely.
    """
    known = samples.filter(F.length("token") >= 2).groupBy("token", "is_random").agg(F.count("*").alias("n"))
    at = F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("i")
    pairs = known.select("token", "is_random", "n", at).groupBy("is_random", F.expr("substring(token, i, 2)").alias("pair")).agg(F.sum("n").alias("n"))
    size = len(ALPHABET)
    counts = {True: [1.0] * size * size, False: [1.0] * size * size}
    inside = F.col("pair").rlike(r"^[A-Za-z0-9+/_-]{2}$")
    for row in pairs.filter(inside).collect():
        counts[row["is_random"]][ALPHABET.index(row["pair"][0]) * size + ALPHABET.index(row["pair"][1])] += row["n"]
    logs = {}
    for label, table in counts.items():
        rows = [table[i : i + size] for i in range(0, size * size, size)]
        logs[label] = [math.log(n / sum(row)) for row in rows for n in row]
    return MarkovRatio(tuple(r - o for r, o in zip(logs[True], logs[False], strict=True)))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often the body reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, by doubling the distance combined over in each pass."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(values) + 1)).cast("int"))
    far = lambda k: F.pow(F.lit(2), k).cast("int")
    step = lambda done, k: F.transform(done, lambda v, i: F.when(i >= far(k), add(v, F.get(done, i - far(k)))).otherwise(v))
    return F.aggregate(passes, values, step)


def _spans(text: Column, pattern: str, group: int, keep: Callable[[Column], Column], kind: str, rank: int) -> Column:
    """Matches in ``text`` whose value is to be kept, as (start, rank, end, kind) by code points."""
    # A match ends after all matches up to it and all that stands before each of them.
    parts = F.zip_with(F.split(text, F.lit(pattern), -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("own")))
    parts = F.filter(parts, lambda p: p["own"].isNotNull())
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def located(parts: Column) -> Column:
        def each(ends: Column) -> Column:
            span = lambda value, i: F.when(
                keep(value),
                F.struct((F.get(ends, i) - F.get(parts, i)["own"]).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"), F.lit(kind).alias("kind")),
            )
            return F.filter(F.transform(values, span), lambda s: s.isNotNull())

        return _let(_running(F.transform(parts, lambda p: p["gap"] + p["own"]), lambda a, b: a + b), each)

    return _let(parts, located)


def _untouched(rules: Column, tokens: Column) -> Column:
    """The ``tokens`` that overlap none of the ``rules``, from one look at both in the order of their starts."""
    is_rule = lambda s: s["rank"] < len(RULES)

    def free(spans: Column) -> Column:
        ends = _running(F.transform(spans, lambda s: F.when(is_rule(s), s["end"]).otherwise(0)), F.greatest)
        starts = F.reverse(_running(F.reverse(F.transform(spans, lambda s: F.when(is_rule(s), s["start"]).otherwise(2**31 - 1))), F.least))
        apart = lambda before, after: F.filter(spans, lambda s, i: ~is_rule(s) & (F.get(before, i) <= s["start"]) & (F.get(after, i) >= s["end"]))
        return _let(ends, lambda before: _let(starts, lambda after: apart(before, after)))

    return _let(F.array_sort(F.concat(rules, tokens)), free)


NO_SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def find_secrets(docs: DataFrame, model: MarkovRatio, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with ``rule_spans`` and ``random_spans``: arrays of (start, rank, end, kind) in code points.

    Rule matches are leftmost and non-overlapping per kind. The model judges tokens of at least
    ``MIN_TOKEN`` characters that no rule span touches. A null or empty text has no spans; rows may
    repeat; other columns pass through, and columns named like the two results are replaced.
    """
    none = F.array().cast(NO_SPANS)
    text = F.coalesce(F.col("text"), F.lit(""))
    long_enough = lambda least: lambda value: F.length(value) >= least
    rules = [
        F.when(_may_match(text, kind, pattern), _spans(text, pattern, group, long_enough(least), kind, rank)).otherwise(none)
        for rank, (kind, pattern, group, least) in enumerate(RULES)
    ]
    is_random = lambda token: model.score(token) >= threshold
    # Few texts have such a token; positions are worked out for those alone.
    any_random = F.exists(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), is_random)
    tokens = _spans(text, TOKEN, 0, is_random, RANDOM, len(RULES))
    return (
        docs.drop("rule_spans", "random_spans")
        .withColumn("rule_spans", F.array_sort(F.flatten(F.array(*rules))))
        .withColumn("random_spans", F.when(any_random, _untouched(F.col("rule_spans"), tokens)).otherwise(none))
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by rule, a digest of the rule spans and all spans."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    found = find_secrets(docs, train(labelled_tokens(spark)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind, *_ in RULES],
        F.sha2(listed(F.col("rule_spans")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("rule_spans", "random_spans"))).alias("spans"),
    )
