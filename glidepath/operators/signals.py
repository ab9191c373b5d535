"""The daily index signal chain and its per-profile exposure.

Per market, in date order:

    index_ret        filled close / previous filled close - 1 (0 if undefined)
    peak             max close of the last ``window`` rows, NULL unless all exist
    strike           markup x greatest(peak, close)
    d1, target       Black-Scholes d1 and 1 - Phi(d1)
    seed             target if target > band else 0 (first pass of the band)
    drifted          previous seed x (1 + index_ret), 0 on the first row
    signal, held     rebalance when |target - drifted| > band
    benchmark_growth running product of (1 + index_ret)

The band is applied twice rather than recursively: today's drift starts from
yesterday's first-pass weight, so one ``lag`` suffices and the whole chain is a
sequence of window expressions over one hash partitioning by market. The
weight set by a date's close earns that same date's return in the backtest
(look-ahead by design of the rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.strategy import (
    d1_score,
    first_pass_seed,
    held_weight,
    rebalance_signal,
    target_weight,
    trailing_strike,
)
from glidepath.operators.series import (
    filled_close,
    ordered,
    rolling_high,
    running_product,
    simple_return,
)
from glidepath.params import DEFAULT_PARAMS, StrategyParams

SIGNAL_COLUMNS = [
    "market",
    "trade_date",
    "close",
    "index_ret",
    "peak",
    "strike",
    "d1",
    "target",
    "drifted",
    "signal",
    "held",
    "benchmark_growth",
]


def price_path(series: DataFrame, params: StrategyParams, keys: list[str]) -> DataFrame:
    """Add what the rule reads from prices alone: return, trailing high and benchmark growth."""
    return (
        series.withColumn("_filled", filled_close("close", keys))
        .withColumn("index_ret", simple_return("_filled", keys))
        .withColumn("peak", rolling_high("close", keys, params.window))
        .withColumn("benchmark_growth", running_product(F.lit(1.0) + F.col("index_ret"), keys))
        .drop("_filled")
    )


def allocation_rule(path: DataFrame, params: StrategyParams, keys: list[str]) -> DataFrame:
    """Add strike, d1, target, seed, drifted, signal and held weight to a price path.

    ``vol``, ``markup`` and ``band`` of ``params`` may be columns of ``path``, so that one plan can
    run several settings side by side; ``keys`` must then name them.
    """
    c = F.col
    return (
        path.withColumn("strike", trailing_strike(c("close"), c("peak"), params.markup))
        .withColumn("d1", d1_score(c("close"), c("strike"), params))
        .withColumn("target", target_weight(c("d1")))
        .withColumn("seed", first_pass_seed(c("target"), params.band))
        .withColumn(
            "drifted",
            F.coalesce(F.lag("seed").over(ordered(keys)) * (F.lit(1.0) + c("index_ret")), F.lit(0.0)),
        )
        .withColumn("signal", rebalance_signal(c("target"), c("drifted"), params.band))
        .withColumn("held", held_weight(c("target"), c("drifted"), c("signal")))
    )


def index_signals(series: DataFrame, params: StrategyParams = DEFAULT_PARAMS, key: str = "market") -> DataFrame:
    """Signal frame of every index series in ``series(key, trade_date, close)``.

    ``close`` must already be cleaned (NULL for unusable prices) and the input
    must hold one row per key and date.
    """
    out = allocation_rule(price_path(series, params, [key]), params, [key])
    return out.select(key, *SIGNAL_COLUMNS[1:], "seed")


def expand_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Repeat every row once per risk profile (adds ``profile`` and ``ratio``).

    The profile table is gathered into one array by a scalar subquery when the
    plan runs, and each input row unfolds it in place: no join, no limit on the
    number of profiles and nothing sent through the driver program.
    """
    cell = F.struct(F.col("profile").cast("string").alias("profile"), F.col("ratio").cast("double").alias("ratio"))
    return df.select("*", F.inline(profiles.agg(F.collect_list(cell)).scalar()))


def profile_exposure(signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """exposure = held x ratio per market, profile and index date.

    The band is tested before scaling and nothing is clamped, so an exposure
    above 1 (and negative bond weights) can occur after a deep fall.
    """
    return expand_profiles(signals.select("market", "trade_date", "held"), profiles).select(
        "market", "profile", "trade_date", "held", (F.col("held") * F.col("ratio")).alias("exposure")
    )


def rebalance_events(signals: DataFrame) -> DataFrame:
    """Rebalancing dates with the weight before (drifted) and after (target) and the trade."""
    return signals.where(F.col("signal") == 1).select(
        "market",
        "trade_date",
        F.col("drifted").alias("before"),
        F.col("held").alias("after"),
        (F.col("held") - F.col("drifted")).alias("trade"),
    )


def recent_signals(signals: DataFrame, window: int = DEFAULT_PARAMS.window) -> DataFrame:
    """The rows of each market that ``extend_signals`` needs: its last ``window`` and its last usable close."""
    newest_first = Window.partitionBy("market").orderBy(F.col("trade_date").desc())
    usable = F.max(F.when(F.col("close").isNotNull(), F.col("trade_date"))).over(Window.partitionBy("market"))
    ranked = signals.withColumn("_rn", F.row_number().over(newest_first)).withColumn("_usable", usable)
    return ranked.where((F.col("_rn") <= window) | (F.col("trade_date") == F.col("_usable"))).drop("_rn", "_usable")


def extend_signals(stored: DataFrame, new_series: DataFrame, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    """Signal rows for ``new_series`` that continue stored signals exactly.

    Every window of the chain looks back at most ``window`` rows (trailing
    high) or one row (lag); the running quantities (filled close, benchmark
    growth) are carried by the last stored row. So only the last ``window``
    stored rows of each market are re-read as context: the chain runs over
    context + new rows, context rows keep their stored first-pass weight, and
    carried running values continue into the new rows. The result equals a
    full recomputation over stored + new history.

    ``stored`` has the ``index_signals`` columns (``seed`` included), of which
    its ``recent_signals`` suffice. ``new_series`` holds (market, trade_date,
    close); bars not dated after the last stored row of their market are left out.
    """
    n = params.window
    keys = ["market"]
    c = F.col
    newest_first = Window.partitionBy("market").orderBy(F.col("trade_date").desc())
    context = (
        stored.select("market", "trade_date", "close", "seed")
        .withColumn("_rn", F.row_number().over(newest_first))
        .where(c("_rn") <= n)
        .select("market", "trade_date", "close", "seed", F.lit(True).alias("_ctx"))
    )
    carried = stored.groupBy("market").agg(
        F.max("trade_date").alias("_last_date"),
        F.max_by("benchmark_growth", "trade_date").alias("_last_growth"),
        F.max_by("close", F.when(c("close").isNotNull(), c("trade_date"))).alias("_last_close"),
    )
    fresh = new_series.select(
        "market", "trade_date", "close", F.lit(None).cast("double").alias("seed"), F.lit(False).alias("_ctx")
    )
    w = ordered(keys)
    chain = (
        context.unionByName(fresh)
        .join(carried, "market", "left")
        .where(c("_ctx") | c("_last_date").isNull() | (c("trade_date") > c("_last_date")))
        .withColumn("_filled", F.coalesce(filled_close("close", keys), c("_last_close")))
        .withColumn("index_ret", simple_return("_filled", keys))
        .withColumn("peak", rolling_high("close", keys, n))
        .withColumn("strike", trailing_strike(c("close"), c("peak"), params.markup))
        .withColumn("d1", d1_score(c("close"), c("strike"), params))
        .withColumn("target", target_weight(c("d1")))
        .withColumn("_seed", F.when(c("_ctx"), c("seed")).otherwise(first_pass_seed(c("target"), params.band)))
        .withColumn("drifted", F.coalesce(F.lag("_seed").over(w) * (F.lit(1.0) + c("index_ret")), F.lit(0.0)))
        .withColumn("signal", rebalance_signal(c("target"), c("drifted"), params.band))
        .withColumn("held", held_weight(c("target"), c("drifted"), c("signal")))
        .withColumn(
            "_growth_new",
            running_product(F.when(c("_ctx"), F.lit(1.0)).otherwise(F.lit(1.0) + c("index_ret")), keys),
        )
        .withColumn("benchmark_growth", F.coalesce(c("_last_growth"), F.lit(1.0)) * c("_growth_new"))
    )
    return chain.where(~c("_ctx")).select(*SIGNAL_COLUMNS, c("_seed").alias("seed"))
