"""Risk studies: loss quantiles from combinable summaries, expected growth, and volatility regimes."""

from __future__ import annotations

import datetime as dt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.operators.series import ordered
from glidepath.plans.daily import _backtest
from glidepath.plans.studies import followed_account
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw

LOSS_POINTS = {"ret_01": 0.01, "ret_05": 0.05, "ret_50": 0.5}
# Keeps the error of a rank near 0.0005 of all returns, a quarter of what the report allows.
SKETCH_SIZE = 8000

BLOCK_DATES, BLOCKS = 25, 10
FUTURES = 40_000
BANDS = {"low": 0.05, "median": 0.5, "high": 0.95}

LEAST_RUN = 20
LEAST_VARIANCE = 1e-10
DATES_PER_YEAR = 250


# ---- loss quantiles -------------------------------------------------------------


def return_summaries(performance: DataFrame) -> DataFrame:
    """One quantile sketch of the portfolio returns per profile and date, over all markets."""
    return performance.groupBy("profile", "trade_date").agg(F.kll_sketch_agg_double("portfolio_ret", F.lit(SKETCH_SIZE)).alias("summary"))


def quantiles_of(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    """Number of returns and their low quantiles for each group of stored summaries."""
    merged = summaries.groupBy("profile", *keys).agg(F.kll_merge_agg_double("summary", F.lit(SKETCH_SIZE)).alias("_s"))
    points = F.kll_sketch_get_quantile_double("_s", F.array(*map(F.lit, LOSS_POINTS.values())))
    rest = [c for c in merged.columns if c != "_s"]
    return merged.select(*rest, F.kll_sketch_get_n_double("_s").alias("n"), *(F.get(points, i).alias(name) for i, name in enumerate(LOSS_POINTS)))


def loss_between(summaries: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Loss quantiles of each profile over any range of dates, both included, from stored summaries alone."""
    return quantiles_of(summaries.where(F.col("trade_date").between(F.lit(start), F.lit(end))))


def loss_quantiles(spark: SparkSession, data_dir: str, summaries_path: str | None = None) -> DataFrame:
    """The worst daily returns of each profile for every date, year and the whole history.

    The backtest is summarised once per profile and date; the table of summaries is kept at
    ``summaries_path`` (default: a new run folder) and answers all periods.
    """
    path = summaries_path or f"{run_folder(spark, 'loss-quantiles')}/summaries"
    stored = write_table(return_summaries(_backtest(spark, data_dir).performance), path)
    day = F.date_format("trade_date", "yyyy-MM-dd")
    period = F.explode(F.array(day, F.date_format("trade_date", "yyyy"), F.lit("all")))
    return quantiles_of(stored.withColumn("period", period), "period")


# ---- expected growth ------------------------------------------------------------


def redrawn_growth(returns: np.ndarray, generator: np.random.Generator, futures: int = FUTURES) -> np.ndarray:
    """Growth over futures that join blocks of successive past returns; after the last comes the first."""
    places = (np.arange(len(returns))[:, None] + np.arange(BLOCK_DATES)) % len(returns)
    blocks = np.prod(1.0 + returns[places], axis=1)
    return np.prod(blocks[generator.integers(0, len(blocks), (futures, BLOCKS))], axis=1)


def growth_bands_of(account: DataFrame, seed: int = 1) -> DataFrame:
    """Bands of growth and the chance of a loss per market and profile.

    ``account`` has market, profile, trade_date and ret. The first date of an account earns nothing
    and is left out; accounts with no other date have no row. Every account draws from a generator
    of its own, seeded by ``seed`` and its name, so the result doesn't depend on how rows are dealt.
    """

    def bands(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        returns = rows.sort_values("trade_date").ret.to_numpy()[1:]
        if not len(returns):
            return pd.DataFrame(columns=names)
        growth = redrawn_growth(returns, np.random.default_rng([seed, crc32("\n".join(key).encode())]))
        return pd.DataFrame([(*key, *np.quantile(growth, list(BANDS.values())), float(np.mean(growth < 1.0)))], columns=names)

    names = ["market", "profile", *BANDS, "loss_chance"]
    schema = "market string, profile string, low double, median double, high double, loss_chance double"
    return account.select("market", "profile", "trade_date", "ret").groupBy("market", "profile").applyInPandas(bands, schema)


def growth_bands(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """What growth an account that follows the model may expect over the next 250 trade dates."""
    return growth_bands_of(followed_account(spark, data_dir), seed)


# ---- calm and stormy stretches ----------------------------------------------------


def least_cost_runs(returns: np.ndarray) -> list[int]:
    """Where the runs begin that divide ``returns`` at the least total cost, with the end.

    A run of at least ``LEAST_RUN`` values costs length x ln(variance) and a penalty of 2 ln N. The best
    division up to each place is built from those before it; of equal costs the one with fewer runs is
    taken. Splitting a run never raises its cost before penalties, so a start is given up once the best
    division that ends later is cheaper than going on from it. That doesn't hold where the least
    variance counts; a series with nearly constant stretches keeps all its starts.
    """
    n = len(returns)
    penalty = 2.0 * np.log(n)
    centred = returns - returns.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred**2))

    def variance(starts: np.ndarray, ends: np.ndarray | int) -> np.ndarray:
        length = ends - starts
        return (squares[ends] - squares[starts]) / length - ((sums[ends] - sums[starts]) / length) ** 2

    firsts = np.arange(n - LEAST_RUN + 1)
    prunes = variance(firsts, firsts + LEAST_RUN).min() >= 2 * LEAST_VARIANCE
    best, runs, before = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    best[0] = 0.0
    starts, given_up = np.zeros(0, dtype=np.int64), {}
    for end in range(LEAST_RUN, n + 1):
        starts = np.append(starts, end - LEAST_RUN) if np.isfinite(best[end - LEAST_RUN]) else starts
        if end in given_up:
            starts = starts[~np.isin(starts, given_up.pop(end))]
        costs = best[starts] + (end - starts) * np.log(np.maximum(variance(starts, end), LEAST_VARIANCE))
        equal = np.flatnonzero(costs <= costs.min() + 1e-9 * max(1.0, abs(costs.min())))
        chosen = equal[np.argmin(runs[starts[equal]])]
        best[end], runs[end], before[end] = costs[chosen] + penalty, runs[starts[chosen]] + 1, starts[chosen]
        # A division that ends here replaces those starts only once a run from here is long enough.
        if prunes and (worse := costs > best[end] + 1e-6).any():
            given_up[end + LEAST_RUN] = starts[worse]
    edges = [n]
    while edges[-1]:
        edges.append(int(before[edges[-1]]))
    return edges[::-1]


def regimes(series: DataFrame) -> DataFrame:
    """Runs of similar volatility per market, over (market, trade_date, close) with one row per date.

    Missing closes are skipped; a market with fewer than ``LEAST_RUN`` returns has no row.
    """
    closes = series.where(F.col("close").isNotNull())
    returns = closes.withColumn("r", F.col("close") / F.lag("close").over(ordered(["market"])) - F.lit(1.0)).where(F.col("r").isNotNull())

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("trade_date")
        r, dates = rows.r.to_numpy(), rows.trade_date.tolist()
        if len(r) < LEAST_RUN:
            return pd.DataFrame(columns=names)
        edges, found = least_cost_runs(r), []
        for a, b in zip(edges, edges[1:]):
            variance = max(float(np.var(r[a:b])), LEAST_VARIANCE)
            found.append((rows.market.iloc[0], dates[a], dates[b - 1], b - a, float(np.prod(1.0 + r[a:b]) - 1.0), (DATES_PER_YEAR * variance) ** 0.5))
        return pd.DataFrame(found, columns=names)

    names = ["market", "start_date", "end_date", "dates", "ret", "volatility"]
    schema = "market string, start_date date, end_date date, dates bigint, ret double, volatility double"
    return returns.select("market", "trade_date", "r").groupBy("market").applyInPandas(divide, schema)


def index_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calm and stormy stretches of every market's index, beside the constant volatility of the rule."""
    t = load_raw(spark, data_dir)
    return regimes(B.index_series(t.index_bars, t.markets))
