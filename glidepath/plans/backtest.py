"""The daily backtest: index signals -> profile exposure -> fund weights -> growth.

All markets and all risk profiles run in one plan. Signals are computed once
per market on the index's own calendar (so index-only dates still feed the
trailing high, drift and benchmark) and then joined onto the fund calendar;
profiles are expanded last, after everything profile-independent is done.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.operators.allocation import (
    PERFORMANCE_COLUMNS,
    POSITION_COLUMNS,
    performance,
    portfolio_return,
    sleeve_weight,
)
from glidepath.operators.calendar import attach_universe, calendar_cells, densify, own_returns, universe_dim
from glidepath.operators.signals import expand_profiles, index_signals
from glidepath.params import DEFAULT_PARAMS, StrategyParams


@dataclass(frozen=True)
class BacktestResult:
    signals: DataFrame
    detail: DataFrame  # positions with exposure and benchmark growth, one row per fund
    positions: DataFrame
    performance: DataFrame


def run_backtest(
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    params: StrategyParams = DEFAULT_PARAMS,
) -> BacktestResult:
    """Backtest every market and profile.

    index_series: (market, trade_date, close), cleaned, one row per date.
    asset_series: (code, trade_date, close) with configured codes, cleaned;
    repeated copies of a row are allowed.

    Shuffles: the index window (by market), the fund window (by market and
    code), the per-date cells and the signals (both by market and date, which
    the daily aggregation then reuses) and the growth window (by market and
    profile). Funds and index rows are never sorted together.
    """
    signals = index_signals(index_series, params)
    detail = fund_detail(signals, asset_series, fund_universe, profiles)
    return BacktestResult(signals, detail, detail.select(*POSITION_COLUMNS), performance_of(detail))


def fund_detail(
    signals: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    carried: Sequence[str] = ("benchmark_growth",),
) -> DataFrame:
    """Return, exposure and weight of every fund, profile and fund-calendar date for any held weights.

    ``signals`` has one row per market and index date with ``held``; its ``carried`` columns come along.
    """
    universe = universe_dim(fund_universe)
    fund_bars = attach_universe(asset_series, fund_universe).select("market", "code", "trade_date", "close")
    cells = calendar_cells(own_returns(fund_bars))
    per_date = cells.join(signals.select("market", "trade_date", "held", *carried), ["market", "trade_date"], "left")
    return (
        expand_profiles(densify(per_date, universe), profiles)
        .withColumn("exposure", F.col("held") * F.col("ratio"))
        .withColumn("weight", sleeve_weight(F.col("exposure"), F.col("sleeve"), F.col("funds")))
    )


def performance_of(detail: DataFrame) -> DataFrame:
    """Daily portfolio return (equity sleeve + bond sleeve), exposure, benchmark and growth.

    The aggregation keys contain the (market, trade_date) partitioning of the
    detail rows, so it needs no further shuffle.
    """
    daily = detail.groupBy("market", "profile", "trade_date").agg(
        F.max("exposure").alias("exposure"),
        portfolio_return().alias("portfolio_ret"),
        F.max("benchmark_growth").alias("benchmark_growth"),
    )
    return performance(daily).select(*PERFORMANCE_COLUMNS)
