"""Intraday runs: history plus a quote snapshot as the provisional last bar.

The snapshot at time T holds, per instrument, the newest usable quote at or
before T. Its bars are appended to history unless history already has that
series and date (history wins), and the daily backtest runs unchanged on the
extended series. A market without quotes by T is unchanged; quotes after T do
not matter.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.plans.backtest import BacktestResult, run_backtest
from glidepath.plans.daily import DEFAULT_AS_OF, DEFAULT_LOOKBACK_DAYS, lookback_rows
from glidepath.params import DEFAULT_PARAMS, StrategyParams
from glidepath.sources import bars as B
from glidepath.sources import quotes as Q
from glidepath.sources.tables import RawTables, load_raw


def intraday_run(
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    quotes: DataFrame,
    as_of: dt.datetime | None = None,
    params: StrategyParams = DEFAULT_PARAMS,
    stamped: bool = False,
) -> BacktestResult:
    """Backtest over history extended by the snapshot of ``quotes`` at ``as_of``.

    ``quotes`` are mapped quotes, or with ``stamped`` an already dated
    snapshot (one row per instrument).
    """
    snap_idx, snap_funds = Q.snapshot_bars(quotes, as_of, stamped)
    idx = Q.extend_with_snapshot(index_series, snap_idx, ["market"])
    funds = Q.extend_with_snapshot(asset_series, snap_funds, ["code"])
    return run_backtest(idx, funds, fund_universe, profiles, params)


def _intraday(
    t: RawTables, as_of: dt.datetime | None, index_bars: DataFrame | None = None, asset_bars: DataFrame | None = None
) -> BacktestResult:
    snap = Q.latest_snapshot(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe, as_of)
    return intraday_run(
        B.index_series(t.index_bars if index_bars is None else index_bars, t.markets),
        B.asset_series(t.asset_bars if asset_bars is None else asset_bars, distinct=False),
        t.fund_universe,
        t.risk_profiles,
        snap,
        stamped=True,
    )


def intraday_allocation(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Backtest performance with the snapshot at ``as_of`` (default: all quotes) appended."""
    return _intraday(load_raw(spark, data_dir), as_of).performance


def intraday_positions(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Fund returns and weights with the snapshot at ``as_of`` (default: all quotes) appended."""
    return _intraday(load_raw(spark, data_dir), as_of).positions


def intraday_recent(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime | None = None,
    history_as_of: dt.date = DEFAULT_AS_OF,
    days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """The default intraday run: the snapshot at ``as_of`` over the lookback history only.

    Bars are cut as in ``backtest_recent`` (dated after ``history_as_of`` minus
    ``days`` and not after ``history_as_of``), so the warm-up restarts at the
    cut; the snapshot is then appended as in ``intraday_allocation``. The
    cut is a range predicate on the raw date text, which reaches the scan.
    """
    t = load_raw(spark, data_dir)
    res = _intraday(
        t,
        as_of,
        lookback_rows(t.index_bars, history_as_of, days),
        lookback_rows(t.asset_bars, history_as_of, days),
    )
    return res.performance


def append_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Index history plus the snapshot bar at ``as_of``, labelled by source; history wins."""
    t = load_raw(spark, data_dir)
    history = B.index_series(t.index_bars, t.markets).withColumn("source", F.lit("history"))
    snap_idx, _ = Q.snapshot_bars(Q.stamp_snapshot_date(Q.latest_index_quotes(t.index_ticks, t.markets, as_of)), stamped=True)
    return Q.extend_with_snapshot(history, snap_idx.withColumn("source", F.lit("snapshot")), ["market"])


def stamp_snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest quote per instrument over all quotes, dated by its market and feed's newest quote."""
    t = load_raw(spark, data_dir)
    snap = Q.latest_snapshot(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe)
    return snap.select("market", "feed", "code", "trade_date", "close")


def index_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Current level of each market's index as a provisional bar."""
    t = load_raw(spark, data_dir)
    snap = Q.latest_index_quotes(t.index_ticks, t.markets, as_of)
    return snap.select(
        "market", "code", F.to_date("quote_ts").alias("trade_date"), "quote_ts", "open", "high", "low", "close"
    )


def asset_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Current quote of every configured fund, dated by its market's newest fund quote."""
    t = load_raw(spark, data_dir)
    snap = Q.stamp_snapshot_date(Q.latest_fund_quotes(t.asset_ticks, t.fund_universe, as_of))
    return snap.select("market", "code", "name", "trade_date", "quote_ts", "open", "high", "low", "close")


def conform_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index feed rows renamed to the bar schema, feed code relabelled as the history code."""
    t = load_raw(spark, data_dir)
    dim = t.markets.select("market", F.col("index_code").alias("code"), "feed_code")
    names = t.index_names.select(F.col("scode").alias("code"), F.col("kn").alias("name"))
    return (
        t.index_ticks.dropDuplicates(["seq"])
        .join(dim, "feed_code")
        .join(names, "code", "left")
        .select(
            "seq",
            "rms_dtm",
            "market",
            "code",
            "name",
            F.lit(None).cast("double").alias("open"),
            F.lit(None).cast("double").alias("high"),
            F.lit(None).cast("double").alias("low"),
            F.col("cur_p").alias("close"),
        )
    )
