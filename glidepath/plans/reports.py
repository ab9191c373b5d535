"""Report jobs: price matrix, wide backtest report and its long round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from glidepath.operators import calendar as C
from glidepath.operators import reports as W
from glidepath.plans.daily import _backtest
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw


def price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fund closes, one column per slot, per market and fund-calendar date."""
    t = load_raw(spark, data_dir)
    fund_bars = C.attach_universe(B.asset_series(t.asset_bars), t.fund_universe)
    dense = C.align_calendar(fund_bars.select("market", "code", "trade_date", "close"), C.universe_dim(t.fund_universe))
    return W.price_matrix(dense, t.fund_universe)


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    res = _backtest(spark, data_dir)
    return W.wide_report(res.detail, t.fund_universe)


def wide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wide(spark, data_dir)


def unpivot_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return W.unpivot_positions(_wide(spark, data_dir), t.fund_universe)
