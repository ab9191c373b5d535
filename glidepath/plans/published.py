"""Reports on the published model-portfolio table: audit against a fresh backtest, and track record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.prices import parse_trade_date
from glidepath.operators.publish import SINK_KEY, SINK_SCHEMA, first_per_key, sink_rows
from glidepath.operators.series import running_product
from glidepath.plans.daily import _backtest, _signals
from glidepath.plans.publishing import scheduled_publishing
from glidepath.sources.tables import load_raw
from glidepath.sources.targets import read_target

TOLERANCE = 1e-6


def _number(name: str) -> Column:
    """The column with NaN as NULL."""
    return F.when(~F.isnan(name), F.col(name))


def reconcile(published: DataFrame, positions: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Every published row beside its recomputed return and weight, with a verdict.

    ``orphan``: the backtest has no such row; ``both``, ``return`` or ``weight``: what differs by more
    than ``tolerance``; ``same`` otherwise. Two missing values agree.
    """
    fresh = first_per_key(sink_rows(positions).withColumn("_order", F.struct("kn", "rtn_d", "wei_d")), "_order")
    fresh = fresh.select(*SINK_KEY, F.col("rtn_d").alias("rtn_new"), F.col("wei_d").alias("wei_new"), F.lit(True).alias("_found"))
    rows = published.select(*SINK_KEY, _number("rtn_d").alias("rtn_d"), _number("wei_d").alias("wei_d")).join(fresh, SINK_KEY, "left")

    def agree(old: str, new: str) -> Column:
        near = F.abs(F.col(old) - F.col(new)) <= F.lit(tolerance)
        return F.coalesce(near, F.col(old).isNull() & F.col(new).isNull())

    same_return, same_weight = agree("rtn_d", "rtn_new"), agree("wei_d", "wei_new")
    status = (
        F.when(F.col("_found").isNull(), "orphan")
        .when(~same_return & ~same_weight, "both")
        .when(~same_return, "return")
        .when(~same_weight, "weight")
        .otherwise("same")
    )
    return rows.select(*SINK_KEY, "rtn_d", "rtn_new", "wei_d", "wei_new", status.alias("status"))


def reconcile_published(
    spark: SparkSession, data_dir: str, published_path: str | None = None, tolerance: float = TOLERANCE
) -> DataFrame:
    """Audit the table at ``published_path`` (default: what the scheduled runs leave behind)."""
    if published_path is None:
        published = scheduled_publishing(spark, data_dir)
    else:
        published = read_target(spark, published_path, SINK_SCHEMA)
    return reconcile(published, _backtest(spark, data_dir).positions, tolerance)


def track_record(published: DataFrame, fund_universe: DataFrame, signals: DataFrame) -> DataFrame:
    """Daily return and growth of each published portfolio, from its rows alone, beside its index.

    The benchmark starts with the portfolio's first published date and runs over all index dates since.
    """
    portfolio = ["market", "mp_type"]
    term = F.coalesce(_number("wei_d") * _number("rtn_d"), F.lit(0.0))
    daily = (
        published.join(fund_universe.select("code", "market"), "code")
        .groupBy(*portfolio, "dt")
        .agg(F.count(F.lit(1)).alias("funds"), F.sum(term).alias("portfolio_ret"))
        .withColumn("growth", running_product(F.lit(1.0) + F.col("portfolio_ret"), portfolio, order="dt"))
        .withColumn("trade_date", parse_trade_date("dt"))
    )
    starts = daily.groupBy(*portfolio).agg(F.min("trade_date").alias("_first"))
    index = signals.select("market", "trade_date", "index_ret").join(starts, "market").where(F.col("trade_date") >= F.col("_first"))
    benchmark = index.select(
        *portfolio, "trade_date", running_product(F.lit(1.0) + F.col("index_ret"), portfolio).alias("benchmark_growth")
    )
    return daily.join(benchmark, [*portfolio, "trade_date"], "left").select(
        *portfolio, "dt", "funds", "portfolio_ret", "growth", "benchmark_growth"
    )


def published_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track record of every published model portfolio beside its market's index."""
    t = load_raw(spark, data_dir)
    return track_record(t.model_portfolio, t.fund_universe, _signals(spark, data_dir))
