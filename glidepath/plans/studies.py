"""Studies of the backtest: yearly performance, parameter grid and an account that follows the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators.allocation import EQUITY
from glidepath.operators.calendar import attach_universe, own_returns, universe_dim
from glidepath.operators.series import ordered, running, running_product
from glidepath.operators.signals import allocation_rule, expand_profiles, price_path
from glidepath.params import DEFAULT_PARAMS, StrategyParams
from glidepath.plans.daily import _backtest
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw


def with_drawdown(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``growth`` since the first row of ``keys`` and ``loss``, the fall from its highest value so far.

    The starting value 1 counts as a height reached, so a loss on the first row shows.
    """
    grown = rows.withColumn("growth", running_product(F.lit(1.0) + F.col("portfolio_ret"), keys))
    height = F.greatest(F.lit(1.0), F.max("growth").over(running(keys)))
    return grown.withColumn("loss", F.lit(1.0) - F.col("growth") / height)


def period_performance(performance: DataFrame, signals: DataFrame) -> DataFrame:
    """Per market and profile, one row for each calendar year and one for ``all`` dates.

    The benchmark runs over all index dates of the period, also those without fund bars.
    """
    period = F.explode(F.array(F.date_format("trade_date", "yyyy"), F.lit("all"))).alias("period")
    keys = ["market", "profile", "period"]
    rows = performance.select("market", "profile", "trade_date", "exposure", "portfolio_ret", period)
    report = (
        with_drawdown(rows, keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("dates"),
            (F.max_by("growth", "trade_date") - F.lit(1.0)).alias("ret"),
            F.stddev_samp("portfolio_ret").alias("volatility"),
            F.max("loss").alias("max_drawdown"),
            F.avg("exposure").alias("mean_exposure"),
        )
    )
    benchmark = (
        signals.select("market", "index_ret", period)
        .groupBy("market", "period")
        .agg((F.product(F.lit(1.0) + F.col("index_ret")) - F.lit(1.0)).alias("benchmark_ret"))
    )
    return report.join(benchmark, ["market", "period"], "left").select(
        *keys, "dates", "ret", "benchmark_ret", "volatility", "max_drawdown", "mean_exposure"
    )


def performance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly and whole-history performance of every market and profile beside its index."""
    res = _backtest(spark, data_dir)
    return period_performance(res.performance, res.signals)


def sleeve_means(asset_series: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Per market and fund-calendar date the mean return of the equity and of the bond funds.

    Funds of a sleeve weigh the same, so these two numbers are all a portfolio return needs.
    """
    bars = attach_universe(asset_series, fund_universe).select("market", "code", "trade_date", "close")
    share = F.col("asset_ret") / F.col("funds")
    return (
        own_returns(bars)
        .join(universe_dim(fund_universe).select("market", "code", "sleeve", "funds"), ["market", "code"])
        .groupBy("market", "trade_date")
        .agg(
            F.sum(F.when(F.col("sleeve") == EQUITY, share)).alias("equity_ret"),
            F.sum(F.when(F.col("sleeve") != EQUITY, share)).alias("bond_ret"),
        )
    )


def grid_results(
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    vols: Sequence[float],
    markups: Sequence[float],
    bands: Sequence[float],
) -> DataFrame:
    """Final growth, worst loss and number of rebalancings for every combination of settings.

    Prices, trailing highs and fund returns do not depend on the settings: they are computed once,
    dealt out by market, and only then repeated for each combination, so the grid adds no shuffle.
    """
    c = F.col

    def each(values: Sequence[float]) -> Column:
        return F.explode(F.array(*[F.lit(float(v)) for v in sorted(set(values))]))

    path = price_path(index_series, DEFAULT_PARAMS, ["market"]).withColumn("on_index", F.lit(True))
    days = (
        path.join(sleeve_means(asset_series, fund_universe).withColumn("on_funds", F.lit(True)), ["market", "trade_date"], "full")
        .withColumn("on_index", F.coalesce("on_index", F.lit(False)))
        .repartition("market")
    )
    settings = days.withColumn("vol", each(vols)).withColumn("markup", each(markups)).withColumn("band", each(bands))
    point = ["vol", "markup", "band", "market"]
    params = StrategyParams(vol=c("vol"), markup=c("markup"), band=c("band"))
    # Dates that only the funds have form a series of their own, so the rule runs on index dates alone.
    ruled = allocation_rule(settings, params, [*point, "on_index"])
    exposure = F.when(c("on_index"), c("held") * c("ratio"))
    earned = F.coalesce(exposure * c("equity_ret"), F.lit(0.0)) + F.coalesce((F.lit(1.0) - exposure) * c("bond_ret"), F.lit(0.0))
    keys = [*point, "profile"]
    return (
        with_drawdown(expand_profiles(ruled, profiles).withColumn("portfolio_ret", earned), keys)
        .groupBy(*keys)
        .agg(
            F.max_by("growth", "trade_date").alias("growth"),
            F.max("loss").alias("max_drawdown"),
            F.count(F.when(c("on_index") & (c("signal") == 1), F.lit(1))).alias("rebalances"),
            F.count("on_funds").alias("_dates"),
        )
        .where(c("_dates") > 0)
        .drop("_dates")
    )


def strategy_grid(
    spark: SparkSession,
    data_dir: str,
    vols: Sequence[float] = (0.10, 0.15, 0.20),
    markups: Sequence[float] = (1.1, 1.2, 1.3),
    bands: Sequence[float] = (0.005, 0.01, 0.02),
) -> DataFrame:
    """How growth, worst loss and rebalancings depend on volatility, strike markup and band."""
    t = load_raw(spark, data_dir)
    return grid_results(
        B.index_series(t.index_bars, t.markets),
        B.asset_series(t.asset_bars, distinct=False),
        t.fund_universe,
        t.risk_profiles,
        vols,
        markups,
        bands,
    )


def account_trades(positions: DataFrame) -> DataFrame:
    """What an account must trade to hold the model's weights after each close.

    Trade dates are those with a weight. Between two of them every holding grows with its fund.
    ``factor`` is the account's value over its value after the trade date before, NULL on the first;
    ``trade`` is the change of the fund's share. What weights leave unspent stays as cash.
    """
    c = F.col
    fund = ["market", "profile", "code"]
    priced = positions.withColumn("_price", running_product(F.lit(1.0) + c("asset_ret"), fund))
    before = ordered(fund)
    held = priced.where(c("weight").isNotNull()).withColumn("_kept", F.lag("weight").over(before))
    grown = held.withColumn("_grown", c("_kept") * c("_price") / F.lag("_price").over(before))
    account = Window.partitionBy("market", "profile", "trade_date")
    return grown.withColumn("factor", F.lit(1.0) + F.sum(c("_grown") - c("_kept")).over(account)).select(
        "market",
        "profile",
        "trade_date",
        "code",
        "weight",
        (c("weight") - F.coalesce(F.try_divide(c("_grown"), c("factor")), F.lit(0.0))).alias("trade"),
        "factor",
    )


def followed_account(spark: SparkSession, data_dir: str, trades_path: str | None = None) -> DataFrame:
    """What an account earns that trades to the model's weights at each close, and how much it trades.

    Unlike in the backtest, a weight earns only the returns of later dates. The trades of every fund
    are written to ``trades_path`` (default: a new run folder).
    """
    trades = write_table(
        account_trades(_backtest(spark, data_dir).positions), trades_path or f"{run_folder(spark, 'followed-account')}/trades"
    )
    daily = trades.groupBy("market", "profile", "trade_date").agg(
        F.coalesce(F.max("factor") - F.lit(1.0), F.lit(0.0)).alias("ret"),
        F.when(F.max("factor").isNotNull(), F.sum(F.abs("trade")) / F.lit(2.0)).alias("turnover"),
    )
    growth = running_product(F.lit(1.0) + F.col("ret"), ["market", "profile"])
    return daily.withColumn("growth", growth).select("market", "profile", "trade_date", "ret", "growth", "turnover")
