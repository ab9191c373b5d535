"""Daily history jobs: signals, exposure, backtest and their building blocks.

Each public function takes ``(spark, data_dir)`` (plus optional parameters)
and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions import prices as P
from glidepath.functions import strategy as S
from glidepath.operators import allocation as A
from glidepath.operators import calendar as C
from glidepath.operators import series as R
from glidepath.operators import signals as G
from glidepath.plans.backtest import performance_of, run_backtest
from glidepath.params import DEFAULT_PARAMS, StrategyParams
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw

DEFAULT_AS_OF = dt.date(2025, 1, 2)
DEFAULT_LOOKBACK_DAYS = 500


def _signals(spark: SparkSession, data_dir: str, params: StrategyParams = DEFAULT_PARAMS) -> DataFrame:
    t = load_raw(spark, data_dir)
    return G.index_signals(B.index_series(t.index_bars, t.markets), params)


def _backtest(spark, data_dir, params=DEFAULT_PARAMS, as_of=None, days=None):
    t = load_raw(spark, data_dir)
    index_bars, asset_bars = t.index_bars, t.asset_bars
    if as_of is not None:
        index_bars = lookback_rows(index_bars, as_of, days)
        asset_bars = lookback_rows(asset_bars, as_of, days)
    return run_backtest(
        B.index_series(index_bars, t.markets),
        B.asset_series(asset_bars, distinct=False),
        t.fund_universe,
        t.risk_profiles,
        params,
    )


# ---- index signal chain ---------------------------------------------------


def index_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily signal frame of every market's index."""
    return _signals(spark, data_dir).drop("seed")


def profile_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equity exposure of every risk profile on every index date."""
    t = load_raw(spark, data_dir)
    return G.profile_exposure(_signals(spark, data_dir), t.risk_profiles)


def rolling_high(spark: SparkSession, data_dir: str, n: int = DEFAULT_PARAMS.window) -> DataFrame:
    """Trailing n-row high of every index series (per index code)."""
    t = load_raw(spark, data_dir)
    bars = (
        t.index_bars.select(
            "scode", P.parse_trade_date("td").alias("trade_date"), P.clean_price("close_p").alias("close")
        )
        .where(F.col("scode").isNotNull() & F.col("trade_date").isNotNull())
        .dropDuplicates(["scode", "trade_date"])
    )
    return bars.withColumn("peak", R.rolling_high("close", ["scode"], n))


def trailing_strike(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "close", "peak", "strike")


def moneyness_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "strike", "d1")


def target_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "d1", "target")


def drifted_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "target", "seed", "drifted")


def rebalance_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "target", "drifted", "signal")


def held_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "signal", "held")


def benchmark_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _signals(spark, data_dir).select("market", "trade_date", "benchmark_growth")


def rebalance_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalancing dates with weight before and after and the trade size."""
    return G.rebalance_events(_signals(spark, data_dir))


# ---- per-series building blocks ---------------------------------------------


def forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known close carried over gaps, per instrument on its own dates."""
    t = load_raw(spark, data_dir)
    bars = (
        t.asset_bars.select("code", P.parse_trade_date("td").alias("trade_date"), P.clean_price("close_ap").alias("close"))
        .where(F.col("code").isNotNull() & F.col("trade_date").isNotNull())
        .dropDuplicates(["code", "trade_date"])
    )
    return R.forward_fill(bars, ["code"])


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row simple return of every index and instrument series."""
    t = load_raw(spark, data_dir)

    def side(kind, bars, code, close):
        return bars.select(
            F.lit(kind).alias("kind"),
            F.col(code).alias("code"),
            P.parse_trade_date("td").alias("trade_date"),
            P.clean_price(close).alias("close"),
        ).where(F.col("code").isNotNull() & F.col("trade_date").isNotNull())

    both = side("index", t.index_bars, "scode", "close_p").unionByName(side("asset", t.asset_bars, "code", "close_ap"))
    series = both.dropDuplicates(["kind", "code", "trade_date"])
    return R.simple_returns(series, ["kind", "code"]).select("kind", "code", "trade_date", "ret")


# ---- backtest and its stages ------------------------------------------------


def backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Daily backtest per market and profile; writes ``performance`` and ``positions`` into ``out``.

    Without ``out`` they go to a new run folder.
    """
    res = _backtest(spark, data_dir)
    folder = out or run_folder(spark, "backtest")
    # Both tables derive from the per-fund detail; keep it once instead of
    # computing the whole plan for each write.
    detail = res.detail.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_table(detail.select(*A.POSITION_COLUMNS), f"{folder}/positions")
        return write_table(performance_of(detail), f"{folder}/performance")
    finally:
        detail.unpersist()


def backtest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir).positions


def backtest_recent(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """The default daily run: only bars in (as_of - days, as_of] are read, so the warm-up restarts."""
    return _backtest(spark, data_dir, as_of=as_of, days=days).performance


def attach_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw fund bars joined to the name master (inner; names as stored)."""
    t = load_raw(spark, data_dir)
    return (
        t.asset_bars.join(t.asset_names, "code")
        .dropDuplicates(["code", "td"])
        .select("td", "code", F.col("kn").alias("name"), "open_p", "high_p", "low_p", "close_ap")
    )


def attach_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    return C.attach_universe(B.asset_series(t.asset_bars), t.fund_universe)


def align_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_raw(spark, data_dir)
    fund_bars = C.attach_universe(B.asset_series(t.asset_bars), t.fund_universe)
    return C.align_calendar(fund_bars, C.universe_dim(t.fund_universe)).select("market", "trade_date", "code", "close")


def align_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile exposure and benchmark growth on the fund calendar (NULL on index gaps)."""
    t = load_raw(spark, data_dir)
    fund_bars = C.attach_universe(B.asset_series(t.asset_bars), t.fund_universe)
    cal = C.align_signals(C.fund_calendar(fund_bars), _signals(spark, data_dir), ["held", "benchmark_growth"])
    return G.expand_profiles(cal, t.risk_profiles).select(
        "market", "profile", "trade_date", (F.col("held") * F.col("ratio")).alias("exposure"), "benchmark_growth"
    )


def sleeve_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fund weight of each sleeve per market, profile and fund-calendar date."""
    detail = _backtest(spark, data_dir).detail
    return detail.groupBy("market", "profile", "trade_date", "sleeve").agg(
        F.max("funds").alias("funds"), F.max("weight").alias("weight")
    )


def sleeve_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sleeve_returns(_backtest(spark, data_dir).positions)


def portfolio_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir).performance.select("market", "profile", "trade_date", "portfolio_ret")


def portfolio_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _backtest(spark, data_dir).performance.select("market", "profile", "trade_date", "growth")


def latest_exposure_of(perf: DataFrame) -> DataFrame:
    """Per market and profile, the exposure on the newest backtest date."""
    return perf.groupBy("market", "profile").agg(
        F.max("trade_date").alias("trade_date"),
        F.max_by("exposure", "trade_date").alias("exposure"),
    )


def latest_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_exposure_of(_backtest(spark, data_dir).performance)


def exposure_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest exposure per market and profile as percentage text ('64.65%')."""
    latest = latest_exposure_of(_backtest(spark, data_dir).performance)
    return latest.select("market", "profile", "trade_date", S.exposure_text(F.col("exposure")).alias("text"))


# ---- loads and filters ------------------------------------------------------


def lookback_rows(bars: DataFrame, as_of: dt.date, days: int) -> DataFrame:
    """Rows with td in (as_of - days, as_of]; compared as yyyyMMdd text so the scan prunes."""
    start = (as_of - dt.timedelta(days=days)).strftime("%Y%m%d")
    end = as_of.strftime("%Y%m%d")
    return bars.where((F.col("td") > F.lit(start)) & (F.col("td") <= F.lit(end)) & P.parse_trade_date("td").isNotNull())


def lookback_filter(
    spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS
) -> DataFrame:
    """Index bars strictly after as_of - days and not after as_of, copied as they are."""
    return lookback_rows(load_raw(spark, data_dir).index_bars, as_of, days)


def instrument_filter(spark: SparkSession, data_dir: str, market: str | None = None) -> DataFrame:
    """Raw fund bars of configured instruments (optionally of one market), copied as they are."""
    t = load_raw(spark, data_dir)
    uni = t.fund_universe
    if market is not None:
        uni = uni.where(F.col("market") == F.lit(market))
    codes = uni.select(F.col("code").alias("_ucode")).distinct()
    bars = t.asset_bars
    return bars.join(codes, P.prefix_code(bars["code"]) == codes["_ucode"], "left_semi")


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw code with its configured form ('A' + code)."""
    t = load_raw(spark, data_dir)
    raw = t.asset_bars.select(F.col("code").alias("raw_code")).where(F.col("raw_code").isNotNull()).distinct()
    return raw.select("raw_code", P.prefix_code("raw_code").alias("code"))


def _default_start(as_of: dt.date = DEFAULT_AS_OF, days: int = DEFAULT_LOOKBACK_DAYS) -> str:
    return (as_of - dt.timedelta(days=days)).strftime("%Y%m%d")


def index_history(spark: SparkSession, data_dir: str, code: str | None = None, start: str | None = None) -> DataFrame:
    """Named bars of one index after a start date (default: first market's index, 500-day lookback)."""
    t = load_raw(spark, data_dir)
    start = start or _default_start()
    if code is not None:
        return B.index_history(t.index_bars, t.index_names, code, start)
    first = t.markets.agg(F.min_by("index_code", "market").alias("scode"))
    bars = t.index_bars.where(F.col("td") > F.lit(start)).join(first, "scode", "left_semi")
    return B.named_index_bars(bars, t.index_names)


def asset_history(spark: SparkSession, data_dir: str, codes: list[str] | None = None, start: str | None = None) -> DataFrame:
    """Named bars of raw codes after a start date (default: all configured funds, 500-day lookback)."""
    t = load_raw(spark, data_dir)
    start = start or _default_start()
    chosen = codes if codes is not None else B.universe_raw_codes(t.fund_universe)
    return B.asset_history(t.asset_bars, t.asset_names, chosen, start)
