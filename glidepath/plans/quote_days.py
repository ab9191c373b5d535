"""Jobs over whole days of quotes: the exposure of every live round, and quote days closed into bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.prices import clean_price, parse_quote_ts
from glidepath.operators.signals import expand_profiles, index_signals
from glidepath.params import DEFAULT_PARAMS, StrategyParams
from glidepath.plans.incremental import INDEX_STATE_COLUMNS, index_rows, signal_step, state_before
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import append_table, write_table
from glidepath.sources.tables import RAW_SCHEMAS, load_raw, read_table, table_path

ROUND_SECONDS = 5


def index_rounds(index_ticks: DataFrame, markets: DataFrame, seconds: int = ROUND_SECONDS) -> DataFrame:
    """(market, trade_date, round_start, close): the newest usable index quote of every round.

    Ticks are reduced per feed code before they meet the markets, so a busy index costs one row per
    round and input partition.
    """
    ticks = index_ticks.select(
        "feed_code", "seq", parse_quote_ts("rms_dtm").alias("quote_ts"), clean_price("cur_p").alias("close")
    ).where(F.col("quote_ts").isNotNull() & F.col("close").isNotNull())
    start = F.timestamp_seconds(F.floor(F.unix_seconds("quote_ts") / F.lit(seconds)) * F.lit(seconds))
    newest = F.max_by("close", F.struct("quote_ts", "seq")).alias("close")
    rounds = ticks.groupBy("feed_code", start.alias("round_start")).agg(newest)
    return rounds.join(markets.select("market", "feed_code"), "feed_code").select(
        "market", F.to_date("round_start").alias("trade_date"), "round_start", "close"
    )


def exposure_path(
    rounds: DataFrame, index_series: DataFrame, profiles: DataFrame, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Signal and exposure of every round, each as the only bar added to the stored index history.

    A round needs just the state of its index before the round's date. That state is found once per
    market and date and joined to the rounds. Dates that history already has give no rows.
    """
    stored = index_rows(index_signals(index_series, params), params)
    dates = rounds.select("market", "trade_date").distinct()
    open_dates = dates.join(stored.select("market", "trade_date"), ["market", "trade_date"], "left_anti")
    state = state_before(stored, open_dates, ["market"], INDEX_STATE_COLUMNS)
    steps = signal_step(rounds.join(state, ["market", "trade_date"]), params)
    return expand_profiles(steps, profiles).select(
        "market", "profile", "round_start", "close", "signal", (F.col("held") * F.col("ratio")).alias("exposure")
    )


def intraday_exposure_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exposure each profile should have held in every five-second round of every quote day."""
    t = load_raw(spark, data_dir)
    # Written once, because the dates are looked up first and the ticks should be read only once.
    rounds = write_table(index_rounds(t.index_ticks, t.markets), f"{run_folder(spark, 'exposure-path')}/rounds")
    return exposure_path(rounds, B.index_series(t.index_bars, t.markets), t.risk_profiles)


def quote_bars(index_ticks: DataFrame, asset_ticks: DataFrame, markets: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """One bar per configured index or fund and quote date: its newest usable quote of that date."""

    def side(feed: str, ticks: DataFrame, key: str, prices: list, dim: DataFrame) -> DataFrame:
        quotes = ticks.select(key, "seq", parse_quote_ts("rms_dtm").alias("quote_ts"), *prices, clean_price("cur_p").alias("close"))
        usable = quotes.where(F.col("quote_ts").isNotNull() & F.col("close").isNotNull())
        newest = F.max_by(F.struct("open", "high", "low", "close"), F.struct("quote_ts", "seq")).alias("q")
        days = usable.groupBy(key, F.date_format("quote_ts", "yyyyMMdd").alias("td")).agg(newest)
        return days.join(dim, key).select(F.lit(feed).alias("feed"), "code", "td", "q.*")

    none = [F.lit(None).cast("double").alias(c) for c in ("open", "high", "low")]
    own = [F.col(f"{c}_p").alias(c) for c in ("open", "high", "low")]
    indices = markets.select("feed_code", F.col("index_code").alias("code")).distinct()
    funds = fund_universe.select("isin", F.expr("substring(code, 2)").alias("code")).distinct()
    return side("index", index_ticks, "feed_code", none, indices).unionByName(side("asset", asset_ticks, "isin", own, funds))


def close_quote_days(spark: SparkSession, data_dir: str, history_dir: str | None = None) -> DataFrame:
    """Close all quote days into daily bars and append them to the stored history; returns the new bars.

    ``history_dir`` holds the tables ``index_bars`` and ``asset_bars`` that are continued; without one
    a fresh copy of the given history is. A stored bar always wins, so a second run adds nothing.
    """
    t = load_raw(spark, data_dir)
    folder = run_folder(spark, "close-quote-days")
    if history_dir is None:
        history_dir = f"{folder}/history"
        for name in ("index_bars", "asset_bars"):
            write_table(getattr(t, name), table_path(history_dir, name))
    bars = write_table(quote_bars(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe), f"{folder}/bars")
    # One value: history before the first quote day need not be read.
    first = bars.agg(F.min("td")).first()[0] or ""
    stored = [
        read_table(spark, history_dir, name).where(F.col("td") >= first).select(F.lit(feed).alias("feed"), F.col(code).alias("code"), "td")
        for feed, name, code in (("index", "index_bars", "scode"), ("asset", "asset_bars", "code"))
    ]
    new = write_table(bars.join(stored[0].unionByName(stored[1]), ["feed", "code", "td"], "left_anti"), f"{folder}/new")
    for feed, name in (("index", "index_bars"), ("asset", "asset_bars")):
        columns = [part.split()[0] for part in RAW_SCHEMAS[name].split(", ")]
        values = ["td", "code", "open", "high", "low", "close"]
        rows = new.where(F.col("feed") == feed).select(*[F.col(v).alias(c) for v, c in zip(values, columns)])
        append_table(rows, table_path(history_dir, name))
    return new.select("feed", "code", "td", "open", "high", "low", "close")
