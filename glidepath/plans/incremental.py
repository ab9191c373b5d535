"""Incremental signal maintenance: extend a stored signals table by new bars.

Only the last ``window`` rows per market are read back as context, from a small
table kept for it, so the daily cost does not grow with the stored history. The
same state serves intraday rounds: a snapshot dated after all history needs
only the stored signals and each fund's last close.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators.allocation import sleeve_weight
from glidepath.operators.calendar import attach_universe, universe_dim
from glidepath.functions.strategy import d1_score, held_weight, rebalance_signal, target_weight, trailing_strike
from glidepath.operators.series import filled_close, ordered
from glidepath.operators.signals import expand_profiles, extend_signals, index_signals, profile_exposure, recent_signals
from glidepath.params import DEFAULT_PARAMS, StrategyParams
from glidepath.session import run_folder
from glidepath.sources.sink import append_table, batch_folder, newest_batch, write_table

SIGNALS_SCHEMA = (
    "market string, trade_date date, close double, index_ret double, peak double, strike double, d1 double, "
    "target double, drifted double, signal int, held double, benchmark_growth double, seed double"
)


def update_signals(
    spark: SparkSession, stored_path: str, new_series: DataFrame, params: StrategyParams = DEFAULT_PARAMS
) -> DataFrame:
    """Append the signal rows of ``new_series`` to the table at ``stored_path`` and return them.

    The rows that the next update needs are kept in ``<stored_path>_recent``, one folder per update,
    so only the first update reads the whole stored table. Bars up to a market's last stored date are
    left out: repeating an update adds nothing. Use the same parameters for all updates of a table.
    """
    newest = newest_batch(spark, f"{stored_path}_recent")
    if newest:
        recent = spark.read.schema(SIGNALS_SCHEMA).parquet(newest)
    else:
        recent = recent_signals(spark.read.schema(SIGNALS_SCHEMA).parquet(stored_path), params.window)
    staged = write_table(extend_signals(recent, new_series, params), run_folder(spark, "signals-stage"))
    first = staged.agg(F.min("trade_date")).first()[0]
    if first is not None:
        # An update that was stopped after its append left rows that `recent` does not know.
        known = spark.read.schema(SIGNALS_SCHEMA).parquet(stored_path).where(F.col("trade_date") >= F.lit(first))
        append_table(staged.join(known, ["market", "trade_date"], "left_anti").select(*staged.columns), stored_path)
        write_table(recent_signals(recent.unionByName(staged), params.window), batch_folder(f"{stored_path}_recent", time.time_ns()))
    return staged


def exposures_of(new_signals: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profile exposure of freshly appended signal rows."""
    return profile_exposure(new_signals, profiles)


@dataclass(frozen=True)
class HistoryState:
    """What a date after history needs from history, computed once and kept.

    index_state one row per market: the last row's first-pass seed and
                benchmark growth, the last usable close, and the highest close
                and number of usable closes among the last ``window - 1`` rows
    fund_last   per configured fund: its last bar date and last usable close
    market_end  per market: the last fund-calendar date and the held weight then
    end_date    the newest date of any stored index or fund row
    index_rows  every stored index row with the state a later date needs from
                it: its close, seed and benchmark growth, the filled close and
                the high and count of usable closes over ``window - 1`` rows
                ending at it (persisted on first use)
    fund_rows   every stored configured-fund row with its close and the filled
                close up to it (persisted on first use)
    signals     what the index frames above are worked out from, so that the
                signal chain runs once (persisted on first use)
    """

    index_state: DataFrame
    fund_last: DataFrame
    market_end: DataFrame
    end_date: dt.date | None
    params: StrategyParams
    index_rows: DataFrame
    fund_rows: DataFrame
    signals: DataFrame

    def frames(self) -> list[DataFrame]:
        """The cached tables, to be released when a stream ends."""
        return [v for v in vars(self).values() if isinstance(v, DataFrame)]


@dataclass(frozen=True)
class HistoryRows:
    """Per-row history state for dated scenarios (see ``HistoryState``), left lazy.

    Batch jobs that run ``positions_on_days`` once need only these plans; a
    stream keeps them in a persisted ``HistoryState`` instead.
    """

    index_rows: DataFrame
    fund_rows: DataFrame
    params: StrategyParams


def history_rows(
    index_series: DataFrame, asset_series: DataFrame, fund_universe: DataFrame, params: StrategyParams = DEFAULT_PARAMS
) -> HistoryRows:
    """Per-row index and fund state of the whole history, as lazy plans."""
    signals = index_signals(index_series, params)
    fund_bars = attach_universe(asset_series, fund_universe).select("market", "code", "trade_date", "close")
    return HistoryRows(index_rows(signals, params), _fund_rows(fund_bars), params)


def _kept(frame: DataFrame, store: str | None, name: str) -> DataFrame:
    """``frame`` cached; with ``store`` it is written there once and read back by later calls."""
    if store:
        spark, folder = frame.sparkSession, f"{store}/{name}"
        newest = newest_batch(spark, folder)
        frame = spark.read.parquet(newest) if newest else write_table(frame, batch_folder(folder, time.time_ns()))
    return frame.persist(StorageLevel.MEMORY_AND_DISK)


def history_state(
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    params: StrategyParams = DEFAULT_PARAMS,
    store: str | None = None,
) -> HistoryState:
    """Compute and persist the history state used by live and cut-off rounds.

    With ``store`` the state at the end of history is written to that folder, and a job that starts
    again reads it instead of the whole history. Give a new folder whenever the history, the funds or
    ``params`` have changed.
    """
    c = F.col
    signals = index_signals(index_series, params).select("market", "trade_date", "close", "seed", "held", "benchmark_growth")
    signals = signals.persist(StorageLevel.MEMORY_AND_DISK)
    newest_first = Window.partitionBy("market").orderBy(c("trade_date").desc())
    ranked = signals.withColumn("_rn", F.row_number().over(newest_first))
    tail = c("_rn") <= F.lit(params.window - 1)
    index_state = ranked.groupBy("market").agg(
        F.max("trade_date").alias("last_date"),
        F.max(F.when(c("_rn") == 1, c("seed"))).alias("prev_seed"),
        F.max(F.when(c("_rn") == 1, c("benchmark_growth"))).alias("last_growth"),
        F.max_by("close", F.when(c("close").isNotNull(), c("trade_date"))).alias("last_filled"),
        F.max(F.when(tail, c("close"))).alias("tail_max"),
        F.count(F.when(tail, c("close"))).alias("tail_count"),
    )
    index_state = _kept(index_state, store, "index_state")
    fund_bars = attach_universe(asset_series, fund_universe).select("market", "code", "trade_date", "close")
    fund_last = fund_bars.groupBy("market", "code").agg(
        F.max("trade_date").alias("last_date"),
        F.max_by("close", F.when(c("close").isNotNull(), c("trade_date"))).alias("last_close"),
    )
    fund_last = _kept(fund_last, store, "fund_last")
    ends = fund_last.groupBy("market").agg(F.max("last_date").alias("trade_date"))
    market_end = ends.join(signals.select("market", "trade_date", "held"), ["market", "trade_date"], "left")
    market_end = _kept(market_end, store, "market_end")
    # One row: the newest stored date (a single value, used to pick the path).
    both = index_state.select(c("last_date").alias("d")).unionByName(fund_last.select(c("last_date").alias("d")))
    end_date = both.agg(F.max("d")).first()[0]
    return HistoryState(
        index_state,
        fund_last,
        market_end,
        end_date,
        params,
        index_rows(signals, params).persist(StorageLevel.MEMORY_AND_DISK),
        _fund_rows(fund_bars).persist(StorageLevel.MEMORY_AND_DISK),
        signals,
    )


def index_rows(signals: DataFrame, params: StrategyParams) -> DataFrame:
    """Per stored index row, the state the next date's signal step reads from it."""
    keys = ["market"]
    c = F.col
    tail_rows = params.window - 1
    if tail_rows > 0:
        tail = ordered(keys).rowsBetween(-(tail_rows - 1), Window.currentRow)
        tail_max, tail_count = F.max("close").over(tail), F.count("close").over(tail)
    else:
        tail_max, tail_count = F.lit(None).cast("double"), F.lit(0).cast("bigint")
    return signals.select(
        "market",
        "trade_date",
        "close",
        c("seed").alias("prev_seed"),
        c("benchmark_growth").alias("last_growth"),
        filled_close("close", keys).alias("last_filled"),
        tail_max.alias("tail_max"),
        tail_count.alias("tail_count"),
    )


def _fund_rows(fund_bars: DataFrame) -> DataFrame:
    """Per stored fund row (one per market, code and date), its close and the filled close up to it."""
    keys = ["market", "code"]
    rows = fund_bars.dropDuplicates([*keys, "trade_date"])
    return rows.select(*keys, "trade_date", "close", filled_close("close", keys).alias("last_close"))


def state_before(rows: DataFrame, scenarios: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """For each scenario row, ``columns`` of the newest stored row of its series dated strictly before it.

    An as-of join written as one window: stored rows and scenario rows are
    unioned, sorted per series by date with scenario rows ahead of a stored
    row of the same date, and each scenario row takes the last stored state
    seen so far. The sort is per series (a daily calendar plus a few
    scenario dates), so no task ever holds more than one series. Scenario
    rows before any stored row get NULLs.
    """
    stored = rows.select(*keys, "trade_date", F.struct(*columns).alias("_state"), F.lit(1).alias("_order"))
    asked = scenarios.withColumn("_order", F.lit(0))
    seen = (
        Window.partitionBy(*keys)
        .orderBy("trade_date", "_order")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    both = asked.unionByName(stored, allowMissingColumns=True)
    return (
        both.withColumn("_before", F.last("_state", ignorenulls=True).over(seen))
        .where(F.col("_order") == 0)
        .select(*scenarios.columns, *[F.col(f"_before.{c}").alias(c) for c in columns])
    )


def snapshot_is_new(state: HistoryState, snapshot: DataFrame) -> bool:
    """True when every snapshot bar is dated after all stored history (one small aggregate)."""
    first = snapshot.agg(F.min("trade_date")).first()[0]
    return first is None or state.end_date is None or first > state.end_date


def next_signals(state: HistoryState, bars: DataFrame) -> DataFrame:
    """Signal row of an index bar dated after its market's stored history.

    Closed form of the chain's last step: the trailing high is the stored
    tail maximum and the new close, defined when the tail holds
    ``window - 1`` usable closes; drift grows the last stored seed. Each bar
    is its own scenario (no chaining between bars), so ``bars`` may carry
    several alternative dates per market. Equal to the window chain over
    history plus the bar.
    """
    j = bars.join(state.index_state.drop("last_date"), "market", "left")
    return signal_step(j, state.params)


INDEX_STATE_COLUMNS = ["prev_seed", "last_growth", "last_filled", "tail_max", "tail_count"]


def signal_step(j: DataFrame, p: StrategyParams) -> DataFrame:
    """The chain's step for bars that carry the state of the row before them.

    ``j`` holds (market, trade_date, close) plus ``INDEX_STATE_COLUMNS``,
    NULL where the series has no earlier row.
    """
    c = F.col
    ret = F.coalesce(F.try_divide(c("close"), c("last_filled")) - F.lit(1.0), F.lit(0.0))
    full_tail = F.coalesce(c("tail_count"), F.lit(0)) == F.lit(p.window - 1)
    peak = F.when(full_tail & c("close").isNotNull(), F.greatest(c("tail_max"), c("close")))
    out = (
        j.withColumn("index_ret", ret)
        .withColumn("peak", peak)
        .withColumn("strike", trailing_strike(c("close"), c("peak"), p.markup))
        .withColumn("d1", d1_score(c("close"), c("strike"), p))
        .withColumn("target", target_weight(c("d1")))
        .withColumn("drifted", F.coalesce(c("prev_seed") * (F.lit(1.0) + c("index_ret")), F.lit(0.0)))
        .withColumn("signal", rebalance_signal(c("target"), c("drifted"), p.band))
        .withColumn("held", held_weight(c("target"), c("drifted"), c("signal")))
        .withColumn("benchmark_growth", F.coalesce(c("last_growth"), F.lit(1.0)) * (F.lit(1.0) + c("index_ret")))
    )
    return out.drop(*INDEX_STATE_COLUMNS)


def positions_after_history(
    state: HistoryState,
    snapshot: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    by: list[str] | None = None,
) -> DataFrame:
    """Positions (with exposure and benchmark growth) on snapshot dates after all history.

    ``snapshot`` is a dated snapshot (market, feed, code, trade_date, close),
    optionally with scenario keys ``by`` (e.g. one snapshot per quote day);
    scenarios never see each other's bars. A fund's return is its snapshot
    close over its last stored close (0 without a quote or an earlier close);
    exposure comes from the index bar of the same date, NULL without one.
    """
    by = list(by or [])
    c = F.col
    snap_idx = snapshot.where(c("feed") == "index").select(*by, "market", "trade_date", "close")
    sig = next_signals(state, snap_idx).select(*by, "market", "trade_date", "held", "benchmark_growth")
    fund_snap = snapshot.where(c("feed") == "asset")
    fund_dates = fund_snap.select(*by, "market", "trade_date").distinct()
    quotes = fund_snap.select(*by, "code", c("close").alias("_snap"))
    funds = (
        universe_dim(fund_universe)
        .join(fund_dates, "market")
        .join(quotes, [*by, "code"], "left")
        .join(state.fund_last.select("market", "code", "last_close"), ["market", "code"], "left")
        .withColumn("asset_ret", F.coalesce(F.try_divide(c("_snap"), c("last_close")) - F.lit(1.0), F.lit(0.0)))
        .withColumn("close", c("_snap"))
        .drop("_snap", "last_close")
    )
    return (
        expand_profiles(funds.join(sig, [*by, "market", "trade_date"], "left"), profiles)
        .withColumn("exposure", c("held") * c("ratio"))
        .withColumn("weight", sleeve_weight(c("exposure"), c("sleeve"), c("funds")))
    )


def positions_on_days(
    state: HistoryState | HistoryRows,
    snapshot: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    by: list[str] | None = None,
) -> DataFrame:
    """Positions on each snapshot's own date, for dates anywhere in stored history.

    Each scenario (``by``) is stored history extended by its snapshot, the
    stored row winning where a series already has one on that date; only the
    snapshot date is returned. Every window of the chain looks backward, so a
    scenario's row on date D needs only the bars on D and the state of each
    series just before D, which ``state_before`` finds for all scenarios in
    one plan. Equal to a full backtest per scenario without running one.
    """
    by = list(by or [])
    c = F.col
    days = snapshot.select(*by, "trade_date").distinct()

    def bars_on_days(stored: DataFrame, snap: DataFrame, keys: list[str]) -> DataFrame:
        # Stored rows on a scenario date (an equi-join on the date against a
        # few scenario dates), plus snapshot rows where storage has none.
        kept = stored.select(*keys, "trade_date", "close").join(days, "trade_date")
        fresh = snap.join(kept.select(*by, *keys, "trade_date"), [*by, *keys, "trade_date"], "left_anti")
        return kept.unionByName(fresh.select(*kept.columns))

    idx_snap = snapshot.where(c("feed") == "index").select(*by, "market", "trade_date", "close")
    idx_bars = bars_on_days(state.index_rows, idx_snap, ["market"])
    sig = signal_step(state_before(state.index_rows, idx_bars, ["market"], INDEX_STATE_COLUMNS), state.params).select(
        *by, "market", "trade_date", "held", "benchmark_growth"
    )

    fund_snap = snapshot.where(c("feed") == "asset").select(*by, "market", "code", "trade_date", "close")
    fund_bars = bars_on_days(state.fund_rows, fund_snap, ["market", "code"])
    fund_dates = fund_bars.select(*by, "market", "trade_date").distinct()
    dense = (
        universe_dim(fund_universe)
        .join(fund_dates, "market")
        .join(fund_bars.withColumnRenamed("close", "_bar"), [*by, "market", "code", "trade_date"], "left")
    )
    funds = (
        state_before(state.fund_rows, dense, ["market", "code"], ["last_close"])
        .withColumn("asset_ret", F.coalesce(F.try_divide(c("_bar"), c("last_close")) - F.lit(1.0), F.lit(0.0)))
        .withColumn("close", c("_bar"))
        .drop("_bar", "last_close")
    )
    return (
        expand_profiles(funds.join(sig, [*by, "market", "trade_date"], "left"), profiles)
        .withColumn("exposure", c("held") * c("ratio"))
        .withColumn("weight", sleeve_weight(c("exposure"), c("sleeve"), c("funds")))
    )


def early_markets(state: HistoryState, snapshot: DataFrame) -> DataFrame:
    """Markets whose snapshot is dated before that market's last stored row (one row each).

    For such a market an inserted snapshot bar changes every later stored
    row, so its newest value needs a rerun; every other market's newest value
    follows from the state just before its snapshot or from storage.
    """
    ends = state.index_state.select("market", "last_date").unionByName(state.fund_last.select("market", "last_date"))
    ends = ends.groupBy("market").agg(F.max("last_date").alias("_end"))
    first = snapshot.groupBy("market").agg(F.min("trade_date").alias("_first"))
    return first.join(ends, "market").where(F.col("_first") < F.col("_end")).select("market")


def snapshot_reaches_ends(state: HistoryState, snapshot: DataFrame) -> bool:
    """True when no market's snapshot is dated before that market's last stored row (one small aggregate)."""
    return early_markets(state, snapshot).limit(1).count() == 0
