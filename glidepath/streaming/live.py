"""Live exposure: history plus the live snapshot, recomputed every few seconds.

History is read once and persisted; each micro-batch receives the complete
latest-quote state (one shared snapshot for all profiles) and runs the
intraday allocation on it. The newest exposure per market and profile is
written to the batch's own folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.strategy import exposure_text
from glidepath.plans.daily import latest_exposure_of
from glidepath.operators.signals import expand_profiles
from glidepath.plans.incremental import (
    HistoryState,
    early_markets,
    history_state,
    positions_after_history,
    positions_on_days,
    snapshot_is_new,
    snapshot_reaches_ends,
)
from glidepath.plans.intraday import intraday_run
from glidepath.sources import quotes as Q
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.sink import newest_batch
from glidepath.sources.tables import load_raw
from glidepath.streaming.feeds import BatchOutputs, finish, source_quote_stream
from glidepath.streaming.latest import latest_quote_state


def latest_after_history(state: HistoryState, snap: DataFrame, fund_universe: DataFrame, profiles: DataFrame) -> DataFrame:
    """Newest exposure per market and profile from the stored state and a new snapshot.

    A market with fund quotes ends on its snapshot date; one without ends on
    its last stored fund-calendar date, whose exposure comes from the stored
    signals.
    """
    detail = positions_after_history(state, snap, fund_universe, profiles)
    fresh = detail.groupBy("market", "profile", "trade_date").agg(F.max("exposure").alias("exposure"))
    stored = expand_profiles(state.market_end, profiles).select(
        "market", "profile", "trade_date", (F.col("held") * F.col("ratio")).alias("exposure")
    )
    return latest_exposure_of(fresh.unionByName(stored))


def latest_on_days(state: HistoryState, snap: DataFrame, fund_universe: DataFrame, profiles: DataFrame) -> DataFrame:
    """Newest exposure per market and profile for a snapshot dated at or after each market's stored end.

    The snapshot's own dates come from ``positions_on_days`` (stored rows of
    that date win); on a date both give, that value replaces the stored one,
    which lacks the snapshot's bars.
    """
    detail = positions_on_days(state, snap, fund_universe, profiles)
    fresh = detail.groupBy("market", "profile", "trade_date").agg(F.max("exposure").alias("exposure"))
    stored = expand_profiles(state.market_end, profiles).select(
        "market", "profile", "trade_date", (F.col("held") * F.col("ratio")).alias("exposure")
    )
    both = fresh.withColumn("_fresh", F.lit(1)).unionByName(stored.withColumn("_fresh", F.lit(0)))
    newest = F.struct("trade_date", "_fresh")
    return both.groupBy("market", "profile").agg(
        F.max("trade_date").alias("trade_date"), F.max_by("exposure", newest).alias("exposure")
    )


def latest_with_reruns(
    state: HistoryState,
    snap: DataFrame,
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Newest exposure when some markets' snapshots are older than their stored end.

    Markets never mix in the backtest, so only those markets rerun the
    intraday backtest, on their own history, funds and quotes; all others
    take ``latest_on_days``. The market lists are semi-joins against the
    small set of early markets, not collected lists.
    """
    early = early_markets(state, snap)
    rest = latest_on_days(state, snap.join(early, "market", "left_anti"), fund_universe, profiles)
    universe = fund_universe.join(early, "market", "left_semi")
    res = intraday_run(
        index_series.join(early, "market", "left_semi"),
        asset_series.join(universe.select("code"), "code", "left_semi"),
        universe,
        profiles,
        snap.join(early, "market", "left_semi"),
        stamped=True,
    )
    rerun = latest_exposure_of(res.performance).select(*rest.columns)
    return rest.join(early, "market", "left_anti").unionByName(rerun)


def run_live_exposure(
    spark: SparkSession,
    quotes: DataFrame,
    markets: DataFrame,
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "5 seconds",
    keep_rounds: int | None = None,
):
    """Start the live-exposure stream (a round every ``interval`` unless ``available_now``).

    History is read once: its signals and each fund's last close are kept
    (``history_state``), so a round whose snapshot follows history touches
    only that state and the snapshot; one dated on a market's stored end (a
    restart after the daily load) takes the state just before that date. Only
    markets whose snapshot is older than their stored history rerun the
    backtest, each on its own rows.
    """
    index_series = index_series.persist(StorageLevel.MEMORY_AND_DISK)
    asset_series = asset_series.persist(StorageLevel.MEMORY_AND_DISK)
    state = history_state(index_series, asset_series, fund_universe)
    outputs = BatchOutputs(spark, out, keep_rounds)

    def sink(latest_quotes: DataFrame, batch_id: int) -> None:
        known = Q.match_instruments(latest_quotes, markets, fund_universe)
        snap = Q.stamp_snapshot_date(known.withColumn("name", F.lit(None).cast("string")))
        snap = snap.persist(StorageLevel.MEMORY_AND_DISK)
        if snapshot_is_new(state, snap):
            latest = latest_after_history(state, snap, fund_universe, profiles)
        elif snapshot_reaches_ends(state, snap):
            latest = latest_on_days(state, snap, fund_universe, profiles)
        else:
            latest = latest_with_reruns(state, snap, index_series, asset_series, fund_universe, profiles)
        outputs.write(
            latest.select(
                "market", "profile", "trade_date", "exposure", exposure_text(F.col("exposure")).alias("exposure_text")
            ),
            batch_id,
        )
        snap.unpersist()

    writer = (
        latest_quote_state(quotes)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    query.kept = (index_series, asset_series, *state.frames())
    return query


def stream_live_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both feeds to the end and return the final exposure per market and profile."""
    t = load_raw(spark, data_dir)
    folder = run_folder(spark, "stream_live_exposure")
    quotes = source_quote_stream(spark, t.path("index_ticks"), t.path("asset_ticks"))
    q = run_live_exposure(
        spark,
        quotes,
        t.markets,
        B.index_series(t.index_bars, t.markets),
        B.asset_series(t.asset_bars, distinct=False),
        t.fund_universe,
        t.risk_profiles,
        f"{folder}/out",
        f"{folder}/checkpoint",
        available_now=True,
    )
    finish(q)
    return spark.read.parquet(newest_batch(spark, f"{folder}/out"))
