"""Daily cut-off publishing driven by event time.

For each quote day D the snapshot holds, per instrument, the newest quote
(by quote_ts, seq) with quote_ts on D before the cut-off and an arrival time
(recv_ts) no later than the cut-off plus a lateness allowance. Arrival time
is the event time: a watermark on it closes day D once an arrival after the
deadline has been seen, and quotes arriving later are never counted. The
wall clock plays no part, so a replay publishes the same rows.

Grouping uses a one-day tumbling window over arrival time aligned to the
deadline (cut-off + lateness). Windows are half-open [start, end) while the
deadline is inclusive, so the window runs over ``recv_ts`` minus one
microsecond. Each closed day is published insert-if-absent (anti-join against
the target), which makes the replay of a micro-batch after a failure
idempotent: keys already appended are not written again. A micro-batch whose
publication had ended before the failure is not computed again.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.functions.prices import feed_clock
from glidepath.operators.allocation import POSITION_COLUMNS
from glidepath.operators.publish import sink_rows
from glidepath.params import DEFAULT_CUTOFF, DEFAULT_LATENESS
from glidepath.plans.incremental import HistoryState, history_state, positions_after_history, positions_on_days
from glidepath.session import mark_done, path_exists, run_folder
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw
from glidepath.sources.targets import append_to_target, read_target
from glidepath.streaming.feeds import finish, quote_stream


def _seconds(delta: dt.timedelta) -> int:
    return int(delta.total_seconds())


def cutoff_snapshots(quotes: DataFrame, cutoff: dt.timedelta = DEFAULT_CUTOFF, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Streaming per-day snapshots, emitted once each day's deadline has passed (append mode)."""
    deadline = _seconds(cutoff + lateness)
    day_of_arrival = F.date_add(F.to_date(feed_clock("_arrival") - F.make_interval(secs=F.lit(deadline))), 1)
    tod = F.unix_seconds(F.col("quote_ts")) - F.unix_seconds(F.date_trunc("day", F.col("quote_ts")).cast("timestamp"))
    # Every usable quote passes the watermark, so arrivals after the cut-off close the day (each feed has
    # its own watermark); only qualifying quotes are grouped. The condition is a single comparison with the
    # arrival: Spark would move a part that doesn't name it ahead of the watermark.
    qualifies = F.when(tod < F.lit(_seconds(cutoff)), F.to_date("quote_ts")) == day_of_arrival
    best = F.max_by(F.struct("quote_ts", "seq", "close"), F.struct("quote_ts", "seq")).alias("_q")
    win = F.window("_arrival", "1 day", startTime=f"{deadline} seconds")
    return (
        quotes.where(qualifies)
        .groupBy(win.alias("w"), "market", "feed", "code")
        .agg(best)
        .where(F.col("_q").isNotNull())
        .select(F.to_date(feed_clock("w.end")).alias("quote_day"), "market", "feed", "code", "_q.*")
    )


def batch_positions(
    batch: DataFrame,
    days: list[dt.date],
    state: HistoryState,
    fund_universe: DataFrame,
    profiles: DataFrame,
) -> DataFrame:
    """Positions dated on each closed day, each computed with that day's snapshot alone.

    When every day follows all stored history (the normal live case), the
    days run as scenarios over the per-market state at the end of history.
    A replay of days that stored history already covers runs them as
    scenarios over the state just before each day. Either way it is one plan
    for the whole micro-batch, however many days it closes.
    """
    snap = batch.withColumn("name", F.lit(None).cast("string"))
    newest = F.max("quote_ts").over(Window.partitionBy("quote_day", "market", "feed"))
    snap = snap.withColumn("trade_date", F.to_date(newest))
    if state.end_date is None or min(days) > state.end_date:
        pos = positions_after_history(state, snap, fund_universe, profiles, by=["quote_day"])
    else:
        pos = positions_on_days(state, snap, fund_universe, profiles, by=["quote_day"])
    return pos.where(F.col("trade_date") == F.col("quote_day")).select(*POSITION_COLUMNS)


def run_cutoff_publish(
    spark: SparkSession,
    quotes: DataFrame,
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    target_path: str,
    checkpoint: str,
    cutoff: dt.timedelta = DEFAULT_CUTOFF,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    available_now: bool = True,
    interval: str = "5 seconds",
    on_batch=None,
    history_store: str | None = None,
):
    """Start the cut-off stream; closed days are published in day order into ``target_path``.

    With ``history_store`` a restart reads the state of stored history from that folder (see ``history_state``).
    ``on_batch`` is called with the batch and the day for every day of a published micro-batch, again if it is replayed.
    """
    state = history_state(index_series, asset_series, fund_universe, store=history_store)

    def sink(batch: DataFrame, batch_id: int) -> None:
        from glidepath.plans.publishing import publish_to

        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        # The distinct closed days of one micro-batch: a handful of dates.
        days = sorted(r["quote_day"] for r in batch.select("quote_day").distinct().collect())
        if days:
            published = f"{checkpoint}/published/{batch_id}"
            if not path_exists(spark, published):
                # Each day is computed with its own snapshot; days never share a
                # key, so one insert-if-absent publish covers the whole batch.
                rows = batch_positions(batch, days, state, fund_universe, profiles)
                publish_to(spark, sink_rows(rows), target_path, profiles, (days[0], days[-1]))
                mark_done(spark, published)
            for day in days:
                if on_batch is not None:
                    on_batch(batch_id, day)
        batch.unpersist()

    writer = (
        cutoff_snapshots(quotes, cutoff, lateness)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    query = writer.start()
    query.kept = state.frames()
    return query


def cutoff_job_inputs(spark: SparkSession, data_dir: str):
    t = load_raw(spark, data_dir)
    return t, B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, distinct=False)


def published_since(spark: SparkSession, target_path: str, before: DataFrame) -> DataFrame:
    """Rows of the target whose key the earlier table ``before`` did not hold."""
    from glidepath.operators.publish import SINK_KEY, SINK_SCHEMA

    after = read_target(spark, target_path, SINK_SCHEMA)
    return after.join(before.select(*SINK_KEY), SINK_KEY, "left_anti")


def stream_cutoff_publish(spark: SparkSession, data_dir: str, disorder: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Replay both feeds through the cut-off publisher; return the rows it appended.

    Feeds whose files are not in the order of their arrivals need a ``disorder`` (see ``quote_stream``).
    """
    t, idx, funds = cutoff_job_inputs(spark, data_dir)
    folder = run_folder(spark, "stream_cutoff_publish")
    target = f"{folder}/model_portfolio"
    append_to_target(t.model_portfolio, target)
    quotes = quote_stream(spark, t.path("index_ticks"), t.path("asset_ticks"), t.markets, t.fund_universe, by_arrival=True, disorder=disorder)
    q = run_cutoff_publish(spark, quotes, idx, funds, t.fund_universe, t.risk_profiles, target, f"{folder}/checkpoint")
    finish(q)
    return published_since(spark, target, t.model_portfolio)
