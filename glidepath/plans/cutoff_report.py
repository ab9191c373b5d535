"""Cut-off versus close: how far the published intraday allocation is from the day's close.

Each quote day's model portfolio is frozen at the 11:32 cut-off from the
quotes known by then. This report recomputes, for every quote day, the
exposure each risk profile held at the cut-off and the exposure the same
rule gives with the day's last quotes, so a data team can see how much the
provisional allocation moves by the close.

Both snapshots of all days come from one aggregation over the ticks (two
``max_by`` picks per instrument and day, combined map-side, so a busy
instrument never sends all its ticks to one task), written once to a run
folder; both are then run as scenarios of a single plan over the stored
history (``positions_on_days``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.prices import feed_clock
from glidepath.params import DEFAULT_CUTOFF, DEFAULT_LATENESS
from glidepath.plans.incremental import history_rows, positions_on_days
from glidepath.sources import bars as B
from glidepath.session import run_folder
from glidepath.sources import quotes as Q
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw

CUTOFF, CLOSE = "cutoff", "close"


def day_snapshots(
    quotes: DataFrame, cutoff: dt.timedelta = DEFAULT_CUTOFF, lateness: dt.timedelta = DEFAULT_LATENESS
) -> DataFrame:
    """Per quote day two snapshots: at the cut-off and at the close.

    ``quotes`` are usable mapped quotes (market, feed, code, quote_ts, seq,
    close, recv_ts). The cut-off snapshot takes, per instrument, the newest
    (quote_ts, seq) quote of the day before the cut-off that arrived by the
    cut-off plus ``lateness``; the close snapshot the newest quote of the day.
    Rows are (quote_day, snapshot, market, feed, code, trade_date, close),
    dated on the quote day.
    """
    day = F.to_date("quote_ts")
    start = F.date_trunc("day", F.col("quote_ts"))
    before_cut = F.col("quote_ts") < start + F.make_interval(secs=F.lit(int(cutoff.total_seconds())))
    arrived = feed_clock("recv_ts") <= start + F.make_interval(secs=F.lit(int((cutoff + lateness).total_seconds())))
    pick = F.struct("quote_ts", "seq", "close")
    order = F.struct("quote_ts", "seq")
    per_day = quotes.groupBy(day.alias("quote_day"), "market", "feed", "code").agg(
        F.max_by(pick, F.when(before_cut & arrived, order)).alias("_cut"),
        F.max_by(pick, order).alias("_close"),
    )

    def side(name: str, col: str) -> DataFrame:
        return per_day.where(F.col(col).isNotNull()).select(
            "quote_day",
            F.lit(name).alias("snapshot"),
            "market",
            "feed",
            "code",
            F.col("quote_day").alias("trade_date"),
            F.col(f"{col}.close").alias("close"),
        )

    return side(CUTOFF, "_cut").unionByName(side(CLOSE, "_close"))


def exposure_report(
    index_series: DataFrame,
    asset_series: DataFrame,
    fund_universe: DataFrame,
    profiles: DataFrame,
    quotes: DataFrame,
    cutoff: dt.timedelta = DEFAULT_CUTOFF,
    lateness: dt.timedelta = DEFAULT_LATENESS,
) -> DataFrame:
    """Per quote day, market and profile: exposure at the cut-off, at the close and the change.

    Each snapshot is history extended by that snapshot alone (stored rows of
    the same date win), exactly as an intraday run on that day would see it.
    A side is NULL where its snapshot gives the market no row on that day.
    """
    # The snapshots are small (days x instruments) and read several times by
    # the scenario plan; writing them once means the ticks are scanned once.
    spark = quotes.sparkSession
    snaps = write_table(day_snapshots(quotes, cutoff, lateness), f"{run_folder(spark, 'cutoff-report')}/snapshots")
    rows = history_rows(index_series, asset_series, fund_universe)
    by = ["quote_day", "snapshot"]
    pos = positions_on_days(rows, snaps, fund_universe, profiles, by=by).where(F.col("trade_date") == F.col("quote_day"))
    per = pos.groupBy(*by, "market", "profile").agg(F.max("exposure").alias("exposure"))

    def side(name: str):
        return F.max(F.when(F.col("snapshot") == name, F.col("exposure")))

    out = per.groupBy("quote_day", "market", "profile").agg(
        side(CUTOFF).alias("cutoff_exposure"), side(CLOSE).alias("close_exposure")
    )
    return out.withColumn("change", F.col("close_exposure") - F.col("cutoff_exposure"))


def cutoff_exposure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut-off against close-of-day exposure for every quote day in the feeds."""
    t = load_raw(spark, data_dir)
    return exposure_report(
        B.index_series(t.index_bars, t.markets),
        B.asset_series(t.asset_bars, distinct=False),
        t.fund_universe,
        t.risk_profiles,
        Q.all_quotes(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe),
    )
