"""Alarm for instruments that stop quoting while the feeds go on.

Two quotes that follow one another with more than ``silence`` between them never lie in the same
stretch of that length. So the first and last quote of every instrument and stretch are all that is
needed to find each gap: an aggregation that Spark combines before it shuffles, whose state doesn't
grow with the number of quotes, and on which arrival order and repeated deliveries have no effect.
After every micro-batch the dates it touched are looked at anew, and their alarms replace the earlier
ones, so an alarm stands while its instrument is silent and is completed once it quotes again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.functions.prices import clean_price, feed_clock, parse_quote_ts
from glidepath.session import run_folder
from glidepath.sources.sink import batch_folder
from glidepath.sources.tables import load_raw
from glidepath.streaming.feeds import read_feed

DEFAULT_SILENCE = dt.timedelta(minutes=10)
DEFAULT_LATENESS = dt.timedelta(minutes=10)
# How far behind the newest quote a file may still be when it is read.
DEFAULT_DISORDER = dt.timedelta(days=2)

SPAN_SCHEMA = "feed string, source string, quote_date date, stretch timestamp, first timestamp, last timestamp, batch bigint"
ALARM_SCHEMA = "market string, feed string, code string, quote_date date, silent_since timestamp, resumed timestamp, batch bigint"
ALARM_COLUMNS = ["market", "feed", "code", "silent_since", "resumed"]


def _length(delta: dt.timedelta) -> Column:
    return F.make_dt_interval(secs=F.lit(delta.total_seconds()))


def counting_quotes(ticks: DataFrame, feed: str, source: str, lateness: dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """feed, source and quote_ts of the usable quotes that arrived in time, by the feed's own code."""
    quotes = ticks.select(F.lit(feed).alias("feed"), F.col(source).alias("source"), parse_quote_ts("rms_dtm").alias("quote_ts"), clean_price("cur_p").alias("close"), "recv_ts")
    in_time = feed_clock("recv_ts") <= F.col("quote_ts") + _length(lateness)
    return quotes.where(F.col("close").isNotNull() & in_time).select("feed", "source", "quote_ts")


def quote_spans(quotes: DataFrame, silence: dt.timedelta = DEFAULT_SILENCE) -> DataFrame:
    """First and last quote of every instrument in each stretch of length ``silence`` of each date."""
    stretch = F.window("quote_ts", f"{int(silence.total_seconds())} seconds")
    spans = quotes.groupBy("feed", "source", F.to_date("quote_ts").alias("quote_date"), stretch.alias("w"))
    return spans.agg(F.min("quote_ts").alias("first"), F.max("quote_ts").alias("last")).select(
        "feed", "source", "quote_date", F.col("w.start").alias("stretch"), "first", "last"
    )


def watched_instruments(markets: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Every configured index and fund with the code its feed uses."""
    indices = markets.select("market", F.lit("index").alias("feed"), F.col("index_code").alias("code"), F.col("feed_code").alias("source"))
    return indices.unionByName(fund_universe.select("market", F.lit("asset").alias("feed"), "code", F.col("isin").alias("source")))


def silent_stretches(spans: DataFrame, instruments: DataFrame, silence: dt.timedelta = DEFAULT_SILENCE) -> DataFrame:
    """Every stretch longer than ``silence`` in which an instrument has no quote, per date.

    A date is watched from the first to the last quote of any watched instrument. ``resumed`` is NULL
    while no later quote is known; an instrument without any quote that date is silent from the start.
    """
    c = F.col
    series = ["market", "feed", "code", "quote_date"]
    quoted = spans.join(instruments, ["feed", "source"]).select(*series, "first", "last", F.lit(None).cast("timestamp").alias("end"))
    watch = quoted.groupBy("quote_date").agg(F.min("first").alias("start"), F.max("last").alias("end"))
    # The dates of one micro-batch are few; they are gathered into one array that every instrument unfolds.
    days = watch.agg(F.collect_list(F.struct("quote_date", "start", "end"))).scalar()
    opening = instruments.select("market", "feed", "code", F.inline(days)).select(*series, c("start").alias("first"), c("start").alias("last"), "end")
    in_order = Window.partitionBy(*series).orderBy("first", F.col("end").isNull())
    rows = (
        opening.unionByName(quoted)
        .withColumn("resumed", F.lead("first").over(in_order))
        .withColumn("until", F.coalesce("resumed", F.max("end").over(Window.partitionBy(*series))))
    )
    return rows.where(c("until") > c("last") + _length(silence)).select(*series, c("last").alias("silent_since"), "resumed")


def run_silence_watch(
    quotes: DataFrame,
    instruments: DataFrame,
    out: str,
    checkpoint: str,
    silence: dt.timedelta = DEFAULT_SILENCE,
    disorder: dt.timedelta = DEFAULT_DISORDER,
    available_now: bool = True,
    interval: str = "5 seconds",
):
    """Start the watch over a stream of ``counting_quotes``; spans and alarms go into folders of ``out``.

    Each micro-batch has folders of its own, which a repeated batch overwrites: a watch that was
    stopped goes on from its checkpoint and neither loses nor doubles an alarm.
    """

    def watch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(batch_folder(f"{out}/spans", batch_id))
        known = spark.read.schema(SPAN_SCHEMA).parquet(f"{out}/spans").where(F.col("batch") <= batch_id)
        touched = known.where(F.col("batch") == batch_id).select("quote_date").distinct()
        spans = known.join(touched, "quote_date", "left_semi").groupBy("feed", "source", "quote_date", "stretch")
        alarms = silent_stretches(spans.agg(F.min("first").alias("first"), F.max("last").alias("last")), instruments, silence)
        alarms.write.mode("overwrite").parquet(batch_folder(f"{out}/alarms", batch_id))

    late = quotes.withWatermark("quote_ts", f"{int(disorder.total_seconds())} seconds")
    writer = quote_spans(late, silence).writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(watch)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def current_alarms(spark: SparkSession, out: str) -> DataFrame:
    """The alarms as they now stand: for each date those of the last micro-batch that touched it."""
    newest = spark.read.schema(SPAN_SCHEMA).parquet(f"{out}/spans").groupBy("quote_date").agg(F.max("batch").alias("batch"))
    return spark.read.schema(ALARM_SCHEMA).parquet(f"{out}/alarms").join(newest, ["quote_date", "batch"], "left_semi").select(*ALARM_COLUMNS)


def watch_feeds(
    spark: SparkSession,
    index_path: str,
    asset_path: str,
    markets: DataFrame,
    fund_universe: DataFrame,
    out: str,
    lateness: dt.timedelta = DEFAULT_LATENESS,
    max_files_per_trigger: int | None = None,
    **options,
):
    """Start the watch over both feeds, read as streams."""
    feeds = (("index", index_path, "index_ticks", "feed_code"), ("asset", asset_path, "asset_ticks", "isin"))
    one, other = (counting_quotes(read_feed(spark, path, table, max_files_per_trigger), feed, source, lateness) for feed, path, table, source in feeds)
    return run_silence_watch(one.unionByName(other), watched_instruments(markets, fund_universe), out, f"{out}/checkpoint", **options)


def stream_stale_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watch over both feeds to their end and return all alarms."""
    t = load_raw(spark, data_dir)
    out = run_folder(spark, "stale-quotes")
    watch_feeds(spark, t.path("index_ticks"), t.path("asset_ticks"), t.markets, t.fund_universe, out).awaitTermination()
    return current_alarms(spark, out)
