"""Current quote of every configured index and fund, kept as streaming state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.session import run_folder
from glidepath.sources.quotes import match_instruments
from glidepath.sources.sink import newest_batch
from glidepath.sources.tables import load_raw
from glidepath.streaming.feeds import BatchOutputs, source_quote_stream

LATEST_COLUMNS = ["market", "feed", "code", "quote_ts", "seq", "close"]


def latest_quote_state(quotes: DataFrame) -> DataFrame:
    """Streaming aggregation: per (feed, source) the quote with greatest (quote_ts, seq).

    Ticks are reduced under the feed's own codes, map-side first; only this
    state, one row per quoted code, is later matched to markets and funds.
    ``max_by`` on (quote_ts, seq) means a late, older quote never replaces a
    newer one, and a repeated delivery changes nothing.
    """
    best = F.max_by(F.struct("quote_ts", "seq", "close"), F.struct("quote_ts", "seq")).alias("_q")
    return quotes.groupBy("feed", "source").agg(best).select("feed", "source", "_q.*")


def run_latest_quotes(
    spark: SparkSession,
    quotes: DataFrame,
    markets: DataFrame,
    fund_universe: DataFrame,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "5 seconds",
):
    """Start the latest-quote stream; every micro-batch writes the full snapshot to its own folder.

    Complete mode hands each batch the whole (small) state, so an instrument
    without new quotes is still present. A replayed batch overwrites its own
    folder, so restarts neither lose nor double quotes.
    """

    outputs = BatchOutputs(spark, out)

    def sink(df: DataFrame, batch_id: int) -> None:
        outputs.write(match_instruments(df, markets, fund_universe), batch_id)

    writer = (
        latest_quote_state(quotes)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the latest-quote stream over both feeds to the end and return the final snapshot."""
    t = load_raw(spark, data_dir)
    folder = run_folder(spark, "stream_latest_quotes")
    quotes = source_quote_stream(spark, t.path("index_ticks"), t.path("asset_ticks"))
    q = run_latest_quotes(spark, quotes, t.markets, t.fund_universe, f"{folder}/out", f"{folder}/checkpoint")
    q.awaitTermination()
    path = newest_batch(spark, f"{folder}/out")
    return spark.read.parquet(path).select(*LATEST_COLUMNS)
