"""Quote feeds read as streams and the helpers their sinks share."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.sources import quotes as Q
from glidepath.sources.sink import batch_folder
from glidepath.sources.tables import RAW_SCHEMAS


def read_feed(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw feed table (a folder of Parquet files, a glob, or one file) as a stream.

    A file stream watches a folder; a single file is watched through its
    folder with a file-name filter.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    if any(ch in path for ch in "*?[{"):
        return False
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isFile())


def quote_stream(
    spark: SparkSession,
    index_path: str,
    asset_path: str,
    markets: DataFrame,
    fund_universe: DataFrame,
    max_files_per_trigger: int | None = None,
    by_arrival: bool = False,
    disorder: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Usable, mapped quotes of both feeds as one stream (stream-static joins).

    With ``by_arrival`` each feed gets its own watermark on ``_arrival``. The
    stream's event time is then that of the slower feed, so the faster one
    never closes a day for both. ``disorder`` is how much older than the newest
    arrival read so far an arrival in a later micro-batch may be and still
    count. A day closes that much later; leave it at 0 where files come in the
    order of their arrivals.
    """
    idx = read_feed(spark, index_path, "index_ticks", max_files_per_trigger)
    ast = read_feed(spark, asset_path, "asset_ticks", max_files_per_trigger)
    feeds = [Q.index_quotes(idx, markets), Q.asset_quotes(ast, fund_universe)]
    if by_arrival:
        # The deadline is inclusive and windows are half-open, hence the microsecond.
        arrival = F.col("recv_ts") - F.expr("INTERVAL 1 MICROSECOND")
        feeds = [q.withColumn("_arrival", arrival).withWatermark("_arrival", f"{int(disorder.total_seconds())} seconds") for q in feeds]
    return feeds[0].unionByName(feeds[1])


def source_quote_stream(
    spark: SparkSession, index_path: str, asset_path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Usable quotes of both feeds as one stream, under the feeds' own codes (no join per tick)."""
    idx = read_feed(spark, index_path, "index_ticks", max_files_per_trigger)
    ast = read_feed(spark, asset_path, "asset_ticks", max_files_per_trigger)
    return Q.source_quotes(idx, "index", "feed_code").unionByName(Q.source_quotes(ast, "asset", "isin"))


class BatchOutputs:
    """Per-micro-batch output folders under ``out``; all are kept unless ``keep`` is given.

    A replayed batch overwrites its own folder. With ``keep``, folders this
    object wrote earlier in the same run are deleted once that many newer ones
    exist; folders of other runs are never touched.
    """

    def __init__(self, spark: SparkSession, out: str, keep: int | None = None):
        self.spark, self.out, self.keep = spark, out, keep
        self.written: list[str] = []

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = batch_folder(self.out, batch_id)
        df.write.mode("overwrite").parquet(path)
        if path not in self.written:
            self.written.append(path)
        while self.keep is not None and len(self.written) > self.keep:
            self._delete(self.written.pop(0))

    def _delete(self, path: str) -> None:
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def finish(query, *kept: DataFrame) -> None:
    """Wait for a stream to end and release the frames that were cached for it."""
    try:
        query.awaitTermination()
    finally:
        for frame in (*kept, *getattr(query, "kept", ())):
            frame.unpersist()
