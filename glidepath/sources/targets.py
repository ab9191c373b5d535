"""Publication targets: Parquet tables divided by the month of ``dt``, so that a load opens only its own months.

A target that is already there without such a division is read and extended as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.session import path_exists
from glidepath.sources.sink import append_table


def divided_by_month(spark: SparkSession, path: str) -> bool:
    """Whether rows appended to ``path`` go into month folders: yes for a target yet to be created."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
    return not any(name.endswith(".parquet") for name in names)


def append_to_target(rows: DataFrame, path: str) -> None:
    """Append ``rows`` to the target at ``path`` (created if absent).

    Rows are dealt by month before they are written, so a month gets few files; adaptive execution
    splits a month that is too large for one task.
    """
    if not divided_by_month(rows.sparkSession, path):
        return append_table(rows, path)
    months = rows.withColumn("month", F.substring("dt", 1, 6)).hint("rebalance", F.col("month"))
    months.write.mode("append").partitionBy("month").parquet(path)


def read_target(
    spark: SparkSession, path: str, schema: str, dates: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """The target's rows in the columns of ``schema``; with ``dates`` only those from the first to the last date.

    A target that doesn't exist yet is empty.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    first, last = (d.strftime("%Y%m%d") for d in dates) if dates else (None, None)
    if divided_by_month(spark, path):
        rows = spark.read.schema(f"{schema}, month string").parquet(path)
        if dates:
            rows = rows.where(F.col("month").between(first[:6], last[:6]))
        rows = rows.drop("month")
    else:
        rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("dt").between(first, last)) if dates else rows
