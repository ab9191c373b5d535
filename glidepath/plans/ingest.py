"""Ingestion jobs: raw tables -> clean typed tables plus quarantine tables.

Each job writes its clean table and its quarantine tables into ``out`` (default: a
new run folder under the checkpoint root) and returns the clean table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from glidepath.functions.prices import format_dt, parse_quote_ts, parse_trade_date
from glidepath.functions.text import repair_mojibake
from glidepath.session import java_charsets, run_folder
from glidepath.sources import bars as B
from glidepath.sources import quotes as Q
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw


def ingest_index_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean index price table; bars without master/market row or close are quarantined."""
    with java_charsets(spark):
        t = load_raw(spark, data_dir)
        folder = out or run_folder(spark, "ingest_index_history")
        clean = write_table(B.ingest_index_history(t.index_bars, t.index_names, t.markets), f"{folder}/index_prices")
        write_table(B.quarantine_index_bars(t.index_bars, t.index_names, t.markets), f"{folder}/index_quarantine")
        return clean


def ingest_asset_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Clean asset price table; bars without master and undecodable names are quarantined."""
    with java_charsets(spark):
        t = load_raw(spark, data_dir)
        folder = out or run_folder(spark, "ingest_asset_history")
        clean = write_table(B.ingest_asset_history(t.asset_bars, t.asset_names, t.fund_universe), f"{folder}/asset_prices")
        write_table(B.quarantine_asset_bars(t.asset_bars, t.asset_names), f"{folder}/asset_bar_quarantine")
        names = t.asset_names.select("code", "kn", repair_mojibake(F.col("kn")).alias("_rep"))
        write_table(
            names.where(~F.col("_rep.ok")).select("code", "kn", F.lit("undecodable_name").alias("reason")),
            f"{folder}/asset_name_quarantine",
        )
        return clean


def ingest_quote_feeds(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """One validated quote table of both feeds; unusable quotes are quarantined with a reason."""
    t = load_raw(spark, data_dir)
    folder = out or run_folder(spark, "ingest_quote_feeds")
    quotes = Q.dedupe_deliveries(Q.all_quotes(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe))
    clean = write_table(quotes.select(*Q.QUOTE_COLUMNS[:-1]), f"{folder}/quotes")
    write_table(Q.quote_rejects(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe), f"{folder}/quote_quarantine")
    return clean


def repair_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired master names of both name tables with an ok flag."""
    with java_charsets(spark):
        t = load_raw(spark, data_dir)
        a = t.asset_names.select(F.lit("asset").alias("kind"), "code", repair_mojibake(F.col("kn")).alias("r"))
        i = t.index_names.select(F.lit("index").alias("kind"), F.col("scode").alias("code"), repair_mojibake(F.col("kn")).alias("r"))
        return a.unionByName(i).select("kind", "code", "r.name", "r.ok")


def bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct unusable raw bars with their first reason and copy count."""
    t = load_raw(spark, data_dir)
    return B.bar_rejects(t.index_bars, t.asset_bars, t.index_names, t.asset_names)


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bar dates and quote timestamps parsed, with the publication key."""
    t = load_raw(spark, data_dir)
    bars = t.asset_bars.select(F.lit("bar").alias("source"), F.col("td").alias("text")).where(F.col("text").isNotNull())
    ticks = t.asset_ticks.select(F.lit("quote").alias("source"), F.col("rms_dtm").alias("text")).where(
        F.col("text").isNotNull()
    )
    both = bars.unionByName(ticks).distinct()
    day = parse_trade_date(F.substring("text", 1, 8))
    return both.select(
        "source",
        "text",
        day.alias("trade_date"),
        F.when(F.col("source") == "quote", parse_quote_ts("text")).alias("quote_ts"),
        format_dt(day).alias("dt"),
    )
