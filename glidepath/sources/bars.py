"""Daily bars: cleaning, named history loads, ingestion and quarantine.

Raw bars arrive as text dates and doubles, with exact repeated rows, null,
NaN or zero closes, and codes that have no master or market row. Rows equal
in (code, td) are copies, so de-duplication keys on (code, td) only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.prices import clean_price, parse_trade_date, prefix_code
from glidepath.functions.text import repair_mojibake

PRICE_COLUMNS = ["open", "high", "low", "close"]


def index_series(index_bars: DataFrame, markets: DataFrame) -> DataFrame:
    """(market, trade_date, close): one cleaned index row per market and date.

    Bars with an unreadable date or no code are dropped; unusable closes are
    NULL but keep their row (they still count as a row of the series).
    """
    bars = index_bars.select(
        F.col("scode"),
        parse_trade_date("td").alias("trade_date"),
        clean_price("close_p").alias("close"),
    ).where(F.col("scode").isNotNull() & F.col("trade_date").isNotNull())
    dim = markets.select("market", F.col("index_code").alias("scode"))
    # One hash partitioning by market serves both the de-duplication and the
    # signal windows downstream.
    return (
        bars.join(dim, "scode")
        .repartition("market")
        .dropDuplicates(["market", "trade_date"])
        .select("market", "trade_date", "close")
    )


def asset_series(asset_bars: DataFrame, distinct: bool = True) -> DataFrame:
    """(code, trade_date, close) with the configured ``A`` code.

    With ``distinct`` one row per code and date; without, repeated copies
    remain, for consumers that de-duplicate on a partitioning they need
    anyway (the backtest does so per fund, after filtering to the universe).
    """
    rows = asset_bars.select(
        prefix_code("code").alias("code"),
        parse_trade_date("td").alias("trade_date"),
        clean_price("close_ap").alias("close"),
    ).where(F.col("code").isNotNull() & F.col("trade_date").isNotNull())
    return rows.dropDuplicates(["code", "trade_date"]) if distinct else rows


def named_index_bars(bars: DataFrame, index_names: DataFrame) -> DataFrame:
    """Index bars inner-joined to their master row, one row per (scode, td), values as stored."""
    return (
        bars.join(index_names, "scode")
        .dropDuplicates(["scode", "td"])
        .select(
            parse_trade_date("td").alias("trade_date"),
            F.col("scode").alias("code"),
            F.col("kn").alias("name"),
            F.col("open_p").alias("open"),
            F.col("high_p").alias("high"),
            F.col("low_p").alias("low"),
            F.col("close_p").alias("close"),
        )
    )


def index_history(index_bars: DataFrame, index_names: DataFrame, code: str, start: str) -> DataFrame:
    """Named bars of one index strictly after ``start`` (``yyyyMMdd`` text).

    The code and date filters compare raw text, so they reach the Parquet scan
    as pushed filters. Names and prices are copied as stored.
    """
    bars = index_bars.where((F.col("scode") == F.lit(code)) & (F.col("td") > F.lit(start)))
    return named_index_bars(bars, index_names)


def asset_history(asset_bars: DataFrame, asset_names: DataFrame, codes: DataFrame | Sequence[str], start: str) -> DataFrame:
    """Named bars of a list of raw six-digit codes strictly after ``start``.

    A short list becomes an IN filter pushed into the scan; a list given as a
    DataFrame (``code`` column) is applied as a left-semi join so it may be
    arbitrarily long.
    """
    bars = asset_bars.where(F.col("td") > F.lit(start))
    if isinstance(codes, DataFrame):
        bars = bars.join(codes.select("code").distinct(), "code", "left_semi")
    else:
        bars = bars.where(F.col("code").isin(list(codes)))
    return (
        bars.join(asset_names, "code")
        .dropDuplicates(["code", "td"])
        .select(
            prefix_code("code").alias("code"),
            parse_trade_date("td").alias("trade_date"),
            F.col("kn").alias("name"),
            F.col("open_p").alias("open"),
            F.col("high_p").alias("high"),
            F.col("low_p").alias("low"),
            F.col("close_ap").alias("close"),
        )
    )


def universe_raw_codes(fund_universe: DataFrame) -> DataFrame:
    """Raw six-digit codes of the configured funds (``A`` removed)."""
    return fund_universe.select(F.expr("substring(code, 2)").alias("code")).distinct()


def _clean_prices(open_c: str, high_c: str, low_c: str, close_c: str) -> list:
    return [
        clean_price(open_c).alias("open"),
        clean_price(high_c).alias("high"),
        clean_price(low_c).alias("low"),
        clean_price(close_c).alias("close"),
    ]


def ingest_index_history(index_bars: DataFrame, index_names: DataFrame, markets: DataFrame) -> DataFrame:
    """Typed index price table: market, date, code, repaired name, cleaned prices."""
    names = index_names.select("scode", repair_mojibake(F.col("kn")).alias("_rep"))
    dim = markets.select("market", F.col("index_code").alias("scode"))
    return (
        index_bars.where(F.col("scode").isNotNull() & F.col("td").isNotNull())
        .dropDuplicates(["scode", "td"])
        .join(names, "scode")
        .join(dim, "scode")
        .select(
            "market",
            parse_trade_date("td").alias("trade_date"),
            F.col("scode").alias("code"),
            F.col("_rep.name").alias("name"),
            *_clean_prices("open_p", "high_p", "low_p", "close_p"),
        )
        .where(F.col("trade_date").isNotNull())
    )


def ingest_asset_history(asset_bars: DataFrame, asset_names: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Typed asset price table: prefixed code, repaired name, market of the fund (NULL outside)."""
    names = asset_names.select("code", repair_mojibake(F.col("kn")).alias("_rep"))
    markets = fund_universe.select(F.col("code").alias("_ucode"), "market").dropDuplicates(["_ucode"])
    return (
        asset_bars.where(F.col("code").isNotNull() & F.col("td").isNotNull())
        .dropDuplicates(["code", "td"])
        .join(names, "code")
        .withColumn("_ucode", prefix_code("code"))
        .join(markets, "_ucode", "left")
        .select(
            "market",
            F.col("_ucode").alias("code"),
            parse_trade_date("td").alias("trade_date"),
            F.col("_rep.name").alias("name"),
            *_clean_prices("open_p", "high_p", "low_p", "close_ap"),
        )
        .where(F.col("trade_date").isNotNull())
    )


def _reject_reason(td: str, has_master: str, close: str):
    c = F.col(close)
    return (
        F.when(parse_trade_date(td).isNull(), F.lit("bad_date"))
        .when(~F.col(has_master), F.lit("no_master"))
        .when(c.isNull(), F.lit("missing_close"))
        .when(F.isnan(c), F.lit("nan_close"))
        .when(c <= F.lit(0.0), F.lit("nonpositive_close"))
    )


def bar_rejects(index_bars: DataFrame, asset_bars: DataFrame, index_names: DataFrame, asset_names: DataFrame) -> DataFrame:
    """Quarantine list: one row per distinct unusable raw bar with its first reason.

    ``copies`` counts how often the raw row appears. The reason depends on the
    row alone, so only the few rejects are grouped.
    """

    def side(table: str, bars: DataFrame, code: str, close: str, names: DataFrame) -> DataFrame:
        masters = names.select(code).distinct().withColumn("_has", F.lit(True))
        return (
            bars.join(masters, code, "left")
            .withColumn("_has", F.coalesce(F.col("_has"), F.lit(False)))
            .withColumn("reason", _reject_reason("td", "_has", close))
            .where(F.col("reason").isNotNull())
            .groupBy(*bars.columns, "reason")
            .agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(table).alias("table"), F.col(code).alias("code"), "td", "reason", "copies")
        )

    return side("index", index_bars, "scode", "close_p", index_names).unionByName(
        side("asset", asset_bars, "code", "close_ap", asset_names)
    )


def quarantine_index_bars(index_bars: DataFrame, index_names: DataFrame, markets: DataFrame) -> DataFrame:
    """Index bars the ingest cannot use, with a reason: bad date, no master or market row, missing close."""
    names = index_names.select(F.col("scode").alias("_n")).distinct()
    mk = markets.select(F.col("index_code").alias("_m")).distinct()
    bars = index_bars
    with_dims = bars.join(names, bars.scode == names._n, "left").join(mk, bars.scode == mk._m, "left")
    reason = (
        F.when(parse_trade_date("td").isNull(), F.lit("bad_date"))
        .when(F.col("_n").isNull(), F.lit("no_master"))
        .when(F.col("_m").isNull(), F.lit("no_market"))
        .when(clean_price("close_p").isNull(), F.lit("missing_close"))
    )
    return with_dims.select("td", "scode", "close_p", reason.alias("reason")).where(F.col("reason").isNotNull()).dropDuplicates(["scode", "td"])


def quarantine_asset_bars(asset_bars: DataFrame, asset_names: DataFrame) -> DataFrame:
    """Fund bars the ingest cannot use, with a reason: bad date or no master row.

    The reason depends on the row alone, so only the few rejects are de-duplicated.
    """
    masters = asset_names.select("code", F.lit(True).alias("_has")).distinct()
    reason = F.when(parse_trade_date("td").isNull(), F.lit("bad_date")).when(F.col("_has").isNull(), F.lit("no_master"))
    rejects = asset_bars.join(masters, "code", "left").withColumn("reason", reason).where(F.col("reason").isNotNull())
    return rejects.drop("_has").dropDuplicates(["code", "td"])
