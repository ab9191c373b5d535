"""Intraday quote feeds: validation, mapping, latest quote and snapshot bars.

Both feeds carry repeated deliveries, unconfigured codes, unusable prices and
late arrivals, and a handful of instruments carry most rows. Latest-quote
selection is therefore an aggregation (``max_by`` on (quote_ts, seq)) that
Spark combines map-side before the shuffle, so a hot instrument sends at most
one partial row per input partition instead of all its quotes to one task.
Repeated deliveries cannot change a maximum, so the snapshot needs no
separate de-duplication shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.functions.prices import clean_price, parse_quote_ts, wall_clock

QUOTE_COLUMNS = ["market", "feed", "code", "quote_ts", "seq", "name", "open", "high", "low", "close", "recv_ts"]


def index_quotes(index_ticks: DataFrame, markets: DataFrame, usable_only: bool = True) -> DataFrame:
    """Index ticks mapped to markets by feed code, in the common quote schema."""
    dim = markets.select("market", F.col("index_code").alias("code"), "feed_code")
    q = index_ticks.join(dim, "feed_code").select(
        "market",
        F.lit("index").alias("feed"),
        "code",
        parse_quote_ts("rms_dtm").alias("quote_ts"),
        "seq",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("double").alias("open"),
        F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"),
        clean_price("cur_p").alias("close"),
        "recv_ts",
    )
    return _usable(q) if usable_only else q


def asset_quotes(asset_ticks: DataFrame, fund_universe: DataFrame, usable_only: bool = True) -> DataFrame:
    """Fund ticks mapped to configured funds by ISIN, in the common quote schema."""
    dim = fund_universe.select("isin", "market", "code", F.col("label").alias("name"))
    q = asset_ticks.join(dim, "isin").select(
        "market",
        F.lit("asset").alias("feed"),
        "code",
        parse_quote_ts("rms_dtm").alias("quote_ts"),
        "seq",
        "name",
        F.col("open_p").alias("open"),
        F.col("high_p").alias("high"),
        F.col("low_p").alias("low"),
        clean_price("cur_p").alias("close"),
        "recv_ts",
    )
    return _usable(q) if usable_only else q


def _usable(q: DataFrame) -> DataFrame:
    return q.where(F.col("quote_ts").isNotNull() & F.col("close").isNotNull())


def all_quotes(index_ticks, asset_ticks, markets, fund_universe) -> DataFrame:
    """Usable, mapped quotes of both feeds."""
    return index_quotes(index_ticks, markets).unionByName(asset_quotes(asset_ticks, fund_universe))


def latest_quotes(quotes: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Per (market, feed, code) the quote with the greatest (quote_ts, seq) at or before ``as_of``.

    An older quote delivered after a newer one never replaces it: the choice
    depends only on the quote's own time and sequence, not on arrival.
    """
    if as_of is not None:
        quotes = quotes.where(F.col("quote_ts") <= wall_clock(as_of))
    cols = [c for c in quotes.columns if c not in ("market", "feed", "code")]
    best = F.max_by(F.struct(*cols), F.struct("quote_ts", "seq")).alias("_q")
    return quotes.groupBy("market", "feed", "code").agg(best).select("market", "feed", "code", "_q.*")


def stamp_snapshot_date(snapshot: DataFrame) -> DataFrame:
    """Date every snapshot row of a market and feed with its newest quote's date.

    The snapshot holds one row per instrument, so this window is tiny.
    """
    newest = F.max("quote_ts").over(Window.partitionBy("market", "feed"))
    return snapshot.withColumn("trade_date", F.to_date(newest))


def source_quotes(ticks: DataFrame, feed: str, source: str) -> DataFrame:
    """Usable quotes of one feed under the feed's own code (``source``), not yet matched to instruments."""
    return ticks.select(
        F.lit(feed).alias("feed"),
        F.col(source).alias("source"),
        parse_quote_ts("rms_dtm").alias("quote_ts"),
        "seq",
        clean_price("cur_p").alias("close"),
    ).where(F.col("source").isNotNull() & F.col("quote_ts").isNotNull() & F.col("close").isNotNull())


def match_instruments(latest: DataFrame, markets: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Latest quotes by (feed, source) as those of configured instruments; other codes drop out."""
    indices = markets.select(F.lit("index").alias("feed"), F.col("feed_code").alias("source"), "market", F.col("index_code").alias("code"))
    funds = fund_universe.select(F.lit("asset").alias("feed"), F.col("isin").alias("source"), "market", "code")
    # Several feed codes may stand for one instrument, so the newest is chosen once more.
    return latest_quotes(latest.join(indices.unionByName(funds), ["feed", "source"]).drop("source"))


def dedupe_deliveries(quotes: DataFrame) -> DataFrame:
    """One row per (feed, seq): rows equal in seq are repeated deliveries."""
    return quotes.dropDuplicates(["feed", "seq"])


def quote_rejects(index_ticks: DataFrame, asset_ticks: DataFrame, markets: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Quotes that cannot be used, with a reason: unknown code, bad time or unusable price."""

    def side(feed, ticks, key, dim_key, dim):
        known = dim.select(F.col(dim_key).alias("_k")).distinct().withColumn("_known", F.lit(True))
        t = ticks.join(known, ticks[key] == known["_k"], "left")
        reason = (
            F.when(F.col("_known").isNull(), F.lit("unknown_code"))
            .when(parse_quote_ts("rms_dtm").isNull(), F.lit("bad_time"))
            .when(clean_price("cur_p").isNull(), F.lit("unusable_price"))
        )
        return t.select(
            F.lit(feed).alias("feed"), "seq", "rms_dtm", F.col(key).alias("source_code"), "cur_p", reason.alias("reason")
        ).where(F.col("reason").isNotNull()).dropDuplicates(["seq"])

    return side("index", index_ticks, "feed_code", "feed_code", markets).unionByName(
        side("asset", asset_ticks, "isin", "isin", fund_universe)
    )


def _best(cols: list[str]):
    return F.max_by(F.struct(*cols), F.struct("quote_ts", "seq")).alias("_q")


def latest_index_quotes(index_ticks: DataFrame, markets: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Newest usable quote of each configured index at or before ``as_of``.

    Raw ticks are reduced to one row per feed code first (a map-side combined
    aggregation, so a busy index costs one partial row per partition) and
    only then joined to the market dimension.
    """
    q = index_ticks.select(
        "feed_code", parse_quote_ts("rms_dtm").alias("quote_ts"), "seq", clean_price("cur_p").alias("close")
    ).where(F.col("quote_ts").isNotNull() & F.col("close").isNotNull())
    if as_of is not None:
        q = q.where(F.col("quote_ts") <= wall_clock(as_of))
    best = q.groupBy("feed_code").agg(_best(["quote_ts", "seq", "close"])).select("feed_code", "_q.*")
    dim = markets.select("market", F.col("index_code").alias("code"), "feed_code")
    return best.join(dim, "feed_code").select(
        "market",
        F.lit("index").alias("feed"),
        "code",
        "quote_ts",
        "seq",
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("double").alias("open"),
        F.lit(None).cast("double").alias("high"),
        F.lit(None).cast("double").alias("low"),
        "close",
    )


def latest_fund_quotes(asset_ticks: DataFrame, fund_universe: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Newest usable quote of each configured fund at or before ``as_of`` (reduced before the join)."""
    q = asset_ticks.select(
        "isin",
        parse_quote_ts("rms_dtm").alias("quote_ts"),
        "seq",
        F.col("open_p").alias("open"),
        F.col("high_p").alias("high"),
        F.col("low_p").alias("low"),
        clean_price("cur_p").alias("close"),
    ).where(F.col("quote_ts").isNotNull() & F.col("close").isNotNull())
    if as_of is not None:
        q = q.where(F.col("quote_ts") <= wall_clock(as_of))
    best = q.groupBy("isin").agg(_best(["quote_ts", "seq", "open", "high", "low", "close"])).select("isin", "_q.*")
    dim = fund_universe.select("isin", "market", "code", F.col("label").alias("name"))
    return best.join(dim, "isin").select(
        "market", F.lit("asset").alias("feed"), "code", "quote_ts", "seq", "name", "open", "high", "low", "close"
    )


def latest_snapshot(index_ticks, asset_ticks, markets, fund_universe, as_of: dt.datetime | None = None) -> DataFrame:
    """Newest quote of every configured index and fund, dated per market and feed."""
    return stamp_snapshot_date(
        latest_index_quotes(index_ticks, markets, as_of).unionByName(latest_fund_quotes(asset_ticks, fund_universe, as_of))
    )


def snapshot_bars(quotes: DataFrame, as_of: dt.datetime | None = None, stamped: bool = False) -> tuple[DataFrame, DataFrame]:
    """Provisional bars from quotes: (index rows, fund rows).

    Index rows are (market, trade_date, close); fund rows (code, trade_date,
    close). All rows of a market's index, and separately of its funds, take
    the date of the newest quote among them. With ``stamped`` the input is
    already a dated snapshot (one row per instrument).
    """
    snap = quotes if stamped else stamp_snapshot_date(latest_quotes(quotes, as_of))
    idx = snap.where(F.col("feed") == "index").select("market", "trade_date", "close")
    funds = snap.where(F.col("feed") == "asset").select("code", "trade_date", "close")
    return idx, funds


def extend_with_snapshot(history: DataFrame, snap: DataFrame, keys: list[str]) -> DataFrame:
    """History plus snapshot rows whose (keys, trade_date) history lacks: history wins.

    Both are united and reduced to one row per key and date, the stored one if there is one. Rows are
    dealt by ``keys`` alone, which is also what the series windows that follow need.
    """
    rest = [c for c in history.columns if c not in (*keys, "trade_date")]
    both = history.withColumn("_late", F.lit(0)).unionByName(snap.select(*history.columns).withColumn("_late", F.lit(1)))
    best = F.min_by(F.struct(*rest), "_late").alias("_r")
    kept = both.repartition(*keys).groupBy(*keys, "trade_date").agg(best)
    return kept.select(*[F.col(f"_r.{c}").alias(c) if c in rest else F.col(c) for c in history.columns])
