"""Fund universe and calendar alignment.

A market's fund calendar is the set of dates on which at least one of its
configured funds has a bar. Output rows follow that calendar: index-only dates
feed the index windows and benchmark but produce no row, and a date the index
lacks gets NULL exposure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.operators.series import simple_returns


def universe_dim(fund_universe: DataFrame) -> DataFrame:
    """(market, code, isin, name, sleeve, funds): the configured funds.

    ``funds`` is the configured number of funds in the fund's sleeve and
    market, whether or not they trade; weights divide by it.
    """
    per_sleeve = Window.partitionBy("market", "sleeve")
    return fund_universe.select(
        "market",
        "code",
        "isin",
        F.col("label").alias("name"),
        "sleeve",
    ).withColumn("funds", F.count(F.lit(1)).over(per_sleeve))


def attach_universe(assets: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Bars of configured funds only, tagged with market, label and sleeve.

    ``assets`` is (code, trade_date, close) with configured (``A``) codes.
    """
    dim = fund_universe.select("market", "code", "label", "sleeve")
    return assets.join(dim, "code").select("market", "code", "trade_date", "label", "sleeve", "close")


def fund_calendar(fund_bars: DataFrame) -> DataFrame:
    """Distinct (market, trade_date) on which any configured fund has a bar."""
    return fund_bars.select("market", "trade_date").distinct()


def own_returns(fund_bars: DataFrame) -> DataFrame:
    """De-duplicated fund rows with ``asset_ret`` computed along each fund's own dates.

    The return along the dense calendar equals the return along the fund's
    own rows: on a calendar date the fund lacks, the filled close is unchanged
    (return 0), and its next bar is divided by the last filled close either
    way. So the window runs before densifying, on one hash partitioning by
    (market, code) that also serves the de-duplication.
    """
    return simple_returns(
        fund_bars.repartition("market", "code").dropDuplicates(["market", "code", "trade_date"]),
        ["market", "code"],
        close="close",
        out="asset_ret",
    )


def calendar_cells(fund_rows: DataFrame) -> DataFrame:
    """One row per market and fund-calendar date with a map code -> (close, asset_ret).

    A cell holds at most the configured funds of one market, a handful of
    entries, and Spark builds it with a partial (map-side) aggregation.
    """
    cell = F.struct(F.col("close"), F.col("asset_ret"))
    return fund_rows.groupBy("market", "trade_date").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("code"), cell))).alias("cells")
    )


def densify(cells: DataFrame, universe: DataFrame) -> DataFrame:
    """Every configured fund of the market on every calendar date.

    close is NULL where the fund has no bar (or an unusable close) and
    asset_ret is 0 there (the filled close does not move).
    """
    cell = F.try_element_at(F.col("cells"), F.col("code"))
    return (
        cells.join(universe, "market")
        .withColumn("close", cell.getField("close"))
        .withColumn("asset_ret", F.coalesce(cell.getField("asset_ret"), F.lit(0.0)))
        .drop("cells")
    )


def align_calendar(fund_bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Dense rows: every configured fund of a market on every fund-calendar date."""
    return densify(calendar_cells(own_returns(fund_bars)), universe)


def align_signals(rows: DataFrame, signals: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join index-dated values onto fund-calendar rows by exact date."""
    return rows.join(signals.select("market", "trade_date", *columns), ["market", "trade_date"], "left")
