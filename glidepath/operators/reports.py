"""Wide views for export: price matrix and the wide backtest report, and back.

Funds are placed in fixed slots: per market, each sleeve's funds numbered
from 1 by ascending code (``equity_1``, ``bond_3``). Slots are computed on the
universe (a handful of rows per market); the wide columns come from one
conditional aggregation per (market, profile, date), which Spark combines
map-side, rather than from a pivot that needs an extra pass to find values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from glidepath.operators.allocation import EQUITY, performance, portfolio_return

# Every report has columns for so many funds per sleeve, and more if a market has more.
USUAL_FUNDS = 3


def universe_slots(fund_universe: DataFrame) -> DataFrame:
    """(market, code, name, sleeve, slot) with slot = sleeve_<rank by code>."""
    rank = F.row_number().over(Window.partitionBy("market", "sleeve").orderBy("code"))
    return fund_universe.select(
        "market", "code", F.col("label").alias("name"), "sleeve", F.concat_ws("_", "sleeve", rank.cast("string")).alias("slot")
    )


def _pick(slot: str, value: str):
    return F.max(F.when(F.col("slot") == F.lit(slot), F.col(value)))


def slot_names(fund_universe: DataFrame) -> list[str]:
    """All slots that some market fills, equity first; one number per sleeve reaches the driver."""
    sizes = fund_universe.groupBy("market", "sleeve").count().groupBy("sleeve").agg(F.max("count").alias("n")).collect()
    funds = {EQUITY: USUAL_FUNDS, "bond": USUAL_FUNDS} | {r["sleeve"]: max(USUAL_FUNDS, r["n"]) for r in sizes}
    return [f"{sleeve}_{i}" for sleeve, n in funds.items() for i in range(1, n + 1)]


def price_matrix(dense_closes: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """One row per market and fund-calendar date, one close column per slot (no filling)."""
    slots = universe_slots(fund_universe).select("market", "code", "slot")
    rows = dense_closes.join(slots, ["market", "code"])
    return rows.groupBy("market", "trade_date").agg(*[_pick(s, "close").alias(s) for s in slot_names(fund_universe)])


def wide_report(detail: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """r_<slot> (return) and w_<slot> (weight) per fund plus the four portfolio columns.

    Funds and portfolio come out of the same aggregation, so the backtest runs once.
    """
    slots = slot_names(fund_universe)
    rows = detail.join(universe_slots(fund_universe).select("market", "code", "slot"), ["market", "code"])
    daily = rows.groupBy("market", "profile", "trade_date").agg(
        *[_pick(s, "asset_ret").alias(f"r_{s}") for s in slots],
        *[_pick(s, "weight").alias(f"w_{s}") for s in slots],
        F.max("exposure").alias("exposure"),
        portfolio_return().alias("portfolio_ret"),
        F.max("benchmark_growth").alias("benchmark_growth"),
    )
    report = performance(daily)
    last = ["exposure", "portfolio_ret", "growth", "benchmark_growth"]
    return report.select(*[c for c in report.columns if c not in last], *last)


def unpivot_positions(wide: DataFrame, fund_universe: DataFrame) -> DataFrame:
    """Back to one row per date, profile and fund slot; NULL weights are kept.

    ``inline`` of an array of per-slot structs emits every slot (plain SQL
    UNPIVOT would drop NULL values).
    """
    cells = F.array(
        *[
            F.struct(F.lit(s).alias("slot"), F.col(f"r_{s}").alias("asset_ret"), F.col(f"w_{s}").alias("weight"))
            for s in slot_names(fund_universe)
        ]
    )
    long = wide.select("market", "profile", "trade_date", F.inline(cells))
    slots = universe_slots(fund_universe)
    return long.join(slots.select("market", "slot", "code", "name"), ["market", "slot"]).select(
        "market", "profile", "trade_date", "code", "name", "asset_ret", "weight"
    )
