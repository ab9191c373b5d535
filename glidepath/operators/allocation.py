"""Sleeve weights, daily returns and compounded growth per profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.operators.series import running_product

EQUITY = "equity"
BOND = "bond"
POSITION_COLUMNS = ["market", "profile", "trade_date", "code", "name", "sleeve", "asset_ret", "weight"]
PERFORMANCE_COLUMNS = ["market", "profile", "trade_date", "exposure", "portfolio_ret", "growth", "benchmark_growth"]


def sleeve_weight(exposure, sleeve, funds):
    """Equity: exposure / funds; bond: (1 - exposure) / funds; NULL with NULL exposure."""
    return F.when(sleeve == F.lit(EQUITY), exposure / funds).otherwise((F.lit(1.0) - exposure) / funds)


def sleeve_returns(pos: DataFrame) -> DataFrame:
    """sum(weight x asset_ret) per market, profile, date and sleeve; 0 when all terms are NULL."""
    return pos.groupBy("market", "profile", "trade_date", "sleeve").agg(
        F.coalesce(F.sum(F.col("weight") * F.col("asset_ret")), F.lit(0.0)).alias("sleeve_ret")
    )


def portfolio_return():
    """Equity sleeve return + bond sleeve return, as one aggregate over a date's funds.

    Sleeves are summed first and then added, the same association as the
    definition; a sleeve without any term counts as 0.
    """
    term = F.col("weight") * F.col("asset_ret")
    eq = F.coalesce(F.sum(F.when(F.col("sleeve") == EQUITY, term)), F.lit(0.0))
    bd = F.coalesce(F.sum(F.when(F.col("sleeve") != EQUITY, term)), F.lit(0.0))
    return eq + bd


def performance(daily: DataFrame) -> DataFrame:
    """Add growth = running product of (1 + portfolio_ret) per market and profile."""
    return daily.withColumn(
        "growth", running_product(F.lit(1.0) + F.col("portfolio_ret"), ["market", "profile"])
    )
