"""What real accounts do with the rule: live by it day after day, and trade whole shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators.allocation import portfolio_return
from glidepath.operators.calendar import attach_universe
from glidepath.operators.recursion import recursive_weights
from glidepath.operators.series import running_product
from glidepath.operators.signals import index_signals
from glidepath.plans.backtest import fund_detail
from glidepath.plans.daily import backtest_positions
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw, read_table

PROFILE_ORDER = ("aggressive", "neutral", "conservative")
CASH_PER_BALANCE = 10_000
HOLDING_DATES = 21


def recursive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest with weights that drift from what was held the day before, not from its target.

    Index dates without fund bars give no row but move the weight; fund dates without an index row
    have neither signal nor exposure and earn 0.
    """
    t = load_raw(spark, data_dir)
    held = recursive_weights(index_signals(B.index_series(t.index_bars, t.markets)))
    detail = fund_detail(held, B.asset_series(t.asset_bars, distinct=False), t.fund_universe, t.risk_profiles, ["signal"])
    daily = detail.groupBy("market", "profile", "trade_date").agg(
        F.max("signal").alias("signal"), F.max("exposure").alias("exposure"), portfolio_return().alias("portfolio_ret")
    )
    return daily.withColumn("growth", running_product(F.lit(1.0) + F.col("portfolio_ret"), ["market", "profile"]))


# ---- orders in whole shares ---------------------------------------------------


def whole_shares(value: Column, funds: Column) -> Column:
    """Shares of each fund that ``value`` buys, as an array beside ``funds``.

    ``funds`` is an array of (code, price, weight) in the order of code. Every fund gets the whole
    part of value x weight / price; then, from the largest remainder on, each gets one more share if
    the money left covers it. A fund without a price gets none.
    """
    struct, c = F.struct, F.col

    def quota(f: Column) -> Column:
        return F.coalesce(value * f["weight"] / f["price"], F.lit(0.0))

    places = F.transform(
        funds, lambda f, i: struct((F.floor(quota(f)) - quota(f)).alias("rest"), i.alias("i"), f["price"].alias("price"), F.floor(quota(f)).alias("shares"))
    )
    spent = F.aggregate(places, F.lit(0.0), lambda s, p: s + F.coalesce(p["shares"] * p["price"], F.lit(0.0)))
    start = struct((value - spent).alias("left"), F.array().cast("array<int>").alias("more"))

    def one_more(state: Column, p: Column) -> Column:
        buys = F.coalesce(p["price"] <= state["left"], F.lit(False))
        return F.when(
            buys, struct((state["left"] - p["price"]).alias("left"), F.concat(state["more"], F.array(p["i"])).alias("more"))
        ).otherwise(state)

    # Sorted by remainder (negative, so the largest comes first), then by place, which is by code.
    more = F.aggregate(F.array_sort(places), start, one_more)["more"]
    return F.transform(places, lambda p, i: p["shares"] + F.array_contains(more, i).cast("bigint"))


def model_dates(positions: DataFrame, holding_dates: int = HOLDING_DATES) -> DataFrame:
    """Per market the last date with weights, and the one ``holding_dates`` - 1 earlier if there are so many."""
    dates = positions.where(F.col("weight").isNotNull()).select("market", "trade_date").distinct()
    newest_first = Window.partitionBy("market").orderBy(F.desc("trade_date"))
    ranked = dates.withColumn("_rank", F.row_number().over(newest_first))
    pick = lambda n: F.max(F.when(F.col("_rank") == n, F.col("trade_date")))
    return ranked.groupBy("market").agg(pick(holding_dates).alias("first_date"), pick(1).alias("trade_date"))


def model_funds(positions: DataFrame, fund_bars: DataFrame, holding_dates: int = HOLDING_DATES) -> DataFrame:
    """Per market and profile the two trade dates and, for each, an array of its funds' prices and weights.

    A price is the latest usable close up to the date. Negative weights count as 0 and the others are
    scaled to a sum of 1. Arrays are as long as a market has funds, and in the order of their codes.
    """
    c = F.col
    dates = model_dates(positions, holding_dates)
    price = lambda day: F.max_by("close", F.when(c("close").isNotNull() & (c("bar_date") <= c(day)), c("bar_date")))
    prices = (
        fund_bars.select("market", "code", c("trade_date").alias("bar_date"), "close")
        .join(dates, "market")
        .groupBy("market", "code")
        .agg(price("first_date").alias("first_price"), price("trade_date").alias("last_price"))
    )
    held = positions.select("market", "profile", "code", c("trade_date").alias("day"), F.greatest("weight", F.lit(0.0)).alias("weight"))
    on = lambda day: F.max(F.when(c("day") == c(day), c("weight")))
    weights = held.join(dates, "market").where(c("day").isin(c("first_date"), c("trade_date"))).groupBy("market", "profile", "trade_date", "code")
    rows = weights.agg(on("first_date").alias("first_weight"), on("trade_date").alias("last_weight")).join(prices, ["market", "code"], "left")
    rows = rows.groupBy("market", "profile", "trade_date").agg(F.array_sort(F.collect_list(F.struct("code", "first_price", "first_weight", "last_price", "last_weight"))).alias("funds"))

    def side(when: str) -> Column:
        total = F.aggregate("funds", F.lit(0.0), lambda s, f: s + F.coalesce(f[f"{when}_weight"], F.lit(0.0)))
        return F.transform("funds", lambda f: F.struct(f["code"].alias("code"), f[f"{when}_price"].alias("price"), F.try_divide(f[f"{when}_weight"], total).alias("weight")))

    return rows.select("market", "profile", "trade_date", side("first").alias("first"), side("last").alias("last"))


def orders(accounts: DataFrame, models: DataFrame) -> DataFrame:
    """The shares each account holds, should hold and must trade, per fund of its market.

    ``accounts`` has account, market, profile and cash, ``models`` the rows of ``model_funds``. Each
    account is worked out on its own row: it buys at the first date and trades at the last.
    """
    worth = lambda shares, side: F.aggregate(
        F.zip_with(shares, side, lambda n, f: F.coalesce(n * f["price"], F.lit(0.0))), F.lit(0.0), lambda s, v: s + v
    )
    rows = (
        accounts.join(models, ["market", "profile"])
        .withColumn("held", whole_shares(F.col("cash"), F.col("first")))
        .withColumn("value", F.col("cash") - worth(F.col("held"), F.col("first")) + worth(F.col("held"), F.col("last")))
        .withColumn("target", whole_shares(F.col("value"), F.col("last")))
    )
    each = F.inline(F.arrays_zip(F.col("last"), F.col("held"), F.col("target"))).alias("fund", "held", "target")
    return rows.select("account", "market", "profile", "trade_date", each).select(
        "account", "market", "profile", "trade_date", "fund.code", "fund.price", "held", "target", (F.col("target") - F.col("held")).alias("order_shares")
    )


def customer_accounts(customers: DataFrame, markets: DataFrame) -> DataFrame:
    """One account per customer with a positive balance, dealt over markets and profiles by customer key."""
    numbered = markets.agg(F.array_sort(F.collect_set("market"))).scalar()
    n, key = F.size("_markets"), F.col("c_custkey")
    balance = F.col("c_acctbal").cast("double")
    usable = customers.where((balance > 0) & ~F.isnan(balance) & (balance < float("inf"))).withColumn("_markets", numbered)
    profile = F.pmod(F.floor((key - F.pmod(key, n)) / n), F.lit(3)).cast("int")
    return usable.where(n > 0).select(
        key.alias("account"),
        F.get("_markets", F.pmod(key, n).cast("int")).alias("market"),
        F.get(F.array(*map(F.lit, PROFILE_ORDER)), profile).alias("profile"),
        (F.lit(CASH_PER_BALANCE) * balance).alias("cash"),
    )


def account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order list of the last trade date for every client account."""
    t = load_raw(spark, data_dir)
    fund_bars = attach_universe(B.asset_series(t.asset_bars), t.fund_universe)
    models = model_funds(backtest_positions(spark, data_dir), fund_bars)
    return orders(customer_accounts(read_table(spark, data_dir, "customer"), t.markets), models)
