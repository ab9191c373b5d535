"""How well inputs can be trusted: funds that follow their index, and quotes that are misprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators.allocation import EQUITY
from glidepath.operators.calendar import attach_universe
from glidepath.operators.series import ordered
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources import quotes as Q
from glidepath.sources.tables import load_raw

OUTLIER_LIMIT = 0.01
RECENT_QUOTES, FEWEST_QUOTES = 50, 10
QUOTES_PER_TASK = 250_000


def tracking(fund_bars: DataFrame, index_series: DataFrame) -> DataFrame:
    """Return of each fund and its index on the dates both have a close, per calendar year and over all.

    ``fund_bars`` has market, code, label, trade_date and close, ``index_series`` market, trade_date and
    close. A day's return runs from the common date before it and belongs to the year of the day.
    """
    usable = F.col("close").isNotNull()
    index = index_series.where(usable).select("market", "trade_date", F.col("close").alias("index_close"))
    common = fund_bars.where(usable).join(index, ["market", "trade_date"])
    change = lambda c: F.col(c) / F.lag(c).over(ordered(["market", "code"]))
    days = common.select("market", "code", "label", "trade_date", change("close").alias("fund"), change("index_close").alias("index"))
    period = F.explode(F.array(F.date_format("trade_date", "yyyy"), F.lit("all"))).alias("period")
    return (
        days.where(F.col("fund").isNotNull())
        .select("*", period)
        .groupBy("market", "code", F.col("label").alias("name"), "period")
        .agg(
            F.count(F.lit(1)).alias("dates"),
            (F.product("fund") - F.lit(1.0)).alias("fund_ret"),
            (F.product("index") - F.lit(1.0)).alias("index_ret"),
            F.stddev_samp(F.col("fund") - F.col("index")).alias("tracking_error"),
        )
    )


def fund_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each equity fund follows its market's index."""
    t = load_raw(spark, data_dir)
    funds = attach_universe(B.asset_series(t.asset_bars), t.fund_universe).where(F.col("sleeve") == EQUITY)
    return tracking(funds, B.index_series(t.index_bars, t.markets))


def judged_quotes(quotes: DataFrame, limit: float = OUTLIER_LIMIT, tasks: int | None = None) -> DataFrame:
    """``quotes`` with ``median``, that of the 50 quotes before on the same date, and whether it is an ``outlier``.

    Quotes count in the order of (quote_ts, seq), however late they came; repeated deliveries count
    once. One with fewer than 10 quotes before it is never an outlier. Outliers stay in later medians.
    The instruments' dates are dealt over ``tasks`` tasks (default: as Spark chooses).
    """
    day = ["market", "feed", "code", "quote_date"]
    order = ["quote_ts", "seq"]
    rest = [c for c in quotes.columns if c not in (*day, *order)]
    dated = quotes.withColumn("quote_date", F.to_date("quote_ts"))
    dealt = dated.repartition(tasks, *day) if tasks else dated.repartition(*day)
    # Grouped in the order of the medians' window, so one shuffle and one sort serve both.
    once = dealt.groupBy(*day, *order).agg(F.first(F.struct(*rest)).alias("_q"))
    rows = once.select(*[F.col(f"_q.{c}").alias(c) if c in rest else F.col(c) for c in dated.columns])
    recent = Window.partitionBy(*day).orderBy(*order).rowsBetween(-RECENT_QUOTES, -1)
    n, middle = F.size("recent"), lambda i: F.get("recent", F.floor(i / 2).cast("int"))
    far = F.abs(F.col("close") / F.col("median") - F.lit(1.0)) > limit + 1e-9
    return (
        rows.withColumn("recent", F.sort_array(F.collect_list("close").over(recent)))
        .withColumn("median", (middle(n - 1) + middle(n)) / 2)
        .withColumn("outlier", F.coalesce(far, F.lit(False)) & (n >= FEWEST_QUOTES))
        .drop("quote_date", "recent")
    )


def quote_outliers(spark: SparkSession, data_dir: str, out: str | None = None, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Misprinted quotes of both feeds.

    All quotes are written to ``out`` (default: a new run folder), divided by ``outlier``: the checked
    quotes, which later jobs can rely on, are in ``outlier=false``.
    """
    t = load_raw(spark, data_dir)
    out = out or f"{run_folder(spark, 'quote-outliers')}/quotes"
    # More quotes make more tasks, not larger ones.
    tasks = max(spark.sparkContext.defaultParallelism, (t.index_ticks.count() + t.asset_ticks.count()) // QUOTES_PER_TASK)
    quotes = judged_quotes(Q.all_quotes(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe), limit, tasks)
    quotes.write.partitionBy("outlier").parquet(out)
    schema = quotes.schema
    return spark.read.schema(schema).parquet(out).where("outlier").select("market", "feed", "code", "quote_ts", "seq", "close", "median")
