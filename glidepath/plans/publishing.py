"""Publishing jobs: backtest and intraday rows into the model-portfolio table.

The publishing jobs write into ``target_path``, a table the caller keeps; a
rerun there inserts nothing. Without one they publish into a fresh copy of the
given model-portfolio table, so the input folder is never written. Every load
adds its inserted rows per profile to ``<target>_counts``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from glidepath.operators import publish as U
from glidepath.plans.daily import DEFAULT_LOOKBACK_DAYS, _backtest
from glidepath.plans.intraday import _intraday
from glidepath.session import run_folder
from glidepath.sources.sink import append_table
from glidepath.sources.tables import load_raw
from glidepath.sources.targets import append_to_target, read_target


def publish_to(
    spark: SparkSession,
    candidates: DataFrame,
    target_path: str,
    profiles: DataFrame,
    dates: tuple[dt.date, dt.date] | None = None,
    as_of: dt.date | None = None,
) -> U.PublishResult:
    """Insert-if-absent ``candidates`` (sink rows) into the table at ``target_path``.

    A caller who knows the first and last date of the candidates gives them as ``dates``; only those
    months of the target are then read. ``as_of`` marks the inserted rows and their counts with the
    run they belong to. Only one load may write to a target at a time: two at once could both find a
    key absent and insert it twice.
    """
    target = read_target(spark, target_path, U.SINK_SCHEMA, dates)
    stage = run_folder(spark, "publish-stage")
    res = U.publish(candidates, target, target_path, stage, profiles, as_of)
    run = F.lit(as_of.isoformat() if as_of else None).cast("date").alias("as_of")
    append_table(res.counts.select("*", F.lit(stage.rsplit("/", 1)[-1]).alias("load"), run), f"{target_path}_counts")
    return res


def _target_copy(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    folder = run_folder(spark, job)
    target = f"{folder}/model_portfolio"
    append_to_target(load_raw(spark, data_dir).model_portfolio, target)
    return folder, target


def publish_portfolio(spark: SparkSession, data_dir: str, target_path: str | None = None) -> DataFrame:
    """Insert-if-absent load of all backtest positions; returns the inserted rows."""
    t = load_raw(spark, data_dir)
    target = target_path or _target_copy(spark, data_dir, "publish_portfolio")[1]
    res = publish_to(spark, U.sink_rows(_backtest(spark, data_dir).positions), target, t.risk_profiles)
    return res.inserted


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the backtest publication inserts per profile, zero included."""
    t = load_raw(spark, data_dir)
    rows = U.sink_rows(_backtest(spark, data_dir).positions).select(*U.SINK_KEY).distinct()
    return U.load_counts(U.unpublished_rows(rows, t.model_portfolio), t.risk_profiles)


def publish_intraday(
    spark: SparkSession, data_dir: str, as_of: dt.datetime | None = None, target_path: str | None = None
) -> DataFrame:
    """One intraday run published insert-if-absent; returns the inserted rows."""
    t = load_raw(spark, data_dir)
    target = target_path or _target_copy(spark, data_dir, "publish_intraday")[1]
    res = publish_to(spark, U.sink_rows(_intraday(t, as_of).positions), target, t.risk_profiles)
    return res.inserted


def unpublished_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of backtest rows the model-portfolio table does not hold yet (nothing written)."""
    t = load_raw(spark, data_dir)
    cand = U.sink_rows(_backtest(spark, data_dir).positions)
    return U.unpublished_rows(cand, t.model_portfolio).select(*U.SINK_KEY)


def recent_positions(positions: DataFrame, dates: int) -> DataFrame:
    """Positions dated on the last ``dates`` fund-calendar dates of each market.

    Ranks are computed on the distinct calendar (one row per market and date),
    then joined back, so the ranking window never sees position rows.
    """
    cal = positions.select("market", "trade_date").distinct()
    newest = Window.partitionBy("market").orderBy(F.col("trade_date").desc())
    last = cal.withColumn("_r", F.row_number().over(newest)).where(F.col("_r") <= dates).drop("_r")
    return positions.join(last, ["market", "trade_date"], "left_semi")


def portfolio_append(spark: SparkSession, data_dir: str, dates: int = 30) -> DataFrame:
    """Append the last ``dates`` fund-calendar dates of positions as they are; returns the table."""
    _, target = _target_copy(spark, data_dir, "portfolio_append")
    batch = U.sink_rows(recent_positions(_backtest(spark, data_dir).positions, dates))
    append_to_target(batch, target)
    return read_target(spark, target, U.SINK_SCHEMA)


# The last calendar day of each month of the second half of 2024; the last run comes twice.
DEFAULT_RUNS = (
    dt.date(2024, 7, 31),
    dt.date(2024, 8, 31),
    dt.date(2024, 9, 30),
    dt.date(2024, 10, 31),
    dt.date(2024, 11, 30),
    dt.date(2024, 12, 31),
    dt.date(2024, 12, 31),
)


def scheduled_publishing(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[dt.date] = DEFAULT_RUNS,
    days: int = DEFAULT_LOOKBACK_DAYS,
    target_path: str | None = None,
) -> DataFrame:
    """The recurring production run: each as-of date publishes its lookback backtest into one table.

    A row keeps the values of the run that inserted it (``as_of``; NULL for rows held before). The
    inserted rows of every run and profile are in ``<target>_counts``. Returns the whole target.
    """
    t = load_raw(spark, data_dir)
    target = target_path or _target_copy(spark, data_dir, "scheduled_publishing")[1]
    for as_of in runs:
        rows = U.sink_rows(_backtest(spark, data_dir, as_of=as_of, days=days).positions)
        publish_to(spark, rows, target, t.risk_profiles, (as_of - dt.timedelta(days=days), as_of), as_of)
    return read_target(spark, target, f"{U.SINK_SCHEMA}, as_of date")
