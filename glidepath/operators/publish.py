"""Insert-if-absent publication of model-portfolio rows.

The model-portfolio table is keyed by (dt, mp_type, code) and first write
wins: existing rows are never changed, and a rerun inserts nothing. Instead
of probing the target once per row, new rows are found with one anti-join
against the target's keys, and the rows to insert are staged as files before
they are appended, so the counts reported are those of the rows actually
written (re-evaluating the anti-join after the append would give zero).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.functions.prices import format_dt
from glidepath.sources.sink import write_table
from glidepath.sources.targets import append_to_target

SINK_KEY = ["dt", "mp_type", "code"]
SINK_COLUMNS = ["dt", "mp_type", "code", "kn", "rtn_d", "wei_d"]
SINK_SCHEMA = "dt string, mp_type string, code string, kn string, rtn_d double, wei_d double"


def sink_rows(positions: DataFrame) -> DataFrame:
    """Positions shaped as model-portfolio rows (weights may be NULL)."""
    return positions.select(
        format_dt("trade_date").alias("dt"),
        F.col("profile").alias("mp_type"),
        "code",
        F.col("name").alias("kn"),
        F.col("asset_ret").alias("rtn_d"),
        F.col("weight").alias("wei_d"),
    )


def unpublished_rows(candidates: DataFrame, existing: DataFrame) -> DataFrame:
    """Candidates whose key the target does not hold (exact text comparison)."""
    return candidates.join(existing.select(*SINK_KEY), SINK_KEY, "left_anti")


def first_per_key(rows: DataFrame, order: str, key: list[str] = SINK_KEY) -> DataFrame:
    """Per key, the row with the smallest ``order`` value; ``order`` is dropped.

    Written as an aggregation (``min_by``) rather than a ranking window, so a
    key with very many rows is reduced map-side instead of sorted in one task.
    """
    payload = [c for c in rows.columns if c not in key and c != order]
    best = F.min_by(F.struct(*payload), F.col(order)).alias("_r")
    return rows.groupBy(*key).agg(best).select(*key, *[F.col(f"_r.{c}").alias(c) for c in payload])


def load_counts(inserted: DataFrame, profiles: DataFrame) -> DataFrame:
    """Inserted rows per risk profile, zero included."""
    counts = inserted.groupBy(F.col("mp_type").alias("profile")).agg(F.count(F.lit(1)).alias("inserted"))
    return (
        profiles.select("profile")
        .distinct()
        .join(counts, "profile", "left")
        .select("profile", F.coalesce(F.col("inserted"), F.lit(0)).cast("bigint").alias("inserted"))
    )


@dataclass(frozen=True)
class PublishResult:
    inserted: DataFrame  # the rows appended, read back from the staged files
    counts: DataFrame  # inserted rows per profile, zero included


def publish(
    candidates: DataFrame,
    target: DataFrame,
    target_path: str,
    stage_path: str,
    profiles: DataFrame,
    as_of: dt.date | None = None,
) -> PublishResult:
    """Append candidates whose key ``target`` lacks to ``target_path``, marked with ``as_of`` if given.

    Duplicate keys within the batch keep their first occurrence by
    (dt, mp_type, code, values) order, which is deterministic. The new rows are
    staged at ``stage_path`` (a fresh folder), then appended; replaying a
    publish after a failure re-derives the anti-join against what the target
    then holds, so keys are never written twice.
    """
    new = unpublished_rows(candidates.select(*SINK_COLUMNS), target)
    new = first_per_key(new.withColumn("_order", F.struct("kn", "rtn_d", "wei_d")), "_order").select(*SINK_COLUMNS)
    if as_of is not None:
        new = new.withColumn("as_of", F.lit(as_of.isoformat()).cast("date"))
    staged = write_table(new, stage_path)
    append_to_target(staged, target_path)
    return PublishResult(staged, load_counts(staged, profiles))
