"""Publication targets divided by month, with made-up rows."""

import datetime as dt

from glidepath.operators.publish import SINK_SCHEMA
from glidepath.plans.publishing import publish_to
from glidepath.session import run_folder
from glidepath.sources.sink import write_table
from glidepath.sources.targets import read_target

FEBRUARY = (dt.date(2024, 2, 1), dt.date(2024, 2, 28))


def _rows(spark, *days):
    return spark.createDataFrame([(day, "neutral", "A1", "fund", 0.1, None) for day in days], SINK_SCHEMA)


def _publish(spark, rows, target, dates=None):
    profiles = spark.createDataFrame([("neutral", 0.8)], "profile string, ratio double")
    return sorted(r.dt for r in publish_to(spark, rows, target, profiles, dates).inserted.collect())


def test_a_load_opens_only_its_months(spark):
    target = f"{run_folder(spark, 'test-months')}/portfolio"
    assert read_target(spark, target, SINK_SCHEMA).count() == 0
    assert len(_publish(spark, _rows(spark, "20240131", "20240201", "20240301"), target)) == 3
    february = read_target(spark, target, SINK_SCHEMA, FEBRUARY)
    assert [r.dt for r in february.collect()] == ["20240201"] and february.columns == ["dt", "mp_type", "code", "kn", "rtn_d", "wei_d"]
    files = {name.split("month=")[1][:6] for name in february.selectExpr("_metadata.file_path").distinct().toPandas()["file_path"]}
    assert files == {"202402"}
    plan = february._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan
    assert _publish(spark, _rows(spark, "20240201", "20240202"), target, FEBRUARY) == ["20240202"]
    assert _publish(spark, _rows(spark, "20240131", "20240202"), target) == []


def test_a_target_without_months_stays_as_it_is(spark):
    target = f"{run_folder(spark, 'test-plain')}/portfolio"
    write_table(_rows(spark, "20240131", "20240201"), target)
    assert _publish(spark, _rows(spark, "20240201", "20240202"), target, FEBRUARY) == ["20240202"]
    assert sorted(r.dt for r in spark.read.parquet(target).collect()) == ["20240131", "20240201", "20240202"]
