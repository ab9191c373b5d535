"""Plan checks and properties of the rule."""

import math

import pytest
from pyspark.sql import functions as F

from glidepath.operators.signals import index_signals
from glidepath.plans import daily, intraday, publishing, reports
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        daily.index_signals,
        daily.profile_exposure,
        daily.backtest_positions,
        daily.simple_returns,
        intraday.intraday_positions,
        publishing.unpublished_rows,
        reports.wide_report,
    ],
)
def test_plans_stay_in_the_jvm_and_partitioned(spark, sf001, job):
    plan = physical(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # Only the risk-profile table, gathered into one array for the subquery, meets in one partition.
    lines = plan.splitlines()
    gathered = [lines[i + 1] for i, line in enumerate(lines) if "SinglePartition" in line]
    assert all("partial_collect_list(struct(profile" in below for below in gathered)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = physical(daily.index_history(spark, sf001, code="00011", start="20240101"))
    assert "PushedFilters: [IsNotNull(scode), IsNotNull(td), EqualTo(scode,00011), GreaterThan(td,20240101)]" in plan


def test_weights_sum_to_one(spark, sf001):
    pos = daily.backtest_positions(spark, sf001)
    sums = pos.where("weight is not null").groupBy("market", "profile", "trade_date").agg(F.sum("weight").alias("s"))
    bad = sums.where(F.abs(F.col("s") - 1) > 1e-12).count()
    assert bad == 0 and sums.count() > 0


def test_held_within_band_of_target(spark, sf001):
    sig = daily.index_signals(spark, sf001).where("target is not null")
    assert sig.where(F.abs(F.col("held") - F.col("target")) > 0.01 + 1e-15).count() == 0


def test_scaling_prices_leaves_d1_unchanged(spark, sf001):
    t = load_raw(spark, sf001)
    s = B.index_series(t.index_bars, t.markets)
    base = {r.trade_date: r.d1 for r in index_signals(s).collect()}
    scaled = {r.trade_date: r.d1 for r in index_signals(s.withColumn("close", F.col("close") * 7.0)).collect()}
    assert base.keys() == scaled.keys()
    for k, v in base.items():
        assert (v is None and scaled[k] is None) or math.isclose(v, scaled[k], abs_tol=1e-12)
