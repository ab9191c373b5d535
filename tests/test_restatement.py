"""Corrected bars change the positions they affect and no others."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glidepath.plans import restatement
from glidepath.plans.backtest import run_backtest
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw
from glidepath.sources.versions import current_rows, next_version, store_version


def test_newest_version_of_each_row(spark):
    path, schema = run_folder(spark, "test-versions"), "k string, v int"
    store_version(spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", None)], schema), path)
    assert sorted(map(tuple, current_rows(spark, path, ["k"]).collect()), key=str) == [("a", 1), ("a", 1), ("b", 2), ("c", None)]
    assert "Join" not in current_rows(spark, path, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    store_version(spark.createDataFrame([("a", 5), ("b", 6)], schema), path, 1)
    store_version(spark.createDataFrame([("b", None), ("c", 7)], schema), path, 2)
    store_version(spark.createDataFrame([], schema), path, 3)
    assert sorted(map(tuple, current_rows(spark, path, ["k"]).collect())) == [("a", 5), ("b", None), ("c", 7)]
    assert next_version(spark, path) == 4


def test_changed_positions_with_nulls_and_repeats(spark):
    days = [dt.date(2024, 1, d) for d in (2, 3, 4)]
    rows = [("M", "p", d, code, code, sleeve, 0.1, 0.25) for d in days for code, sleeve in (("A", "equity"), ("B", "bond"), ("X", "bond"))]
    rows += [rows[0], ("M", "p", days[0], None, None, "bond", 0.1, 0.25), ("M", None, days[0], "A", "A", "equity", 0.1, 0.25)]
    positions = spark.createDataFrame(rows, "market string, profile string, trade_date date, code string, name string, sleeve string, asset_ret double, weight double")
    weights = spark.createDataFrame([("M", days[0], 0.5), ("M", days[1], None), ("N", days[2], 0.5)], "market string, trade_date date, held_new double")
    returns = spark.createDataFrame([("M", "B", days[1], 0.2), ("M", "B", days[2], 0.3), ("M", "A", days[2], 0.1)], "market string, code string, trade_date date, asset_ret_new double")
    universe = spark.createDataFrame([("M", "A", 1), ("M", "B", 1), ("M", "B", 1)], "market string, code string, funds int")
    profiles = spark.createDataFrame([("p", 1.0)], "profile string, ratio double")
    got = restatement.changed_positions(positions, weights, returns, universe, profiles)
    moved = sorted((r.trade_date.day, r.code, r.asset_ret_new, r.weight_new) for r in got.where("code = 'B'").collect())
    assert [(r.trade_date.day, r.weight_new) for r in got.where("code != 'B'").orderBy("trade_date").collect()] == [(2, 0.5), (2, 0.5), (3, None)]
    assert moved == [(2, "B", 0.1, 0.5)] * 2 + [(3, "B", 0.2, None)] * 2 + [(4, "B", 0.3, 0.25)] * 2


@pytest.fixture(scope="module")
def store(spark, odd):
    path = run_folder(spark, "test-restatement")
    restatement.store_history(load_raw(spark, odd), path)
    return path


def test_restated_positions_equal_a_full_backtest(spark, odd, store):
    t = load_raw(spark, odd)
    middle = F.col("td").between("20180601", "20180605")
    index = t.index_bars.where(middle).withColumn("close_p", F.when(F.col("td") != "20180604", F.col("close_p") * 1.3))
    funds = t.asset_bars.where(middle).withColumn("close_ap", F.col("close_ap") * 0.9)
    unknown = funds.limit(1).withColumn("td", F.lit("20180602"))
    old = spark.read.parquet(f"{store}/positions/version=0")
    changes = restatement.restate(spark, store, index, funds.union(unknown), t)
    bars = {name: current_rows(spark, f"{store}/{name}", keys) for name, keys in restatement.BAR_KEYS.items()}
    assert bars["asset_bars"].count() <= t.asset_bars.count()
    new = run_backtest(B.index_series(bars["index_bars"], t.markets), B.asset_series(bars["asset_bars"], distinct=False), t.fund_universe, t.risk_profiles).positions
    values = lambda df: {(r.market, r.profile, r.trade_date, r.code): (r.asset_ret, r.weight) for r in df.collect()}
    before, after, stored = values(old), values(new), values(current_rows(spark, f"{store}/positions", restatement.POSITION_KEYS))
    far = lambda a, b: (a is None) != (b is None) or a is not None and abs(a - b) > 1e-9
    want = {k: (*before[k], *after[k]) for k in before if any(far(a, b) for a, b in zip(before[k], after[k]))}
    got = {(r.market, r.profile, r.trade_date, r.code): (r.asset_ret_old, r.weight_old, r.asset_ret_new, r.weight_new) for r in changes.collect()}
    assert set(got) == set(want) and 0 < len(want) < len(before)
    assert all(not far(a, b) for k in got for a, b in zip(got[k], want[k]))
    assert set(stored) == set(after) and not any(far(a, b) for k in after for a, b in zip(stored[k], after[k]))
    assert restatement.restate(spark, store, index, funds, t).count() == 0
