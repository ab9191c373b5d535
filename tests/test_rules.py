"""Hand-built cases that pin the allocation rule: worked example and edge cases."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from glidepath.functions.normal import normal_cdf, normal_cdf_py
from glidepath.functions.strategy import exposure_text, rebalance_signal
from glidepath.operators.series import rolling_high, simple_returns
from glidepath.operators.signals import index_signals
from glidepath.params import StrategyParams
from glidepath.plans.backtest import run_backtest

D0 = dt.date(2024, 1, 1)
SMALL = StrategyParams(window=3)


def day(i):
    return D0 + dt.timedelta(days=i)


def series(spark, closes, market="M"):
    rows = [(market, day(i), None if c is None else float(c)) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "market string, trade_date date, close double")


def universe(spark, market="M"):
    return spark.createDataFrame(
        [("I1" + market, "AEQ" + market, "EQ", "equity", market), ("I2" + market, "ABD" + market, "BD", "bond", market)],
        "isin string, code string, label string, sleeve string, market string",
    )


def assets(spark, eq, bd, market="M", days=None):
    days = days or list(range(len(eq)))
    rows = []
    for i, e, b in zip(days, eq, bd):
        rows.append(("AEQ" + market, day(i), None if e is None else float(e)))
        rows.append(("ABD" + market, day(i), None if b is None else float(b)))
    return spark.createDataFrame(rows, "code string, trade_date date, close double")


def profiles(spark, ratio=0.8):
    return spark.createDataFrame([("neutral", ratio)], "profile string, ratio double")


INDEX = [100, 99, 100, 101, 102, 92, 92.2, 97]
BOND = [100.00, 100.01, 100.02, 100.03, 100.04, 100.05, 100.06, 100.07]
# Expected rows of the worked example: strike, target, drifted, signal, held, portfolio_ret, growth, benchmark.
EXPECTED = [
    (120.00, 0.64649425, 0.00000000, 1, 0.64649425, 0.00000000, 1.00000000, 1.000),
    (118.80, 0.64649425, 0.64002931, 0, 0.64002931, -0.00507144, 0.99492856, 0.990),
    (120.00, 0.64649425, 0.65302450, 0, 0.65302450, 0.00532472, 1.00022628, 1.000),
    (121.20, 0.64649425, 0.65295920, 0, 0.65295920, 0.00527143, 1.00549890, 1.010),
    (122.40, 0.64649425, 0.65289519, 0, 0.65289519, 0.00521920, 1.01074680, 1.020),
    (122.40, 0.75285728, 0.58311246, 1, 0.75285728, -0.05900787, 0.95110478, 0.920),
    (122.40, 0.75080793, 0.75449392, 0, 0.75449392, 0.00135178, 0.95239047, 0.922),
    (116.40, 0.64649425, 0.78989555, 1, 0.64649425, 0.02697383, 0.97808008, 0.970),
]


def run_example(spark, idx_df=None, asset_df=None, uni=None):
    idx_df = idx_df if idx_df is not None else series(spark, INDEX)
    asset_df = asset_df if asset_df is not None else assets(spark, [c / 2 for c in INDEX], BOND)
    uni = uni if uni is not None else universe(spark)
    return run_backtest(idx_df, asset_df, uni, profiles(spark), SMALL)


def test_worked_example(spark):
    res = run_example(spark)
    sig = res.signals.orderBy("trade_date").collect()
    perf = res.performance.orderBy("trade_date").collect()
    assert len(sig) == len(perf) == 8
    for s, p, e in zip(sig, perf, EXPECTED):
        got = (s.strike, s.target, s.drifted, s.signal, s.held, p.portfolio_ret, p.growth, p.benchmark_growth)
        for g, x in zip(got, e):
            assert math.isclose(g, x, abs_tol=1e-8), (s, p, e)


def test_shuffled_rows_and_second_market_change_nothing(spark):
    base = {r.trade_date: r for r in run_example(spark).performance.collect()}
    idx = series(spark, INDEX).unionByName(series(spark, [50, 60, 55, 40], "N"))
    ast = assets(spark, [c / 2 for c in INDEX], BOND).unionByName(assets(spark, [1, 2, 3, 4], [5, 5, 5, 5], "N"))
    uni = universe(spark).unionByName(universe(spark, "N"))
    res = run_example(spark, idx.orderBy(F.rand(7)), ast.orderBy(F.rand(3)), uni)
    got = {r.trade_date: r for r in res.performance.where("market = 'M'").collect()}
    assert got.keys() == base.keys()
    for k in base:
        assert math.isclose(got[k].growth, base[k].growth, abs_tol=1e-12)


def test_rolling_high_needs_all_rows(spark):
    closes = [1000.0 - i for i in range(251)]
    df = series(spark, closes).withColumn("peak", rolling_high("close", ["market"], 250))
    peaks = [r.peak for r in df.orderBy("trade_date").collect()]
    assert all(p is None for p in peaks[:249])
    assert peaks[249] == 1000.0
    assert peaks[250] == 999.0


def test_band_is_strict(spark):
    row = spark.range(1).select(rebalance_signal(F.lit(0.75), F.lit(0.5), 0.25).alias("s")).first()
    assert row.s == 0


def test_deep_fall_passes_full_exposure(spark):
    idx = series(spark, [100, 100, 45, 45.3])
    ast = assets(spark, [1, 1, 1, 1], [1, 1, 1, 1])
    res = run_backtest(idx, ast, universe(spark), profiles(spark, 1.0), SMALL)
    last = res.performance.orderBy(F.col("trade_date").desc()).first()
    assert last.exposure > 1
    bond = res.positions.where("sleeve = 'bond'").orderBy(F.col("trade_date").desc()).first()
    assert bond.weight < 0


def test_fund_date_missing_from_index(spark):
    idx = series(spark, [100, None, 101]).where("trade_date <> date'2024-01-02'")
    ast = assets(spark, [10, 11, 12], [20, 20, 21])
    res = run_backtest(idx, ast, universe(spark), profiles(spark), SMALL)
    perf = res.performance.orderBy("trade_date").collect()
    assert len(perf) == 3
    gap = perf[1]
    assert gap.exposure is None and gap.benchmark_growth is None
    assert gap.portfolio_ret == 0.0 and gap.growth == perf[0].growth
    weights = [r.weight for r in res.positions.where("trade_date = date'2024-01-02'").collect()]
    assert weights == [None, None]


def test_index_only_date_gives_no_row_but_feeds_benchmark(spark):
    idx = series(spark, [100, 110, 121])
    ast = assets(spark, [1, 1], [1, 1], days=[0, 2])
    res = run_backtest(idx, ast, universe(spark), profiles(spark), SMALL)
    perf = res.performance.orderBy("trade_date").collect()
    assert [r.trade_date for r in perf] == [day(0), day(2)]
    assert math.isclose(perf[1].benchmark_growth, 1.21, abs_tol=1e-12)


def test_gap_catches_up_in_one_step(spark):
    df = series(spark, [None, 100, None, 110])
    rets = [r.ret for r in simple_returns(df, ["market"]).orderBy("trade_date").collect()]
    assert rets == [0.0, 0.0, 0.0, pytest.approx(0.1)]


def test_missing_index_close(spark):
    sig = index_signals(series(spark, [100, 100, 100, None, 100]), SMALL).orderBy("trade_date").collect()
    prev, miss, nxt = sig[2], sig[3], sig[4]
    assert miss.target is None and miss.strike is None and miss.signal == 0
    assert math.isclose(miss.held, prev.target, abs_tol=1e-15)
    assert nxt.drifted == 0.0 and nxt.signal == 1


def test_normal_cdf_matches_erfc(spark):
    xs = [i / 10 for i in range(-100, 101)] + [-37.5, -20.0, 7.5, 8.0, 38.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double").select("x", normal_cdf(F.col("x")).alias("p"))
    for r in df.collect():
        exact = 0.5 * math.erfc(-r.x / math.sqrt(2))
        assert abs(r.p - exact) < 1e-15, r
        assert abs(normal_cdf_py(r.x) - r.p) < 1e-16


def test_target_floor_values(spark):
    # close / peak ratios and their default targets
    table = {1.0: 0.6464942543, 0.95: 0.7015278382, 0.9: 0.7549020034, 0.8: 0.8510989558, 0.7: 0.9249632620, 0.5: 0.9927057901}
    p = StrategyParams()
    for ratio, expected in table.items():
        d1 = (math.log(ratio / 1.2) + p.vol**2 / 2 * p.years) / (p.vol * math.sqrt(p.years))
        assert math.isclose(1 - normal_cdf_py(d1), expected, abs_tol=1e-10)


def test_exposure_text(spark):
    df = spark.createDataFrame([(0.646494,), (1.03,), (None,), (0.00005,)], "e double")
    got = [r.t for r in df.select(exposure_text(F.col("e")).alias("t")).collect()]
    assert got == ["64.65%", "103.00%", None, "0.00%"]
