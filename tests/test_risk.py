"""Risk studies against exact answers on the same rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from glidepath.plans import daily, risk
from glidepath.session import run_folder

DAY = dt.date(2020, 1, 1)


def within(value, returns, p, allowed=0.002):
    return np.mean(returns < value) <= p + allowed and np.mean(returns <= value) >= p - allowed


def test_loss_quantiles(spark, odd):
    path = run_folder(spark, "test-summaries")
    got = risk.loss_quantiles(spark, odd, path).toPandas()
    perf = daily.backtest(spark, odd).toPandas()
    perf["day"] = perf.trade_date.astype(str)
    assert len(got) == perf.profile.nunique() * (perf.day.nunique() + perf.day.str[:4].nunique() + 1)
    for r in got.itertuples():
        own = perf[perf.profile == r.profile]
        own = own if r.period == "all" else own[own.day.str.startswith(r.period)]
        assert r.n == len(own) and r.ret_01 <= r.ret_05 <= r.ret_50
        assert all(within(getattr(r, name), own.portfolio_ret.to_numpy(), p) for name, p in risk.LOSS_POINTS.items())
    some = risk.loss_between(spark.read.parquet(path), dt.date(2019, 3, 1), dt.date(2020, 6, 30)).where("profile = 'neutral'").first()
    own = perf[(perf.profile == "neutral") & perf.day.between("2019-03-01", "2020-06-30")].portfolio_ret.to_numpy()
    assert some.n == len(own) and within(some.ret_05, own, 0.05)


def test_combined_summaries_of_many_returns(spark):
    # 200 days of 2000 returns each, rising from day to day.
    rows = spark.range(400_000).select(
        F.lit("p").alias("profile"), F.date_add(F.lit(DAY), (F.col("id") / 2000).cast("int")).alias("trade_date"), (F.col("id") * F.lit(1.0)).alias("portfolio_ret")
    )
    merged = risk.quantiles_of(risk.return_summaries(rows)).first()
    assert merged.n == 400_000
    assert all(abs(merged[name] / 400_000 - p) < 0.002 for name, p in risk.LOSS_POINTS.items())


def account(returns, name="m"):
    return [(name, "p", DAY + dt.timedelta(i), float(r)) for i, r in enumerate([0.0, *returns])]


def test_growth_bands(spark):
    returns = np.random.default_rng(3).normal(0.0005, 0.01, 400)
    rows = [*account(returns), *account([0.01], "one"), *account([], "none"), *account([-0.5] * 3, "lost")]
    table = spark.createDataFrame(rows, "market string, profile string, trade_date date, ret double")
    got = {r.market: r for r in risk.growth_bands_of(table).collect()}
    assert set(got) == {"m", "one", "lost"}
    assert (got["one"].low, got["one"].loss_chance) == (pytest.approx(1.01**250), 0.0) and got["lost"].loss_chance == 1.0
    # Futures drawn one by one.
    draws, other = np.random.default_rng(99), []
    for _ in range(4000):
        other.append(np.prod([1 + returns[(s + k) % 400] for s in draws.integers(0, 400, 10) for k in range(25)]))
    other = np.array(other)
    assert all(within(getattr(got["m"], name), other, p, 0.03) for name, p in risk.BANDS.items())
    assert got["m"].loss_chance == pytest.approx(np.mean(other < 1), abs=0.03)
    again = {r.market: r for r in risk.growth_bands_of(table.orderBy(F.desc("ret")).repartition(5)).collect()}
    assert again == got
    assert {r.market: r for r in risk.growth_bands_of(table, seed=2).collect()}["m"] != got["m"]


def run_cost(r, a, b):
    return (b - a) * np.log(max(np.var(r[a:b]), 1e-10)) + 2 * np.log(len(r))


def plain_division(r):
    """The least cost and the fewest runs that reach it, from all divisions up to each place."""
    best = {0: (0.0, 0)}
    for end in range(20, len(r) + 1):
        found = [(best[a][0] + run_cost(r, a, end), best[a][1] + 1) for a in best if end - a >= 20]
        least = min(c for c, _ in found)
        best[end] = least, min(n for c, n in found if c <= least + 1e-9 * abs(least))
    return best[len(r)]


@pytest.mark.parametrize("flat", [False, True])
@pytest.mark.parametrize("seed", range(4))
def test_least_cost_runs(seed, flat):
    rng = np.random.default_rng(seed)
    r = np.concatenate([rng.normal(0, rng.choice([0.002, 0.01, 0.03]), rng.integers(5, 90)) for _ in range(6)])
    if flat:
        r[30:80] = 0.0
    edges = risk.least_cost_runs(r)
    assert edges[0] == 0 and edges[-1] == len(r) and min(np.diff(edges)) >= 20
    assert (sum(run_cost(r, a, b) for a, b in zip(edges, edges[1:])), len(edges) - 1) == (pytest.approx(plain_division(r)[0], rel=1e-9), plain_division(r)[1])


def test_regimes_cover_every_return_once(spark):
    rng = np.random.default_rng(1)
    closes = 100 * np.cumprod(1 + np.concatenate([rng.normal(0, 0.003, 150), rng.normal(0, 0.03, 150)]))
    rows = [("a", DAY + dt.timedelta(i), None if i % 50 == 7 else float(c)) for i, c in enumerate(closes)] + [("short", DAY + dt.timedelta(i), 1.0 + i) for i in range(20)]
    series = spark.createDataFrame(rows, "market string, trade_date date, close double")
    got = risk.regimes(series).orderBy("start_date").collect()
    assert {r.market for r in got} == {"a"} and len(got) == 2 and sum(r.dates for r in got) == 293
    assert got[0].volatility < 0.1 < 0.3 < got[1].volatility and got[0].end_date < got[1].start_date
    usable = [c for _, _, c in rows[:300] if c]
    assert (1 + got[0].ret) * (1 + got[1].ret) == pytest.approx(usable[-1] / usable[0])
    scaled = risk.regimes(series.withColumn("close", F.col("close") * 8)).orderBy("start_date").collect()
    assert [(r.start_date, r.dates) for r in scaled] == [(r.start_date, r.dates) for r in got]
