"""Studies, quote days and published-table reports against hand-made rows and plain recomputation."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from glidepath.operators.signals import index_signals
from glidepath.params import StrategyParams
from glidepath.plans import daily, quote_days, studies
from glidepath.plans.published import reconcile
from glidepath.plans.publishing import scheduled_publishing
from glidepath.session import run_folder
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw

DAY = [dt.date(2024, 1, d) for d in range(1, 6)]


def test_account_earns_only_later_returns(spark):
    # Two funds; the third date has no weights, so its returns pile up until the fourth.
    weights = {0: (0.5, 0.5), 1: (0.6, 0.4), 2: (None, None), 3: (0.2, 0.8)}
    returns = {0: (0.5, 0.5), 1: (0.1, 0.0), 2: (0.1, 0.0), 3: (0.0, -0.5)}
    rows = [("M", "p", DAY[i], code, returns[i][k], weights[i][k]) for i in range(4) for k, code in enumerate("XY")]
    positions = spark.createDataFrame(rows, "market string, profile string, trade_date date, code string, asset_ret double, weight double")
    got = {(r.trade_date, r.code): (r.trade, r.factor) for r in studies.account_trades(positions).collect()}
    assert len(got) == 6
    assert got[DAY[0], "X"] == (0.5, None)
    assert got[DAY[1], "X"] == pytest.approx((0.6 - 0.55 / 1.05, 1.05))
    factor = 0.6 * 1.1 + 0.4 * 0.5
    assert got[DAY[3], "X"] == pytest.approx((0.2 - 0.66 / factor, factor))
    assert got[DAY[3], "Y"] == pytest.approx((0.8 - 0.2 / factor, factor))


def test_drawdown_counts_the_start(spark):
    perf = spark.createDataFrame(
        [("M", "p", DAY[0], 0.5, -0.1), ("M", "p", DAY[1], None, 0.5), ("M", "p", dt.date(2025, 1, 1), 0.7, -0.2)],
        "market string, profile string, trade_date date, exposure double, portfolio_ret double",
    )
    signals = spark.createDataFrame([("M", DAY[2], 0.25)], "market string, trade_date date, index_ret double")
    got = {r.period: r for r in studies.period_performance(perf, signals).collect()}
    assert got["2024"].max_drawdown == pytest.approx(0.1) and got["2024"].mean_exposure == 0.5
    assert got["2025"].max_drawdown == pytest.approx(0.2) and got["2025"].volatility is None
    assert got["2025"].benchmark_ret is None and got["all"].benchmark_ret == pytest.approx(0.25)
    assert got["all"].dates == 3 and got["all"].ret == pytest.approx(0.9 * 1.5 * 0.8 - 1)


@pytest.mark.parametrize("vol, markup, band", [(0.15, 1.2, 0.01), (0.2, 1.1, 0.02)])
def test_grid_point_equals_own_backtest(spark, odd, vol, markup, band):
    grid = studies.strategy_grid(spark, odd, (0.15, vol, 0.15), (markup,), (band, 0.005))
    rows = {r.profile: r for r in grid.where((F.col("vol") == vol) & (F.col("band") == band)).collect()}
    res = daily._backtest(spark, odd, StrategyParams(vol=vol, markup=markup, band=band))
    rebalances = res.signals.where("signal = 1").count()
    perf = res.performance.toPandas().sort_values("trade_date")
    assert set(rows) == set(perf.profile)
    for profile, p in perf.groupby("profile"):
        height = p.growth.cummax().clip(lower=1.0)
        assert rows[profile].growth == pytest.approx(p.growth.iloc[-1], rel=1e-9)
        assert rows[profile].max_drawdown == pytest.approx((1 - p.growth / height).max(), rel=1e-9)
        assert rows[profile].rebalances == rebalances


def test_every_round_is_history_plus_one_bar(spark, odd):
    t = load_raw(spark, odd)
    history = B.index_series(t.index_bars, t.markets).cache()
    got = quote_days.intraday_exposure_path(spark, odd).where("profile = 'aggressive'").toPandas()
    assert not got.duplicated(["market", "round_start"]).any() and (got.round_start.dt.second % 5 == 0).all()
    for r in got.sample(3, random_state=1).itertuples():
        day = r.round_start.date()
        bar = spark.createDataFrame([(r.market, day, r.close)], "market string, trade_date date, close double")
        row = index_signals(history.unionByName(bar)).where(F.col("trade_date") == F.lit(day)).first()
        assert (row.signal, pytest.approx(row.held, rel=1e-12)) == (r.signal, r.exposure)
    history.unpersist()


def test_rounds_skip_stored_dates_and_unusable_quotes(spark):
    ticks = [
        (1, "20240104100001000", "f", 10.0),
        (2, "20240104100004999", "f", 11.0),
        (2, "20240104100004999", "f", 11.0),
        (3, "20240104100004000", "f", 12.0),
        (4, "20240104100006000", "f", float("nan")),
        (5, "20240104100006000", "other", 5.0),
        (6, "20240102100000000", "f", 9.0),
    ]
    ticks = spark.createDataFrame(ticks, "seq bigint, rms_dtm string, feed_code string, cur_p double")
    markets = spark.createDataFrame([("M", "f")], "market string, feed_code string")
    history = spark.createDataFrame([("M", DAY[0], 10.0), ("M", DAY[1], None)], "market string, trade_date date, close double")
    profiles = spark.createDataFrame([("p", 1.0)], "profile string, ratio double")
    got = quote_days.exposure_path(quote_days.index_rounds(ticks, markets), history, profiles).collect()
    # Milliseconds don't count, so of two quotes in one second the greater seq is the newer.
    assert [(r.round_start, r.close) for r in got] == [(dt.datetime(2024, 1, 4, 10), 12.0)]


def test_closed_quote_days_are_appended_once(spark, odd):
    t = load_raw(spark, odd)
    history = run_folder(spark, "test-history")
    t.index_bars.write.parquet(f"{history}/index_bars.parquet")
    t.asset_bars.write.parquet(f"{history}/asset_bars.parquet")
    new = quote_days.close_quote_days(spark, odd, history)
    n = new.count()
    grown = load_raw(spark, history)
    assert n > 0
    assert grown.index_bars.count() + grown.asset_bars.count() == t.index_bars.count() + t.asset_bars.count() + n
    assert quote_days.close_quote_days(spark, odd, history).count() == 0


def test_scheduled_runs_keep_first_values_and_report_counts(spark, odd):
    runs = [dt.date(2024, 11, 30), dt.date(2024, 12, 31), dt.date(2024, 12, 31)]
    target = f"{run_folder(spark, 'test-scheduled')}/model_portfolio"
    table = scheduled_publishing(spark, odd, runs, target_path=target).toPandas()
    assert not table.duplicated(["dt", "mp_type", "code"]).any()
    second = table[table.as_of == runs[1]]
    assert second.dt.min() > "20241130" and len(second)
    own = daily._backtest(spark, odd, as_of=runs[1], days=500).positions.where("trade_date > '2024-11-30'").toPandas()
    own["dt"] = [d.strftime("%Y%m%d") for d in own.trade_date]
    both = second.merge(own, left_on=["dt", "mp_type", "code"], right_on=["dt", "profile", "code"])
    assert len(both) == len(second) == len(own)
    assert both.rtn_d.to_numpy() == pytest.approx(both.asset_ret.to_numpy(), nan_ok=True)
    assert both.wei_d.to_numpy() == pytest.approx(both.weight.to_numpy(), nan_ok=True)
    counts = spark.read.parquet(f"{target}_counts").groupBy("load", "as_of").agg(F.sum("inserted").alias("n"), F.count("*").alias("rows"))
    assert sorted((r.as_of, r.n, r.rows) for r in counts.collect()) == [
        (runs[0], len(table) - len(second), 3), (runs[1], 0, 3), (runs[1], len(second), 3)
    ]


def test_audit_names_what_differs(spark):
    position = "market string, profile string, trade_date date, code string, name string, sleeve string, asset_ret double, weight double"
    fresh = [("M", "p", DAY[i], "A1", "n", "bond", 0.1, None if i == 4 else 0.5) for i in range(5)]
    held = [
        ("20240101", 0.1 + 5e-7, 0.5, "same"),
        ("20240102", 0.2, 0.5, "return"),
        ("20240103", 0.1, None, "weight"),
        ("20240104", None, 0.6, "both"),
        ("20240105", 0.1, float("nan"), "same"),
        ("20240106", 0.1, 0.5, "orphan"),
    ]
    rows = [(d, "p", "A1", "other name", r, w) for d, r, w, _ in held]
    published = spark.createDataFrame(rows, "dt string, mp_type string, code string, kn string, rtn_d double, wei_d double")
    got = reconcile(published, spark.createDataFrame(fresh, position)).orderBy("dt").collect()
    assert [r.status for r in got] == [s for *_, s in held]
    assert got[4].wei_d is None
