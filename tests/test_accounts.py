"""Accounts that live by the rule, against plain loops over the same rows."""

import math

import pytest

from glidepath.operators.recursion import walk_band
from glidepath.plans import accounts, daily
from glidepath.sources import bars as B
from glidepath.sources.tables import load_raw, read_table


def test_drift_runs_on_from_what_was_held():
    signals, held = walk_band([0.7, 0.705, None, 0.75, 0.751], [0.0, 0.01, 0.1, -0.2, 0.2], 0.01)
    assert signals == [1, 0, 0, 1, 1]
    assert held == pytest.approx([0.7, 0.707, 0.7777, 0.75, 0.751])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_recursive_backtest(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    held = {}
    for market, rows in daily.index_signals(spark, data_dir).toPandas().sort_values("trade_date").groupby("market"):
        last = 0.0
        for i, r in enumerate(rows.itertuples()):
            drifted = last * (1 + r.index_ret) if i else 0.0
            signal = not math.isnan(r.target) and abs(r.target - drifted) > 0.01
            last = r.target if signal else drifted
            held[market, r.trade_date] = int(signal), last
    ratio = dict(read_table(spark, data_dir, "risk_profiles").collect())
    want = {}
    for key, funds in daily.backtest_positions(spark, data_dir).toPandas().groupby(["market", "profile", "trade_date"]):
        signal, weight = held.get((key[0], key[2]), (None, None))
        sleeve = funds.groupby("sleeve").asset_ret.mean()
        exposure = None if weight is None else weight * ratio[key[1]]
        want[key] = signal, exposure, 0.0 if weight is None else exposure * sleeve.get("equity", 0.0) + (1 - exposure) * sleeve.get("bond", 0.0)
    got = {(r[0], r[1], r[2]): r for r in accounts.recursive_backtest(spark, data_dir).collect()}
    assert set(got) == set(want)
    growth = {}
    for key in sorted(want):
        signal, exposure, ret = want[key]
        growth[key[:2]] = growth.get(key[:2], 1.0) * (1 + ret)
        assert got[key].signal == signal and got[key].exposure == (exposure if exposure is None else pytest.approx(exposure, rel=1e-12))
        assert got[key].portfolio_ret == pytest.approx(ret, abs=1e-12) and got[key].growth == pytest.approx(growth[key[:2]], rel=1e-9)


def plain_shares(value, funds):
    """funds: (code, price, weight), in the order of code."""
    shares = [math.floor(value * w / p) if p and w is not None else 0 for _, p, w in funds]
    rest = [value * w / p - n if p and w is not None else 0.0 for n, (_, p, w) in zip(shares, funds)]
    left = value - sum(n * p for n, (_, p, _) in zip(shares, funds) if p)
    for i in sorted(range(len(funds)), key=lambda i: (-rest[i], funds[i][0])):
        if funds[i][1] and funds[i][1] <= left:
            shares[i], left = shares[i] + 1, left - funds[i][1]
    return shares


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_account_orders(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    positions = daily.backtest_positions(spark, data_dir).toPandas()
    t = load_raw(spark, data_dir)
    closes = B.asset_series(t.asset_bars).where("close IS NOT NULL").toPandas().sort_values("trade_date")
    markets = sorted(r.market for r in t.markets.collect())
    funds, dates = {}, {}
    for market in markets:
        own = positions[(positions.market == market) & positions.weight.notna()]
        days = sorted(own.trade_date.unique())
        dates[market] = ([days[-21]] if len(days) > 20 else []) + days[-1:]
        for profile in accounts.PROFILE_ORDER:
            for day in dates[market]:
                rows = own[(own.profile == profile) & (own.trade_date == day)].sort_values("code")
                weights = rows.weight.clip(lower=0)
                prices = [closes[(closes.code == c) & (closes.trade_date <= day)].close.tolist()[-1:] for c in rows.code]
                funds[market, profile, day] = [(c, p[0] if p else None, w) for c, p, w in zip(rows.code, prices, weights / weights.sum())]
    want = {}
    for c in read_table(spark, data_dir, "customer").collect():
        if c.c_acctbal is None or not 0 < c.c_acctbal < math.inf:
            continue
        market, profile = markets[c.c_custkey % len(markets)], accounts.PROFILE_ORDER[c.c_custkey // len(markets) % 3]
        cash, held = 10_000 * float(c.c_acctbal), None
        for day in dates[market]:
            at = funds[market, profile, day]
            value = cash + sum(n * p for n, (_, p, _) in zip(held or [], at) if p)
            before, held = held or [0] * len(at), plain_shares(value, at)
            cash = value - sum(n * p for n, (_, p, _) in zip(held, at) if p)
        for (code, price, _), old, new in zip(at, before, held):
            want[c.c_custkey, code] = market, profile, day, price, old, new, new - old
    got = {(r.account, r.code): (r.market, r.profile, r.trade_date, r.price, r.held, r.target, r.order_shares) for r in accounts.account_orders(spark, data_dir).collect()}
    assert got == want and want


def test_remainders_decide_who_gets_one_more(spark):
    rows = [(100.0, [("a", 30.0, 0.5), ("b", 30.0, 0.5), ("c", None, 0.0)]), (95.0, [("a", 40.0, 0.5), ("b", 10.0, 0.5)]), (5.0, [("a", 10.0, 1.0)]), (50.0, [("a", None, 1.0)])]
    table = spark.createDataFrame(rows, "value double, funds array<struct<code string, price double, weight double>>")
    got = table.select("value", accounts.whole_shares(table.value, table.funds).alias("shares")).toPandas()
    assert [list(s) for s in got.shares] == [plain_shares(v, f) for v, f in rows] == [[2, 1, 0], [1, 5], [0], [0]]
