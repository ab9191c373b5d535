"""Similar declines against a comparison with every run, on made-up closes."""

import datetime as dt

import numpy as np
import pytest

from glidepath.plans.declines import similar_declines

DAY = dt.date(2020, 1, 1)


def every_run(table):
    """All matches by plain search: {market: [(match_market, start, end, distance, ret_after)]}."""
    depths = {m: [c / max(closes[i - 249 : i + 1]) if i >= 249 else None for i, (_, c) in enumerate(days)] for m, days in table.items() for closes in [[c for _, c in days]]}
    found = {}
    for market, own in depths.items():
        if len(own) < 309:
            continue
        runs = []
        for other, days in table.items():
            for s in range(249, len(days) - 119):
                distance = np.sqrt(np.mean((np.array(depths[other][s : s + 60]) - np.array(own[-60:])) ** 2))
                runs.append((distance, other, s))
        taken = []
        for distance, other, s in sorted(runs):
            if len(taken) < 5 and all(o != other or abs(s - p) >= 60 for _, o, p in taken):
                taken.append((distance, other, s))
        found[market] = [(o, table[o][s][0], table[o][s + 59][0], d, table[o][s + 119][1] / table[o][s + 59][1] - 1) for d, o, s in taken]
    return found


@pytest.mark.parametrize("blocks", [1, 3])
def test_similar_declines(spark, blocks):
    generator = np.random.default_rng(7)
    walk = lambda n: np.exp(np.cumsum(generator.normal(0, 0.01, n)))
    series = {"a": walk(900), "b": walk(700), "short": walk(308), "no run": walk(330), "rising": 1.01 ** np.arange(500)}
    # Equal histories tie.
    series["c"] = series["b"]
    rows = [(m, DAY + dt.timedelta(i), None if i % 97 == 5 else float(c)) for m, closes in series.items() for i, c in enumerate(closes)]
    table = {}
    for m, day, close in rows:
        if close is not None:
            table.setdefault(m, []).append((day, close))
    want = every_run(table)
    got = {}
    for r in similar_declines(spark.createDataFrame(rows[::-1], "market string, trade_date date, close double"), blocks).orderBy("market", "rank").collect():
        got.setdefault(r.market, []).append(tuple(r)[1:])
    assert got.keys() == want.keys() and "short" not in got
    for market, matches in want.items():
        assert [m[0] for m in got[market]] == [*range(1, len(matches) + 1)]
        assert [m[1:4] for m in got[market]] == [m[:3] for m in matches]
        assert np.array([m[4:] for m in got[market]]) == pytest.approx(np.array([m[3:] for m in matches]), abs=1e-12)


def test_no_closes(spark):
    assert similar_declines(spark.createDataFrame([], "market string, trade_date date, close double")).count() == 0
