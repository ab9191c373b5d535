"""The alarm for silent instruments, against a plain search for gaps. All quotes are made up for the test."""

import datetime as dt
import random

from glidepath.session import run_folder
from glidepath.streaming import silence

START = dt.datetime(2025, 1, 6, 9)
MARKETS = [("M1", "I1", "f1"), ("M2", "I2", "f2")]
FUNDS = [(f"isin{i}", f"A{i}", "label", "bond", f"M{i % 2 + 1}") for i in range(5)]


def gaps(quotes, limit=dt.timedelta(minutes=10)):
    """(market, feed, code, since, resumed) from (feed, source, time) of the quotes that count."""
    watched = {("index", f): (m, "index", i) for m, i, f in MARKETS} | {("asset", i): (m, "asset", c) for i, c, _, _, m in FUNDS}
    found = set()
    for day in {t.date() for _, _, t in quotes}:
        own = [q for q in quotes if q[2].date() == day and q[:2] in watched]
        if not own:
            continue
        start, end = min(t for *_, t in own), max(t for *_, t in own)
        for source, name in watched.items():
            times = [start, *sorted(t for a, b, t in own if (a, b) == source)]
            found |= {(*name, a, b) for a, b in zip(times, times[1:]) if b - a > limit}
            found |= {(*name, times[-1], None)} if end - times[-1] > limit else set()
    return found


def test_alarms_over_stopped_runs(spark):
    rng = random.Random(5)
    quotes, rows = [], {"index": [], "asset": []}
    for seq in range(900):
        feed, source = rng.choice([("index", "f1"), ("index", "f2"), ("asset", "other"), *(("asset", f"isin{i}") for i in range(4))])
        time = START + dt.timedelta(days=rng.choice([0, 0, 1]), seconds=rng.choice([rng.randrange(36000), 600 * rng.randrange(60)]))
        late, price = rng.choice([0, 30, 600, 601]), rng.choice([5.0, 5.0, 5.0, 0.0, None])
        row = (seq, time.strftime("%Y%m%d%H%M%S") + "999", source, price, time + dt.timedelta(seconds=late))
        rows[feed] += [row] * rng.choice([1, 1, 2])
        if price and late <= 600:
            quotes.append((feed, source, time))
    folder = run_folder(spark, "test-silence")
    markets = spark.createDataFrame(MARKETS, "market string, index_code string, feed_code string")
    funds = spark.createDataFrame(FUNDS, "isin string, code string, label string, sleeve string, market string")
    for part in range(3):
        # Every run finds more files, in no order of time, and goes on from where the last one stopped.
        for feed, (name, key) in {"index": ("index_ticks", "feed_code"), "asset": ("asset_ticks", "isin")}.items():
            table = spark.createDataFrame(rows[feed][part::3], f"seq bigint, rms_dtm string, {key} string, cur_p double, recv_ts timestamp")
            table.repartition(2).write.mode("append").parquet(f"{folder}/{name}")
        silence.watch_feeds(spark, f"{folder}/index_ticks", f"{folder}/asset_ticks", markets, funds, f"{folder}/out", max_files_per_trigger=1).awaitTermination()
        alarms = [tuple(r) for r in silence.current_alarms(spark, f"{folder}/out").collect()]
        assert len(alarms) == len(set(alarms)) > 0
    assert set(alarms) == gaps(quotes)
    assert any(a[2] == "A4" and a[4] is None for a in alarms)


def test_alarm_is_raised_before_the_instrument_resumes(spark):
    spans = lambda *quotes: silence.quote_spans(spark.createDataFrame([("index", s, START + dt.timedelta(minutes=m)) for s, m in quotes], "feed string, source string, quote_ts timestamp"))
    watched = spark.createDataFrame([("M", "index", s, s) for s in "ab"], "market string, feed string, code string, source string")
    alarms = lambda *quotes: {(r.code, r.silent_since, r.resumed) for r in silence.silent_stretches(spans(*quotes), watched).collect()}
    at = lambda m: START + dt.timedelta(minutes=m)
    assert alarms(("a", 0), ("b", 1), ("b", 10)) == set()
    assert alarms(("a", 0), ("b", 1), ("b", 11)) == {("a", at(0), None)}
    assert alarms(("a", 0), ("b", 1), ("b", 11), ("a", 12)) == {("a", at(0), at(12))}
