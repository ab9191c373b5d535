"""The state of stored history, kept for jobs that start again."""

import datetime as dt

from glidepath.plans.incremental import history_state
from glidepath.sources.tables import RAW_SCHEMAS


def test_restart_reads_the_state_and_not_the_history(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(30)]
    index = spark.createDataFrame([("M", d, 100.0 + i) for i, d in enumerate(days)], "market string, trade_date date, close double")
    bars = spark.createDataFrame([("A1", d, 50.0 + i) for i, d in enumerate(days)], "code string, trade_date date, close double")
    funds = spark.createDataFrame([("F1", "A1", "Fund", "equity", "M")], RAW_SCHEMAS["fund_universe"])
    store = f"{tmp_path}/history"
    first = history_state(index, bars, funds, store=store)
    again = history_state(index.limit(0), bars.limit(0), funds, store=store)
    plain = history_state(index, bars, funds)
    assert again.end_date == first.end_date == plain.end_date == days[-1]
    for name in ("index_state", "fund_last", "market_end"):
        assert getattr(again, name).collect() == getattr(first, name).collect() == getattr(plain, name).collect() != []
    assert first.signals.is_cached and plain.signals.is_cached
    for state in (first, again, plain):
        for frame in state.frames():
            frame.unpersist()
