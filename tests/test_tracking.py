"""Outliers among made-up quotes."""

import datetime as dt

from glidepath.plans import tracking
from glidepath.plans.tracking import judged_quotes
from glidepath.sources.tables import RAW_SCHEMAS

START = dt.datetime(2025, 1, 6, 9)
QUOTES = "market string, feed string, code string, quote_ts timestamp, seq bigint, close double"


def test_outliers_against_the_median_before_them(spark):
    closes = [100.0] * 9 + [150.0, 150.0, 101.0, 101.01, 99.0, 98.9]
    rows = [("M", "index", "I", START + dt.timedelta(seconds=i // 2), i, c) for i, c in enumerate(closes)]
    rows += [rows[10], ("M", "index", "I", START + dt.timedelta(days=1), 99, 150.0)]
    quotes = spark.createDataFrame(rows[::-1], QUOTES)
    found = judged_quotes(quotes).orderBy("seq").collect()
    assert len(found) == len(closes) + 1
    # The tenth quote has nine before it; exactly one per cent off is no misprint.
    assert [r.seq for r in found if r.outlier] == [10, 12, 14]
    assert found[0].median is None and found[10].median == 100.0 and found[-1].median is None


def test_more_quotes_make_more_tasks(spark, tmp_path, monkeypatch):
    """Made-up funds: their quotes are judged in tasks of a bounded size, each sorted once."""
    monkeypatch.setattr(tracking, "QUOTES_PER_TASK", 10)
    funds = [(f"F{i}", f"A{i}", f"Fund {i}", "equity", "M") for i in range(60)]
    ticks = [
        (i * 20 + k, f"2025010609{k:02d}00000", f"F{i}", None, None, None, 150.0 if k == 15 else 100.0, START)
        for i in range(60)
        for k in range(20)
    ]
    rows = {"markets": [("M", "I", "X")], "fund_universe": funds, "index_ticks": [], "asset_ticks": ticks}
    for table, values in rows.items():
        spark.createDataFrame(values, RAW_SCHEMAS[table]).write.parquet(f"{tmp_path}/{table}.parquet")
    found = tracking.quote_outliers(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(r.seq for r in found.collect()) == [i * 20 + 15 for i in range(60)]
    checked = spark.read.parquet(f"{tmp_path}/out").where("not outlier")
    assert checked.count() == 60 * 19
    # One file a task: more than the session's eight shuffle partitions.
    assert len(checked.inputFiles()) > 30
    quotes = spark.createDataFrame([("M", "index", "I", START, 1, 1.0)], QUOTES)
    assert tracking.judged_quotes(quotes)._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
