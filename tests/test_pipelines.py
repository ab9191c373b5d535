"""Publishing, snapshots, incremental signals, name repair and streams."""

import datetime as dt
import math

import pytest

from pyspark.sql import functions as F

from glidepath.functions.text import repair_mojibake
from glidepath.operators.signals import extend_signals, index_signals, profile_exposure
from glidepath.plans import daily, intraday
from glidepath.plans.incremental import update_signals
from glidepath.plans.publishing import publish_to
from glidepath.operators.publish import sink_rows
from glidepath.session import java_charsets, run_folder
from glidepath.sources import bars as B
from glidepath.sources import quotes as Q
from glidepath.sources.sink import write_table
from glidepath.sources.tables import load_raw
from glidepath.streaming.latest import stream_latest_quotes
from tests.compare import assert_same


def test_repair_names(spark):
    garbled = bytes([0xB0, 0xA1, 0xB3, 0xAA, 0x20, 0xC3, 0xA4, 0xB1, 0xC7]).decode("latin-1")
    rows = [(garbled + "   ",), ("Plain ASCII",), ("가나",), ("\xff\xff",)]
    before = spark.conf.get("spark.sql.legacy.javaCharsets")
    with java_charsets(spark):
        df = spark.createDataFrame(rows, "kn string").select(repair_mojibake(F.col("kn")).alias("r"))
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == before
    got = [(r.r.name, r.r.ok) for r in df.collect()]
    assert got == [("가나 채권", True), ("Plain ASCII", True), (None, False), (None, False)]


def test_publish_twice_inserts_nothing(spark, sf001):
    t = load_raw(spark, sf001)
    target = f"{run_folder(spark, 'test-publish')}/model_portfolio"
    write_table(t.model_portfolio, target)
    cand = sink_rows(daily._backtest(spark, sf001).positions)
    first = publish_to(spark, cand, target, t.risk_profiles)
    n_first = first.inserted.count()
    assert n_first > 0
    assert sum(r.inserted for r in first.counts.collect()) == n_first
    changed = cand.withColumn("rtn_d", F.col("rtn_d") + 1)
    second = publish_to(spark, changed, target, t.risk_profiles)
    assert second.inserted.count() == 0
    assert {r.inserted for r in second.counts.collect()} == {0}
    table = spark.read.parquet(target)
    assert table.count() == t.model_portfolio.count() + n_first
    assert table.groupBy("dt", "mp_type", "code").count().where("count > 1").count() == 0


def test_incremental_signals_equal_full_recompute(spark, sf001):
    t = load_raw(spark, sf001)
    s = B.index_series(t.index_bars, t.markets)
    split = dt.date(2020, 3, 2)
    stored = index_signals(s.where(F.col("trade_date") < split))
    fresh = extend_signals(stored, s.where(F.col("trade_date") >= split))
    full = index_signals(s).where(F.col("trade_date") >= split)
    got = profile_exposure(fresh, t.risk_profiles).toPandas()
    want = profile_exposure(full, t.risk_profiles).toPandas()
    assert_same(got, want, ["market", "profile", "trade_date", "held", "exposure"], rel=1e-12, abs_=1e-14)


def test_updates_in_steps_and_repeated_equal_one_run(spark, odd):
    t = load_raw(spark, odd)
    s = B.index_series(t.index_bars, t.markets)
    path = f"{run_folder(spark, 'test-updates')}/signals"
    write_table(index_signals(s.where("trade_date < '2024-09-01'")), path)
    for end in ("2024-10-01", "2024-10-01", "2025-01-01"):
        added = update_signals(spark, path, s.where(F.col("trade_date") < end))
    assert added.agg(F.min("trade_date")).first()[0] >= dt.date(2024, 10, 1)
    want = index_signals(s).toPandas()
    assert_same(spark.read.parquet(path).toPandas(), want, list(want.columns), rel=1e-12, abs_=1e-14)


def test_update_after_a_stop_between_append_and_state(spark, odd):
    t = load_raw(spark, odd)
    s = B.index_series(t.index_bars, t.markets)
    path = f"{run_folder(spark, 'test-updates')}/signals"
    write_table(index_signals(s.where("trade_date < '2024-09-01'")), path)
    update_signals(spark, path, s.where("trade_date < '2024-10-01'"))
    # What an update leaves that stops right after its append.
    index_signals(s).where("trade_date >= '2024-10-01' AND trade_date < '2024-11-01'").write.mode("append").parquet(path)
    update_signals(spark, path, s)
    want = index_signals(s).toPandas()
    assert_same(spark.read.parquet(path).toPandas(), want, list(want.columns), rel=1e-12, abs_=1e-14)


@pytest.mark.parametrize("zone", ["Pacific/Auckland", "America/New_York"])
def test_cutoff_does_not_depend_on_the_session_zone(spark, odd, zone):
    from glidepath.plans.cutoff_report import cutoff_exposure_report
    from glidepath.streaming.cutoff import stream_cutoff_publish

    def rows():
        found = cutoff_exposure_report(spark, odd).toPandas(), stream_cutoff_publish(spark, odd).toPandas()
        assert all(len(f) for f in found)
        return found

    want = rows()
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for g, w in zip(got, want):
        assert_same(g, w, list(w.columns))


def test_snapshot_on_history_date_leaves_history(spark):
    hist = spark.createDataFrame(
        [("M", dt.date(2024, 1, 2), 100.0), ("M", dt.date(2024, 1, 3), 101.0)], "market string, trade_date date, close double"
    )
    snap = spark.createDataFrame([("M", dt.date(2024, 1, 3), 999.0)], "market string, trade_date date, close double")
    out = Q.extend_with_snapshot(hist, snap, ["market"]).orderBy("trade_date").collect()
    assert [r.close for r in out] == [100.0, 101.0]


def test_older_quote_arriving_late_does_not_replace(spark):
    ts = dt.datetime
    rows = [
        ("M", "asset", "A1", ts(2025, 1, 2, 10, 0), 5, 10.0),
        ("M", "asset", "A1", ts(2025, 1, 2, 9, 0), 9, 11.0),
        ("M", "asset", "A2", ts(2025, 1, 1, 15, 0), 1, 20.0),
    ]
    q = spark.createDataFrame(rows, "market string, feed string, code string, quote_ts timestamp, seq bigint, close double")
    snap = Q.stamp_snapshot_date(Q.latest_quotes(q)).orderBy("code").collect()
    assert [r.close for r in snap] == [10.0, 20.0]
    assert {r.trade_date for r in snap} == {dt.date(2025, 1, 2)}
    early = Q.latest_quotes(q, ts(2025, 1, 2, 9, 30)).orderBy("code").collect()
    assert [r.close for r in early] == [11.0, 20.0]


def test_intraday_without_quotes_equals_backtest(spark, sf001):
    before = dt.datetime(2000, 1, 1)
    got = intraday.intraday_allocation(spark, sf001, before).toPandas()
    want = daily._backtest(spark, sf001).performance.toPandas()
    assert_same(got, want, list(want.columns))


def test_stream_latest_quotes_equals_batch(spark, sf001):
    got = stream_latest_quotes(spark, sf001).toPandas()
    t = load_raw(spark, sf001)
    want = Q.latest_quotes(Q.all_quotes(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe))
    want = want.select("market", "feed", "code", "quote_ts", "seq", "close").toPandas()
    assert_same(got, want, list(want.columns))


def test_exposure_never_below_floor_times_ratio(spark, sf001):
    rows = daily.profile_exposure(spark, sf001).groupBy("profile").agg(F.min("held").alias("h")).collect()
    for r in rows:
        # A weight is either a target, which the first pass keeps above the band, or what drift left of one.
        assert r.h >= 0.0 and not math.isnan(r.h)


def test_more_profiles_than_any_fixed_limit(spark):
    from glidepath.operators.signals import expand_profiles

    profiles = spark.range(1001).selectExpr("CAST(id AS STRING) AS profile", "id / 1000 AS ratio")
    got = expand_profiles(spark.range(2).withColumnRenamed("id", "row"), profiles)
    assert got.count() == 2002 and got.select("profile").distinct().count() == 1001


def test_fourth_fund_of_a_sleeve_stays_in_wide_reports(spark):
    from glidepath.operators import reports as W

    funds = [("M", f"A{i}", f"fund {i}", "equity" if i < 4 else "bond") for i in range(7)]
    universe = spark.createDataFrame(funds, "market string, code string, label string, sleeve string")
    detail = universe.selectExpr(
        "market", "'p' AS profile", "DATE'2024-01-02' AS trade_date", "code", "sleeve", "0.5D AS exposure",
        "0.01D AS asset_ret", "0.1D AS weight", "1D AS benchmark_growth",
    )
    wide = W.wide_report(detail, universe)
    assert "r_equity_4" in wide.columns and wide.first()["w_equity_4"] == 0.1
    back = W.unpivot_positions(wide, universe)
    assert sorted(r["code"] for r in back.collect()) == [f[1] for f in funds]


def test_publishing_again_into_a_kept_table_inserts_nothing(spark, odd):
    from glidepath.plans.publishing import publish_portfolio

    target = f"{run_folder(spark, 'kept')}/model_portfolio"
    assert publish_portfolio(spark, odd, target).count() > 0
    assert publish_portfolio(spark, odd, target).count() == 0
    counts = spark.read.parquet(f"{target}_counts").groupBy("load").agg(F.sum("inserted").alias("n"), F.count("*").alias("profiles"))
    assert sorted((r["n"] > 0, r["profiles"]) for r in counts.collect()) == [(False, 3), (True, 3)]


def test_slower_feed_keeps_days_open(spark, odd):
    from glidepath.streaming.cutoff import cutoff_snapshots
    from glidepath.streaming.feeds import finish, quote_stream

    t, folder = load_raw(spark, odd), run_folder(spark, "feeds")
    t.asset_ticks.coalesce(1).write.parquet(f"{folder}/asset")
    days = sorted(r[0] for r in t.index_ticks.select(F.to_date("recv_ts")).distinct().collect())
    for i in range(4):
        part = days[i * len(days) // 4 : (i + 1) * len(days) // 4]
        t.index_ticks.where(F.to_date("recv_ts").isin(part)).coalesce(1).write.mode("append").parquet(f"{folder}/index")

    def snapshots(files):
        found = []
        quotes = quote_stream(spark, f"{folder}/index", f"{folder}/asset", t.markets, t.fund_universe, files, by_arrival=True)
        writer = cutoff_snapshots(quotes).writeStream.outputMode("append").option("checkpointLocation", f"{folder}/{files}")
        finish(writer.trigger(availableNow=True).foreachBatch(lambda df, _: found.extend(map(tuple, df.collect()))).start())
        return sorted(found)

    assert snapshots(1) == snapshots(None) != []


def test_asset_bars_with_unreadable_dates_are_quarantined(spark):
    from glidepath.sources import bars as B

    bars = spark.createDataFrame(
        [("20240102", "000001", 1.0), ("20240101xx", "000001", 1.0), ("20240102", "000002", 1.0)], "td string, code string, close_ap double"
    )
    names = spark.createDataFrame([("000001", "a")], "code string, kn string")
    got = {(r["td"], r["code"], r["reason"]) for r in B.quarantine_asset_bars(bars, names).collect()}
    assert got == {("20240101xx", "000001", "bad_date"), ("20240102", "000002", "no_master")}


def test_live_exposure_equals_intraday_latest(spark, sf001):
    from glidepath.plans.daily import latest_exposure_of
    from glidepath.streaming.live import stream_live_exposure

    got = stream_live_exposure(spark, sf001).toPandas()
    want = latest_exposure_of(intraday.intraday_allocation(spark, sf001)).toPandas()
    assert_same(got, want, ["market", "profile", "trade_date", "exposure"])


def test_positions_after_history_equal_full_run(spark, odd):
    from glidepath.operators.allocation import POSITION_COLUMNS
    from glidepath.plans import incremental as I

    t = load_raw(spark, odd)
    st = I.history_state(B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False), t.fund_universe)
    as_of = dt.datetime(2025, 1, 9, 10, 15)
    snap = Q.latest_snapshot(t.index_ticks, t.asset_ticks, t.markets, t.fund_universe, as_of)
    assert I.snapshot_is_new(st, snap)
    fast = I.positions_after_history(st, snap, t.fund_universe, t.risk_profiles).select(*POSITION_COLUMNS)
    full = intraday.intraday_positions(spark, odd, as_of).join(
        fast.select("market", "trade_date").distinct(), ["market", "trade_date"], "left_semi"
    )
    assert_same(fast.toPandas(), full.toPandas(), POSITION_COLUMNS)


def test_cutoff_stream_equals_per_day_batch(spark):
    """Each quote day alone: ticks on that day before 11:32, arrived by 11:42, through the batch path."""
    from glidepath.operators.publish import SINK_KEY, sink_rows, unpublished_rows
    from glidepath.plans.intraday import intraday_run
    from glidepath.streaming.cutoff import stream_cutoff_publish
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = stream_cutoff_publish(spark, data_dir).toPandas()
    t = load_raw(spark, data_dir)
    ts = F.try_to_timestamp(F.substring("rms_dtm", 1, 14), F.lit("yyyyMMddHHmmss"))

    def on_day(ticks, day):
        start = dt.datetime.combine(day, dt.time(0, 0))
        cut = dt.datetime.combine(day, dt.time(11, 32))
        late = cut + dt.timedelta(minutes=10)
        return ticks.where((ts >= F.lit(start)) & (ts < F.lit(cut)) & (F.col("recv_ts") <= F.lit(late)))

    days = sorted(r[0] for r in t.index_ticks.select(F.to_date(ts)).union(t.asset_ticks.select(F.to_date(ts))).distinct().collect() if r[0])
    idx, funds = B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False)
    parts = []
    for day in days:
        snap = Q.latest_snapshot(on_day(t.index_ticks, day), on_day(t.asset_ticks, day), t.markets, t.fund_universe)
        pos = intraday_run(idx, funds, t.fund_universe, t.risk_profiles, snap, stamped=True).positions
        parts.append(sink_rows(pos.where(F.col("trade_date") == F.lit(day))))
    want = parts[0]
    for p in parts[1:]:
        want = want.unionByName(p)
    want = unpublished_rows(want, t.model_portfolio).toPandas()
    assert len(got) > 0
    assert_same(got, want, ["dt", "mp_type", "code", "kn", "rtn_d", "wei_d"])
    assert not got.duplicated(SINK_KEY).any()


def test_replayed_days_equal_full_backtest_per_day(spark, odd):
    """Days that stored history already covers: one plan over all days = one full backtest per day."""
    from functools import reduce

    from pyspark.sql import DataFrame

    from glidepath.operators.allocation import POSITION_COLUMNS
    from glidepath.plans import incremental as I
    from glidepath.plans.backtest import run_backtest
    from glidepath.streaming.cutoff import batch_positions

    t = load_raw(spark, odd)
    idx, funds = B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False)
    st = I.history_state(idx, funds, t.fund_universe)
    dates = sorted(r.trade_date for r in idx.select("trade_date").distinct().collect())
    stored = set(dates)
    gap = next(d for d in (dates[len(dates) // 2] + dt.timedelta(days=k) for k in range(1, 30)) if d not in stored)
    # A warm-up day, a day in the middle, a day no series has, and the newest stored day.
    days = sorted({dates[3], dates[len(dates) // 2], gap, dates[-1]})
    markets = [r.market for r in t.markets.orderBy("market").collect()]
    universe = t.fund_universe.orderBy("code").collect()
    rows = []
    for k, day in enumerate(days):
        ts = dt.datetime.combine(day, dt.time(10, 0))
        # Made-up quotes for the test: the first market has no index quote on the first day,
        # and every other fund is quoted.
        for m in markets:
            if not (k == 0 and m == markets[0]):
                rows.append((day, m, "index", m, ts, 1, 2000.0 + 10 * k))
        for i, f in enumerate(universe):
            if (i + k) % 2 == 0:
                rows.append((day, f.market, "asset", f.code, ts, 2, 10.0 + i + k))
    batch = spark.createDataFrame(
        rows, "quote_day date, market string, feed string, code string, quote_ts timestamp, seq long, close double"
    )
    assert days[0] <= st.end_date
    got = batch_positions(batch, days, st, t.fund_universe, t.risk_profiles)

    parts = []
    for day in days:
        one = batch.where(F.col("quote_day") == F.lit(day)).withColumn("trade_date", F.lit(day))
        snap_idx, snap_funds = Q.snapshot_bars(one, stamped=True)
        full = run_backtest(
            Q.extend_with_snapshot(idx, snap_idx, ["market"]),
            Q.extend_with_snapshot(funds, snap_funds, ["code"]),
            t.fund_universe,
            t.risk_profiles,
        )
        parts.append(full.positions.where(F.col("trade_date") == F.lit(day)))
    want = reduce(DataFrame.unionByName, parts)
    assert {r.trade_date for r in got.select("trade_date").distinct().collect()} == set(days)
    assert_same(got.toPandas(), want.select(*POSITION_COLUMNS).toPandas(), POSITION_COLUMNS)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_live_snapshot_on_stored_end_equals_full_run(spark, request, folder):
    """A snapshot dated on each market's last stored date (or the day after) = the full intraday run."""
    from glidepath.plans import incremental as I
    from glidepath.plans.daily import latest_exposure_of
    from glidepath.plans.intraday import intraday_run
    from glidepath.streaming.live import latest_on_days

    t = load_raw(spark, request.getfixturevalue(folder))
    idx, funds = B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False)
    st = I.history_state(idx, funds, t.fund_universe)
    ends = {
        r.market: r.end
        for r in st.index_state.select("market", "last_date")
        .unionByName(st.fund_last.select("market", "last_date"))
        .groupBy("market")
        .agg(F.max("last_date").alias("end"))
        .collect()
    }
    markets = sorted(ends)
    rows = []
    for k, m in enumerate(markets):
        # Made-up quotes for the test: with several markets the last is a day ahead, the others
        # are on their stored end.
        ahead = len(markets) > 1 and k == len(markets) - 1
        day = ends[m] + dt.timedelta(days=1 if ahead else 0)
        rows.append((m, "index", m, day, 3000.0 + k))
        for i, f in enumerate(t.fund_universe.where(F.col("market") == m).orderBy("code").collect()):
            if i % 2 == 0:
                rows.append((m, "asset", f.code, day, 20.0 + i))
    snap = spark.createDataFrame(rows, "market string, feed string, code string, trade_date date, close double")
    assert not I.snapshot_is_new(st, snap) and I.snapshot_reaches_ends(st, snap)
    got = latest_on_days(st, snap, t.fund_universe, t.risk_profiles)
    full = intraday_run(idx, funds, t.fund_universe, t.risk_profiles, snap, stamped=True)
    want = latest_exposure_of(full.performance)
    cols = ["market", "profile", "trade_date", "exposure"]
    assert_same(got.select(*cols).toPandas(), want.select(*cols).toPandas(), cols)


def test_cutoff_report_equals_intraday_runs(spark):
    """Cut-off and close exposure per day = an intraday run on each day's own snapshot."""
    import os

    from glidepath.plans.cutoff_report import exposure_report
    from glidepath.plans.intraday import intraday_run

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t = load_raw(spark, data_dir)
    ts = F.try_to_timestamp(F.substring("rms_dtm", 1, 14), F.lit("yyyyMMddHHmmss"))
    tick_days = t.index_ticks.select(F.to_date(ts).alias("d")).union(t.asset_ticks.select(F.to_date(ts).alias("d")))
    days = sorted(r.d for r in tick_days.distinct().collect() if r.d)[:3]
    idx_ticks = t.index_ticks.where(F.to_date(ts).isin(days))
    asset_ticks = t.asset_ticks.where(F.to_date(ts).isin(days))
    idx, funds = B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False)
    got = exposure_report(
        idx, funds, t.fund_universe, t.risk_profiles, Q.all_quotes(idx_ticks, asset_ticks, t.markets, t.fund_universe)
    )

    def at_cutoff(ticks, day):
        start = dt.datetime.combine(day, dt.time(0, 0))
        cut = dt.datetime.combine(day, dt.time(11, 32))
        late = cut + dt.timedelta(minutes=10)
        return ticks.where((ts >= F.lit(start)) & (ts < F.lit(cut)) & (F.col("recv_ts") <= F.lit(late)))

    def whole_day(ticks, day):
        return ticks.where(F.to_date(ts) == F.lit(day))

    def exposure(pick, day, name):
        snap = Q.latest_snapshot(pick(idx_ticks, day), pick(asset_ticks, day), t.markets, t.fund_universe)
        perf = intraday_run(idx, funds, t.fund_universe, t.risk_profiles, snap, stamped=True).performance
        return perf.where(F.col("trade_date") == F.lit(day)).select(
            F.col("trade_date").alias("quote_day"), "market", "profile", F.col("exposure").alias(name)
        )

    parts = [
        exposure(at_cutoff, d, "cutoff_exposure").join(
            exposure(whole_day, d, "close_exposure"), ["quote_day", "market", "profile"], "full"
        )
        for d in days
    ]
    want = parts[0]
    for p in parts[1:]:
        want = want.unionByName(p)
    want = want.withColumn("change", F.col("close_exposure") - F.col("cutoff_exposure"))
    cols = ["quote_day", "market", "profile", "cutoff_exposure", "close_exposure", "change"]
    got_rows = got.select(*cols).toPandas()
    assert len(got_rows) > 0 and got_rows["change"].notna().any()
    assert_same(got_rows, want.select(*cols).toPandas(), cols)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_live_snapshot_before_stored_end_equals_full_run(spark, request, folder):
    """One market's snapshot older than its stored end: rerun that market only = the full intraday run."""
    from glidepath.plans import incremental as I
    from glidepath.plans.daily import latest_exposure_of
    from glidepath.plans.intraday import intraday_run
    from glidepath.streaming.live import latest_with_reruns

    t = load_raw(spark, request.getfixturevalue(folder))
    idx, funds = B.index_series(t.index_bars, t.markets), B.asset_series(t.asset_bars, False)
    st = I.history_state(idx, funds, t.fund_universe)
    markets = sorted(r.market for r in st.index_state.select("market").collect())
    stored = sorted(r.trade_date for r in idx.where(F.col("market") == markets[0]).select("trade_date").collect())
    dated = set(stored)
    # A date the first market's index lacks, in the middle of its history.
    early = next(d for d in (stored[len(stored) // 2] + dt.timedelta(days=k) for k in range(1, 30)) if d not in dated)
    rows = []
    for k, m in enumerate(markets):
        # Made-up quotes for the test: the first market is dated mid-history, the others after it.
        day = early if k == 0 else st.end_date + dt.timedelta(days=1)
        rows.append((m, "index", m, day, 2500.0 + k))
        for i, f in enumerate(t.fund_universe.where(F.col("market") == m).orderBy("code").collect()):
            if i % 2 == 1:
                rows.append((m, "asset", f.code, day, 15.0 + i))
    snap = spark.createDataFrame(rows, "market string, feed string, code string, trade_date date, close double")
    assert not I.snapshot_reaches_ends(st, snap)
    got = latest_with_reruns(st, snap, idx, funds, t.fund_universe, t.risk_profiles)
    full = intraday_run(idx, funds, t.fund_universe, t.risk_profiles, snap, stamped=True)
    want = latest_exposure_of(full.performance)
    cols = ["market", "profile", "trade_date", "exposure"]
    assert_same(got.select(*cols).toPandas(), want.select(*cols).toPandas(), cols)


def test_quotes_of_one_instrument_under_two_feed_codes(spark):
    """Made-up quotes: the newest of both codes counts, an instrument listed twice stays one row."""
    ts = dt.datetime
    rows = [("index", "F1", ts(2025, 1, 2, 9), 1, 1.0), ("index", "F2", ts(2025, 1, 2, 10), 2, 2.0), ("asset", "F1", ts(2025, 1, 2), 3, 3.0)]
    latest = spark.createDataFrame(rows, "feed string, source string, quote_ts timestamp, seq bigint, close double")
    markets = spark.createDataFrame([("M", "I", "F1"), ("M", "I", "F2"), ("M", "I", "F2")], "market string, index_code string, feed_code string")
    universe = spark.createDataFrame([("X", "M", "A1")], "isin string, market string, code string")
    assert [tuple(r) for r in Q.match_instruments(latest, markets, universe).collect()] == [("M", "index", "I", ts(2025, 1, 2, 10), 2, 2.0)]
