"""Every query with reference SQL agrees with it at sf0.01 and on the odd tables."""

import pytest

from glidepath.plans import cutoff_report, daily, ingest, intraday, published, publishing, quote_days, reports, studies, tracking
from glidepath.plans.sql import reference_sql
from glidepath.streaming import cutoff, latest, live
from tests.compare import assert_same, duck

JOBS = {
    "index_signals": daily.index_signals,
    "profile_exposure": daily.profile_exposure,
    "trailing_strike": daily.trailing_strike,
    "moneyness_score": daily.moneyness_score,
    "target_weight": daily.target_weight,
    "drifted_weight": daily.drifted_weight,
    "rebalance_signal": daily.rebalance_signal,
    "held_weight": daily.held_weight,
    "benchmark_growth": daily.benchmark_growth,
    "rebalance_events": daily.rebalance_events,
    "backtest": daily.backtest,
    "backtest_positions": daily.backtest_positions,
    "portfolio_returns": daily.portfolio_returns,
    "portfolio_growth": daily.portfolio_growth,
    "sleeve_returns": daily.sleeve_returns,
    "sleeve_weights": daily.sleeve_weights,
    "align_signals": daily.align_signals,
    "align_calendar": daily.align_calendar,
    "latest_exposure": daily.latest_exposure,
    "exposure_percent": daily.exposure_percent,
    "unpublished_rows": publishing.unpublished_rows,
    "publish_portfolio": publishing.publish_portfolio,
    "load_counts": publishing.load_counts,
    "intraday_allocation": intraday.intraday_allocation,
    "intraday_positions": intraday.intraday_positions,
    "intraday_recent": intraday.intraday_recent,
    "backtest_recent": daily.backtest_recent,
    "publish_intraday": publishing.publish_intraday,
    "stamp_snapshot_date": intraday.stamp_snapshot_date,
    "index_snapshot": intraday.index_snapshot,
    "asset_snapshot": intraday.asset_snapshot,
    "conform_quotes": intraday.conform_quotes,
    "ingest_quote_feeds": ingest.ingest_quote_feeds,
    "bar_rejects": ingest.bar_rejects,
    "attach_names": daily.attach_names,
    "attach_universe": daily.attach_universe,
    "normalize_codes": daily.normalize_codes,
    "lookback_filter": daily.lookback_filter,
    "instrument_filter": daily.instrument_filter,
    "forward_fill": daily.forward_fill,
    "simple_returns": daily.simple_returns,
    "rolling_high": daily.rolling_high,
    "price_matrix": reports.price_matrix,
    "wide_report": reports.wide_report,
    "index_history": daily.index_history,
    "asset_history": daily.asset_history,
    "normalize_dates": ingest.normalize_dates,
    "append_snapshot": intraday.append_snapshot,
    "portfolio_append": publishing.portfolio_append,
    "unpivot_positions": reports.unpivot_positions,
    "stream_latest_quotes": latest.stream_latest_quotes,
    "stream_live_exposure": live.stream_live_exposure,
    "cutoff_exposure_report": cutoff_report.cutoff_exposure_report,
    "stream_cutoff_publish": cutoff.stream_cutoff_publish,
    "performance_report": studies.performance_report,
    "published_track_record": published.published_track_record,
    "close_quote_days": quote_days.close_quote_days,
    "fund_tracking": tracking.fund_tracking,
    "quote_outliers": tracking.quote_outliers,
}

SQL = reference_sql()


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = JOBS[name](spark, data_dir).toPandas()
    expected = duck(data_dir, SQL[name])
    assert list(actual.columns) == list(expected.columns)
    assert_same(actual, expected, list(actual.columns))
