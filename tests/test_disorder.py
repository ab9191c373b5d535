"""Feed files that are read out of order lose no quote. All quotes are made up for the test."""

import datetime as dt

import pytest

from glidepath.session import run_folder
from glidepath.streaming.cutoff import cutoff_snapshots
from glidepath.streaming.feeds import quote_stream

# Arrivals of one feed in the order in which its files are read: the third file is older than the first two.
FILES = [[(6, "12:00")], [(6, "12:05")], [(6, "10:00"), (6, "11:40")], [(9, "12:00")], [(9, "12:05")]]


@pytest.mark.parametrize("days, closes", [(0, set()), (1, {13.0})])
def test_files_out_of_order(spark, days, closes):
    folder = run_folder(spark, "test-disorder")
    markets = spark.createDataFrame([("M", "I1", "f")], "market string, index_code string, feed_code string")
    funds = spark.createDataFrame([("isin", "A1", "label", "bond", "M")], "isin string, code string, label string, sleeve string, market string")
    price = 10.0
    for number, arrivals in enumerate(FILES):
        rows = []
        for day, clock in arrivals:
            at = dt.datetime.fromisoformat(f"2025-01-{day:02d} {clock}")
            # The quote of 11:30 arrives ten minutes late, just within the deadline.
            quoted = at - dt.timedelta(minutes=10 if clock == "11:40" else 0)
            rows.append((len(rows) + 10 * number, quoted.strftime("%Y%m%d%H%M%S"), "f", price, at))
            price += 1
        index = spark.createDataFrame(rows, "seq bigint, rms_dtm string, feed_code string, cur_p double, recv_ts timestamp")
        index.coalesce(1).write.mode("append").parquet(f"{folder}/index")
        index.selectExpr("seq", "rms_dtm", "'isin' AS isin", "cur_p", "recv_ts").coalesce(1).write.mode("append").parquet(f"{folder}/asset")
    quotes = quote_stream(spark, f"{folder}/index", f"{folder}/asset", markets, funds, 1, True, dt.timedelta(days=days))
    writer = cutoff_snapshots(quotes).writeStream.option("checkpointLocation", f"{folder}/state").trigger(availableNow=True)
    writer.format("parquet").option("path", f"{folder}/out").start().awaitTermination()
    found = spark.read.parquet(f"{folder}/out").where("quote_day = '2025-01-06'").collect()
    assert {r.close for r in found} == closes
    assert {r.feed for r in found} == ({"index", "asset"} if closes else set())
