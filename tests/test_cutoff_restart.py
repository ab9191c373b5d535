"""Cut-off publishing that stops after a publication goes on without repeating it."""

import os

import pytest
from pyspark.errors import StreamingQueryException

from glidepath.session import run_folder
from glidepath.sources.targets import append_to_target
from glidepath.streaming.cutoff import cutoff_job_inputs, published_since, run_cutoff_publish, stream_cutoff_publish
from glidepath.streaming.feeds import finish, quote_stream
from tests.compare import assert_same


def test_published_batch_is_not_computed_again(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    t, index, funds = cutoff_job_inputs(spark, data_dir)
    folder = run_folder(spark, "test-cutoff-restart")
    target, seen = f"{folder}/model_portfolio", []
    append_to_target(t.model_portfolio, target)

    def stop_once(batch_id, day):
        seen.append((batch_id, day))
        if len(seen) == 1:
            raise RuntimeError("stopped for the test")

    def run():
        quotes = quote_stream(spark, t.path("index_ticks"), t.path("asset_ticks"), t.markets, t.fund_universe, by_arrival=True)
        finish(run_cutoff_publish(spark, quotes, index, funds, t.fund_universe, t.risk_profiles, target, f"{folder}/checkpoint", on_batch=stop_once))

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        run()
    run()
    assert seen[0] == seen[1] and len(set(seen)) == len(seen) - 1
    batches = {batch_id for batch_id, _ in seen}
    assert spark.read.parquet(f"{target}_counts").select("load").distinct().count() == len(batches)
    got, want = published_since(spark, target, t.model_portfolio), stream_cutoff_publish(spark, data_dir)
    assert got.count() > 0
    assert_same(got.toPandas(), want.toPandas(), got.columns)
