"""Tests that streaming results are unaffected by out-of-order rows and replayed batches."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, monotonically_increasing_id, pmod, xxhash64

from orderloom.queries import streams
from orderloom.streaming import runner
from orderloom.streaming.runner import catch_up
from tests.running import QUERIES, start_queries_concurrently
from tests.test_queries import assert_matches_reference_sql


def scramble(rows, *_):
    bucket = pmod(xxhash64(*rows.columns, monotonically_increasing_id()), 3)
    return [
        rows.withColumn("lot", bucket).filter(col("lot") == bucket_id).drop("lot")
        for bucket_id in range(3)
    ]


def catch_up_twice(spark, job, checkpoint_path):
    """Run the job, delete its last checkpoint commit and rerun it, simulating a crash between write and commit."""
    catch_up(spark, job, checkpoint_path)
    last_commit = max(Path(checkpoint_path, "commits").glob("[0-9]*"))
    for commit_file in last_commit.parent.glob(f"*{last_commit.name}*"):
        commit_file.unlink()
    catch_up(spark, job, checkpoint_path)


@pytest.fixture(scope="module")
def after_a_rough_ride(request, spark, awkward_dir):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(streams, "split_by_time", scramble)
        for module in (streams, runner):
            patch.setattr(module, "catch_up", catch_up_twice)
        yield from start_queries_concurrently(request, spark, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name.startswith("stream_")]
)
def test_matches_reference_sql_with_out_of_order_rows_and_replayed_batches(
    after_a_rough_ride, awkward_dir, name
):
    assert_matches_reference_sql(name, after_a_rough_ride(name), awkward_dir)
