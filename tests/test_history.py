"""Test that the order history can reconstruct any past state of the sales table."""

import pytest
from pyspark.sql.functions import col

from orderloom import latest_versions, valid_orders
from orderloom.plans.history import as_of, get_changes_since, build_order_history
from orderloom.sources.datasets import load
from orderloom.workspace import checkpoint
from tests.comparing import assert_same_rows
from tests.samples import at, feed, order


@pytest.mark.usefixtures("as_on_a_cluster")
def test_as_of_returns_point_in_time_snapshot(spark, awkward_dir):
    raw_df = load(spark, awkward_dir, "order_feed")
    history_df = checkpoint(build_order_history(raw_df))
    for timestamp in map(
        at, ["2020-01-01", "2024-06-23T23:30", "2024-06-29T00:30", "2030-01-01"]
    ):
        expected_df = latest_versions(
            valid_orders(raw_df.filter(col("received_at") <= timestamp))
        )
        assert_same_rows(as_of(history_df, timestamp), expected_df.drop("received_at"))


def test_creates_new_version_for_reverts_but_not_consecutive_duplicates(spark):
    days = [at(f"2024-03-0{day}") for day in range(1, 5)]
    raw_df = feed(
        spark,
        *(
            order("a", quantity=quantity, received_at=day)
            for quantity, day in zip([1, 1, 2, 1], days)
        ),
    )
    expected = [(1, days[0], days[2]), (2, days[2], days[3]), (1, days[3], None)]
    assert_same_rows(
        build_order_history(raw_df).select("quantity", "valid_from", "valid_to"),
        expected,
    )


def test_change_feed_excludes_duplicates_and_reverted_corrections(spark):
    snapshot_ts = at("2024-03-05T12:00")
    april = at("2024-04-01")
    may = at("2024-05-01")
    raw_df = feed(
        spark,
        *(order(order_id) for order_id in ("repeated", "taken back", "corrected")),
        order("repeated", received_at=april),
        order("taken back", quantity=9, received_at=april),
        order("taken back", received_at=may),
        order("corrected", quantity=3, region=None, received_at=may),
        order("new", received_at=may),
    )
    changes_df = get_changes_since(raw_df, snapshot_ts).select(
        "order_id", "action", "changed_columns", "revenue_change"
    )
    assert_same_rows(
        changes_df,
        [
            ("corrected", "updated", "quantity,region", 20.0),
            ("new", "inserted", None, 10.0),
        ],
    )
