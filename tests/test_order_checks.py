"""Tests for order ID sequence gaps, duplicate purchases and frequent value profiling."""

import pytest

from orderloom.quality.orders import find_duplicate_purchases, find_sequence_gaps
from orderloom.quality.values import profile_most_frequent_values
from orderloom.schemas import WALK_IN_ACCOUNT
from tests.comparing import assert_same_rows
from tests.samples import feed, order, sales


def gaps(*ranges):
    return [
        (series, str(first), str(last), float(last - first + 1))
        for series, first, last in ranges
    ]


def test_gaps_are_found_within_and_across_blocks_but_not_across_series(spark):
    ids = [
        "A-1",
        "A-001",
        "A-4",
        "A-9999",
        "A-10000",
        "A-30000",
        "B-7",
        "B-8",
        "5",
        "7",
        "A-2x",
        "A-3\n",
        "",
        None,
    ]
    expected = gaps(("A-", 2, 3), ("A-", 5, 9998), ("A-", 10001, 29999), ("", 6, 6))
    assert_same_rows(find_sequence_gaps(feed(spark, *map(order, ids))), expected)


def test_gap_detection_supports_arbitrarily_large_sequence_numbers(spark):
    ids = [
        f"S{2 * 10**18 - 2}",
        f"S{2 * 10**18 + 2}",
        f"T{10**50 - 1}",
        f"T{10**50}",
        f"T{10**50 + 2}",
    ]
    expected = gaps(
        ("S", 2 * 10**18 - 1, 2 * 10**18 + 1), ("T", 10**50 + 1, 10**50 + 1)
    )
    assert_same_rows(find_sequence_gaps(feed(spark, *map(order, ids))), expected)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_finds_all_gaps_in_series_spanning_many_blocks(spark):
    gaps_df = find_sequence_gaps(
        feed(spark, *(order(f"A-{n * 15_000}") for n in range(40)), order("B-1"))
    )
    assert_same_rows(
        gaps_df, gaps(*(("A-", n * 15_000 + 1, n * 15_000 + 14_999) for n in range(39)))
    )


def test_duplicates_require_matching_purchase_with_known_customer_and_date(spark):
    matching = [order("c"), order("a"), order("b", discount=0.5)]
    anonymous = [order(order_id, customer_id=WALK_IN_ACCOUNT) for order_id in "de"]
    undated = [order(order_id, order_date=None) for order_id in "fg"]
    duplicates_df = find_duplicate_purchases(
        sales(spark, *matching, *anonymous, *undated, order("h", quantity=2))
    )
    assert_same_rows(
        duplicates_df.select("order_id", "repeats_order"), [("b", "a"), ("c", "a")]
    )


def test_most_frequent_value_includes_nulls_and_breaks_ties_by_smallest_value(spark):
    orders_df = feed(
        spark,
        order("b", region=None),
        order("a", region=None),
        order("d", region=""),
        order("c"),
    )
    profile_df = profile_most_frequent_values(orders_df, ["order_id", "region"])
    assert_same_rows(
        profile_df, [("order_id", 4, 4, "a", 0.25), ("region", 4, 3, None, 0.5)]
    )
