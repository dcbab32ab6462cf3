"""Tests for cancellations and returns, using manually calculated expected results."""

import pytest
from pyspark.sql.functions import lit

from orderloom import Lake
from orderloom.analytics.returns import revenue_after_returns
from orderloom.plans.returns import apply_returns, initialise_silver
from orderloom.schemas import RETURNABLE_SALES
from tests.comparing import assert_same_rows
from tests.measuring import measured
from tests.samples import make_return_row, notices, order, sales
from tests.test_merging import (
    LARGE_PAYLOAD_BYTES,
    make_large_sales_df,
    dying_while_publishing,
    list_partition_files,
)


@pytest.fixture
def shop(spark, lake):
    returns_lake = Lake(spark, lake.settings, silver_schema=RETURNABLE_SALES)
    january_order = order("old", order_date="2024-01-10")
    february_order = order("off", order_date="2024-02-10", region="Hills")
    initialise_silver(
        returns_lake,
        sales(
            spark,
            january_order,
            february_order,
            order("some", quantity=5),
            order("all", quantity=2),
        ),
    )
    return returns_lake


def stored(lake):
    return lake.sales().select("order_id", "quantity", "net_revenue", "returned_units")


def test_returns_apply_once_across_duplicates_and_overlapping_batches(spark, shop):
    valid_returns = [
        make_return_row(1, "off"),
        *[make_return_row(2, "some", "return", 2)] * 2,
        make_return_row(3, "all", "return", 9),
    ]
    invalid_returns = [
        make_return_row(4, "unknown"),
        make_return_row(5, None),
        make_return_row(6, "old", "return", 0),
        make_return_row(7, "old", "CANCEL"),
    ]
    january_files = list_partition_files(shop.silver, 1)
    apply_returns(shop, notices(spark, *valid_returns, *invalid_returns))
    assert_same_rows(stored(shop), [("old", 1, 10.0, 0), ("some", 3, 30.0, 2)])

    apply_returns(
        shop,
        notices(
            spark,
            *valid_returns,
            *invalid_returns,
            make_return_row(8, "some", "return", 1),
            make_return_row(9, "off")
        ),
    )
    assert_same_rows(stored(shop), [("old", 1, 10.0, 0), ("some", 2, 20.0, 3)])
    assert_same_rows(
        shop.rejected_returns.read().select("return_id"), [(4,), (5,), (6,), (7,)]
    )
    assert_same_rows(shop.sales_by_region.read(), [("Coast", 30.0, 2, 15.0)])
    assert_same_rows(
        shop.sales_by_category.read().select("month", "total_net_revenue"),
        [(1, 10.0), (3, 20.0)],
    )
    assert list_partition_files(shop.silver, 1) == january_files


def test_rerun_recovers_from_partial_overwrite(spark, shop, monkeypatch):
    returns_df = notices(
        spark, make_return_row(1, "some", "return", 2), make_return_row(2, "off")
    )
    with dying_while_publishing(monkeypatch):
        apply_returns(shop, returns_df)
    apply_returns(shop, returns_df)
    assert_same_rows(
        stored(shop), [("old", 1, 10.0, 0), ("some", 3, 30.0, 2), ("all", 2, 20.0, 0)]
    )


def test_apply_returns_shuffles_orders_once_above_broadcast_threshold(
    spark, shop, as_on_a_cluster
):
    initialise_silver(
        shop, make_large_sales_df(spark).withColumn("net_revenue", lit(49.0))
    )
    return_rows = [
        make_return_row(1, "0"),
        make_return_row(2, "1"),
        make_return_row(3, "2", "return", 5),
        make_return_row(4, "3", "return", 2),
    ]
    with measured(spark) as metrics:
        apply_returns(shop, notices(spark, *return_rows))
    assert_same_rows(
        stored(shop),
        [("3", 3, 30.0, 2), *((str(i), 5, 49.0, 0) for i in range(4, 300))],
    )
    assert 0 < metrics["shuffleWriteBytes"] < 1.5 * LARGE_PAYLOAD_BYTES


def test_apply_returns_rejects_schema_without_returned_units(spark, lake):
    with pytest.raises(ValueError, match="returned_units"):
        apply_returns(lake, notices(spark))


def test_monthly_reversals_are_capped_at_remaining_units(spark):
    orders_df = sales(
        spark,
        order("a", quantity=5, discount=0.5),
        order("b", order_date="2024-05-01", unit_price=0.1),
    )
    return_rows = [
        *[make_return_row(9, "a", "return", 2, "2024-03-31T23:59")] * 2,
        make_return_row(2, "a", "cancel", 1, "2024-04-01T00:00"),
        make_return_row(3, "a", "return", 1, "2024-06-01T00:00"),
        make_return_row(4, "b", "return", 7, "2024-05-02T00:00"),
    ]
    expected = [
        (2024, 3, "Kitchen", 5, 25.0, 2, 10.0, 15.0),
        (2024, 4, "Kitchen", 0, 0.0, 3, 15.0, -15.0),
        (2024, 5, "Kitchen", 1, 0.1, 1, 0.1, 0.0),
    ]
    assert_same_rows(
        revenue_after_returns(orders_df, notices(spark, *return_rows)), expected
    )
