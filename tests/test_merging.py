"""Tests for incremental jobs: partition rewrites, idempotency and crash recovery."""

import random
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StringType

from orderloom import Lake, Table
from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.plans.analysis import store_customer_summary
from orderloom.plans.corrections import backfill_month, merge_feed, sales_table
from orderloom.plans.running_tables import (
    IncrementalCategoryTotals,
    IncrementalCustomerSummary,
)
from orderloom.schemas import RAW_ORDERS
from orderloom.sources import merging
from tests.comparing import assert_same_rows
from tests.measuring import measured
from tests.samples import NAN, feed, order, count_rows_per_file, sales

JANUARY = "2024-01-10"
MAY = "2024-05-10"
JUNE = "2024-06-10"
LARGE_PAYLOAD_BYTES = 3_000_000


def make_large_sales_df(spark):
    """Return 300 orders, a third with null dates, whose random product names total ``LARGE_PAYLOAD_BYTES``."""
    names = (
        random.Random(seed).randbytes(LARGE_PAYLOAD_BYTES // 600).hex()
        for seed in range(300)
    )
    orders = (
        order(
            str(i), order_date=(None, MAY, JUNE)[i % 3], product_name=name, quantity=5
        )
        for i, name in enumerate(names)
    )
    return sales(spark, *orders).localCheckpoint()


def list_partition_files(table, month="*"):
    return set(Path(table.path).glob(f"year=*/month={month}/*.parquet"))


@contextmanager
def dying_while_publishing(monkeypatch):
    """Make the next merge fail after overwriting each affected partition with only one of its rows."""
    real_overwrite = Table.overwrite_partitions

    def fail_after_partial_write(table, df, **options):
        real_overwrite(table, df.dropDuplicates(list(table.partition_by)), **options)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "overwrite_partitions", fail_after_partial_write)
        yield


@pytest.fixture
def table(spark, tmp_path):
    order_dates = {
        "january": JANUARY,
        "may": MAY,
        "june": JUNE,
        "other june": JUNE,
        "undated": None,
    }
    sales_df = sales(
        spark,
        *(order(order_id, order_date=day) for order_id, day in order_dates.items()),
    )
    table = sales_table(
        spark, str(tmp_path / "sales"), action=StringType(), refreshed=BooleanType()
    )
    return table.overwrite(
        sales_df.withColumns({"action": lit("unchanged"), "refreshed": lit(False)})
    )


@pytest.fixture
def corrections(spark):
    return feed(
        spark,
        order("january", order_date=JANUARY),
        order("may", order_date=JUNE),
        order("undated", order_date=JUNE),
        order("june", order_date=JUNE, quantity=0),
        order("new", order_date="2024-07-01"),
    )


EXPECTED_MERGED_ROWS = [
    ("january", 1, "unchanged"),
    ("may", 6, "updated"),
    ("undated", 6, "updated"),
    ("june", 6, "unchanged"),
    ("other june", 6, "unchanged"),
    ("new", 7, "inserted"),
]


def test_merge_moves_orders_without_rewriting_unaffected_partitions(table, corrections):
    january_files = list_partition_files(table, 1)
    merge_feed(table, corrections)
    assert_same_rows(
        table.read().select("order_id", "month", "action"), EXPECTED_MERGED_ROWS
    )
    assert table.spark.read.parquet(table.path).count() == len(EXPECTED_MERGED_ROWS)
    assert january_files and list_partition_files(table, 1) == january_files


def test_replace_rows_shuffles_table_once_above_broadcast_threshold(
    spark, tmp_path, as_on_a_cluster
):
    sales_df = make_large_sales_df(spark)
    table = sales_table(spark, str(tmp_path / "sales")).overwrite(sales_df)
    to_delete_df = sales_df.filter(col("order_id").isin("0", "1", "2"))
    to_insert_df = to_delete_df.filter("order_id != '1'").withColumn("quantity", lit(7))
    with measured(spark) as metrics:
        merging.replace_rows(table, to_delete_df, to_insert_df, ["order_id"])
    expected = [("0", 7), ("2", 7), *((str(i), 5) for i in range(3, 300))]
    assert_same_rows(table.read().select("order_id", "quantity"), expected)
    assert 0 < metrics["shuffleWriteBytes"] < 1.5 * LARGE_PAYLOAD_BYTES


def test_repeated_merge_writes_no_files(table, corrections):
    merge_feed(table, corrections)
    files = list_partition_files(table)
    merge_feed(table, corrections)
    assert list_partition_files(table) == files


def test_merge_recovers_from_partial_overwrite(table, corrections, monkeypatch):
    with dying_while_publishing(monkeypatch):
        merge_feed(table, corrections)
    merge_feed(table, corrections)
    assert_same_rows(
        table.read().select("order_id", "month", "action"), EXPECTED_MERGED_ROWS
    )


def test_merge_recovers_from_failure_between_append_and_overwrite(
    table, corrections, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(merging, "replace_partitions", lambda *_: 1 / 0)
        merge_feed(table, corrections)
    merge_feed(table, corrections)
    assert_same_rows(
        table.read().select("order_id", "month", "action"), EXPECTED_MERGED_ROWS
    )


def test_merge_appends_new_orders_without_rewriting_partition(spark, table):
    june_files = list_partition_files(table, 6)
    merge_feed(table, feed(spark, order("new", order_date=JUNE)))
    assert june_files < list_partition_files(table, 6)
    assert table.read().filter("month = 6").count() == 3


def test_merge_applies_corrections_to_silver_table(spark, lake):
    lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"), order("b"))))
    merge_feed(lake.silver, feed(spark, order("a", quantity=5)))
    assert_same_rows(
        lake.silver.read().select("order_id", "net_revenue"), [("a", 50.0), ("b", 10.0)]
    )


def test_reports_do_not_read_partially_merged_data(spark, lake, monkeypatch):
    lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"), order("b"))))
    with dying_while_publishing(monkeypatch):
        merge_feed(lake.silver, feed(spark, order("a", quantity=5)))
    store_customer_summary(lake)
    assert_same_rows(
        lake.customer_summary.read().select("total_orders", "total_net_revenue"),
        [(2, 60.0)],
    )


def test_daily_partitioning_rewrites_only_affected_days(spark, lake):
    silver = Lake(spark, replace(lake.settings, partition_by_day=True)).silver
    silver.overwrite(
        add_ingestion_timestamp(
            sales(spark, order("a"), order("b", order_date="2024-03-06"))
        )
    )
    unaffected_files = set(Path(silver.path).glob("*/*/day=6/*.parquet"))
    merge_feed(silver, feed(spark, order("a", order_date="2024-03-07")))
    assert_same_rows(silver.read().select("order_id", "day"), [("a", 7), ("b", 6)])
    assert unaffected_files and all(file.exists() for file in unaffected_files)
    backfill_month(silver, feed(spark, order("a", order_date="soon")), 2024, 3)
    assert_same_rows(silver.read().select("order_id", "day"), [("a", None), ("b", 6)])


@pytest.mark.parametrize("stored_by_day", [True, False])
def test_merge_rejects_mismatched_partition_columns(spark, lake, stored_by_day):
    original_lake = Lake(spark, replace(lake.settings, partition_by_day=stored_by_day))
    reconfigured_lake = Lake(
        spark, replace(lake.settings, partition_by_day=not stored_by_day)
    )
    original_lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"))))
    with pytest.raises(ValueError, match="rebuild"):
        merge_feed(reconfigured_lake.silver, feed(spark, order("b")))


def test_backfill_refreshes_only_orders_with_old_or_new_date_in_target_month(
    spark, table
):
    order_dates = {
        "january": JANUARY,
        "may": JUNE,
        "june": "2024-07-01",
        "other june": JUNE,
    }
    order_dates |= {"late": JUNE, "next": "2024-07-02"}
    history_df = feed(
        spark,
        *(
            order(order_id, order_date=day, quantity=2)
            for order_id, day in order_dates.items()
        ),
    )
    expected = [
        ("january", 1, 1, False),
        ("undated", None, 1, False),
        ("may", 6, 2, True),
        ("june", 7, 2, True),
        ("other june", 6, 2, True),
        ("late", 6, 2, True),
    ]
    january_files = list_partition_files(table, 1)
    for _ in range(2):
        backfill_month(table, history_df, 2024, 6)
        assert_same_rows(
            table.read().select("order_id", "month", "quantity", "refreshed"), expected
        )
    assert list_partition_files(table, 1) == january_files


def test_upsert_rejects_string_partition_columns(spark, tmp_path):
    with pytest.raises(ValueError, match="integer columns"):
        merging.upsert(
            Table(spark, str(tmp_path), RAW_ORDERS, ("region",)),
            feed(spark),
            ["order_id"],
        )


@pytest.mark.parametrize("slip", [NAN, float("inf"), 1e14, 2e15, -3e40, 1e300])
def test_category_totals_are_exact_after_correcting_extreme_price(
    spark, tmp_path, slip
):
    booked_df = sales(
        spark, order("slipped", unit_price=slip), order("sound", unit_price=0.1)
    )
    category_totals = IncrementalCategoryTotals(spark, str(tmp_path))
    category_totals.open(booked_df)
    assert_same_rows(
        category_totals.totals().select("total_net_revenue"), [(slip + 0.1,)]
    )
    category_totals.post_feed(
        feed(spark, order("slipped", unit_price=0.2)), booked_df, load_no=1
    )
    assert category_totals.totals().first().total_net_revenue == 0.3


def test_category_totals_apply_each_load_once_and_drop_empty_groups(
    spark, tmp_path, monkeypatch
):
    booked_df = sales(
        spark,
        order("moved", category="Garden"),
        order("stays"),
        order("old", category="Bath"),
    )
    changes_df = feed(
        spark, order("moved"), order("new", order_date="?", category=None)
    )
    category_totals = IncrementalCategoryTotals(spark, str(tmp_path))
    category_totals.open(booked_df)
    with dying_while_publishing(monkeypatch):
        category_totals.post_feed(changes_df, booked_df, load_no=1)
    expected = [
        (2024, 3, "Kitchen", 20.0, 2, 10.0, 1),
        (2024, 3, "Bath", 10.0, 1, 10.0, 0),
        (None, None, None, 10.0, 1, 10.0, 1),
    ]
    for _ in range(2):
        category_totals.post_feed(changes_df, booked_df, load_no=1)
        assert_same_rows(category_totals.totals(), expected)


def test_customer_summary_applies_each_load_once(spark, tmp_path):
    booked_df = sales(
        spark, order("booked", order_date=None), order("idle", customer_id="cy")
    )
    first_load_df = feed(
        spark,
        order("booked", quantity=9),
        order("second"),
        order("first", customer_id="bo"),
    )
    customer_summary = IncrementalCustomerSummary(
        spark, str(tmp_path), snapshot_every=2
    )
    customer_summary.open(booked_df)
    for load_df, load_no in (
        (first_load_df, 1),
        (first_load_df, 1),
        (feed(spark, order("third", order_date=JUNE)), 2),
        (first_load_df, 1),
    ):
        customer_summary.post_feed(load_df, booked_df, load_no)
    summary_df = customer_summary.summary().select(
        "customer_id", "total_net_revenue", F.month("last_order_date"), "added_orders"
    )
    assert_same_rows(
        summary_df, [("ann", 30.0, 6, 2), ("bo", 10.0, 3, 1), ("cy", 10.0, 3, 0)]
    )


def test_small_load_writes_only_changed_customers(spark, tmp_path):
    booked_df = sales(
        spark, *(order(f"old {i}", customer_id=str(i)) for i in range(10_000))
    )
    customer_summary = IncrementalCustomerSummary(spark, str(tmp_path))
    customer_summary.open(booked_df)
    customer_summary.post_feed(
        feed(spark, *(order(f"new {i}", customer_id=str(i)) for i in range(40))),
        booked_df,
        1,
    )
    assert sum(count_rows_per_file(tmp_path).values()) == 10_000 + 40
    assert_same_rows(
        customer_summary.summary().groupBy("total_orders").count(),
        [(1, 9_960), (2, 40)],
    )
