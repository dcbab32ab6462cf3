"""Tests for physical plan properties that affect scalability."""

import re

import pytest
from pyspark.sql.functions import udf

from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.plans.corrections import get_latest_sales, match_orders, merge_feed
from orderloom.plans.silver import silver_rows, store_totals
from orderloom.sources.datasets import read_booked_sales, load
from tests.running import QUERIES
from tests.samples import feed, order, sales


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_pushes_down_filters_and_partially_deduplicates_before_single_shuffle(
    spark, small_dir, plan_of
):
    plan = plan_of(silver_rows(load(spark, small_dir, "order_feed")))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert re.search(r"PushedFilters:.*GreaterThan\(quantity,0\)", plan)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("top_products", "product_id product_name quantity unit_price discount"),
        ("customer_summary", "order_date customer_id quantity unit_price discount"),
        ("rolling_active_customers", "order_date customer_id"),
        ("approx_frequent_products", "product_id"),
    ],
)
def test_query_uses_single_scan_with_column_pruning(
    spark, small_dir, plan_of, name, columns
):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of(QUERIES[name](spark, small_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == columns.split()


def test_top_n_queries_limit_rows_before_single_partition_stage(
    spark, small_dir, plan_of
):
    products_plan = plan_of(QUERIES["top_products"](spark, small_dir))
    assert re.search(r"SinglePartition.*\n.*WindowGroupLimit.*Partial", products_plan)
    customers_plan = plan_of(QUERIES["top_customers"](spark, small_dir))
    assert (
        "TakeOrderedAndProject" in customers_plan
        and "SinglePartition" not in customers_plan
    )


def test_reconciliation_join_reuses_deduplication_partitioning(
    spark, small_dir, plan_of
):
    assert (
        plan_of(QUERIES["partner_reconciliation"](spark, small_dir)).count("Exchange")
        == 2
    )


def test_small_feed_merge_does_not_shuffle_target_table(
    spark, small_dir, lake, plan_of
):
    lake.silver.overwrite(add_ingestion_timestamp(read_booked_sales(spark, small_dir)))
    plan = plan_of(
        match_orders(
            lake.silver,
            get_latest_sales(feed(spark, order("SO-7"), order("SO-9"))),
            ["quantity"],
        )
    )
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert re.search(
        r"PushedFilters:.*GreaterThanOrEqual\(order_id,SO-7\).*LessThanOrEqual\(order_id,SO-9\)",
        plan,
    )
    assert "ReadSchema: struct<order_id:string,quantity:int>" in plan
    assert re.search(r"PartitionFilters: \[array_contains\(.*month#", plan)


@pytest.mark.usefixtures("as_on_a_cluster")
def test_large_feed_merge_partially_deduplicates_and_shuffles_feed_once(
    spark, small_dir, lake, plan_of
):
    lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"))))
    latest_df = get_latest_sales(load(spark, small_dir, "order_feed"))
    assert plan_of(latest_df).count("Exchange") == 1
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(latest_df))
    assert "order_feed" not in plan_of(match_orders(lake.silver, latest_df, []))


def with_row_counter(df):
    """Return ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)
    return (
        df.filter(
            udf(lambda: rows_read.add(1) or True, "boolean").asNondeterministic()()
        ),
        rows_read,
    )


def test_merge_reads_feed_once(spark, lake):
    lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"))))
    feed_df, rows_read = with_row_counter(
        feed(spark, order("a", quantity=2), order("b"))
    )
    merge_feed(lake.silver, feed_df)
    assert rows_read.value == 2


def test_store_totals_scans_silver_once_for_both_tables(spark, lake, monkeypatch):
    silver_df, rows_read = with_row_counter(
        sales(spark, order("a"), order("b", region="Hills"))
    )
    monkeypatch.setattr(lake, "sales", lambda: silver_df)
    assert [info.row_count for info in store_totals(lake)] == [1, 2]
    assert rows_read.value == 2


def test_month_filter_prunes_silver_partitions(spark, lake, plan_of):
    lake.silver.overwrite(add_ingestion_timestamp(sales(spark, order("a"))))
    assert re.search(
        r"PartitionFilters: \[.*month#\d+ = 3",
        plan_of(lake.silver.read().filter("month = 3")),
    )
