"""Tests that approximate aggregations stay within their documented error bounds."""

import math

import pytest
from pyspark.sql.functions import col, lit, when

from orderloom.analytics.sketches import (
    find_frequent_products,
    estimate_order_value_quantiles,
)
from orderloom.queries.customers import approx_distinct_customers
from orderloom.queries.products import approx_frequent_products
from orderloom.queries.revenue import approx_order_value_quantiles
from orderloom.queries.sql_parts import BOOKED_SALES
from tests.comparing import collect_rows, run_sql
from tests.samples import NAN


@pytest.fixture(params=["large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark, data_dir):
    exact_sql = """
        SELECT category, period, count(*), count(DISTINCT customer_id)
        FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), strftime(order_date, '%Y'), 'all']) AS period
              FROM booked_orders WHERE order_date IS NOT NULL)
        GROUP BY ALL"""
    expected = {row[:3]: row[3] for row in collect_rows(run_sql(exact_sql, data_dir))}
    estimates = {
        row[:3]: row[3]
        for row in collect_rows(approx_distinct_customers(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.04, abs=1)


def test_order_value_quantiles(spark, data_dir):
    def nan_to_inf(value):
        return math.inf if math.isnan(value) else value

    exact_sql = f"SELECT year, month, category, count(*), list(net_revenue) FROM {BOOKED_SALES} GROUP BY ALL"
    exact_values = {
        row[:4]: sorted(map(nan_to_inf, row[4]))
        for row in collect_rows(run_sql(exact_sql, data_dir))
    }
    estimates = {
        row[:4]: row[4:]
        for row in collect_rows(approx_order_value_quantiles(spark, data_dir))
    }
    assert estimates.keys() == exact_values.keys()
    for group, net_revenues in exact_values.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[group]):
            min_rank = max(math.floor((quantile - 0.001) * len(net_revenues)), 1)
            max_rank = min(
                math.ceil((quantile + 0.001) * len(net_revenues)) + 1, len(net_revenues)
            )
            assert (
                net_revenues[min_rank - 1]
                <= nan_to_inf(estimate)
                <= net_revenues[max_rank - 1]
            )


def test_quantiles_of_large_group_sort_nan_last(spark):
    value = (col("id") * 7919 % 500_000).cast("double")
    group = {"year": lit(2024), "month": lit(1), "category": lit("k")}
    df = spark.range(500_000).withColumns(
        group | {"net_revenue": when(value < 490_000, value).otherwise(NAN)}
    )
    estimate = estimate_order_value_quantiles(df).first()
    assert (estimate.p50, estimate.p90) == pytest.approx((250_000, 450_000), abs=500)
    assert math.isnan(estimate.p99)


def assert_frequency_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {product: count for product, count, _ in estimates}
    assert {row[2] for row in estimates} == {total}
    assert estimated_counts.keys() >= {
        product for product, count in exact_counts.items() if count >= 0.005 * total
    }
    for product, count in estimated_counts.items():
        assert exact_counts[product] >= 0.004 * total
        assert abs(count - exact_counts[product]) <= 0.0005 * total


def test_frequent_products(spark, data_dir):
    exact_sql = "SELECT product_id, count(*) FROM order_feed WHERE product_id IS NOT NULL GROUP BY ALL"
    assert_frequency_estimates(
        collect_rows(approx_frequent_products(spark, data_dir)),
        dict(collect_rows(run_sql(exact_sql, data_dir))),
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 10_000
    product = (
        when(bucket < 50, "on the limit")
        .when(bucket < 89, "too rare")
        .when(bucket < 3_400, "best seller")
    )
    product = product.otherwise(col("id").cast("string"))
    orders_df = spark.range(400_000, numPartitions=24).select(
        product.alias("product_id")
    )
    assert_frequency_estimates(
        collect_rows(find_frequent_products(orders_df)),
        dict(collect_rows(orders_df.groupBy("product_id").count())),
    )
