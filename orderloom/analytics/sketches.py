"""Approximate aggregations using fixed-size sketches, for dashboards that favour speed over precision."""

from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nanvl,
    nullif,
    percentile_approx,
    pmod,
    spark_partition_id,
    xxhash64,
)

from orderloom.functions.dates import month_label
from orderloom.operators.cleaning import filter_dated_orders, validate_not_null
from orderloom.operators.skew import shuffle_partitions
from orderloom.operators.totals import CATEGORY_KEY

# 2^14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# A frequent-items sketch with m counters has a count error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def build_monthly_customer_sketches(sales: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer IDs per month and category."""
    # Hash the IDs first because the sketch would otherwise ignore empty strings.
    customer_sketch = hll_sketch_agg(xxhash64("customer_id"), _HLL_PRECISION).alias(
        "buyers"
    )
    return (
        filter_dated_orders(sales)
        .groupBy(*CATEGORY_KEY)
        .agg(count(lit(1)).alias("total_orders"), customer_sketch)
    )


def estimate_distinct_customers_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate each category's distinct customers per month, per year and for ``all`` time."""
    year = col("year")
    periods = array(
        month_label(year, col("month")), format_string("%04d", year), lit("all")
    )
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("category", "period")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(
    sales: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of net order value per month and category, to a rank error of 0.05%."""
    # The quantile sketch cannot order NaN, so substitute infinity, which also sorts last.
    infinity = lit(float("inf"))
    quantiles = [percentile / 100 for percentile in percentiles]
    aggregated_df = sales.groupBy(*CATEGORY_KEY).agg(
        count(lit(1)).alias("total_orders"),
        percentile_approx(
            nanvl("net_revenue", infinity), quantiles, _QUANTILE_ACCURACY
        ).alias("values"),
        F.max("net_revenue").alias("highest"),
    )
    estimates = (
        coalesce(nullif(col("values")[index], infinity), "highest").alias(
            f"p{percentile}"
        )
        for index, percentile in enumerate(percentiles)
    )
    return aggregated_df.select(*CATEGORY_KEY, "total_orders", *estimates)


def find_frequent_products(
    orders: DataFrame, min_support: float = 0.005, tolerance: float = 0.0005
) -> DataFrame:
    """Return products that appear in at least ``min_support`` of the rows, without shuffling per-product counts.

    The count error is at most ``tolerance`` times the row count. There are no false negatives, but products
    up to twice the tolerance below the threshold may be included. Each task builds one frequent-items sketch,
    and the sketches are merged in two stages so that no single task receives all of them.
    """
    num_counters = ceil(_FREQUENT_ITEMS_ERROR_FACTOR / tolerance)
    threshold = min_support - tolerance
    bucket_id = pmod(
        spark_partition_id(), lit(isqrt(shuffle_partitions(orders.sparkSession)) * 4)
    )
    sketch = expr(f"approx_top_k_accumulate(product_id, {num_counters})")
    partial_sketches = (
        validate_not_null(orders.select("product_id"), ["product_id"])
        .groupBy(bucket_id.alias("lane"))
        .agg(sketch.alias("sketch"), count(lit(1)).alias("rows"))
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged_df = partial_sketches.groupBy(lit(True).alias("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_k_df = merged_df.select(
        inline(expr(f"approx_top_k_estimate(sketch, {num_counters})")), "total_rows"
    )
    return top_k_df.filter(col("count") >= col("total_rows") * threshold).toDF(
        "product_id", "approx_rows", "total_rows"
    )
