"""Revenue over time and by dimension."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    month,
    sequence,
    struct,
    try_divide,
    when,
    year,
)

from orderloom.functions.dates import month_index, utc_date
from orderloom.functions.money import net_revenue, safe_ratio
from orderloom.operators.cleaning import filter_dated_orders, valid_orders
from orderloom.operators.dedup import deduplicate
from orderloom.operators.joins import null_safe_join
from orderloom.operators.running import exact_percentiles

# Inclusive upper bound of each discount band. Discounts below 0, above 1 or NaN are "out_of_range".
DISCOUNT_BANDS = {"none": 0.0, "low": 0.1, "medium": 0.25, "high": 1.0}


def build_revenue_cube(
    sales: DataFrame, dimensions: Sequence[str] = ("year", "category", "region")
) -> DataFrame:
    """Return revenue, order count and exact distinct customer count for every subset of ``dimensions``.

    ``rolled_up`` is a grouping ID with one bit per dimension, most significant first. A bit is set when
    its dimension is rolled up, which distinguishes a subtotal from a group with a null dimension value.

    The built-in cube would shuffle every order once per grouping set to count distinct customers.
    Pre-aggregating and repartitioning by customer before the explode avoids shuffling the expanded rows.
    """
    sum_exprs = [
        F.sum("orders").alias("orders"),
        F.sum("net_revenue").alias("net_revenue"),
    ]
    base_totals = (
        sales.withColumn("orders", lit(1))
        .groupBy("customer_id", *dimensions)
        .agg(*sum_exprs)
    )
    expanded_df = base_totals.repartition("customer_id").withColumn(
        "rolled_up", explode(lit(list(range(2 ** len(dimensions)))))
    )
    grouping_cols = (
        when(col("rolled_up").bitwiseAND(1 << bit) == 0, col(name)).alias(name)
        for bit, name in zip(reversed(range(len(dimensions))), dimensions)
    )
    customer_totals = expanded_df.groupBy(
        "customer_id", "rolled_up", *grouping_cols
    ).agg(*sum_exprs)
    return customer_totals.groupBy("rolled_up", *dimensions).agg(
        F.sum("net_revenue").alias("total_net_revenue"),
        F.sum("orders").alias("total_orders"),
        (F.sum("net_revenue") / F.sum("orders")).alias("avg_net_revenue"),
        count("customer_id").alias("customers"),
    )


def compute_monthly_growth(category_totals: DataFrame) -> DataFrame:
    """Return monthly and year-to-date revenue per category, with month-over-month and year-over-year ratios.

    Offsets are in calendar months rather than rows, so a ratio is null if the comparison month has no orders.
    """
    monthly_window = Window.partitionBy("category").orderBy(
        col("year") * 12 + col("month")
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    revenue = col("total_net_revenue")

    def compute_growth_ratio(months_ago: int) -> Column:
        return safe_ratio(
            revenue,
            F.sum(revenue).over(monthly_window.rangeBetween(-months_ago, -months_ago)),
        )

    return category_totals.filter(col("year").isNotNull()).select(
        "category",
        "year",
        "month",
        revenue.alias("net_revenue"),
        F.sum(revenue).over(ytd_window).alias("year_to_date"),
        compute_growth_ratio(1).alias("month_ratio"),
        compute_growth_ratio(12).alias("year_ratio"),
    )


def build_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Decompose each category's year-over-year revenue change into five additive components.

    A product sold in only one of the two years counts as new or lost. For the others, the volume, price and
    discount effects come from substituting the current year's units, mean price and mean discount, in that order.
    A year is included only if both it and the previous year have sales, and covers the categories of either year.
    """
    sum_exprs = [
        F.sum(name).alias(name) for name in ("quantity", "gross_revenue", "net_revenue")
    ]
    yearly_df = (
        filter_dated_orders(sales)
        .groupBy("category", "product_id", "year")
        .agg(struct(*sum_exprs).alias("now"))
    )
    previous_df = yearly_df.select(
        "category",
        "product_id",
        (col("year") + 1).alias("year"),
        col("now").alias("then"),
    )
    # A struct join key makes the join null-safe for null categories.
    join_key = struct("category", "product_id", "year").alias("key")
    joined_df = yearly_df.select(join_key, "now").join(
        previous_df.select(join_key, "then"), "key", "full"
    )

    current, previous = col("now"), col("then")
    old_net = previous["net_revenue"]
    new_net = current["net_revenue"]
    volume_adjusted = coalesce(
        old_net * try_divide(current["quantity"], previous["quantity"]), old_net
    )
    price_adjusted = coalesce(
        old_net * safe_ratio(current["gross_revenue"], previous["gross_revenue"]),
        volume_adjusted,
    )
    is_retained = current.isNotNull() & previous.isNotNull()
    components = {
        "previous_net": old_net,
        "volume_effect": when(is_retained, volume_adjusted - old_net),
        "price_effect": when(is_retained, price_adjusted - volume_adjusted),
        "discount_effect": when(is_retained, new_net - price_adjusted),
        "new_products": when(previous.isNull(), new_net),
        "lost_products": when(current.isNull(), -old_net),
        "net_revenue": new_net,
    }
    bridge = joined_df.groupBy("key.category", "key.year").agg(
        count(current).alias("sold_now"),
        count(previous).alias("sold_then"),
        *(
            coalesce(F.sum(expr), lit(0.0)).alias(name)
            for name, expr in components.items()
        ),
    )
    year_window = Window.partitionBy("year")
    has_both_years = (F.max("sold_now").over(year_window) > 0) & (
        F.max("sold_then").over(year_window) > 0
    )
    return (
        bridge.withColumn("is_explained", has_both_years)
        .filter("is_explained")
        .select("category", "year", *components)
    )


def compute_daily_region_revenue(sales: DataFrame) -> DataFrame:
    """Return ``net_revenue`` per ``region`` and ``sales_day``, omitting days without orders."""
    grouped = filter_dated_orders(sales).groupBy(
        "region", col("order_date").alias("sales_day")
    )
    return grouped.agg(F.sum("net_revenue").alias("net_revenue"))


def compute_revenue_moving_averages(
    sales: DataFrame, start: date, end: date, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Return a zero-filled daily series from ``start`` to ``end`` for each region with sales in that period.

    ``avg_<size>d`` is the trailing moving average over ``size`` days, including days before ``start`` where needed.
    """
    lookback_start = start - timedelta(days=max(window_sizes) - 1)
    day = col("sales_day")
    daily_df = compute_daily_region_revenue(sales).filter(
        day.between(lookback_start, end)
    )
    latest_by_region = daily_df.groupBy("region").agg(
        F.max(struct(day, "net_revenue")).alias("latest")
    )
    date_spine = latest_by_region.filter(col("latest.sales_day") >= start).select(
        "region", explode(sequence(lit(lookback_start), lit(end))).alias("sales_day")
    )
    filled_df = null_safe_join(
        date_spine, daily_df, ["region", "sales_day"], "left"
    ).withColumn("net_revenue", coalesce("net_revenue", lit(0.0)))
    window = Window.partitionBy("region").orderBy(day)
    averages = {
        f"avg_{size}d": F.sum("net_revenue").over(window.rowsBetween(1 - size, 0))
        / size
        for size in window_sizes
    }
    return filled_df.withColumns(averages).filter(day >= start)


def summarise_discount_bands(sales: DataFrame) -> DataFrame:
    """Aggregate orders, units, revenue and discount amount by category and :data:`DISCOUNT_BANDS` band."""
    discount = col("discount")
    band_exprs = (
        when(discount.between(0, upper_bound), name)
        for name, upper_bound in DISCOUNT_BANDS.items()
    )
    return sales.groupBy(
        "category", coalesce(*band_exprs, lit("out_of_range")).alias("band")
    ).agg(
        count(lit(1)).alias("total_orders"),
        F.sum("quantity").alias("units"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum(col("gross_revenue") * discount).alias("discount_amount"),
        F.sum("net_revenue").alias("net_revenue"),
    )


def compute_order_value_percentiles(
    sales: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 99)
) -> DataFrame:
    """Return exact percentiles of net order value per region, without interpolation."""
    return exact_percentiles(
        sales, ["region"], "net_revenue", percentiles
    ).withColumnRenamed("row_count", "total_orders")


def compute_restatements(feed: DataFrame) -> DataFrame:
    """Return each month's order count and revenue as of month end (UTC) and as of the latest data.

    Only the last version of an order received in a month can be current at month end. It stays current
    until the next month with an update, which avoids building a snapshot per month.
    """
    updates = valid_orders(feed).withColumn(
        "arrived", month_index(utc_date(col("received_at")))
    )
    month_end_versions = deduplicate(
        updates, ["order_id", "arrived"], [desc("received_at")]
    )
    next_update = lead("arrived").over(
        Window.partitionBy("order_id").orderBy("arrived")
    )
    order_month = month_index(col("order_date"))
    versions = month_end_versions.select(
        "order_date",
        net_revenue().alias("net"),
        (
            (col("arrived") <= order_month)
            & (next_update.isNull() | (next_update > order_month))
        ).alias("reported"),
        next_update.isNull().alias("final"),
    )
    agg_exprs = []
    for flag in ("reported", "final"):
        agg_exprs.append(count_if(flag).alias(f"{flag}_orders"))
        agg_exprs.append(
            F.sum(when(col(flag), col("net")).otherwise(0.0)).alias(f"{flag}_net")
        )
    filtered_df = filter_dated_orders(versions).filter(col("reported") | col("final"))
    return filtered_df.groupBy(
        year("order_date").alias("year"), month("order_date").alias("month")
    ).agg(*agg_exprs)
