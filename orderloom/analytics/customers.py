"""Customer value, loyalty and activity.

The data is skewed: one account may have a third of all orders. Orders are therefore aggregated by day or month
before any per-customer window, which bounds each window partition by the number of calendar periods.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    explode,
    lead,
    least,
    lit,
    sequence,
    trunc,
    when,
)

from orderloom.functions.dates import month_index
from orderloom.functions.money import round_revenue
from orderloom.operators.cleaning import filter_dated_orders
from orderloom.operators.running import exact_percentiles, with_running_totals
from orderloom.operators.windows import group_window
from orderloom.schemas import MONTH_COLUMNS, WALK_IN_ACCOUNT
from orderloom.workspace import checkpoint

_QUINTILES = (20, 40, 60, 80)


def _days_before_last_order(orders: DataFrame, date_column: Column | str) -> Column:
    return datediff(orders.agg(F.max("order_date")).scalar(), date_column)


def _get_order_dates_with_gaps(orders: DataFrame) -> DataFrame:
    """Return each customer's distinct order dates with the ``gap`` in days to their next order date."""
    next_order_date = lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    order_dates = (
        filter_dated_orders(orders).select("customer_id", "order_date").distinct()
    )
    return order_dates.withColumn("gap", datediff(next_order_date, "order_date"))


def compute_rfm_metrics(sales: DataFrame) -> DataFrame:
    """Return each customer's days since last order, order count and revenue, from a checkpointed aggregate.

    Undated orders are excluded, and recency is relative to the latest order date in the dataset.
    """
    customers = checkpoint(
        filter_dated_orders(sales)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("order_date"),
            count(lit(1)).alias("total_orders"),
            F.sum("net_revenue").alias("total_net_revenue"),
        )
    )
    recency = _days_before_last_order(customers, "order_date").alias("recency_days")
    return customers.select("customer_id", recency, "total_orders", "total_net_revenue")


def compute_rfm_scores(sales: DataFrame) -> DataFrame:
    """Score every customer from 1 to 5 on recency, frequency and monetary value. Ties get the same score.

    A score increases by one for each full 20% of customers that rank strictly lower, which is equivalent
    to exceeding that quintile boundary. Twelve exact boundaries therefore replace three global rankings.
    """
    customers = compute_rfm_metrics(sales)
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("total_orders"),
        "m_score": round_revenue(col("total_net_revenue")),
    }
    unpivoted = customers.unpivot(
        [], [metric.alias(name) for name, metric in metrics.items()], "score", "merit"
    )
    quintiles = exact_percentiles(unpivoted, ["score"], "merit", _QUINTILES)
    boundaries = {row["score"]: row for row in quintiles.take(len(metrics))}

    def build_score(name: str) -> Column:
        above_boundaries = (
            [
                metrics[name] > boundaries[name][f"p{percentile}"]
                for percentile in _QUINTILES
            ]
            if boundaries
            else []
        )
        return sum((is_above.cast("int") for is_above in above_boundaries), lit(1))

    return customers.withColumns({name: build_score(name) for name in metrics})


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by first order month."""
    customer_months = (
        filter_dated_orders(sales)
        .groupBy("customer_id", trunc("order_date", "month").alias("active_month"))
        .agg(F.sum("net_revenue").alias("net_revenue"))
        .withColumn(
            "cohort_month", F.min("active_month").over(group_window(["customer_id"]))
        )
    )
    months_since = month_index(col("active_month")) - month_index(col("cohort_month"))
    cohort_activity = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count(lit(1)).alias("active_customers"),
        F.sum("net_revenue").alias("net_revenue"),
    )
    # Every member is active in the cohort's first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "net_revenue",
    )


def compute_revenue_by_customer_type(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, region and customer type: anonymous, new (on their first order date) or returning."""
    daily_sales = (
        filter_dated_orders(sales)
        .groupBy("customer_id", "order_date", *MONTH_COLUMNS, "region")
        .agg(count(lit(1)).alias("orders"), F.sum("net_revenue").alias("net_revenue"))
    )
    customer_type = (
        when(col("customer_id") == WALK_IN_ACCOUNT, "anonymous")
        .when(
            col("order_date")
            == F.min("order_date").over(group_window(["customer_id"])),
            "new",
        )
        .otherwise("returning")
    )
    return (
        daily_sales.withColumn("buyer_kind", customer_type)
        .groupBy(*MONTH_COLUMNS, "region", "buyer_kind")
        .agg(
            F.sum("orders").alias("total_orders"),
            count_distinct("customer_id").alias("customers"),
            F.sum("net_revenue").alias("net_revenue"),
        )
    )


def compute_repurchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarise the gaps between each customer's order dates. Customers idle past their longest gap are ``overdue``."""
    customers = (
        _get_order_dates_with_gaps(orders)
        .groupBy("customer_id")
        .agg(
            count(lit(1)).alias("buying_days"),
            avg("gap").alias("mean_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.max("order_date").alias("last_day"),
        )
    )
    with_idle_days = customers.withColumn(
        "idle_days", _days_before_last_order(orders, "last_day")
    ).drop("last_day")
    return with_idle_days.withColumn(
        "overdue", coalesce(col("idle_days") > col("max_gap_days"), lit(False))
    )


def compute_cumulative_spend(sales: DataFrame) -> DataFrame:
    """Return each order with its per-customer sequence number and cumulative spend. Undated orders sort last."""
    orders = sales.select(
        "order_id", "customer_id", "order_date", "net_revenue", lit(1).alias("orders")
    )
    order_by = [asc_nulls_last("order_date"), "order_id"]
    return with_running_totals(
        orders, ["customer_id"], order_by, ["orders", "net_revenue"]
    ).select(
        "order_id",
        "customer_id",
        "order_date",
        col("running_orders").alias("order_number"),
        "net_revenue",
        "running_net_revenue",
    )


def rolling_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return exact distinct customer counts per order date for each trailing window in ``window_days``.

    On any day, a customer is counted only through their latest order date, which stays valid until their
    next one. Distinct counts therefore reduce to sums over (order date, days valid), a table whose size
    is bounded by the date range.
    """
    days_valid = least("gap", lit(max(window_days))).alias("held")
    interval_counts = (
        _get_order_dates_with_gaps(orders).groupBy("order_date", days_valid).count()
    )
    exploded = interval_counts.withColumn(
        "age", explode(sequence(lit(0), col("held") - 1))
    )
    age = col("age")
    daily_counts = exploded.groupBy(
        date_add("order_date", age).alias("order_date")
    ).agg(
        F.min(age).alias("days_since_an_order"),
        *(
            F.sum(when(age < days, col("count"))).alias(f"active_{days}d")
            for days in window_days
        ),
    )
    return daily_counts.filter(col("days_since_an_order") == 0).drop(
        "days_since_an_order"
    )
