"""Acquisition, retention, churn and reactivation of known customers.

Orders are aggregated by month or day before any per-customer window, which bounds the window partition size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    inline,
    lag,
    lead,
    lit,
    product,
    row_number,
    struct,
    trunc,
    when,
)

from orderloom.operators.cleaning import filter_known_customer_orders
from orderloom.operators.windows import group_window

_ACTIVE_STATES = ("new", "retained", "reactivated")
# Sentinel value that some source systems use for an unknown date.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def _filter_valid_purchases(orders: DataFrame) -> DataFrame:
    """Keep orders with a known customer and date. A placeholder date would be mistaken for the first purchase."""
    return filter_known_customer_orders(orders).filter(
        col("order_date") != _PLACEHOLDER_DATE
    )


def count_monthly_lifecycle_states(sales: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month.

    A customer who ordered in the previous month is retained if they order again and lapsed otherwise, so the
    monthly change in active customers is new + reactivated - lapsed. ``lapsed_revenue`` is the previous
    month's spend of the lapsed customers. The report ends at the last month with any orders.
    """
    month, state = col("month"), col("state")
    by_customer_month = _filter_valid_purchases(sales).groupBy(
        "customer_id", trunc("order_date", "month").alias("month")
    )
    customer_window = group_window(["customer_id"]).orderBy(month)
    prev_active_month = lag(month).over(customer_window)
    next_active_month = lead(month).over(customer_window)
    next_month = add_months(month, 1)
    active_state = when(prev_active_month.isNull(), "new").when(
        prev_active_month == add_months(month, -1), "retained"
    )
    customer_months = by_customer_month.agg(
        F.sum("net_revenue").alias("spent")
    ).withColumns(
        {
            "state": active_state.otherwise("reactivated"),
            "next_state": when(~next_active_month.eqNullSafe(next_month), "lapsed"),
        }
    )

    next_month_state = struct(
        next_month.alias("month"), col("next_state").alias("state")
    )
    transitions = customer_months.select(
        inline(array(struct(month, state), next_month_state)), "spent"
    )
    report = transitions.groupBy(month).agg(
        count_if(state.isin(*_ACTIVE_STATES)).alias("active_customers"),
        *(
            count_if(state == name).alias(f"{name}_customers")
            for name in (*_ACTIVE_STATES, "lapsed")
        ),
        F.sum(when(state == "lapsed", col("spent")).otherwise(0.0)).alias(
            "lapsed_revenue"
        ),
    )
    return report.filter(month <= sales.agg(F.max("order_date")).scalar())


def _compute_days_to_second_purchase(orders: DataFrame) -> DataFrame:
    """Return the ``days`` from each customer's first order date to their second, censored at the end of the data."""
    by_customer_date = _filter_valid_purchases(orders).groupBy(
        "customer_id", "order_date"
    )
    customer_window = group_window(["customer_id"]).orderBy("order_date")
    numbered_dates = by_customer_date.agg(
        bool_or(col("discount") > 0).alias("started_with_discount")
    ).withColumns(
        {
            "nth_day": row_number().over(customer_window),
            "next_day": lead("order_date").over(customer_window),
        }
    )
    observation_end = coalesce("next_day", orders.agg(F.max("order_date")).scalar())
    return numbered_dates.filter(col("nth_day") == 1).select(
        "started_with_discount",
        datediff(observation_end, "order_date").alias("days"),
        col("next_day").isNotNull().alias("came_back"),
    )


def estimate_second_purchase_curve(orders: DataFrame) -> DataFrame:
    """Estimate the cumulative repurchase rate by elapsed days, split by whether the first purchase was discounted.

    A naive rate would treat recent customers as churned before they have had time to return. The
    Kaplan-Meier estimator keeps each customer in the risk set (``waiting``) only while they are observed.
    """
    event_counts = (
        _compute_days_to_second_purchase(orders)
        .groupBy("started_with_discount", "days")
        .agg(count(lit(1)).alias("leaving"), count_if("came_back").alias("returning"))
    )
    cohort_window = Window.partitionBy("started_with_discount")
    risk_table = event_counts.withColumn(
        "waiting", F.sum("leaving").over(cohort_window.orderBy(desc("days")))
    )
    survival_probability = product(1 - col("returning") / col("waiting")).over(
        cohort_window.orderBy("days")
    )
    return risk_table.filter(col("returning") > 0).select(
        "started_with_discount",
        "days",
        col("waiting").alias("waiting_customers"),
        col("returning").alias("returning_customers"),
        (1 - survival_probability).alias("share_back"),
    )
