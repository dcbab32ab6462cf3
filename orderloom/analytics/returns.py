"""Reversals of booked revenue from cancellations and returns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, least, lit, when, year

from orderloom.functions.dates import utc_month
from orderloom.functions.money import round_revenue
from orderloom.operators.dedup import deduplicate
from orderloom.operators.totals import CATEGORY_KEY
from orderloom.schemas import CANCEL, RETURN


def is_cancellation_or_return() -> Column:
    """Return whether a notice is a cancellation, or a return of at least one unit. The result is never null."""
    kind = col("kind")
    return coalesce(
        (kind == CANCEL) | ((kind == RETURN) & (col("units") > 0)), lit(False)
    )


def build_notice_aggregates() -> list[Column]:
    """Return the ``is_cancelled`` and ``units_back`` aggregate expressions.

    Notices must already be deduplicated and filtered with :func:`is_cancellation_or_return`.
    """
    kind = col("kind")
    returned_units = when(kind == RETURN, col("units")).otherwise(0)
    return [
        bool_or(kind == CANCEL).alias("is_cancelled"),
        F.sum(returned_units).alias("units_back"),
    ]


def reversed_units(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Return one row per order and UTC month (``reversed_in``) in which ``units`` were cancelled or returned.

    A cancellation reverses all remaining units, and a return is capped at that amount. Notices are aggregated
    by month before the join, so each order has at most one row per month regardless of its notice count.
    """
    month = utc_month(col("received_at")).alias("reversed_in")
    monthly_notices = (
        deduplicate(notices.filter(is_cancellation_or_return()))
        .groupBy("order_id", month)
        .agg(*build_notice_aggregates())
    )
    quantity = col("quantity")
    requested_units = when(col("is_cancelled"), quantity).otherwise(col("units_back"))
    cumulative_requested = F.sum(requested_units).over(
        Window.partitionBy("order_id").orderBy("reversed_in")
    )
    units = least(cumulative_requested, quantity) - least(
        cumulative_requested - requested_units, quantity
    )
    reversals = (
        orders.filter(quantity > 0)
        .join(monthly_notices, "order_id")
        .withColumn("units", units)
    )
    return reversals.filter(col("units") > 0).select(
        *orders.columns, "reversed_in", "units"
    )


def _build_ledger_entries(
    df: DataFrame, date_column: str, units_column: str, prefix: str
) -> DataFrame:
    return df.select(
        year(date_column).alias("year"),
        F.month(date_column).alias("month"),
        "category",
        col(units_column).alias(f"{prefix}_units"),
        (col(units_column) * col("unit_net")).alias(f"{prefix}_net"),
    )


def revenue_after_returns(orders: DataFrame, notices: DataFrame) -> DataFrame:
    """Return sold and reversed units and net revenue, plus revenue after returns, per month and category.

    ``orders`` has one row per order. Reversals are booked in the month of the notice, so closed months never change.
    """
    unit_net = (col("unit_price") * (1.0 - col("discount"))).alias("unit_net")
    orders = orders.select("order_id", "order_date", "category", "quantity", unit_net)
    sale_entries = _build_ledger_entries(orders, "order_date", "quantity", "sold")
    reversal_entries = _build_ledger_entries(
        reversed_units(orders, notices), "reversed_in", "units", "reversed"
    )
    entries = sale_entries.unionByName(reversal_entries, allowMissingColumns=True)
    sums = (
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in entries.drop(*CATEGORY_KEY).columns
    )
    amounts = {
        "sold_net": col("sold_net"),
        "reversed_net": col("reversed_net"),
        "net_after_returns": col("sold_net") - col("reversed_net"),
    }
    cleaned_amounts = {
        name: when(round_revenue(amount) == 0, 0.0).otherwise(amount)
        for name, amount in amounts.items()
    }
    return entries.groupBy(*CATEGORY_KEY).agg(*sums).withColumns(cleaned_amounts)
