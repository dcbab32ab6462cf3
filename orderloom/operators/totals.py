"""Revenue aggregations over sales rows.

Each total is a single aggregation with partial aggregation before the shuffle, so skew on a customer, product
or region adds no cost. Null keys form their own group. ``money_scale`` is
documented in :func:`orderloom.functions.money.money_sum`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from orderloom.functions.money import money_sum
from orderloom.schemas import MONTH_COLUMNS

CATEGORY_KEY = (*MONTH_COLUMNS, "category")
PRODUCT_KEY = ("product_id", "product_name")


def _order_count(sales: DataFrame) -> Column:
    """Count rows with an order id. Callers whose ids are never null drop that column to skip reading it."""
    return count("order_id" if "order_id" in sales.columns else lit(1)).alias(
        "total_orders"
    )


def _total_revenue(money_scale: int | None) -> Column:
    return money_sum(col("net_revenue"), money_scale).alias("total_net_revenue")


def _mean_revenue(money_scale: int | None) -> Column:
    return try_divide(money_sum(col("net_revenue"), money_scale), count("net_revenue"))


def aggregate_sales(
    sales: DataFrame, *keys: str, money_scale: int | None = None
) -> DataFrame:
    """Return net revenue, order count and average net revenue grouped by ``keys``."""
    avg_revenue = _mean_revenue(money_scale).alias("avg_net_revenue")
    return sales.groupBy(*keys).agg(
        _total_revenue(money_scale), _order_count(sales), avg_revenue
    )


def aggregate_sales_by_category(
    sales: DataFrame, money_scale: int | None = None
) -> DataFrame:
    """Return the sales totals per year, month and category."""
    return aggregate_sales(sales, *CATEGORY_KEY, money_scale=money_scale)


def aggregate_sales_by_region(
    sales: DataFrame, money_scale: int | None = None
) -> DataFrame:
    """Return the sales totals per region."""
    return aggregate_sales(sales, "region", money_scale=money_scale)


def sales_cells(
    sales: DataFrame, *extra_keys: str, money_scale: int | None = None
) -> DataFrame:
    """Sum up by month, category, region and any ``finer`` keys. Both total tables are a :func:`roll_up` of these."""
    priced_count = count("net_revenue").alias("priced_orders")
    return sales.groupBy(*CATEGORY_KEY, "region", *extra_keys).agg(
        _total_revenue(money_scale), _order_count(sales), priced_count
    )


def roll_up(
    partial_totals: DataFrame, *keys: str, money_scale: int | None = None
) -> DataFrame:
    """Roll up :func:`sales_cells` output by ``keys``. Equivalent to :func:`aggregate_sales` on the original orders."""
    revenue = money_sum(col("total_net_revenue"), money_scale)
    return partial_totals.groupBy(*keys).agg(
        revenue.alias("total_net_revenue"),
        F.sum("total_orders").alias("total_orders"),
        try_divide(revenue, F.sum("priced_orders")).alias("avg_net_revenue"),
    )


def aggregate_sales_by_product(
    sales: DataFrame, money_scale: int | None = None
) -> DataFrame:
    """Return net revenue and order count per product id and name; a renamed product has two rows."""
    return sales.groupBy(*PRODUCT_KEY).agg(
        _total_revenue(money_scale), _order_count(sales)
    )


def customer_summary(sales: DataFrame, money_scale: int | None = None) -> DataFrame:
    """Return each customer's order count, net revenue, average order value and first and last order date."""
    return sales.groupBy("customer_id").agg(
        _order_count(sales),
        _total_revenue(money_scale),
        _mean_revenue(money_scale).alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def monthly_trend(
    category_totals: DataFrame, money_scale: int | None = None
) -> DataFrame:
    """Roll up the category totals to net revenue per month, sorted chronologically with undated orders first."""
    revenue = money_sum(col("total_net_revenue"), money_scale).alias(
        "monthly_net_revenue"
    )
    return category_totals.groupBy(*MONTH_COLUMNS).agg(revenue).orderBy(*MONTH_COLUMNS)
