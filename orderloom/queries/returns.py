"""Queries that apply cancellations and returns to stored orders and deduct them from revenue."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import returns
from orderloom.plans.lake import Lake
from orderloom.plans.returns import apply_returns, initialise_silver
from orderloom.queries.sql_parts import DERIVED_COLUMN_EXPRS, ORDER, RECEIVED_DAY
from orderloom.schemas import RETURNABLE_SALES
from orderloom.sources.datasets import read_booked_sales, load
from orderloom.sources.tables import write_table
from orderloom.workspace import new_scratch_path

_RETURN_NOTICES = "(SELECT DISTINCT * FROM order_returns WHERE kind = 'cancel' OR kind = 'return' AND units > 0)"


def silver_apply_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load booked orders into silver, then delete cancelled or fully returned orders and deduct partial returns."""
    lake = Lake.scratch(spark, silver_schema=RETURNABLE_SALES)
    initialise_silver(lake, read_booked_sales(spark, data_dir))
    apply_returns(lake, load(spark, data_dir, "order_returns"))
    return lake.sales()


SILVER_APPLY_RETURNS_SQL = f"""
WITH noticed AS (
    SELECT *, (SELECT coalesce(sum(units), 0) FROM {_RETURN_NOTICES} n WHERE n.order_id = b.order_id)::BIGINT AS returned_units
    FROM booked_orders b ANTI JOIN (FROM order_returns WHERE kind = 'cancel') USING (order_id))
SELECT {ORDER}, {DERIVED_COLUMN_EXPRS}, returned_units
FROM (SELECT * REPLACE ((quantity - returned_units)::INT AS quantity)
      FROM noticed WHERE returned_units = 0 OR returned_units < quantity)"""


def revenue_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly revenue per category, deducting cancellations and returns in the month they were received."""
    orders_df = load(spark, data_dir, "booked_orders")
    returns_df = load(spark, data_dir, "order_returns")
    return write_table(
        returns.revenue_after_returns(orders_df, returns_df),
        new_scratch_path(spark, "revenue"),
    ).read()


REVENUE_AFTER_RETURNS_SQL = f"""
WITH orders AS (SELECT *, unit_price * (1 - discount) AS worth FROM booked_orders),
steps AS (
    SELECT *, CASE WHEN bool_or(kind = 'cancel') OVER so_far THEN quantity
                   ELSE least(quantity, sum(units) OVER so_far) END AS gone
    FROM orders JOIN {_RETURN_NOTICES} USING (order_id) WHERE quantity > 0
    WINDOW so_far AS (PARTITION BY order_id ORDER BY received_at, return_id)),
entries AS (
    SELECT order_date AS day, category, quantity AS sold, worth FROM orders
    UNION ALL BY NAME
    SELECT {RECEIVED_DAY} AS day, category, worth,
           gone - lag(gone, 1, 0) OVER (PARTITION BY order_id ORDER BY received_at, return_id) AS back
    FROM steps QUALIFY back > 0),
sums AS (
    SELECT year(day)::INT AS year, month(day)::INT AS month, category,
           coalesce(sum(sold), 0)::BIGINT AS sold_units, coalesce(sum(sold * worth), 0) AS s,
           coalesce(sum(back), 0)::BIGINT AS reversed_units, coalesce(sum(back * worth), 0) AS r
    FROM entries GROUP BY ALL)
SELECT year, month, category, sold_units, if(round(s, 4) = 0, 0, s) AS sold_net, reversed_units,
       if(round(r, 4) = 0, 0, r) AS reversed_net, if(round(s - r, 4) = 0, 0, s - r) AS net_after_returns
FROM sums"""
