"""Product reports."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import products, sketches
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    ORDER_BY_REVENUE,
    reference_prices_sql,
)
from orderloom.sources.datasets import read_booked_sales, load
from orderloom.sources.tables import write_table
from orderloom.workspace import new_scratch_path


def product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension, resolving conflicts between orders to the latest name, category and price."""
    dimension = products.build_product_dimension(load(spark, data_dir, "booked_orders"))
    return write_table(dimension, new_scratch_path(spark, "products")).read()


_NEWEST_FIRST = "ORDER BY order_date DESC NULLS LAST, order_id DESC"
PRODUCT_DIMENSION_SQL = f"""
SELECT product_id, first(product_name {_NEWEST_FIRST}) FILTER (product_name <> '') AS product_name,
       first(category {_NEWEST_FIRST}) FILTER (category <> '') AS category,
       first(unit_price {_NEWEST_FIRST}) AS unit_price, count(DISTINCT nullif(product_name, '')) AS name_count,
       min(order_date) AS first_sold, max(order_date) AS last_sold
FROM booked_orders GROUP BY product_id"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each product's price history as SCD Type 2 validity periods."""
    return products.build_price_history(load(spark, data_dir, "booked_orders"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH days AS (
    SELECT product_id, order_date, unit_price FROM booked_orders WHERE order_date IS NOT NULL
    GROUP BY product_id, order_date, unit_price
    QUALIFY row_number() OVER (PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run FROM days)
SELECT product_id, min(order_date) AS valid_from,
       lead(min(order_date)) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS valid_to,
       unit_price, count(*) AS selling_days
FROM runs GROUP BY product_id, unit_price, run"""


def price_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a product's units sold in the four weeks before and after each price change."""
    return products.compute_price_change_effects(load(spark, data_dir, "booked_orders"))


PRICE_CHANGE_IMPACT_SQL = f"""
WITH changes AS (
    SELECT product_id, order_date AS changed_on,
           lag(unit_price) OVER (PARTITION BY product_id ORDER BY order_date) AS old_price, unit_price AS new_price
    FROM {reference_prices_sql("booked_orders")} QUALIFY old_price <> new_price)
SELECT product_id, changed_on, old_price, new_price,
       coalesce(sum(quantity) FILTER (order_date < changed_on), 0)::BIGINT AS units_before,
       (sum(quantity) FILTER (order_date >= changed_on))::BIGINT AS units_after
FROM changes JOIN booked_orders USING (product_id)
WHERE order_date BETWEEN changed_on - 28 AND changed_on + 27
  AND changed_on + 27 <= (SELECT max(order_date) FROM booked_orders)
GROUP BY ALL"""


def category_month_top_products(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the top products by revenue per category and month, with their revenue share."""
    return products.rank_top_products_by_category(
        read_booked_sales(spark, data_dir), top_n
    )


CATEGORY_MONTH_TOP_PRODUCTS_SQL = f"""
SELECT * EXCLUDE (whole), CASE WHEN round(whole, 4) <> 0 THEN total_net_revenue / whole END AS share
FROM (SELECT *, rank() OVER (PARTITION BY year, month, category {ORDER_BY_REVENUE})::INT AS rank,
             sum(total_net_revenue) OVER (PARTITION BY year, month, category) AS whole
      FROM (SELECT year, month, category, product_id, sum(net_revenue) AS total_net_revenue
            FROM {BOOKED_SALES} GROUP BY ALL))
WHERE rank <= 3"""


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to products with positive revenue, based on cumulative revenue share."""
    return products.assign_abc_classes(read_booked_sales(spark, data_dir))


PRODUCT_ABC_CLASSES_SQL = f"""
WITH earners AS (
    SELECT product_id, round(sum(net_revenue), 4) AS total_net_revenue, round(total_net_revenue * 1e4) AS units
    FROM {BOOKED_SALES} GROUP BY product_id HAVING total_net_revenue > 0),
ranked AS (
    SELECT *, row_number() OVER best AS position, sum(units) OVER () AS whole,
           coalesce(sum(units) OVER (best ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ahead
    FROM earners WINDOW best AS (ORDER BY total_net_revenue DESC, product_id))
SELECT product_id, total_net_revenue, position, (ahead + units) / whole AS cumulative_share,
       CASE WHEN ahead * 100 < whole * 80 THEN 'A' WHEN ahead * 100 < whole * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def product_demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's demand per product by exponential smoothing of monthly units sold."""
    return products.forecast_demand(load(spark, data_dir, "booked_orders"))


PRODUCT_DEMAND_SMOOTHING_SQL = """
WITH sold AS (SELECT product_id, year(order_date) * 12 + month(order_date) AS n, sum(quantity)::DOUBLE AS units
              FROM booked_orders WHERE order_date IS NOT NULL GROUP BY ALL),
calendar AS (SELECT product_id, unnest(generate_series(first_month, (SELECT max(n) FROM sold))) AS n
             FROM (SELECT product_id, min(n) AS first_month FROM sold GROUP BY product_id))
SELECT product_id, len(series)::INT AS months,
       list_reduce(series, lambda smoothed, units: 0.3 * units + 0.7 * smoothed) AS forecast_units
FROM (SELECT product_id, list(coalesce(units, 0) ORDER BY n) AS series
      FROM calendar LEFT JOIN sold USING (product_id, n) GROUP BY product_id)"""


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of feed rows, with approximate counts."""
    return sketches.find_frequent_products(load(spark, data_dir, "order_feed"))
