"""Exact and approximate revenue reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics import revenue, sketches
from orderloom.operators.totals import aggregate_sales_by_category
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    LATEST_FIRST,
    LATEST_VERSIONS,
    NET_REVENUE_EXPR,
    RECEIVED_DAY,
    SALES_AGGREGATES,
    VALID_FEED,
)
from orderloom.sources.datasets import read_booked_sales, load


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by year, category and region, with all subtotals."""
    return revenue.build_revenue_cube(read_booked_sales(spark, data_dir))


REVENUE_CUBE_SQL = f"""
SELECT grouping(year, category, region)::INT AS rolled_up, year, category, region, {SALES_AGGREGATES},
       count(DISTINCT customer_id) AS customers
FROM {BOOKED_SALES} GROUP BY CUBE (year, category, region) HAVING count(*) > 0"""


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue ratios per category, with year-to-date totals."""
    return revenue.compute_monthly_growth(
        aggregate_sales_by_category(read_booked_sales(spark, data_dir))
    )


MONTHLY_GROWTH_SQL = f"""
WITH months AS (SELECT category, year, month, year * 12 + month AS n, sum(net_revenue) AS net
                FROM {BOOKED_SALES} WHERE order_date IS NOT NULL GROUP BY ALL)
SELECT m.category, m.year, m.month, m.net AS net_revenue, sum(e.net) FILTER (e.year = m.year) AS year_to_date,
       m.net / max(e.net) FILTER (e.n = m.n - 1 AND round(e.net, 4) <> 0) AS month_ratio,
       m.net / max(e.net) FILTER (e.n = m.n - 12 AND round(e.net, 4) <> 0) AS year_ratio
FROM months m JOIN months e ON m.category IS NOT DISTINCT FROM e.category AND e.n BETWEEN m.n - 12 AND m.n
GROUP BY m.category, m.year, m.month, m.net"""


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each category's yearly revenue change into volume, price, discount, new and lost product effects."""
    return revenue.build_revenue_bridge(read_booked_sales(spark, data_dir))


REVENUE_BRIDGE_SQL = f"""
WITH products AS (
    SELECT category, product_id, year + later AS year,
           sum(quantity) FILTER (later = 1) AS u0, sum(gross_revenue) FILTER (later = 1) AS g0,
           sum(net_revenue) FILTER (later = 1) AS n0, sum(quantity) FILTER (later = 0) AS u1,
           sum(gross_revenue) FILTER (later = 0) AS g1, sum(net_revenue) FILTER (later = 0) AS n1,
           CASE WHEN u0 = 0 THEN n0 ELSE n0 * u1 / u0 END AS at_volume,
           CASE WHEN round(g0, 4) = 0 THEN at_volume ELSE n0 * g1 / g0 END AS at_price
    FROM (SELECT *, unnest([0, 1]) AS later FROM {BOOKED_SALES} WHERE order_date IS NOT NULL)
    GROUP BY category, product_id, year + later)
SELECT category, year, coalesce(sum(n0), 0) AS previous_net,
       coalesce(sum(at_volume - n0) FILTER (u1 NOT NULL), 0) AS volume_effect,
       coalesce(sum(at_price - at_volume) FILTER (u1 NOT NULL), 0) AS price_effect,
       coalesce(sum(n1 - at_price), 0) AS discount_effect, coalesce(sum(n1) FILTER (u0 IS NULL), 0) AS new_products,
       coalesce(-sum(n0) FILTER (u1 IS NULL), 0) AS lost_products, coalesce(sum(n1), 0) AS net_revenue
FROM products
WHERE year IN (SELECT year(order_date) FROM booked_orders INTERSECT SELECT year(order_date) + 1 FROM booked_orders)
GROUP BY ALL"""


def region_moving_revenue(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2021, 1, 1),
    end: date = date(2023, 12, 31),
) -> DataFrame:
    """Compute revenue per region for every day in a date range, with 7-day and 28-day moving averages."""
    return revenue.compute_revenue_moving_averages(
        read_booked_sales(spark, data_dir), start, end
    )


REGION_MOVING_REVENUE_SQL = f"""
WITH daily AS (SELECT region, order_date, sum(net_revenue) AS net FROM {BOOKED_SALES} GROUP BY ALL),
calendar AS (
    SELECT region, unnest(generate_series(DATE '2021-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS sales_day
    FROM (SELECT DISTINCT region FROM daily WHERE year(order_date) BETWEEN 2021 AND 2023))
SELECT c.region, sales_day, coalesce(sum(net) FILTER (order_date = sales_day), 0) AS net_revenue,
       coalesce(sum(net) FILTER (order_date > sales_day - 7), 0) / 7 AS avg_7d, coalesce(sum(net), 0) / 28 AS avg_28d
FROM calendar c
LEFT JOIN daily d ON c.region IS NOT DISTINCT FROM d.region AND order_date BETWEEN sales_day - 27 AND sales_day
GROUP BY c.region, sales_day"""


def discount_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise revenue and discount amounts by category and discount band."""
    return revenue.summarise_discount_bands(read_booked_sales(spark, data_dir))


DISCOUNT_BANDS_SQL = f"""
SELECT category,
       CASE WHEN discount < 0 OR discount > 1 OR isnan(discount) THEN 'out_of_range' WHEN discount = 0 THEN 'none'
            WHEN discount <= 0.1 THEN 'low' WHEN discount <= 0.25 THEN 'medium' ELSE 'high' END AS band,
       count(*) AS total_orders, sum(quantity)::BIGINT AS units, sum(gross_revenue) AS gross_revenue,
       sum(gross_revenue * discount) AS discount_amount, sum(net_revenue) AS net_revenue
FROM {BOOKED_SALES} GROUP BY ALL"""


def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per region; these are less sensitive to bulk orders than the mean."""
    return revenue.compute_order_value_percentiles(read_booked_sales(spark, data_dir))


_PERCENTILE_EXPRS = ", ".join(
    f"nets[({percentile} * len(nets) + 99) // 100] AS p{percentile}"
    for percentile in (25, 50, 75, 99)
)
ORDER_VALUE_PERCENTILES_SQL = f"""
SELECT region, len(nets) AS total_orders, {_PERCENTILE_EXPRS}
FROM (SELECT region, list(net_revenue ORDER BY net_revenue) AS nets FROM {BOOKED_SALES} GROUP BY region)"""


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per month and category."""
    return sketches.estimate_order_value_quantiles(read_booked_sales(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue as reported at each month end with its restated value after late arrivals and corrections."""
    return revenue.compute_restatements(load(spark, data_dir, "order_feed"))


REVENUE_RESTATEMENT_SQL = f"""
WITH versions AS {VALID_FEED},
candidates AS (SELECT DISTINCT order_id, last_day(order_date) AS month_end FROM versions),
at_month_end AS (
    SELECT * FROM candidates JOIN versions USING (order_id) WHERE {RECEIVED_DAY} <= month_end
    QUALIFY row_number() OVER (PARTITION BY order_id, month_end ORDER BY {LATEST_FIRST}) = 1)
SELECT year(order_date)::INT AS year, month(order_date)::INT AS month,
       count(reported) AS reported_orders, coalesce(sum(reported), 0) AS reported_net,
       count(settled) AS final_orders, coalesce(sum(settled), 0) AS final_net
FROM (SELECT order_date, {NET_REVENUE_EXPR} AS reported FROM at_month_end WHERE last_day(order_date) = month_end
      UNION ALL BY NAME SELECT order_date, net_revenue AS settled FROM {LATEST_VERSIONS} WHERE order_date IS NOT NULL)
GROUP BY ALL"""
