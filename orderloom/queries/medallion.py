"""Queries for the silver layer, standard reports and end-to-end batch pipeline."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import ranking, totals
from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.operators.inspection import FrameInfo
from orderloom.plans.analysis import (
    combine_reports,
    build_standard_reports,
    store_customer_summary,
)
from orderloom.plans.bronze import load_bronze
from orderloom.plans.lake import Lake
from orderloom.plans.medallion import layer_totals, run_medallion
from orderloom.plans.silver import (
    silver_rows,
    store_category_totals,
    store_region_totals,
    store_totals,
    transform,
)
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    ORDER_BY_REVENUE,
    REQUIRED_NOT_NULL,
    CSV_ORDERS,
    CUSTOMER_AGGREGATES,
    DEDUPLICATED_SALES,
    SALES_AGGREGATES,
    top_products_sql,
    clean_orders_sql,
    deduplicate_orders_sql,
)
from orderloom.sources.archive import restore_csv_files
from orderloom.sources.datasets import read_booked_sales, load
from orderloom.workspace import run_concurrently


def _feed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(
        validate_not_null(load(spark, data_dir, "order_feed").drop("received_at"))
    )


def silver_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to bronze, then build the month-partitioned silver table and its two aggregate tables."""
    lake = Lake.scratch(spark)
    feed = load(spark, data_dir, "order_feed")
    lake.bronze.overwrite(
        validate_not_null(feed).withColumnRenamed("received_at", "ingestion_timestamp")
    )
    transform(lake)
    return lake.silver.read()


SILVER_BUILD_SQL = (
    f"SELECT * RENAME (received_at AS ingestion_timestamp) FROM {DEDUPLICATED_SALES}"
)


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, order count and average order value per month and category from the raw feed."""
    lake = Lake.scratch(spark)
    store_category_totals(lake, _feed_sales(spark, data_dir))
    return lake.sales_by_category.read()


SALES_BY_CATEGORY_SQL = f"SELECT year, month, category, {SALES_AGGREGATES} FROM {DEDUPLICATED_SALES} GROUP BY ALL"


def sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, order count and average order value per region from the raw feed."""
    lake = Lake.scratch(spark)
    store_region_totals(lake, _feed_sales(spark, data_dir))
    return lake.sales_by_region.read()


SALES_BY_REGION_SQL = (
    f"SELECT region, {SALES_AGGREGATES} FROM {DEDUPLICATED_SALES} GROUP BY ALL"
)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked revenue per month, rolled up from the stored category totals."""
    lake = Lake.scratch(spark)
    store_category_totals(lake, read_booked_sales(spark, data_dir))
    return totals.monthly_trend(lake.sales_by_category.read())


MONTHLY_TREND_SQL = f"""
SELECT year, month, sum(net_revenue) AS monthly_net_revenue FROM {BOOKED_SALES}
GROUP BY ALL ORDER BY year NULLS FIRST, month"""


def top_products(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the products with the highest booked revenue, keeping ties."""
    return ranking.top_products_by_revenue(
        read_booked_sales(spark, data_dir).drop("order_id"), top_n
    )


TOP_PRODUCTS_SQL = f"{top_products_sql(BOOKED_SALES)} ORDER BY rank"


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by descending booked revenue, using the stored region totals."""
    lake = Lake.scratch(spark)
    store_region_totals(lake, read_booked_sales(spark, data_dir))
    return ranking.rank_regions(lake.sales_by_region.read())


REGION_RANKING_SQL = f"""
SELECT *, rank() OVER ({ORDER_BY_REVENUE})::INT AS rank
FROM (SELECT region, {SALES_AGGREGATES} FROM {BOOKED_SALES} GROUP BY ALL) ORDER BY rank"""


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's booked orders: count, revenue, average order value, first and last order date."""
    return totals.customer_summary(read_booked_sales(spark, data_dir).drop("order_id"))


CUSTOMER_SUMMARY_SQL = (
    f"SELECT customer_id, {CUSTOMER_AGGREGATES} FROM {BOOKED_SALES} GROUP BY ALL"
)


def top_customers(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Return summaries of the customers with the highest booked revenue."""
    return ranking.top_customers(customer_summary(spark, data_dir), top_n)


TOP_CUSTOMERS_SQL = f"""
SELECT *, row_number() OVER ({ORDER_BY_REVENUE}, customer_id)::INT AS position FROM ({CUSTOMER_SUMMARY_SQL})
QUALIFY position <= 20 ORDER BY position"""


def sales_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write booked orders to silver and return the combined month, product, region and customer reports."""
    lake = Lake.scratch(spark)
    lake.silver.overwrite(add_ingestion_timestamp(read_booked_sales(spark, data_dir)))
    run_concurrently(
        spark, lambda: store_totals(lake), lambda: store_customer_summary(lake)
    )
    return combine_reports(build_standard_reports(lake))


SALES_ANALYSIS_REPORT_SQL = f"""
SELECT 'month' AS section, printf('%04d-%02d', year, month) AS label, NULL::VARCHAR AS product_name,
       row_number() OVER (ORDER BY year NULLS FIRST, month)::INT AS position, monthly_net_revenue AS net_revenue
FROM ({MONTHLY_TREND_SQL})
UNION ALL SELECT 'product', product_id, product_name, rank, total_net_revenue FROM ({TOP_PRODUCTS_SQL})
UNION ALL SELECT 'region', region, NULL, rank, total_net_revenue FROM ({REGION_RANKING_SQL})
UNION ALL SELECT 'customer', customer_id, NULL, position, total_net_revenue FROM ({TOP_CUSTOMERS_SQL})"""


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV files to gold reports and return the top products."""
    lake = Lake.scratch(spark)
    restore_csv_files(load(spark, data_dir, "order_csv_lines"), lake.csv_landing)
    run_medallion(lake)
    return lake.gold("top_products").read()


MEDALLION_END_TO_END_SQL = top_products_sql(
    deduplicate_orders_sql(clean_orders_sql(CSV_ORDERS))
)


def medallion_restart(
    spark: SparkSession, data_dir: str, stop_after: str = "bronze"
) -> DataFrame:
    """Run the feed pipeline through ``stop_after``, resume it, and return each table's row count and revenue."""
    lake = Lake.scratch(spark)

    def ingest_feed(target: Lake) -> list[FrameInfo]:
        return load_bronze(load(spark, data_dir, "order_feed"), target.bronze)

    run_medallion(lake, run_id="feed", until=stop_after, ingest=ingest_feed)
    run_medallion(lake, run_id="feed", until="totals", ingest=ingest_feed)
    return layer_totals(lake)


MEDALLION_RESTART_SQL = f"""
SELECT 'bronze' AS table_name, count(*) AS row_count, NULL::DOUBLE AS total_net_revenue
FROM order_feed WHERE {REQUIRED_NOT_NULL}
UNION ALL SELECT 'silver', count(*), sum(net_revenue) FROM {DEDUPLICATED_SALES}
UNION ALL SELECT 'sales_by_category', count(*), sum(total_net_revenue) FROM ({SALES_BY_CATEGORY_SQL})
UNION ALL SELECT 'sales_by_region', count(*), sum(total_net_revenue) FROM ({SALES_BY_REGION_SQL})"""
