"""Queries that apply individual row-level operators to the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderloom.operators.cleaning import (
    cast_and_clean,
    rename_columns,
    valid_orders,
    validate_not_null,
)
from orderloom.operators.dedup import deduplicate, latest_versions
from orderloom.operators.enrich import add_date_parts, add_revenue_columns, enrich
from orderloom.operators.inspection import profile
from orderloom.plans.channels import PARTNER_COLUMNS
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    REQUIRED_NOT_NULL,
    DERIVED_COLUMN_EXPRS,
    LATEST_FIRST,
    DEDUPLICATED_SALES,
    ORDER,
    POSITIVE_AMOUNTS,
    clean_orders_sql,
)
from orderloom.sources.datasets import input_path, load
from orderloom.sources.tables import read_table


def not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep feed rows where all six required columns are non-null."""
    return validate_not_null(load(spark, data_dir, "order_feed"))


NOT_NULL_SQL = f"FROM order_feed WHERE {REQUIRED_NOT_NULL}"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep feed rows with a positive quantity and price, parse their dates and default null discounts to 0."""
    return cast_and_clean(load(spark, data_dir, "order_feed"))


CLEAN_SALES_SQL = f"FROM {clean_orders_sql('order_feed', keep=POSITIVE_AMOUNTS)}"


def revenue_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each booked order's revenue before (gross) and after (net) discount."""
    orders_df = add_revenue_columns(load(spark, data_dir, "booked_orders"))
    return orders_df.select("order_id", "gross_revenue", "net_revenue")


REVENUE_COLUMNS_SQL = f"SELECT order_id, gross_revenue, net_revenue FROM {BOOKED_SALES}"


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month and day from each booked order's date."""
    return add_date_parts(
        load(spark, data_dir, "booked_orders").select("order_id", "order_date")
    )


DATE_PARTS_SQL = f"SELECT order_id, order_date, year, month, day FROM {BOOKED_SALES}"


def clean_enrich_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and enrich feed rows, without null checks on required columns or deduplication."""
    return enrich(
        cast_and_clean(load(spark, data_dir, "order_feed").drop("received_at"))
    )


CLEAN_ENRICH_ROWS_SQL = f"SELECT {ORDER}, {DERIVED_COLUMN_EXPRS} {CLEAN_SALES_SQL}"


def partner_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename partner order columns to match the internal schema, leaving values unchanged."""
    return rename_columns(load(spark, data_dir, "partner_orders"), PARTNER_COLUMNS)


PARTNER_RENAME_SQL = f"FROM partner_orders AS partner({ORDER}, sent_at)"


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the feed."""
    return deduplicate(load(spark, data_dir, "order_feed"))


DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM order_feed"


def dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate cleaned, valid rows by order ID, keeping the first in sort order for a deterministic result."""
    return deduplicate(
        valid_orders(load(spark, data_dir, "order_feed").drop("received_at")),
        ["order_id"],
    )


DEDUP_ORDERS_SQL = f"SELECT {ORDER} FROM {DEDUPLICATED_SALES}"


def dedup_latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently received raw row for each order ID."""
    return latest_versions(load(spark, data_dir, "order_feed"))


DEDUP_LATEST_ORDERS_SQL = f"""
FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY {LATEST_FIRST}) = 1"""


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the feed."""
    return load(spark, data_dir, "order_feed").agg(count(lit(1)).alias("row_count"))


ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM order_feed"


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed and booked orders, reporting their actual schemas with row and null counts."""
    feed_profile_df, booked_profile_df = (
        profile(read_table(spark, input_path(data_dir, name)), name)
        for name in _PROFILED_TABLES
    )
    return feed_profile_df.union(booked_profile_df)


_PROFILED_TABLES = ("order_feed", "booked_orders")
TABLE_PROFILE_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS label, name AS column_name, (cid + 1)::INT AS position,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(split_part(type, ' ', 1)) END AS data_type,
       (SELECT count(*) FROM {table}) AS row_count, (SELECT count(*) FROM {table}) - filled AS null_count
FROM pragma_table_info('{table}')
JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*) INTO NAME name VALUE filled) USING (name)"""
    for table in _PROFILED_TABLES
)
