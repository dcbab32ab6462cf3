"""Table updates: channel consolidation, upserts, backfills, incremental aggregates, history and retention."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StringType

from orderloom.operators.cleaning import valid_orders
from orderloom.plans import history
from orderloom.plans.channels import consolidate, clean_partner_orders
from orderloom.plans.corrections import (
    backfill_month,
    get_latest_sales,
    merge_feed,
    sales_table,
)
from orderloom.plans.lake import Lake
from orderloom.plans.maintenance import anonymise_idle_customers
from orderloom.plans.running_tables import (
    IncrementalCategoryTotals,
    IncrementalCustomerSummary,
)
from orderloom.plans.star import StarSchema
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    CSV_ORDERS,
    CUSTOMER_AGGREGATES,
    DERIVED_COLUMN_EXPRS,
    JSON_ORDERS,
    LATEST_FIRST,
    LATEST_VERSIONS,
    DEDUPLICATED_SALES,
    ORDER,
    SALES_AGGREGATES,
    VALID_FEED,
    VALID_PARTNER_ORDERS,
    clean_orders_sql,
    deduplicate_orders_sql,
)
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.archive import parse_data_lines
from orderloom.sources.datasets import read_booked_sales, load
from orderloom.sources.json_files import parse_with_schema
from orderloom.sources.tables import write_table
from orderloom.workspace import new_scratch_path


def partner_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate the internal feed and partner orders into one table; the feed takes precedence for orders in both."""
    channels = {
        "feed": valid_orders(load(spark, data_dir, "order_feed")),
        "partner": clean_partner_orders(load(spark, data_dir, "partner_orders")),
    }
    return (
        consolidate(channels, new_scratch_path(spark, "combined"))
        .read()
        .select(*ORDER_COLUMNS, "net_revenue", "source")
    )


_BOTH_SOURCES = f"(SELECT *, 'feed' AS source FROM {VALID_FEED} UNION ALL SELECT *, 'partner' FROM {VALID_PARTNER_ORDERS})"
PARTNER_CONSOLIDATION_SQL = f"""
SELECT {ORDER}, net_revenue, source FROM {deduplicate_orders_sql(_BOTH_SOURCES, "source, " + LATEST_FIRST)}"""


def all_channel_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sales table from the feed, CSV, JSON and partner channels, in that order of precedence."""
    channels = {
        "feed": valid_orders(load(spark, data_dir, "order_feed")),
        "csv": valid_orders(parse_data_lines(load(spark, data_dir, "order_csv_lines"))),
        "json": valid_orders(
            parse_with_schema(
                load(spark, data_dir, "order_json_files").select("received_at", "body")
            )
        ),
        "partner": clean_partner_orders(load(spark, data_dir, "partner_orders")),
    }
    return consolidate(channels, new_scratch_path(spark, "combined")).read()


_CHANNELS = {
    "feed": VALID_FEED,
    "csv": clean_orders_sql(CSV_ORDERS),
    "json": clean_orders_sql(JSON_ORDERS),
    "partner": VALID_PARTNER_ORDERS,
}
_ALL_SOURCES = " UNION ALL ".join(
    f"SELECT {ORDER}, received_at, '{name}' AS source FROM {channel_sql}"
    for name, channel_sql in _CHANNELS.items()
)
ALL_CHANNEL_SILVER_SQL = f"""
SELECT * EXCLUDE (source), source
FROM {deduplicate_orders_sql(f"({_ALL_SOURCES})", f"list_position({list(_CHANNELS)}, source), {LATEST_FIRST}")}"""


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new and corrected feed orders into a table of booked orders, recording the merge action for each row."""
    table = sales_table(spark, new_scratch_path(spark, "sales"), action=StringType())
    table.overwrite(
        read_booked_sales(spark, data_dir).withColumn("action", lit("unchanged"))
    )
    merge_feed(table, load(spark, data_dir, "order_feed"))
    return table.read()


SILVER_UPSERT_SQL = f"""
WITH changed AS (SELECT {ORDER} FROM {LATEST_VERSIONS} EXCEPT FROM booked_orders)
SELECT *, {DERIVED_COLUMN_EXPRS},
       CASE WHEN order_id IN (SELECT order_id FROM booked_orders) THEN 'updated' ELSE 'inserted' END AS action
FROM changed
UNION ALL SELECT *, 'unchanged' FROM {BOOKED_SALES} ANTI JOIN changed USING (order_id)"""


def silver_month_backfill(
    spark: SparkSession,
    data_dir: str,
    snapshot_at: datetime = datetime(2024, 6, 24, tzinfo=timezone.utc),
) -> DataFrame:
    """Build the sales table as of ``snapshot_at``, then backfill that month from the full feed."""
    feed_df = load(spark, data_dir, "order_feed")
    table = sales_table(
        spark, new_scratch_path(spark, "sales"), refreshed=BooleanType()
    )
    table.overwrite(
        get_latest_sales(feed_df.filter(col("received_at") < snapshot_at)).withColumn(
            "refreshed", lit(False)
        )
    )
    backfill_month(table, feed_df, snapshot_at.year, snapshot_at.month)
    return table.read().drop("gross_revenue", "day")


_EARLY_FEED = (
    f"(FROM {VALID_FEED} WHERE received_at < TIMESTAMPTZ '2024-06-24 00:00:00+00')"
)
SILVER_MONTH_BACKFILL_SQL = f"""
WITH old_state AS {deduplicate_orders_sql(_EARLY_FEED, LATEST_FIRST)}, new_state AS {LATEST_VERSIONS},
june AS (SELECT order_id FROM (FROM old_state UNION ALL FROM new_state) WHERE year = 2024 AND month = 6)
SELECT {ORDER}, net_revenue, year, month, true AS refreshed FROM new_state SEMI JOIN june USING (order_id)
UNION ALL SELECT {ORDER}, net_revenue, year, month, false FROM old_state ANTI JOIN june USING (order_id)"""


def category_totals_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored category totals of booked orders with new and corrected feed orders."""
    booked_df = read_booked_sales(spark, data_dir)
    category_totals = IncrementalCategoryTotals(
        spark, new_scratch_path(spark, "category-totals")
    )
    category_totals.open(booked_df)
    category_totals.post_feed(
        load(spark, data_dir, "order_feed"), counted=booked_df, load_no=1
    )
    return category_totals.totals()


CATEGORY_TOTALS_REFRESH_SQL = f"""
WITH latest AS (SELECT year, month, category, {SALES_AGGREGATES} FROM ({SILVER_UPSERT_SQL}) GROUP BY ALL),
opening AS (SELECT year, month, category, count(*) AS orders FROM {BOOKED_SALES} GROUP BY ALL)
SELECT l.*, total_orders - coalesce(orders, 0) AS order_change
FROM latest l LEFT JOIN opening o ON l.year IS NOT DISTINCT FROM o.year
    AND l.month IS NOT DISTINCT FROM o.month AND l.category IS NOT DISTINCT FROM o.category"""


def customer_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored customer summary with feed orders that are not yet booked."""
    booked_df = read_booked_sales(spark, data_dir)
    customer_summary = IncrementalCustomerSummary(
        spark, new_scratch_path(spark, "customers")
    )
    customer_summary.open(booked_df)
    customer_summary.post_feed(
        load(spark, data_dir, "order_feed"), counted=booked_df, load_no=1
    )
    return customer_summary.summary()


CUSTOMER_SUMMARY_REFRESH_SQL = f"""
SELECT customer_id, {CUSTOMER_AGGREGATES}, count(received_at) AS added_orders
FROM (FROM {BOOKED_SALES} UNION ALL BY NAME FROM {DEDUPLICATED_SALES} ANTI JOIN booked_orders USING (order_id))
GROUP BY ALL"""


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every order version with its validity interval (SCD Type 2) for point-in-time lookups."""
    history_df = history.build_order_history(load(spark, data_dir, "order_feed"))
    return write_table(history_df, new_scratch_path(spark, "history")).read()


ORDER_HISTORY_SQL = f"""
WITH arrivals AS (
    SELECT *, struct_pack({ORDER}) AS version FROM {VALID_FEED}
    QUALIFY row_number() OVER (PARTITION BY order_id, received_at ORDER BY {ORDER}) = 1)
SELECT {ORDER}, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS valid_to
FROM (FROM arrivals
      QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY order_id ORDER BY received_at))"""


def order_change_feed(
    spark: SparkSession,
    data_dir: str,
    snapshot_at: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the inserts and updates needed to bring a sales snapshot taken at ``snapshot_at`` up to date."""
    return history.get_changes_since(load(spark, data_dir, "order_feed"), snapshot_at)


_SNAPSHOT_FEED = (
    f"(FROM {VALID_FEED} WHERE received_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00')"
)
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN n.{name} IS DISTINCT FROM o.{name} THEN '{name}' END"
    for name in ORDER_COLUMNS
)
ORDER_CHANGE_FEED_SQL = f"""
SELECT {ORDER}, action, changed_columns, revenue_change
FROM (SELECT n.*, CASE WHEN o.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
             CASE WHEN o.order_id IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMN_EXPRS}) END AS changed_columns,
             n.net_revenue - coalesce(o.net_revenue, 0) AS revenue_change
      FROM {LATEST_VERSIONS} n LEFT JOIN {deduplicate_orders_sql(_SNAPSHOT_FEED, LATEST_FIRST)} o ON n.order_id = o.order_id)
WHERE action = 'inserted' OR changed_columns <> ''"""


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load booked orders into a star schema with customer, product and date dimensions; return the fact table."""
    star_schema = StarSchema(Lake.scratch(spark))
    star_schema.load(read_booked_sales(spark, data_dir))
    return star_schema.facts.read()


SALES_STAR_SCHEMA_SQL = f"""
SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
       dense_rank() OVER (ORDER BY customer_id) AS customer_key, dense_rank() OVER (ORDER BY product_id) AS product_key,
       region, quantity, gross_revenue, net_revenue, year, month
FROM {BOOKED_SALES}"""


def idle_customer_anonymisation(
    spark: SparkSession,
    data_dir: str,
    retention_days: int = 730,
    as_of: date = date(2024, 1, 1),
) -> DataFrame:
    """Write the booked orders, then anonymise customers who have been inactive for more than ``retention_days``."""
    table = sales_table(spark, new_scratch_path(spark, "sales")).overwrite(
        read_booked_sales(spark, data_dir)
    )
    anonymise_idle_customers(table, retention_days, as_of)
    return table.read()


IDLE_CUSTOMER_ANONYMISATION_SQL = f"""
SELECT * REPLACE (CASE WHEN DATE '2024-01-01' - max(order_date) OVER (PARTITION BY customer_id) > 730
                       THEN 'AC-WALKIN' ELSE customer_id END AS customer_id)
FROM {BOOKED_SALES}"""
