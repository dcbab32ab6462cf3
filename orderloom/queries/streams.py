"""Queries that replay historical data through the streaming jobs.

The data is split at the cutoff dates in ``cuts`` into ``len(cuts) + 1`` batches. The job stops after each batch
and resumes from its checkpoint. Results do not depend on the choice of cutoffs.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans.lake import Lake
from orderloom.queries.ingestion import BRONZE_INGEST_UNSTAMPED_SQL
from orderloom.queries.medallion import CUSTOMER_SUMMARY_SQL, TOP_PRODUCTS_SQL
from orderloom.queries.quality import DAILY_QUALITY_CHECKS_SQL
from orderloom.queries.sql_parts import (
    REQUIRED_NOT_NULL,
    LATEST_VERSIONS,
    NET_REVENUE_EXPR,
    ORDER,
    SALES_AGGREGATES,
    VALID_FEED,
)
from orderloom.schemas import RAW_ORDERS, REQUIRED_COLUMNS
from orderloom.settings import Settings
from orderloom.sources.archive import restore_csv_files
from orderloom.sources.csv_files import stream_csv
from orderloom.sources.datasets import load
from orderloom.sources.tables import Table
from orderloom.streaming import intake, monitors
from orderloom.streaming.matching import PartnerMatcher
from orderloom.streaming.medallion import StreamingLake
from orderloom.streaming.runner import catch_up, replay, split_by_time
from orderloom.streaming.sessions import SessionTracker
from orderloom.streaming.silver import (
    CategoryTracker,
    keep_sales_current,
    get_live_sales_table,
)
from orderloom.workspace import new_scratch_path

FEED_CUTOFFS = (date(2024, 7, 1),)
BOOKED_CUTOFFS = (date(2022, 7, 1),)

_AMOUNT_COLUMNS = ("quantity", "unit_price", "discount")
_TIME_COLUMNS = {
    "order_feed": "received_at",
    "order_csv_lines": "received_at",
    "order_returns": "received_at",
    "partner_orders": "sent_at",
    "booked_orders": "order_date",
}


def _load_batches(
    spark: SparkSession, data_dir: str, table: str, cuts: Sequence[date], *needed: str
) -> list[DataFrame]:
    """Load a table as batches split at ``cuts``, selecting only the ``needed`` columns if any are given."""
    batches = split_by_time(load(spark, data_dir, table), _TIME_COLUMNS[table], cuts)
    return [batch_df.select(*needed or batch_df.columns) for batch_df in batches]


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Ingest CSV files as they arrive, appending each to bronze exactly once."""
    lake = Lake.scratch(spark)
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    for lines_df in _load_batches(spark, data_dir, "order_csv_lines", cuts):
        restore_csv_files(lines_df, lake.csv_landing)
        catch_up(
            spark,
            intake.append_to_bronze(stream_csv(spark, lake.csv_landing), lake.bronze),
            checkpoint_dir,
        )
    return lake.bronze.read()


STREAM_BRONZE_INGEST_UNSTAMPED_SQL = BRONZE_INGEST_UNSTAMPED_SQL


def stream_drop_resends(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Deduplicate the stream, emitting each order version once no matter how late its duplicates arrive."""
    base_dir = new_scratch_path(spark, "stream")
    versions_table = intake.get_versions_table(spark, f"{base_dir}/versions")
    job = partial(intake.append_new_versions, versions=versions_table)
    replay(
        job,
        base_dir,
        _load_batches(spark, data_dir, "order_feed", cuts, *RAW_ORDERS.names),
    )
    return versions_table.read().drop(*versions_table.partition_by)


STREAM_DROP_RESENDS_SQL = (
    f"SELECT DISTINCT {ORDER} FROM order_feed WHERE {REQUIRED_NOT_NULL}"
)


def stream_silver_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Upsert the order stream into the sales table, keeping the latest version of each order."""
    base_dir = new_scratch_path(spark, "stream")
    sales_table = get_live_sales_table(spark, f"{base_dir}/sales")
    replay(
        partial(keep_sales_current, sales=sales_table),
        base_dir,
        _load_batches(spark, data_dir, "order_feed", cuts),
    )
    return sales_table.read()


STREAM_SILVER_UPSERT_SQL = (
    f"SELECT * EXCLUDE (received_at), received_at FROM {LATEST_VERSIONS}"
)


def stream_category_totals(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Maintain monthly category totals from the order stream, retracting values superseded by corrections."""
    base_dir = new_scratch_path(spark, "stream")
    tracker = CategoryTracker(spark, base_dir)
    replay(tracker.track, base_dir, _load_batches(spark, data_dir, "order_feed", cuts))
    return tracker.totals()


STREAM_CATEGORY_TOTALS_SQL = f"SELECT year, month, category, {SALES_AGGREGATES} FROM {LATEST_VERSIONS} GROUP BY ALL"


def stream_medallion(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Maintain bronze, silver and both aggregate tables from orders and cancellations; return the region totals."""
    base_dir = new_scratch_path(spark, "stream")
    streaming_lake = StreamingLake(spark, Settings.under(base_dir))
    return_batches = _load_batches(
        spark, data_dir, "order_returns", cuts, "order_id", "kind"
    )
    replay(
        streaming_lake.track,
        base_dir,
        _load_batches(spark, data_dir, "order_feed", cuts),
        return_batches,
    )
    return streaming_lake.lake.sales_by_region.read()


STREAM_MEDALLION_SQL = f"""
SELECT region, {SALES_AGGREGATES}
FROM {LATEST_VERSIONS} ANTI JOIN (FROM order_returns WHERE kind = 'cancel') USING (order_id) GROUP BY ALL"""


def stream_region_windows(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Monitor the volume and value of incoming orders per region over sliding 24-hour windows."""
    base_dir = new_scratch_path(spark, "stream")
    windows_table = monitors.get_region_windows_table(spark, f"{base_dir}/windows")
    job = partial(monitors.keep_region_windows, windows=windows_table)
    needed = (*REQUIRED_COLUMNS, "discount", "region", "received_at")
    replay(job, base_dir, _load_batches(spark, data_dir, "order_feed", cuts, *needed))
    return windows_table.read().drop(*windows_table.partition_by)


STREAM_REGION_WINDOWS_SQL = f"""
SELECT to_timestamp(quarter * 21600) AS window_start, to_timestamp((quarter + 4) * 21600) AS window_end, region,
       count(*) AS row_count, sum({NET_REVENUE_EXPR}) AS net_revenue
FROM (SELECT *, floor(epoch(received_at) / 21600) - unnest([0, 1, 2, 3]) AS quarter FROM {VALID_FEED})
GROUP BY quarter, region"""


def stream_quality_checks(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Maintain daily counts of data quality rule failures so that a faulty source can be detected the same day."""
    base_dir = new_scratch_path(spark, "stream")
    failures_table = monitors.get_rule_failures_table(
        spark, f"{base_dir}/rule-failures"
    )
    job = partial(monitors.keep_rule_failures, failures=failures_table)
    replay(job, base_dir, _load_batches(spark, data_dir, "order_feed", cuts))
    return failures_table.read().drop(*failures_table.partition_by)


STREAM_QUALITY_CHECKS_SQL = DAILY_QUALITY_CHECKS_SQL


def stream_customer_summary(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = BOOKED_CUTOFFS
) -> DataFrame:
    """Maintain the customer summary from a stream of booked orders."""
    base_dir = new_scratch_path(spark, "stream")
    summary_table = monitors.get_live_customers_table(spark, f"{base_dir}/customers")
    job = partial(monitors.keep_customer_summary, summary=summary_table)
    replay(
        job,
        base_dir,
        _load_batches(
            spark,
            data_dir,
            "booked_orders",
            cuts,
            "customer_id",
            "order_date",
            *_AMOUNT_COLUMNS,
        ),
    )
    return summary_table.read()


STREAM_CUSTOMER_SUMMARY_SQL = CUSTOMER_SUMMARY_SQL


def stream_top_products(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = BOOKED_CUTOFFS
) -> DataFrame:
    """Maintain a table of the top ten products by net revenue."""
    base_dir = new_scratch_path(spark, "stream")
    top_products_table = Table(spark, f"{base_dir}/top-products")
    job = partial(monitors.keep_top_products, leaders=top_products_table)
    replay(
        job,
        base_dir,
        _load_batches(
            spark,
            data_dir,
            "booked_orders",
            cuts,
            "product_id",
            "product_name",
            *_AMOUNT_COLUMNS,
        ),
    )
    return top_products_table.read()


STREAM_TOP_PRODUCTS_SQL = TOP_PRODUCTS_SQL


def stream_customer_sessions(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Group each customer's incoming orders into sessions using a 30-minute inactivity gap."""
    base_dir = new_scratch_path(spark, "stream")
    tracker = SessionTracker(spark, base_dir)
    feed_batches = _load_batches(
        spark, data_dir, "order_feed", cuts, "customer_id", "order_id", "received_at"
    )
    replay(tracker.track, base_dir, feed_batches)
    return tracker.sessions()


STREAM_CUSTOMER_SESSIONS_SQL = """
WITH marked AS (
    SELECT customer_id, order_id, received_at, epoch_us(received_at) - lag(epoch_us(received_at)) OVER in_time AS pause
    FROM order_feed WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY received_at))
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS row_count,
       count(DISTINCT order_id) AS order_count
FROM (SELECT *, count(*) FILTER (pause > 1800e6) OVER (PARTITION BY customer_id ORDER BY received_at) AS nth
      FROM marked)
GROUP BY customer_id, nth"""


def stream_partner_match(
    spark: SparkSession, data_dir: str, cuts: Sequence[date] = FEED_CUTOFFS
) -> DataFrame:
    """Join the partner order stream to the internal order stream."""
    base_dir = new_scratch_path(spark, "stream")
    matcher = PartnerMatcher(spark, base_dir)
    feed_batches = _load_batches(
        spark, data_dir, "order_feed", cuts, "order_id", "received_at"
    )
    partner_batches = _load_batches(
        spark, data_dir, "partner_orders", cuts, "ord_no", "sent_at"
    )
    replay(matcher.track, base_dir, feed_batches, partner_batches)
    return matcher.matches()


STREAM_PARTNER_MATCH_SQL = """
SELECT DISTINCT order_id, received_at, sent_at, (epoch_us(sent_at) - epoch_us(received_at)) // 1000000 AS delay_seconds
FROM order_feed JOIN partner_orders ON ord_no = order_id
WHERE sent_at BETWEEN received_at AND received_at + INTERVAL 48 HOUR"""
