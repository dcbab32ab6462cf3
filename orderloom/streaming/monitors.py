"""Streaming aggregations. Spark keeps running totals in its state store, and each batch writes the updated values.

Rows are partially aggregated before they reach the state store, so hot keys do not cause skew. Full
totals are written rather than deltas, so replaying a batch is idempotent.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window, year
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from orderloom.functions.dates import utc_date
from orderloom.functions.money import net_revenue
from orderloom.operators.cleaning import valid_orders
from orderloom.operators.enrich import add_revenue_columns
from orderloom.operators.joins import null_safe_join
from orderloom.operators.ranking import rank_by_revenue
from orderloom.operators.totals import (
    PRODUCT_KEY,
    aggregate_sales_by_product,
    customer_summary,
)
from orderloom.quality.feed import count_daily_rule_failures
from orderloom.schemas import CUSTOMER_SUMMARY, build_schema
from orderloom.sources.keyed_log import KeyedLog
from orderloom.sources.merging import upsert
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint

_REGION_WINDOWS_SCHEMA = build_schema(
    window_start=TimestampType(),
    window_end=TimestampType(),
    region=StringType(),
    row_count=LongType(),
    net_revenue=DoubleType(),
    year=IntegerType(),
)
_RULE_FAILURES_SCHEMA = build_schema(
    received_day=DateType(),
    rule=StringType(),
    checked_rows=LongType(),
    failed_rows=LongType(),
    failed_share=DoubleType(),
    year=IntegerType(),
)
_PRODUCT_TOTALS_SCHEMA = build_schema(
    product_id=StringType(),
    product_name=StringType(),
    total_net_revenue=DoubleType(),
    total_orders=LongType(),
)


def _upsert_changed(
    totals_df: DataFrame, table: Table, keys: Sequence[str]
) -> DataStreamWriter:
    return totals_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: upsert(table, updates_df, keys)
    )


def get_region_windows_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`keep_region_windows`."""
    return Table(spark, path, _REGION_WINDOWS_SCHEMA, ("year",))


def keep_region_windows(
    feed: DataFrame, windows: Table, length: str = "24 hours", slide: str = "6 hours"
) -> DataStreamWriter:
    """Track the count and net revenue of valid feed rows per region over sliding windows of arrival time."""
    totals_df = (
        valid_orders(feed)
        .groupBy(window("received_at", length, slide), "region")
        .agg(
            count(lit(1)).alias("row_count"), F.sum(net_revenue()).alias("net_revenue")
        )
    )
    start = col("window.start")
    window_columns = {
        "window_start": start,
        "window_end": col("window.end"),
        "year": year(utc_date(start)),
    }
    return _upsert_changed(
        totals_df.withColumns(window_columns).drop("window"),
        windows,
        ["window_start", "region"],
    )


def get_rule_failures_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`keep_rule_failures`."""
    return Table(spark, path, _RULE_FAILURES_SCHEMA, ("year",))


def keep_rule_failures(feed: DataFrame, failures: Table) -> DataStreamWriter:
    """Track the number of raw rows that fail each data quality rule, per arrival day."""
    daily_failures_df = count_daily_rule_failures(feed).withColumn(
        "year", year("received_day")
    )
    return _upsert_changed(daily_failures_df, failures, ["received_day", "rule"])


def get_live_customers_table(spark: SparkSession, path: str) -> KeyedLog:
    """Return the target table for :func:`keep_customer_summary`."""
    return KeyedLog(spark, path, CUSTOMER_SUMMARY, ["customer_id"])


def keep_customer_summary(orders: DataFrame, summary: KeyedLog) -> DataStreamWriter:
    """Upsert summaries for only the customers with accepted ``orders`` in each batch."""

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if summary.has(batch_id):
            # A replayed batch is already written, but must still be evaluated for Spark to commit its state.
            updates_df.write.format("noop").mode("overwrite").save()
        summary.upsert(updates_df, batch_id)

    return (
        customer_summary(add_revenue_columns(orders))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )


def _get_top_product_candidates(
    updates_df: DataFrame, current_top_df: DataFrame
) -> DataFrame | None:
    """Return the top-N candidates, or None if a top product's revenue decreased and all products must be re-ranked."""
    previous_df = current_top_df.select(
        *PRODUCT_KEY, col("total_net_revenue").alias("before")
    )
    if (
        null_safe_join(updates_df, previous_df, PRODUCT_KEY)
        .filter(col("total_net_revenue") < col("before"))
        .isEmpty()
    ):
        return updates_df.unionByName(
            null_safe_join(
                current_top_df.drop("rank"), updates_df, PRODUCT_KEY, "left_anti"
            )
        )
    return None


def keep_top_products(
    orders: DataFrame, leaders: Table, top_n: int = 10
) -> DataStreamWriter:
    """Overwrite the top products table after each batch, ranking only updated products and the current top N.

    Revenue can be negative, and any product may enter the top N when a top product's total decreases. Totals
    for all products are kept in a separate table to handle that case and replayed batches.
    """
    totals_table = KeyedLog(
        leaders.spark, f"{leaders.path}_totals", _PRODUCT_TOTALS_SCHEMA, PRODUCT_KEY
    )

    def write_top_products(updates_df: DataFrame, batch_id: int) -> None:
        updates_df = checkpoint(updates_df)
        can_rank_incrementally = batch_id > 0 and not totals_table.has(batch_id)
        totals_table.upsert(updates_df, batch_id)
        candidates_df = (
            _get_top_product_candidates(updates_df, leaders.read())
            if can_rank_incrementally
            else None
        )
        ranked_df = rank_by_revenue(
            totals_table.read() if candidates_df is None else candidates_df, top_n=top_n
        )
        leaders.overwrite(checkpoint(ranked_df))

    totals_df = aggregate_sales_by_product(add_revenue_columns(orders))
    return totals_df.writeStream.outputMode("update").foreachBatch(write_top_products)
