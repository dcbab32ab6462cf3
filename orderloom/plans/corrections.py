"""Merges late-arriving and corrected orders into a sales table without rebuilding it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    inline,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DataType, StructType

from orderloom.operators.cleaning import valid_orders
from orderloom.operators.dedup import latest_versions
from orderloom.operators.enrich import enrich
from orderloom.operators.lookups import prune_to_batch
from orderloom.schemas import (
    CLEAN_ORDERS,
    DERIVED_COLUMNS,
    MONTH_COLUMNS,
    ORDER_COLUMNS,
    build_schema,
)
from orderloom.sources.merging import replace_rows, recover_and_read
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint

# Struct column holding an order's stored values, or null if the order is new.
STORED_COLUMN = "stored"
# Optional flag marking a change as a delete of the stored order.
DELETED_COLUMN = "is_deleted"


def sales_table(spark: SparkSession, path: str, **audit_columns: DataType) -> Table:
    """Return a table of enriched orders partitioned by month, with optional audit columns."""
    return Table(
        spark,
        path,
        build_schema(CLEAN_ORDERS, **DERIVED_COLUMNS, **audit_columns),
        MONTH_COLUMNS,
    )


def get_latest_sales(feed: DataFrame) -> DataFrame:
    """Return the most recently received valid version of each order, enriched."""
    return enrich(latest_versions(valid_orders(feed)))


def join_stored_rows(
    orders: DataFrame, stored: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Left join ``orders`` to ``stored`` on order id, adding the stored ``columns`` as :data:`STORED_COLUMN`."""
    return orders.join(
        stored.select("order_id", struct(*columns).alias(STORED_COLUMN)),
        "order_id",
        "left",
    )


def match_orders(table: Table, orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Join ``orders`` (one row per order) to their stored partition values and ``columns`` in ``table``.

    ``orders`` is computed only once: the ids used to prune the table scan are read from its checkpoint.
    """
    lookup_columns = [*table.partition_by, *columns]
    stored = recover_and_read(table)
    if stored is None:
        return orders.withColumn(
            STORED_COLUMN,
            lit(None).cast(StructType([table.schema[name] for name in lookup_columns])),
        )
    orders = checkpoint(orders)
    return join_stored_rows(
        orders, prune_to_batch(stored, orders, table.partition_by), lookup_columns
    )


def get_affected_partitions(table: Table, changes: DataFrame) -> DataFrame:
    """Return the old and new partition of each ``order_id`` in ``changes``, one row per distinct partition."""
    stored = col(STORED_COLUMN)
    new_partition = when(~_is_deleted(changes), struct(*table.partition_by))
    old_partition = when(
        stored.isNotNull(),
        struct(*(stored[name].alias(name) for name in table.partition_by)),
    )
    return changes.select(
        "order_id",
        inline(array_distinct(array_compact(array(new_partition, old_partition)))),
    )


def _is_deleted(changes: DataFrame) -> Column:
    return col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)


def store_changes(table: Table, changes: DataFrame) -> None:
    """Merge checkpointed ``changes`` into ``table``, replacing the matched rows. Missing audit columns become null.

    When an order moves between partitions, both are rewritten together, so that a failure can never
    duplicate or lose it.
    """
    keys_to_delete = get_affected_partitions(
        table, changes.filter(col(STORED_COLUMN).isNotNull())
    )
    rows_to_insert = changes.filter(~_is_deleted(changes)).withColumn(
        "ingestion_timestamp", col("received_at")
    )
    replace_rows(table, keys_to_delete, rows_to_insert.to(table.schema), ["order_id"])


def detect_changed_orders(table: Table, orders: DataFrame) -> DataFrame:
    """Return the ``orders`` that are new or differ from ``table``, with their ``action``, for :func:`store_changes`."""
    stored = col(STORED_COLUMN)
    is_unchanged = struct(*table.partition_by, *ORDER_COLUMNS).eqNullSafe(stored)
    changes = match_orders(table, orders, ORDER_COLUMNS).filter(~is_unchanged)
    return checkpoint(
        changes.withColumn(
            "action", when(stored.isNull(), "inserted").otherwise("updated")
        )
    )


def merge_feed(table: Table, feed: DataFrame) -> None:
    """Upsert the feed's new and corrected orders into ``table``.

    Unchanged orders trigger no rewrite, so merging the same feed again is a no-op. If the
    table has an ``action`` column, it records ``inserted`` or ``updated``.
    """
    store_changes(table, detect_changed_orders(table, get_latest_sales(feed)))


def backfill_month(table: Table, feed: DataFrame, year: int, month: int) -> None:
    """Backfill one month's orders from the full ``feed``, leaving all other orders unchanged."""
    store_changes(table, get_month_changes(table, feed, year, month))


def get_month_changes(
    table: Table, feed: DataFrame, year: int, month: int
) -> DataFrame:
    """Return the latest versions of one month's orders, flagged as ``refreshed``, for :func:`store_changes`.

    An order belongs to the month if its stored or its latest version is dated in it, so corrections
    into and out of the month are both applied.
    """
    sales = recover_and_read(table)
    if sales is None:
        raise FileNotFoundError(f"there is no table to backfill at {table.path}")
    is_in_month = (col("year") == year) & (col("month") == month)
    was_in_month = (col(STORED_COLUMN)["year"] == year) & (
        col(STORED_COLUMN)["month"] == month
    )
    feed_ids_in_month = (
        enrich(valid_orders(feed)).filter(is_in_month).select("order_id")
    )
    candidate_ids = checkpoint(
        sales.filter(is_in_month).select("order_id").union(feed_ids_in_month)
    )
    latest_sales = get_latest_sales(prune_to_batch(feed, candidate_ids))
    orders = join_stored_rows(
        latest_sales, prune_to_batch(sales, candidate_ids), table.partition_by
    )
    return checkpoint(
        orders.filter(is_in_month | was_in_month).withColumn("refreshed", lit(True))
    )
