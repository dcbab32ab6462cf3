"""Order version history (SCD Type 2) for point-in-time queries on the sales table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from orderloom.functions.columns import concat_matching_names
from orderloom.operators.cleaning import valid_orders
from orderloom.operators.dedup import deduplicate
from orderloom.operators.running import with_offset_values
from orderloom.operators.skew import HotKeys
from orderloom.plans.corrections import (
    STORED_COLUMN,
    join_stored_rows,
    get_latest_sales,
)
from orderloom.schemas import ORDER_COLUMNS


def build_order_history(feed: DataFrame) -> DataFrame:
    """Return each order's versions, effective from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    The most recently received valid row is current, as in the sales table. Consecutive duplicates are
    collapsed into one version, but resending an older version starts a new one.
    """
    orders = valid_orders(feed).withColumnRenamed("received_at", "valid_from")
    hot_keys = HotKeys.find(orders, ["order_id"])
    deduplicated = deduplicate(orders, ["order_id", "valid_from"])
    version = struct(*ORDER_COLUMNS[1:])
    with_previous = with_offset_values(
        deduplicated, hot_keys, ["valid_from"], -1, earlier=version
    )
    changes = with_previous.filter(~version.eqNullSafe(col("earlier"))).drop("earlier")
    history = with_offset_values(
        changes, hot_keys, ["valid_from"], 1, valid_to=col("valid_from")
    )
    return history.select(*ORDER_COLUMNS, "valid_from", "valid_to")


def as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a snapshot of the orders as of ``timestamp`` from the output of :func:`build_order_history`."""
    is_expired = col("valid_to").isNotNull() & (col("valid_to") <= timestamp)
    return history.filter((col("valid_from") <= timestamp) & ~is_expired).select(
        *ORDER_COLUMNS
    )


def get_changes_since(feed: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the changes needed to bring a sales table snapshot taken at ``timestamp`` up to date.

    Each changed order appears once, in its latest version, as ``inserted`` or as ``updated`` with its changed
    columns. ``revenue_change`` sums to the difference between current revenue and the snapshot's.
    """
    snapshot = get_latest_sales(feed.filter(col("received_at") <= timestamp))
    old_row = col(STORED_COLUMN)
    changed_columns = concat_matching_names(
        {name: ~col(name).eqNullSafe(old_row[name]) for name in ORDER_COLUMNS}
    )
    orders = join_stored_rows(
        get_latest_sales(feed), snapshot, [*ORDER_COLUMNS, "net_revenue"]
    ).select(
        *ORDER_COLUMNS,
        when(old_row.isNull(), "inserted").otherwise("updated").alias("action"),
        when(old_row.isNotNull(), changed_columns).alias("changed_columns"),
        (col("net_revenue") - coalesce(old_row["net_revenue"], lit(0.0))).alias(
            "revenue_change"
        ),
    )
    return orders.filter(~col("changed_columns").eqNullSafe(""))
