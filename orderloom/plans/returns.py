"""Applies cancellations and returns to a silver table with the ``RETURNABLE_SALES`` schema.

Notices are logged first. Each order is then recomputed from all its logged notices instead of being
decremented by the new ones. This makes the job idempotent: a rerun, even after a failure, never double-counts a return.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, timestamp_micros, unix_micros

from orderloom.analytics.returns import (
    build_notice_aggregates,
    is_cancellation_or_return,
)
from orderloom.operators.dedup import deduplicate, find_new_rows
from orderloom.operators.enrich import add_revenue_columns
from orderloom.operators.lookups import prune_to_batch
from orderloom.operators.skew import salted_join
from orderloom.plans.lake import Lake
from orderloom.plans.silver import store_totals
from orderloom.schemas import ORDER_RETURNS
from orderloom.sources.merging import update_rows
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint, run_concurrently


def initialise_silver(lake: Lake, sales: DataFrame) -> None:
    """Overwrite silver with ``sales`` (one row per order), setting ``returned_units`` to zero."""
    lake.silver.overwrite(sales.withColumn("returned_units", lit(0).cast("long")))


def _append_idempotently(table: Table, notices: DataFrame) -> None:
    notices = notices.select(*ORDER_RETURNS.names)
    if table.exists():
        min_ts, max_ts = notices.agg(
            F.min(unix_micros("received_at")), F.max(unix_micros("received_at"))
        ).first()
        in_range = col("received_at").between(
            timestamp_micros(lit(min_ts)), timestamp_micros(lit(max_ts))
        )
        notices = find_new_rows(notices, table.read().filter(in_range))
    table.append(notices)


def _record_notice_status(lake: Lake, notices: DataFrame, orders: DataFrame) -> None:
    """Log each notice as applied or rejected. Orders deleted by earlier notices still count as known."""
    known_ids = orders.select("order_id")
    if lake.returns.exists():
        known_ids = known_ids.union(
            prune_to_batch(lake.returns.read(), notices).select("order_id")
        ).distinct()
    flagged = salted_join(
        notices, known_ids.withColumn("is_known", lit(True)), ["order_id"], "left"
    )
    flagged = checkpoint(
        flagged.withColumn(
            "applies", isnotnull("is_known") & is_cancellation_or_return()
        )
    )
    run_concurrently(
        lake.spark,
        lambda: _append_idempotently(lake.returns, flagged.filter("applies")),
        lambda: _append_idempotently(
            lake.rejected_returns, flagged.filter(~col("applies"))
        ),
    )


def apply_returns(lake: Lake, notices: DataFrame) -> None:
    """Delete cancelled and fully returned orders, update partially returned ones, and recompute the totals.

    Notices may be duplicated and arrive out of order across calls. Those that cancel or return nothing, or reference
    an unknown order, go to ``lake.rejected_returns``, from which they can be replayed once their order is loaded.
    """
    if "returned_units" not in lake.silver.schema.names:
        raise ValueError("returns need a silver table with the column returned_units")
    notices = checkpoint(deduplicate(notices.select(*ORDER_RETURNS.names)))
    orders = prune_to_batch(lake.sales(), notices, lake.silver.partition_by)
    _record_notice_status(lake, notices, orders)

    return_totals = (
        prune_to_batch(lake.returns.read(), notices)
        .groupBy("order_id")
        .agg(*build_notice_aggregates())
    )
    is_cancelled = col("is_cancelled")
    newly_returned_units = col("units_back") - col("returned_units")
    changed_orders = orders.join(return_totals, "order_id").filter(
        is_cancelled | (newly_returned_units > 0)
    )
    # Select only ids and partitions from the orders to keep the join narrow. Full rows move once, in the rewrite.
    changes = checkpoint(
        changed_orders.select(
            *lake.silver.partition_by, *return_totals.columns
        ).distinct()
    )
    remaining_units = col("quantity") - newly_returned_units
    updates = {
        "quantity": remaining_units.cast("int"),
        "returned_units": col("units_back"),
    }
    should_keep = ~is_cancelled & (remaining_units > 0)
    update_rows(
        lake.silver,
        changes,
        ["order_id"],
        should_keep,
        lambda df: add_revenue_columns(df.withColumns(updates)),
    )
    store_totals(lake)
