"""Order corrections and customer erasures. Each is logged in bronze first so that a silver rebuild replays it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderloom.plans import corrections, maintenance
from orderloom.plans.lake import Lake
from orderloom.schemas import WALK_IN_ACCOUNT


def anonymise_erased_orders(lake: Lake, orders: DataFrame) -> DataFrame:
    """Reassign the ``orders`` listed in the erasure log to the walk-in account. Expects one row per order."""
    if not lake.erasures.exists():
        return orders
    erasures = (
        lake.erasures.read().distinct().withColumn("_buyer", lit(WALK_IN_ACCOUNT))
    )
    joined = orders.join(erasures, "order_id", "left")
    return joined.withColumn("customer_id", coalesce("_buyer", "customer_id")).select(
        *orders.columns
    )


def merge(lake: Lake, feed: DataFrame) -> None:
    """Upsert the new and corrected orders from ``feed`` into silver."""
    orders = anonymise_erased_orders(lake, corrections.get_latest_sales(feed))
    _apply_changes(lake, corrections.detect_changed_orders(lake.silver, orders))


def backfill(lake: Lake, feed: DataFrame, year: int, month: int) -> None:
    """Backfill one month of silver from ``feed``."""
    _apply_changes(
        lake,
        anonymise_erased_orders(
            lake, corrections.get_month_changes(lake.silver, feed, year, month)
        ),
    )


def _apply_changes(lake: Lake, changes: DataFrame) -> None:
    last_correction_no = (
        lake.corrections.read().agg(F.max("correction_no")).first()[0]
        if lake.corrections.exists()
        else None
    )
    audit_columns = {
        "ingestion_timestamp": col("received_at"),
        "correction_no": lit((last_correction_no or 0) + 1).cast("long"),
    }
    lake.corrections.append(changes.withColumns(audit_columns))
    corrections.store_changes(lake.silver, changes)


def erase_customers(lake: Lake, customers: DataFrame) -> None:
    """Permanently reassign the silver orders of ``customers`` to the walk-in account.

    The erasure log stores order ids rather than customer ids, so it contains no personal data.
    """
    customer_orders = maintenance.get_customer_orders(lake.sales(), customers)
    lake.erasures.append(customer_orders)
    maintenance.anonymise_orders(lake.silver, customer_orders)
