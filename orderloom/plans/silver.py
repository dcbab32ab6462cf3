"""Bronze-to-silver transformation: builds one clean, enriched row per order and two aggregate tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from orderloom.functions.dates import ISO_DATE_FORMAT
from orderloom.operators.cleaning import cast_and_clean
from orderloom.operators.dedup import deduplicate
from orderloom.operators.enrich import enrich
from orderloom.operators.inspection import FrameInfo, RowCountObserver
from orderloom.operators.totals import (
    CATEGORY_KEY,
    aggregate_sales_by_category,
    aggregate_sales_by_region,
    roll_up,
    sales_cells,
)
from orderloom.plans.amendments import anonymise_erased_orders
from orderloom.plans.lake import Lake
from orderloom.sources.tables import Table
from orderloom.workspace import checkpoint, run_concurrently


def silver_rows(
    bronze: DataFrame,
    date_format: str = ISO_DATE_FORMAT,
    corrections: DataFrame | None = None,
) -> DataFrame:
    """Clean, deduplicate and enrich orders. Cleaning runs first so deduplication never keeps an invalid row.

    An order's latest row in ``corrections``, by ``correction_no``, takes precedence over its rows in ``bronze``.
    """
    cleaned = cast_and_clean(bronze, date_format)
    if corrections is None:
        return enrich(deduplicate(cleaned, ["order_id"]))
    versions = cleaned.unionByName(corrections, allowMissingColumns=True)
    return enrich(
        deduplicate(versions, ["order_id"], [desc("correction_no")]).drop(
            "correction_no"
        )
    )


def store_silver(lake: Lake) -> list[FrameInfo]:
    """Rebuild silver from stored bronze, corrections and erasures; return the schema and row count of both layers."""
    bronze = RowCountObserver(lake.bronze.read())
    corrections = lake.corrections.read() if lake.corrections.exists() else None
    enriched = RowCountObserver(
        anonymise_erased_orders(
            lake, silver_rows(bronze.rows, lake.settings.date_format, corrections)
        )
    )
    lake.silver.overwrite(enriched.rows)
    return [bronze.report("bronze"), enriched.report("silver")]


def store_counted(table: Table, rows: DataFrame, label: str) -> FrameInfo:
    """Overwrite ``table`` and return the schema and row count of the written data."""
    observer = RowCountObserver(rows)
    table.overwrite(observer.rows)
    return observer.report(label)


def store_category_totals(lake: Lake, sales: DataFrame) -> FrameInfo:
    """Overwrite the totals per month and category; ``sales`` must have one row per order."""
    totals = aggregate_sales_by_category(
        sales.drop("order_id"), lake.settings.money_scale
    )
    return store_counted(lake.sales_by_category, totals, "sales_by_category")


def store_region_totals(lake: Lake, sales: DataFrame) -> FrameInfo:
    """Overwrite the totals per region; ``sales`` must have one row per order."""
    totals = aggregate_sales_by_region(
        sales.drop("order_id"), lake.settings.money_scale
    )
    return store_counted(lake.sales_by_region, totals, "sales_by_region")


def store_rollups(lake: Lake, partial_aggregates: DataFrame) -> list[FrameInfo]:
    """Overwrite both aggregate tables by rolling up the materialised output of ``sales_cells``."""

    def store_rollup(table: Table, label: str, *keys: str) -> FrameInfo:
        return store_counted(
            table,
            roll_up(partial_aggregates, *keys, money_scale=lake.settings.money_scale),
            label,
        )

    return run_concurrently(
        lake.spark,
        lambda: store_rollup(
            lake.sales_by_category, "sales_by_category", *CATEGORY_KEY
        ),
        lambda: store_rollup(lake.sales_by_region, "sales_by_region", "region"),
    )


def store_totals(lake: Lake) -> list[FrameInfo]:
    """Rebuild both aggregate tables from one scan of the silver table, keeping all three consistent."""
    partial_aggregates = sales_cells(
        lake.sales().drop("order_id"), money_scale=lake.settings.money_scale
    )
    return store_rollups(lake, checkpoint(partial_aggregates))


def transform(lake: Lake) -> list[FrameInfo]:
    """Rebuild the whole silver layer from the bronze table."""
    return store_silver(lake) + store_totals(lake)
