"""Spark jobs that turn raw order feeds into validated sales tables, reports and models.

Commonly used functions are exported here; see the subpackages for quality checks, analytics, models,
incremental jobs and streaming.
"""

from orderloom.operators.cleaning import (
    cast_and_clean,
    rename_columns,
    valid_orders,
    validate_not_null,
)
from orderloom.operators.dedup import deduplicate, latest_versions
from orderloom.operators.enrich import (
    add_date_parts,
    add_ingestion_timestamp,
    add_revenue_columns,
)
from orderloom.operators.inspection import get_row_count, log_dataframe_info, profile
from orderloom.operators.ranking import (
    rank_regions,
    top_customers,
    top_products_by_revenue,
)
from orderloom.operators.totals import (
    aggregate_sales_by_category,
    aggregate_sales_by_region,
    customer_summary,
    monthly_trend,
)
from orderloom.plans.lake import Lake
from orderloom.plans.medallion import run_medallion
from orderloom.schemas import RAW_ORDERS
from orderloom.settings import Settings
from orderloom.sources.csv_files import read_csv
from orderloom.sources.json_files import read_json
from orderloom.sources.tables import Table, open_table, read_table, write_table

__all__ = [
    "RAW_ORDERS",
    "Lake",
    "Settings",
    "Table",
    "add_date_parts",
    "add_ingestion_timestamp",
    "add_revenue_columns",
    "aggregate_sales_by_category",
    "aggregate_sales_by_region",
    "cast_and_clean",
    "customer_summary",
    "deduplicate",
    "get_row_count",
    "latest_versions",
    "log_dataframe_info",
    "monthly_trend",
    "open_table",
    "profile",
    "rank_regions",
    "read_csv",
    "read_json",
    "read_table",
    "rename_columns",
    "run_medallion",
    "top_customers",
    "top_products_by_revenue",
    "valid_orders",
    "validate_not_null",
    "write_table",
]
