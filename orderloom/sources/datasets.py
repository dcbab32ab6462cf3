"""Readers for the input tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.operators.enrich import enrich
from orderloom.sources.tables import read_table

INPUT_TABLES = {
    "order_feed": schemas.ORDER_FEED,
    "booked_orders": schemas.CLEAN_ORDERS,
    "partner_orders": schemas.PARTNER_ORDERS,
    "order_returns": schemas.ORDER_RETURNS,
    "order_csv_lines": schemas.CSV_ARCHIVE,
    "order_json_files": schemas.JSON_ARCHIVE,
}


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of :data:`INPUT_TABLES` with its declared schema."""
    return read_table(spark, input_path(data_dir, name), schema=INPUT_TABLES[name])


def read_booked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the booked orders enriched with revenue and date part columns."""
    return enrich(load(spark, data_dir, "booked_orders"))
