"""Row-level derived columns for orders."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_timestamp, dayofmonth, lit, month, year

from orderloom.functions.money import gross_revenue, net_revenue

_DATE_PARTS = {"year": year, "month": month, "day": dayofmonth}


def add_revenue_columns(orders_df: DataFrame) -> DataFrame:
    """Add ``gross_revenue`` and ``net_revenue``, unrounded."""
    return orders_df.withColumns(
        {"gross_revenue": gross_revenue(), "net_revenue": net_revenue()}
    )


def add_date_parts(orders_df: DataFrame) -> DataFrame:
    """Add ``year``, ``month`` and ``day`` from ``order_date``; all are null if the date is null."""
    return orders_df.withColumns(
        {name: extract("order_date") for name, extract in _DATE_PARTS.items()}
    )


def enrich(orders_df: DataFrame) -> DataFrame:
    """Turn cleaned orders into sales rows by adding revenue and date parts."""
    return add_date_parts(add_revenue_columns(orders_df))


def add_ingestion_timestamp(
    df: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Add ``ingestion_timestamp``: the time the query runs, or ``ingested_at`` when a load is replayed."""
    return df.withColumn(
        "ingestion_timestamp", lit(ingested_at) if ingested_at else current_timestamp()
    )
