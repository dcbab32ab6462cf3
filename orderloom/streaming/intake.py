"""Append-only streaming jobs that ingest files into bronze and deduplicate order versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import IntegerType

from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.dedup import deduplicate, find_new_rows
from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.operators.lookups import (
    BUCKET_COLUMN,
    prune_by_bucket,
    with_order_bucket,
)
from orderloom.schemas import ORDER_COLUMNS, RAW_ORDERS, build_schema
from orderloom.sources.tables import FILE_FORMATS, Table


def append_to_bronze(raw_df: DataFrame, bronze: Table) -> DataStreamWriter:
    """Append rows whose required columns are non-null, using the batch time as the ingestion timestamp.

    Spark's file sink commits each batch exactly once across restarts.
    """
    if bronze.fmt in FILE_FORMATS and bronze.exists() and not bronze.is_stream_sink():
        raise ValueError(
            f"{bronze.path} holds batch loads, which streaming into it would hide from readers"
        )
    valid_df = add_ingestion_timestamp(validate_not_null(raw_df))
    return (
        valid_df.writeStream.format(bronze.fmt)
        .option("path", bronze.path)
        .partitionBy(*bronze.partition_by)
    )


def get_versions_table(spark: SparkSession, path: str) -> Table:
    """Return the target table for :func:`append_new_versions`."""
    return Table(
        spark,
        path,
        build_schema(RAW_ORDERS, **{BUCKET_COLUMN: IntegerType()}),
        (BUCKET_COLUMN,),
    )


def append_unseen_versions(batch_df: DataFrame, versions: Table) -> None:
    """Deduplicate the batch against the table and append the new rows. Replaying a batch is idempotent."""
    new_df = (
        find_new_rows(batch_df, prune_by_bucket(versions.read(), batch_df))
        if versions.exists()
        else deduplicate(batch_df)
    )
    versions.append(with_order_bucket(new_df))


def append_new_versions(feed: DataFrame, versions: Table) -> DataStreamWriter:
    """Append each version of a complete order once, dropping duplicates no matter how late they arrive."""
    valid_df = validate_not_null(feed).select(*ORDER_COLUMNS)
    return valid_df.writeStream.foreachBatch(
        lambda batch_df, _: append_unseen_versions(batch_df, versions)
    )
