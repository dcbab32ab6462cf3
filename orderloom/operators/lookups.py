"""Partition pruning and data skipping for order id lookups, and size checks for broadcast joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat_ws,
    left,
    length,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.types import NumericType

from orderloom.functions.columns import named

# Session setting: the maximum size in bytes to broadcast in order to avoid a shuffle.
BROADCAST_BYTES_SETTING = "spark.orderloom.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
_BYTES_PER_ROW = 24
_BYTES_PER_FIELD = 8

# The partition column of history tables that are queried by order id.
BUCKET_COLUMN = "shelf"
_NUM_BUCKETS = 1024
_RANGE_DIGITS = 4


def estimate_broadcast_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the broadcast size of ``df`` in bytes."""
    string_cols = (
        named(field.name).cast("string")
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = octet_length(concat_ws("", *string_cols)) + (
        _BYTES_PER_ROW + _BYTES_PER_FIELD * len(df.columns)
    )
    return coalesce(F.sum(row_bytes), lit(0))


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a size from :func:`estimate_broadcast_bytes` is within the broadcast threshold."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def with_order_bucket(orders_df: DataFrame) -> DataFrame:
    """Add the hash bucket :data:`BUCKET_COLUMN`. Ids that differ only in their last four characters share a bucket."""
    id_prefix = left("order_id", length("order_id") - _RANGE_DIGITS)
    return orders_df.withColumn(
        BUCKET_COLUMN, pmod(xxhash64(id_prefix), _NUM_BUCKETS).cast("int")
    )


def prune_by_bucket(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Apply :func:`prune_to_batch`, reading only the :func:`with_order_bucket` buckets of the batch's ids.

    A late-arriving order then adds one bucket to the scan, rather than every id between it and the new ones.
    """
    [buckets] = with_order_bucket(batch_df).agg(collect_set(BUCKET_COLUMN)).first()
    return prune_to_batch(
        history_df.filter(col(BUCKET_COLUMN).isin(buckets)).drop(BUCKET_COLUMN),
        batch_df,
    )


def _find_partitions_with_ids(
    existing_df: DataFrame, ids_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Filter ``existing_df`` to the partitions containing any id in ``ids_df``, found by scanning only the id column."""
    partition_hash = xxhash64(*partition_by)
    [matched_hashes] = (
        existing_df.join(ids_df, "order_id", "left_semi")
        .agg(collect_set(partition_hash))
        .first()
    )
    return existing_df.filter(
        array_contains(lit(matched_hashes).cast("array<bigint>"), partition_hash)
    )


def prune_to_batch(
    existing_df: DataFrame, batch_df: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Return a subset of ``existing_df`` containing at least the rows whose ``order_id`` is in ``batch_df``.

    To avoid a full table scan and shuffle for each batch, the table is pruned in three ways:

    - Ids mostly increase over time, so filtering on the batch's id range lets the scan skip older files.
    - A single late-arriving correction can defeat that filter. Given the table's ``partition_by`` columns,
      full rows are read only from the partitions that contain an order in the batch.
    - If the ids fit the broadcast threshold, a broadcast semi join keeps only exact matches.
    """
    ids_df = batch_df.select("order_id")
    min_id, max_id, size_bytes = ids_df.agg(
        F.min("order_id"), F.max("order_id"), estimate_broadcast_bytes(ids_df)
    ).first()
    use_broadcast = can_broadcast(existing_df.sparkSession, size_bytes)
    ids_df = broadcast(ids_df) if use_broadcast else ids_df.distinct()
    candidates_df = existing_df.filter(col("order_id").between(min_id, max_id))
    if partition_by:
        candidates_df = _find_partitions_with_ids(candidates_df, ids_df, partition_by)
    return (
        candidates_df.join(ids_df, "order_id", "left_semi")
        if use_broadcast
        else candidates_df
    )
