"""Deterministic deduplication, independent of input order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from orderloom.functions.columns import named


def _is_sortable(data_type: DataType) -> bool:
    if isinstance(data_type, ArrayType):
        return _is_sortable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(_is_sortable(field.dataType) for field in data_type)
    return not isinstance(data_type, MapType | VariantType)


def _tie_breaker(field: StructField) -> Column:
    column = named(field.name)
    return (
        column if _is_sortable(field.dataType) else column.cast("string")
    ).asc_nulls_last()


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int = 1
) -> DataFrame:
    """Keep the first ``n`` rows per key.

    Spark applies the limit within each input partition before the shuffle, so even a hot key shuffles
    at most ``n`` rows from each partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= n).drop("_place")


def deduplicate(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Keep one complete row per ``subset`` key, comparing all columns by default. Comparison is null-safe.

    The first row by ``order_by`` is kept. Ties are broken by the remaining columns, left to right and
    ascending with nulls last, so non-null values are preferred.
    """
    if subset is None:
        return df.distinct()
    if not subset:
        raise ValueError("subset is empty; pass None to compare whole rows")
    tie_breakers = [
        _tie_breaker(field) for field in df.schema if field.name not in subset
    ]
    return (
        top_n_per_key(df, subset, [*order_by, *tie_breakers])
        if tie_breakers
        else df.distinct()
    )


def latest_versions(
    orders_df: DataFrame,
    keys: Sequence[str] = ("order_id",),
    arrival_col: str = "received_at",
) -> DataFrame:
    """Keep the latest version of each order by arrival time."""
    return deduplicate(orders_df, keys, [desc(arrival_col)])


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows of ``batch_df`` that are not in ``existing_df``. Comparison is null-safe.

    Unlike ``subtract``, this deduplicates map-side and shuffles only once.
    """
    combined_df = batch_df.withColumn("_seen", lit(False)).unionByName(
        existing_df.withColumn("_seen", lit(True))
    )
    distinct_df = combined_df.groupBy(*map(named, batch_df.columns)).agg(
        F.max("_seen").alias("_seen")
    )
    return distinct_df.filter(~col("_seen")).drop("_seen")
