"""Joins and group aggregates for skewed data, where a few keys hold a large share of the rows.

Hot keys are detected by sampling and handled separately. The sample only affects the query plan:
results are exact regardless of which keys are detected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderloom.functions.columns import named
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.joins import null_safe_join
from orderloom.operators.lookups import estimate_broadcast_bytes, can_broadcast
from orderloom.operators.windows import group_window
from orderloom.workspace import checkpoint

# Session setting: the row count below which a key is not worth splitting.
HOT_KEY_ROWS_SETTING = "spark.orderloom.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
# Keys beyond this limit each hold under 0.1% of the rows and use the regular plan.
_MAX_HOT_KEYS = 1_000


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The key ``columns`` of a table and the hashes of its hot keys."""

    columns: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    @classmethod
    def find(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None = None
    ) -> "HotKeys":
        """Find the keys that reach the hot key threshold and exceed half of an average shuffle partition.

        Sampling is skipped if ``row_count`` is given and is below the threshold.
        """
        return cls._search(
            df, columns, row_count, get_hot_key_threshold(df.sparkSession)
        )

    @classmethod
    def by_share(
        cls, df: DataFrame, columns: Sequence[str], row_count: int
    ) -> "HotKeys":
        """Find the keys that exceed half of an average shuffle partition, even in small tables."""
        half_partition_rows = row_count // (2 * shuffle_partitions(df.sparkSession))
        min_rows = min(
            _SAMPLED_ROWS_PER_HOT_KEY, get_hot_key_threshold(df.sparkSession)
        )
        return cls._search(df, columns, row_count, max(half_partition_rows, min_rows))

    @classmethod
    def _search(
        cls, df: DataFrame, columns: Sequence[str], row_count: int | None, min_rows: int
    ) -> "HotKeys":
        if row_count is not None and row_count < min_rows:
            return cls(tuple(columns))
        fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
        sample_df = (
            df.select(*columns)
            .sample(fraction, seed=1)
            .select(xxhash64(*columns).alias("key"))
        )
        frequent_keys_df = (
            sample_df.rollup("key").count().filter(col("count") >= min_rows * fraction)
        )
        key_counts = dict(
            frequent_keys_df.orderBy(desc("count")).take(_MAX_HOT_KEYS + 1)
        )
        rows_per_partition = key_counts.pop(None, 0) / shuffle_partitions(
            df.sparkSession
        )
        return cls(
            tuple(columns),
            tuple(
                key
                for key, count in key_counts.items()
                if count > rows_per_partition / 2
            ),
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def called(self, *columns: str) -> "HotKeys":
        """Return the same hot keys under different column names."""
        return HotKeys(columns, self.hashes)

    def matches(self) -> Column:
        """Return whether a row belongs to a hot key."""
        return xxhash64(*self.columns).isin(*self.hashes)


def join_with_hot_keys(
    df: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys across all shuffle partitions.

    Only lookup rows with hot keys are replicated. ``how`` must not preserve unmatched lookup rows, and both
    sides must have the same key types. The join is null-safe.

    The salt is a hash of the row, so a retried task sends each row to the same partition. Floating-point
    columns are excluded because a recomputed sum can differ in its last digits. The remaining columns
    should therefore identify each row, for example through an id.
    """
    if not hot_keys:
        return null_safe_join(df, lookup_df, hot_keys.columns, how)
    num_salts = (
        when(hot_keys.matches(), shuffle_partitions(df.sparkSession) * 4)
        .otherwise(1)
        .cast("long")
    )
    deterministic_cols = (
        named(name)
        for name, data_type in df.dtypes
        if data_type not in ("double", "float")
    )
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*hot_keys.columns, *deterministic_cols), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(
        salted_df, replicated_df, [*hot_keys.columns, "_salt"], how
    ).drop("_salt")


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``df``, then join on ``keys`` using :func:`join_with_hot_keys`."""
    return join_with_hot_keys(df, lookup_df, HotKeys.find(df, keys), how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join like :func:`join_with_hot_keys`, but broadcast ``lookup_df`` to avoid a shuffle if it is small enough.

    Spark cannot predict the size of a derived table and would start shuffling ``df`` before the size is
    known, so ``lookup_df`` is materialised and measured first.
    """
    observer = RowCountObserver(lookup_df, size=estimate_broadcast_bytes(lookup_df))
    lookup_df = checkpoint(observer.rows)
    if can_broadcast(df.sparkSession, observer.measured["size"]):
        return null_safe_join(df, broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, how)


def with_group_aggregates(
    df: DataFrame, hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add group-level ``aggregates`` to every row, grouping by the key columns of ``hot_keys``.

    Regular keys use a single window. Hot keys are aggregated separately and broadcast back, so their
    rows are never shuffled. The broadcast has one row per hot key, and the number of hot keys is bounded.
    """
    window = group_window(hot_keys.columns)
    window_cols = {
        name: aggregate.over(window) for name, aggregate in aggregates.items()
    }
    if not hot_keys:
        return df.withColumns(window_cols)
    hot_df = df.filter(hot_keys.matches())
    hot_aggregates_df = hot_df.groupBy(*hot_keys.columns).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    regular_df = df.filter(~hot_keys.matches()).withColumns(window_cols)
    return regular_df.unionByName(
        null_safe_join(hot_df, broadcast(hot_aggregates_df), hot_keys.columns)
    )
