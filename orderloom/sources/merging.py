"""Row-level merges for partitioned file-based tables, rewriting only the affected partitions.

File-based tables are not transactional, and Spark overwrites partitions one at a time. New data is
therefore first staged inside the table directory and marked as pending. If the application fails
while publishing it, the next merge republishes it before reading the table. Concurrent writers
are not supported.
"""

import json
import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    first,
    format_string,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from orderloom.functions.columns import named
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.joins import null_safe_join
from orderloom.operators.lookups import estimate_broadcast_bytes, can_broadcast
from orderloom.operators.skew import shuffle_partitions
from orderloom.sources.markers import MarkerFile, discover_partition_columns
from orderloom.sources.tables import FILE_FORMATS, Table, write_table
from orderloom.workspace import checkpoint

LOAD_NO = "load_no"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_CHANGE = "_change"
# Small enough for a task to sort its range partition in memory.
_ROWS_PER_RANGE = 500_000


def _get_staging_table(table: Table) -> Table:
    return Table(
        table.spark,
        f"{table.path}/_pending/rows",
        table.schema,
        table.partition_by,
        table.fmt,
    )


def _pending(table: Table) -> MarkerFile:
    return MarkerFile(table.spark, f"{table.path}/_pending/emptied_partitions")


def build_partition_path(table: Table) -> Column:
    """Return each row's relative partition path, such as ``year=2024/month=6``."""
    values = (
        coalesce(col(name).cast("string"), lit(_NULL_PARTITION))
        for name in table.partition_by
    )
    return format_string("/".join(f"{name}=%s" for name in table.partition_by), *values)


def publish_pending(table: Table) -> None:
    """Publish the staged partitions of a merge, if there are any."""
    pending_marker = _pending(table)
    if emptied_partitions_json := pending_marker.read():
        staged_df = _get_staging_table(table).read()
        table.overwrite_partitions(staged_df, gather=False)
        # Dynamic partition overwrite only replaces partitions that receive rows, so clear emptied ones explicitly.
        for partition_path in json.loads(emptied_partitions_json):
            write_table(
                staged_df.drop(*table.partition_by).limit(0),
                f"{table.path}/{partition_path}",
                fmt=table.fmt,
            )
        pending_marker.write("")
        # Truncate the staging table to reclaim storage.
        write_table(table.spark.range(0), _get_staging_table(table).path)


def _check_partitioning(table: Table) -> None:
    """Raise if the stored partitioning differs from the declared one, as a write would make the table unreadable."""
    partition_cols = discover_partition_columns(table.spark, table.path)
    if partition_cols and partition_cols != table.partition_by:
        raise ValueError(
            f"{table.path} is partitioned by {partition_cols}, not {table.partition_by}; rebuild it first"
        )


def recover_and_read(table: Table) -> DataFrame | None:
    """Complete any interrupted merge and read the table, or return None if it does not exist yet."""
    has_int_partitions = all(
        isinstance(table.schema[name].dataType, IntegralType)
        for name in table.partition_by
    )
    if (
        table.fmt not in FILE_FORMATS
        or not table.partition_by
        or not has_int_partitions
    ):
        raise ValueError(
            "merging needs a Parquet or ORC table that is partitioned by integer columns"
        )
    if not table.exists():
        return None
    _check_partitioning(table)
    publish_pending(table)
    return table.read()


def replace_partitions(
    table: Table, rows: DataFrame, folders: Sequence[str], gather: bool = True
) -> None:
    """Overwrite the partitions listed in ``folders`` with ``rows``, which may be read from the table itself."""
    observer = RowCountObserver(rows, folders=collect_set(build_partition_path(table)))
    _get_staging_table(table).write(observer.rows, "overwrite", gather=gather)
    _pending(table).write(
        json.dumps(sorted(set(folders) - set(observer.measured["folders"])))
    )
    publish_pending(table)


def _get_change_scope(
    table: Table, changes: DataFrame, columns: Sequence[str]
) -> tuple[list[str], bool]:
    """Return the partitions affected by ``changes``, and whether its ``columns`` are small enough to broadcast."""
    size_bytes = estimate_broadcast_bytes(changes.select(*columns))
    folders, size_bytes = changes.agg(
        collect_set(build_partition_path(table)), size_bytes
    ).first()
    return folders, can_broadcast(table.spark, size_bytes)


def _get_merge_keys(table: Table, keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([*table.partition_by, *keys]))


def _attach_changes(
    rows: DataFrame, changes: DataFrame, address: Sequence[str]
) -> DataFrame:
    """Attach to each row the change matching its merge keys (``address``), or null, in a single shuffle.

    A join would hash-partition the rows by key and need a second shuffle to write them. Range partitioning on the
    merge keys clusters rows by table partition while still splitting a skewed partition across tasks.
    """
    union_df = rows.unionByName(changes, allowMissingColumns=True).withColumn(
        "_is_row", isnull(_CHANGE)
    )
    num_ranges = max(
        shuffle_partitions(rows.sparkSession),
        math.ceil(union_df.count() / _ROWS_PER_RANGE),
    )
    change = first(_CHANGE, ignorenulls=True).over(Window.partitionBy(*address))
    return (
        union_df.repartitionByRange(num_ranges, *address)
        .withColumn(_CHANGE, change)
        .filter("_is_row")
        .drop("_is_row")
    )


def _rewrite_partitions(
    table: Table,
    deletes: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    folders: Sequence[str],
    use_broadcast: bool,
) -> None:
    """Rewrite the given partitions, removing ``deletes`` and adding ``inserts``, shuffling each row once."""
    affected_df = table.read().filter(build_partition_path(table).isin(folders))
    if use_broadcast:
        retained_df = null_safe_join(
            affected_df, broadcast(deletes.select(*keys)), keys, "left_anti"
        )
    else:
        merge_keys = _get_merge_keys(table, keys)
        flagged_df = _attach_changes(
            affected_df,
            deletes.select(*merge_keys, lit(True).alias(_CHANGE)),
            merge_keys,
        )
        retained_df = flagged_df.filter(isnull(_CHANGE)).drop(_CHANGE)
        inserts = inserts.hint("rebalance", *table.partition_by)
    replace_partitions(table, retained_df.unionByName(inserts), folders, use_broadcast)


def update_rows(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    keep_condition: Column,
    update: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``update`` to rows that match ``changes`` and satisfy ``keep_condition``; delete the other matched rows.

    ``changes`` must be unique on ``keys`` and the partition columns, and should be checkpointed. Its other columns are
    available to ``keep_condition`` and ``update`` alongside the table's columns. ``update`` must be row-wise.
    """
    target_df = recover_and_read(table)
    folders, use_broadcast = _get_change_scope(table, changes, changes.columns)
    if target_df is None or not folders:
        return
    merge_keys = _get_merge_keys(table, keys)
    affected_df = target_df.filter(build_partition_path(table).isin(folders))
    changes = changes.select(
        *merge_keys, struct(*changes.drop(*merge_keys).columns).alias(_CHANGE)
    )
    if use_broadcast:
        joined_df = null_safe_join(affected_df, broadcast(changes), merge_keys, "left")
    else:
        joined_df = _attach_changes(affected_df, changes, merge_keys)
    is_unchanged = isnull(_CHANGE)
    row = struct(*map(named, target_df.columns))
    updated_df = update(
        joined_df.select("*", f"{_CHANGE}.*", row.alias("_before")).filter(
            is_unchanged | keep_condition
        )
    )
    result_df = updated_df.select(
        when(is_unchanged, col("_before")).otherwise(row).alias("row")
    ).select("row.*")
    replace_partitions(table, result_df, folders, use_broadcast)


def replace_rows(
    table: Table, deletes: DataFrame, inserts: DataFrame, keys: Sequence[str]
) -> None:
    """Delete the rows that match ``deletes`` on ``keys``, and add ``inserts``.

    The partition columns of ``deletes`` must identify where each row is stored, and those partitions are rewritten.
    Inserts into other partitions are appended first, so their cost is independent of the table size.
    A caller retrying after a failure must therefore recompute which rows are new. Both
    inputs are read more than once and should be checkpointed.
    """
    if recover_and_read(table) is None:
        table.overwrite(inserts)
        return
    folders, use_broadcast = _get_change_scope(table, deletes, keys)
    in_affected_partition = build_partition_path(table).isin(folders)
    table.append(inserts.filter(~in_affected_partition))
    if folders:
        _rewrite_partitions(
            table,
            deletes,
            inserts.filter(in_affected_partition),
            keys,
            folders,
            use_broadcast,
        )


def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Idempotently update or insert one row per key. A key must never move between partitions."""
    if recover_and_read(table) is None:
        table.overwrite(rows)
        return
    rows = checkpoint(rows)
    folders, use_broadcast = _get_change_scope(table, rows, keys)
    if folders:
        _rewrite_partitions(table, rows, rows, keys, folders, use_broadcast)


def merge_increments(
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    merge_fns: Mapping[str, Callable[[Column, Column], Column]],
    load_no: int,
) -> None:
    """Merge ``increments``, which has one row per key, into the table exactly once.

    ``merge_fns`` maps each measure to a function combining its existing and incoming values. ``load_no`` must
    increase with each load. Every row records the last load merged into it, so rerunning a load does not
    double-count. ``keys`` must include the partition columns.
    """
    target_df = recover_and_read(table)
    if target_df is None:
        table.overwrite(increments.withColumn(LOAD_NO, lit(load_no).cast("long")))
        return
    observer = RowCountObserver(
        increments, folders=collect_set(build_partition_path(table))
    )
    increments = checkpoint(observer.rows)
    if not (folders := observer.measured["folders"]):
        return
    join_key = struct(*keys).alias("key")
    affected_df = target_df.filter(build_partition_path(table).isin(folders))
    joined_df = affected_df.select(
        join_key, struct(*merge_fns, LOAD_NO).alias("old")
    ).join(increments.select(join_key, struct(*merge_fns).alias("new")), "key", "full")
    old, new = col("old"), col("new")
    is_unchanged = new.isNull() | (old[LOAD_NO] >= load_no)
    measures = (
        when(old.isNull(), new[name])
        .when(is_unchanged, old[name])
        .otherwise(merge(old[name], new[name]))
        .alias(name)
        for name, merge in merge_fns.items()
    )
    last_load_no = when(is_unchanged, old[LOAD_NO]).otherwise(load_no).alias(LOAD_NO)
    replace_partitions(
        table,
        joined_df.select("key.*", *measures, last_load_no).to(table.schema),
        folders,
    )
