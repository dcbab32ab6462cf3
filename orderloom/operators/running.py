"""Running totals, row numbers, lead/lag values and exact percentiles for groups of any size.

A standard window sorts an entire group in one task. Here rows are range-partitioned into evenly sized
slices, each slice is aggregated independently, and only the slice totals are propagated between them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lead,
    lit,
    spark_partition_id,
    when,
)

from orderloom.functions.columns import row_index_in_partition
from orderloom.operators.joins import null_safe_join
from orderloom.operators.skew import HotKeys
from orderloom.operators.windows import group_window
from orderloom.workspace import checkpoint

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


def _ordered_window(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*group_by).orderBy(*order_by)


def _compute_slice_offsets(
    sliced_df: DataFrame, group_by: Sequence[str], amount_cols: Sequence[str]
) -> DataFrame:
    """For each slice of a multi-slice group, return the totals of the preceding slices and of the whole group."""
    window = _ordered_window(group_by, ["_slice"])
    preceding_window = window.rowsBetween(_FIRST, -1)
    full_window = window.rowsBetween(_FIRST, _LAST)
    subtotals_df = sliced_df.groupBy("_slice", *group_by).agg(
        *(F.sum(amount).alias(amount) for amount in amount_cols)
    )
    return subtotals_df.select(
        "_slice",
        *group_by,
        count(lit(1)).over(full_window).alias("_pieces"),
        *(
            F.sum(amount).over(preceding_window).alias(f"_before_{amount}")
            for amount in amount_cols
        ),
        *(
            F.sum(amount).over(full_window).alias(f"_whole_{amount}")
            for amount in amount_cols
        ),
    ).filter(col("_pieces") > 1)


def with_sliced_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` (cumulative sum including the current row) and ``whole_<amount>`` (group total).

    ``group_by`` may be empty. ``order_by`` should be unique within each group.
    """
    # The checkpoint fixes the sampled range boundaries, which must be identical for both consumers below.
    partitioned_df = df.repartitionByRange(*group_by, *order_by)
    sliced_df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    slice_keys = ["_slice", *group_by]
    # Only a slice's first and last groups can cross its boundaries, so at most two rows per slice are broadcast.
    joined_df = null_safe_join(
        sliced_df,
        broadcast(_compute_slice_offsets(sliced_df, group_by, amount_cols)),
        slice_keys,
        "left",
    )

    slice_window = _ordered_window(slice_keys, order_by)
    total_cols = []
    for amount in amount_cols:
        running_sum = F.sum(amount).over(
            slice_window.rowsBetween(_FIRST, Window.currentRow)
        )
        slice_total = F.sum(amount).over(slice_window.rowsBetween(_FIRST, _LAST))
        offset = col(f"_before_{amount}")
        total_cols.append(
            coalesce(offset + running_sum, running_sum, offset).alias(
                f"running_{amount}"
            )
        )
        total_cols.append(
            coalesce(f"_whole_{amount}", slice_total).alias(f"whole_{amount}")
        )
    return joined_df.select(*df.columns, *total_cols)


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a global 1-based row number ordered by ``order_by``, using one distributed sort."""
    position_cols = {
        "_slice": spark_partition_id(),
        output_col: row_index_in_partition(),
    }
    sliced_df = checkpoint(df.orderBy(*order_by).withColumns(position_cols))
    preceding_window = Window.orderBy("_slice").rowsBetween(_FIRST, -1)
    first_row_number = coalesce(F.sum("count").over(preceding_window), lit(0)) + 1
    # One row per slice is broadcast.
    offsets_df = (
        sliced_df.groupBy("_slice")
        .count()
        .select("_slice", first_row_number.alias("_start"))
    )
    joined_df = sliced_df.join(broadcast(offsets_df), "_slice")
    return joined_df.select(
        *df.columns, (col("_start") + col(output_col)).alias(output_col)
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<amount>`` for data with mostly small groups. Only hot keys are range-partitioned."""
    running_window = (
        group_window(group_by).orderBy(*order_by).rowsBetween(_FIRST, Window.currentRow)
    )
    running_cols = {
        f"running_{amount}": F.sum(amount).over(running_window)
        for amount in amount_cols
    }
    hot_keys = HotKeys.find(df, group_by)
    if not hot_keys:
        return df.withColumns(running_cols)
    regular_df = df.filter(~hot_keys.matches()).withColumns(running_cols)
    hot_df = with_sliced_running_totals(
        df.filter(hot_keys.matches()), group_by, order_by, amount_cols
    )
    return regular_df.unionByName(hot_df.select(*regular_df.columns))


def with_offset_values(
    df: DataFrame,
    hot_keys: HotKeys,
    order_by: Sequence[Column | str],
    offset: int,
    **values: Column,
) -> DataFrame:
    """Add ``values`` from the row ``offset`` positions ahead in the group, or nulls if there is none.

    Rows are grouped by the key columns of ``hot_keys``. Rows with hot keys are numbered and self-joined
    on the row number, which is unique and therefore not skewed.
    """
    window = group_window(hot_keys.columns).orderBy(*order_by)
    lead_cols = {
        name: lead(value, offset).over(window) for name, value in values.items()
    }
    if not hot_keys:
        return df.withColumns(lead_cols)
    hot_df = with_row_numbers(
        df.filter(hot_keys.matches()), [*hot_keys.columns, *order_by], "_number"
    )
    shifted_df = hot_df.withColumns(values | {"_number": col("_number") - offset})
    join_keys = [*hot_keys.columns, "_number"]
    joined_df = null_safe_join(
        hot_df, shifted_df.select(*join_keys, *values), join_keys, "left"
    ).drop("_number")
    return df.filter(~hot_keys.matches()).withColumns(lead_cols).unionByName(joined_df)


def exact_percentiles(
    df: DataFrame, group_by: Sequence[str], value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return each group's ``row_count`` n and, as ``p<percent>``, the value at rank ceil(percent*n/100).

    Values are aggregated into counts before sorting, and no single task has to hold an entire group.
    """
    value_counts_df = df.groupBy(*group_by, value_col).agg(count(lit(1)).alias("rows"))
    cumulative_df = with_sliced_running_totals(
        value_counts_df, group_by, [value_col], ["rows"]
    )
    conditions = {
        p: col("running_rows") * 100 >= col("whole_rows") * p for p in percentiles
    }
    return cumulative_df.groupBy(*group_by).agg(
        F.max("whole_rows").alias("row_count"),
        *(
            F.min(when(condition, col(value_col))).alias(f"p{p}")
            for p, condition in conditions.items()
        ),
    )
