"""Point-in-time (as-of) joins that look up the values in effect for a key on a given date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, struct

from orderloom.operators.cleaning import validate_not_null
from orderloom.operators.skew import lookup_join
from orderloom.operators.windows import group_window


def as_of_join(
    df: DataFrame,
    changes_df: DataFrame,
    key: str,
    date_col: str,
    valid_from_col: str = "valid_from",
) -> DataFrame:
    """Left join each row to the attributes of its key's latest change on or before ``date_col``.

    ``changes_df`` must have at most one row per ``key`` and ``valid_from_col``. Rows with no matching change,
    a null key or a null date get nulls. ``df`` is scanned more than once.

    A range join would pair each row with every change for its key. Instead, the distinct lookup dates are
    unioned with the changes and forward-filled, so the work per key is bounded by the number of dates.
    """
    value_cols = changes_df.drop(key, valid_from_col).columns
    versions_df = changes_df.select(
        key, col(valid_from_col).alias(date_col), struct(*value_cols).alias("_change")
    )
    lookup_dates_df = df.select(key, date_col).distinct()
    timeline_df = validate_not_null(
        versions_df.unionByName(lookup_dates_df, allowMissingColumns=True),
        [key, date_col],
    )

    is_lookup_row = col("_change").isNull()
    window = (
        group_window([key])
        .orderBy(date_col, is_lookup_row)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = timeline_df.withColumn(
        "_current", last("_change", ignorenulls=True).over(window)
    ).filter(is_lookup_row)
    return lookup_join(
        df, filled_df.select(key, date_col, "_current.*"), [key, date_col], "left"
    )
