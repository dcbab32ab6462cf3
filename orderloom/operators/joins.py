"""Null-safe joins, which treat null keys as equal, as ``groupBy`` does."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderloom.functions.columns import all_of


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Only the key columns of ``left_df`` are retained."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_condition, how
    ).drop(*right_aliases.values())
