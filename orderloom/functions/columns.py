"""Generic helpers for referencing and comparing columns."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, lit, monotonically_increasing_id, when


def named(name: str) -> Column:
    """Return the top-level column ``name``, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all ``columns`` are non-null. NaN and empty strings count as non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition: the lower 33 bits of ``monotonically_increasing_id``."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
