"""Row-level validation and cleaning. These transformations need no shuffle and support streaming."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StringType

from orderloom.functions.columns import all_not_null
from orderloom.functions.dates import ISO_DATE_FORMAT, parse_date
from orderloom.schemas import REQUIRED_COLUMNS, WALK_IN_ACCOUNT


def has_positive_amounts() -> Column:
    """Return whether quantity and price are both above zero. Null fails; NaN passes."""
    return (col("quantity") > 0) & (col("unit_price") > 0)


def validate_not_null(
    df: DataFrame, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Keep the rows where all ``columns`` are non-null. Unlike ``dropna``, this keeps NaN."""
    return df.filter(all_not_null(columns))


def filter_dated_orders(orders_df: DataFrame) -> DataFrame:
    """Keep the orders with a non-null ``order_date``."""
    return validate_not_null(orders_df, ["order_date"])


def filter_known_customer_orders(orders_df: DataFrame) -> DataFrame:
    """Keep the orders of identifiable customers, excluding the shared walk-in account."""
    return orders_df.filter(col("customer_id") != WALK_IN_ACCOUNT)


def cast_and_clean(
    orders_df: DataFrame, date_format: str = ISO_DATE_FORMAT
) -> DataFrame:
    """Drop orders without positive amounts, cast ``order_date`` to a date and default null discounts to zero.

    A string that is not a valid date in exactly ``date_format`` becomes null. The order is kept because
    its revenue still counts even if its date cannot be parsed.
    """
    order_date = col("order_date")
    is_string = isinstance(orders_df.schema["order_date"].dataType, StringType)
    return orders_df.filter(has_positive_amounts()).withColumns(
        {
            "order_date": (
                parse_date(order_date, date_format)
                if is_string
                else order_date.cast("date")
            ),
            "discount": coalesce("discount", lit(0.0)),
        }
    )


def valid_orders(raw_df: DataFrame, date_format: str = ISO_DATE_FORMAT) -> DataFrame:
    """Return the cleaned rows of ``raw_df`` that qualify for the silver layer, including duplicates."""
    return cast_and_clean(validate_not_null(raw_df), date_format)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns in ``mapping`` at once, so that two names can be swapped.

    Old names match case-insensitively, as in Spark. Names missing from ``df`` are ignored.
    """
    lowercase_mapping = {old.lower(): new for old, new in mapping.items()}
    names = [
        mapping.get(name) or lowercase_mapping.get(name.lower(), name)
        for name in df.columns
    ]
    name_counts = Counter(name.lower() for name in names)
    if duplicates := sorted(
        {
            new
            for old, new in zip(df.columns, names)
            if new != old and name_counts[new.lower()] > 1
        }
    ):
        raise ValueError(
            f"renaming would give several columns the name {', '.join(duplicates)}"
        )
    return df.toDF(*names)
