"""String expressions for manually entered labels and names."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    nullif,
    pandas_udf,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Matches a decimal number with an optional fractional part and exponent.
DECIMAL_NUMBER_REGEX = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def normalise_nfc(text: Column) -> Column:
    """Normalise ``text`` to Unicode NFC. Uses a UDF as Spark has no built-in, so apply it to distinct values."""

    @pandas_udf("string")
    def normalize_nfc(values: pd.Series) -> pd.Series:
        return values.str.normalize("NFC")

    return normalize_nfc(text)


def normalise_label(label: Column) -> Column:
    """Normalise the case, whitespace and Unicode form of ``label``, preserving accents."""
    return trim(regexp_replace(lower(normalise_nfc(label)), r"[ \t\u00a0]+", " "))


def words(text: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in ``text``, in any Unicode script."""
    return array_distinct(
        regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    )


def empty_to_null(col_name: str) -> Column:
    """Return the column ``col_name`` with empty strings replaced by null."""
    return nullif(col(col_name), lit(""))
