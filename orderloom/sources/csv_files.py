"""Readers for CSV order files: one header line, comma delimiters, double quotes and backslash escapes.

Fields map to columns by position. Empty, missing and unparsable fields become null without affecting
the rest of the line, and any number of extra fields is ignored. Numbers and dates are parsed
strictly, because Spark's built-in reader would parse ``12,50`` as 1250 and ``12d`` as 12.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    from_csv,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import (
    DateType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from orderloom.functions.columns import named
from orderloom.functions.dates import ISO_DATE_FORMAT, parse_date
from orderloom.functions.text import DECIMAL_NUMBER_REGEX
from orderloom.schemas import RAW_ORDERS, build_schema

_DIALECT = {
    "mode": "PERMISSIVE",
    "nullValue": "",
    "dateFormat": ISO_DATE_FORMAT,
    "sep": ",",
}
_QUOTED_FIELD_PREFIX_PATTERN = r'"(?:[^"\\]++|\\.)*+'
_NUMBER_PATTERN = rf"\A\s*(?:{DECIMAL_NUMBER_REGEX}|NaN|[+-]?Inf(?:inity)?)\s*\z"
# Spark's parser fails on a line with more fields than this.
_PARSER_MAX_COLUMNS = 20_480
# With a delimiter that never occurs in text, Spark's reader only splits lines and skips headers.
_WHOLE_LINE_OPTIONS = {
    "sep": "\uffff\ufffe\uffff",
    "quote": "",
    "header": True,
    "mode": "PERMISSIVE",
}


def _build_parser_schema(schema: StructType) -> StructType:
    strict_cols = (
        field.name
        for field in schema
        if isinstance(field.dataType, FractionalType | DateType)
    )
    return build_schema(schema, **dict.fromkeys(strict_cols, StringType()))


def _cast_field(value: Column, field: StructField, options: dict) -> Column:
    if isinstance(field.dataType, DateType):
        value = parse_date(value, options["dateFormat"])
    elif isinstance(field.dataType, FractionalType):
        value = when(value.rlike(_NUMBER_PATTERN), value.try_cast(field.dataType))
    return value.alias(field.name)


def parse_csv_line(
    line: Column, schema: StructType = RAW_ORDERS, **options: str
) -> Column:
    """Parse a CSV line into a struct, using the same rules as :func:`read_csv`."""
    options = _DIALECT | options
    separator = re.escape(options["sep"])
    prefix_regex = rf"(?s)\A((?:(?:{_QUOTED_FIELD_PREFIX_PATTERN})?+[^{separator}]*+{separator}){{{len(schema)}}}).*"
    line = when(octet_length(line) < _PARSER_MAX_COLUMNS, line).otherwise(
        regexp_replace(line, prefix_regex, "$1")
    )
    parsed = from_csv(line, _build_parser_schema(schema).toDDL(), options)
    # Bind the struct in a lambda so the line is parsed once for all fields.
    return transform(
        array(parsed),
        lambda row: struct(*(_cast_field(row[f.name], f, options) for f in schema)),
    )[0]


def _parse_lines(lines: DataFrame, schema: StructType, options: dict) -> DataFrame:
    # Expand the struct with a generator so downstream filters do not reparse the line for each column.
    return lines.select(inline(array(parse_csv_line(col("line"), schema, **options))))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    strict_header: bool = False,
    **options: str,
) -> DataFrame:
    """Read a CSV file or directory with ``schema``, which defaults to the raw order schema.

    Headers are skipped without validation, so a file with reordered columns loads misaligned. With ``strict_header``
    such a file fails the job instead. ``options`` are passed to Spark's reader, for example ``dateFormat``,
    or ``multiLine`` if quoted values may contain line breaks. With ``multiLine`` or ``strict_header``, Spark
    tokenizes the records itself and fails on any record that exceeds its ``maxColumns`` option.
    """
    schema = schema or RAW_ORDERS
    if strict_header or "multiLine" in options:
        options = _DIALECT | options
        df = spark.read.options(**options).csv(
            path,
            _build_parser_schema(schema),
            header=True,
            enforceSchema=not strict_header,
        )
        return df.select(
            *(_cast_field(named(field.name), field, options) for field in schema)
        )
    return _parse_lines(
        spark.read.options(**options | _WHOLE_LINE_OPTIONS).csv(path, "line string"),
        schema,
        options,
    )


def stream_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, **options: str
) -> DataFrame:
    """Stream the CSV files arriving in ``path``, using the same rules as :func:`read_csv`."""
    lines = spark.readStream.options(**options | _WHOLE_LINE_OPTIONS).csv(
        path, "line string"
    )
    return _parse_lines(lines, schema or RAW_ORDERS, options)


def parse_header_names(line: Column) -> Column:
    """Return the lowercased, trimmed column names in a header line."""
    return transform(split(lower(line), ","), lambda name: trim(name))


def split_raw_fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes and escapes."""
    return regexp_extract_all(
        concat(line, lit(",")), lit(f'({_QUOTED_FIELD_PREFIX_PATTERN}"|[^,]*),'), 1
    )
