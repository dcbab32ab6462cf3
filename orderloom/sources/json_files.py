"""Readers for JSON order files, each containing one object or an array of objects, usually multi-line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    from_json,
    inline,
    json_array_length,
    lit,
    ltrim,
    map_from_arrays,
    map_keys,
    map_values,
    posexplode_outer,
    regexp_replace,
    replace,
    reverse,
    size,
    substr,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from orderloom.schemas import RAW_ORDERS, build_schema
from orderloom.workspace import checkpoint

# The record separator of JSON text sequences (RFC 7464). It cannot occur in valid JSON.
DOCUMENT_SEPARATOR = "\x1e"

# No JSON file contains this many consecutive null bytes, whether in UTF-8, UTF-16 or UTF-32.
_NO_LINE_END = "\x00" * 8
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
_LEADING_TRIM_CHARS = "\ufeff \t\r\n"
# Values are parsed as strings, which cannot fail, so only syntax errors mark a document as corrupt. Every key and
# JSON string is prefixed with this private-use character before parsing, to distinguish "7" from 7 afterwards.
_STRING_MARKER = "\ue000"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read a JSON file or directory, inferring the schema (including nested columns) unless ``schema`` is given.

    JSON Lines files need ``multi_line=False``; otherwise only their first object is read.
    For input that may be malformed or loosely typed, use :func:`read_json_files` and :func:`parse_with_schema`.
    """
    # Read a multi-line file as a single line so it is parsed in memory. With Spark's ``multiLine`` option, the reader
    # rereads the file for every number or object that it finds in a string column.
    return spark.read.json(path, schema, lineSep=_NO_LINE_END if multi_line else None)


def read_json_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of multi-line JSON files into a ``body`` column, one unparsed document per row.

    A file contains one document, or several delimited by :data:`DOCUMENT_SEPARATOR`.
    """
    return spark.read.text(path, lineSep=DOCUMENT_SEPARATOR).toDF("body")


def _trim_body() -> Column:
    return ltrim("body", lit(_LEADING_TRIM_CHARS))


def _wrap_in_brackets(text: Column) -> Column:
    return concat(lit("["), text, lit("]"))


def _body_as_array() -> Column:
    return when(
        _trim_body().startswith("{"), _wrap_in_brackets(_trim_body())
    ).otherwise(_trim_body())


def _parse_bodies(files: DataFrame, object_type: DataType) -> DataFrame:
    """Replace ``body`` with its parsed ``objects``, whose keys and strings are prefixed with ``_STRING_MARKER``.

    Parsing is all-or-nothing: a document that is truncated, or is not an object or an array of
    objects, yields null.
    """
    marked_json = regexp_replace(
        _body_as_array(), _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1'
    )
    # The parser ignores trailing content, so each document is parsed wrapped in an object and wrapped in an
    # array: trailing content accepted by one wrapper is a syntax error, or a second element, in the other.
    wrapped_json = concat(lit('{"objects":'), marked_json, lit(',"end_of_body":true}'))
    wrapper_schema = build_schema(
        objects=ArrayType(object_type), end_of_body=BooleanType(), fault=StringType()
    )
    passthrough_cols = files.drop("body").columns
    # Expand the struct with a generator so the validation below does not parse each document again.
    parsed = files.select(
        *passthrough_cols,
        _trim_body().startswith("{").alias("is_single"),
        (json_array_length(_wrap_in_brackets(_body_as_array())) == 1).alias(
            "stands_alone"
        ),
        inline(array(from_json(wrapped_json, wrapper_schema, _PARSER_OPTIONS))),
    )
    is_valid = (
        col("end_of_body")
        & col("stands_alone")
        & col("fault").isNull()
        & (~col("is_single") | (size("objects") == 1))
        & (size(array_compact("objects")) == size("objects"))
    )
    return parsed.select(
        *passthrough_cols, when(is_valid, col("objects")).alias("objects")
    )


def _explode_objects(files: DataFrame, object_type: DataType) -> DataFrame:
    return (
        _parse_bodies(files, object_type)
        .withColumn("object", explode("objects"))
        .drop("objects")
    )


def parse_valid_objects(files: DataFrame) -> DataFrame:
    """Return each ``object`` in the valid documents as a variant. The session must allow duplicate variant keys."""
    parsed = _parse_bodies(
        files.select("body", _body_as_array().alias("document")),
        build_schema(unread=StringType()),
    )
    objects = when(col("objects").isNotNull(), from_json("document", "array<variant>"))
    return parsed.select(explode(objects).alias("object"))


def _extract_typed_field(key: str, data_type: DataType) -> Column:
    value = col("object")[_STRING_MARKER + key]
    if isinstance(data_type, NumericType):
        return value.try_cast(data_type)
    string_value = when(value.startswith(_STRING_MARKER), substr(value, lit(2)))
    raw_json = replace(value, lit(f'"{_STRING_MARKER}'), lit('"'))
    if isinstance(data_type, StringType):
        return string_value.otherwise(raw_json)
    return coalesce(string_value.cast("variant"), try_parse_json(raw_json)).try_cast(
        data_type
    )


def parse_with_schema(files: DataFrame, schema: StructType = RAW_ORDERS) -> DataFrame:
    """Parse each ``body`` into one row per object with the columns of ``schema``, matching keys by exact name.

    Missing keys yield null. A numeric column is also null if its value is a string, has the wrong numeric
    type or is out of range; the object's other values are unaffected. Duplicate keys keep their last value.
    """
    objects = _explode_objects(
        files,
        build_schema(**{_STRING_MARKER + name: StringType() for name in schema.names}),
    )
    typed_cols = (
        _extract_typed_field(field.name, field.dataType).alias(field.name)
        for field in schema
    )
    return objects.select(*objects.drop("object").columns, *typed_cols)


def _deduplicate_keys(fields: Column) -> Column:
    keys = reverse(map_keys(fields))
    values = reverse(map_values(fields))
    unique_keys = array_distinct(keys)
    last_values = transform(
        unique_keys,
        lambda key: element_at(values, array_position(keys, key).cast("int")),
    )
    return when(size(unique_keys) == size(fields), fields).otherwise(
        map_from_arrays(unique_keys, last_values)
    )


def _infer_json_type(value: Column) -> Column:
    """Infer a value's type from its syntax: bigint, double, boolean, string, array or struct; null for a JSON null."""
    return (
        when(value.startswith(_STRING_MARKER), "string")
        .when(value.startswith("{"), "struct")
        .when(value.startswith("["), "array")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike(r"\A-?[0-9]+\z"), "bigint")
        .when(value.isNotNull(), "double")
    )


def count_fields(files: DataFrame) -> DataFrame:
    """Count each top-level key's occurrences (``entries``) by type (``kind``) and by all columns except ``body``.

    ``objects`` counts each object under exactly one key (a null key for empty objects), so that the
    total object count does not need a second scan. The result is checkpointed.
    """
    objects = _explode_objects(files, MapType(StringType(), StringType()))
    group_cols = objects.drop("object").columns
    entry = posexplode_outer(_deduplicate_keys(col("object"))).alias(
        "place", "key", "value"
    )
    return checkpoint(
        objects.select(*group_cols, entry)
        .groupBy(
            *group_cols,
            substr("key", lit(2)).alias("field_name"),
            _infer_json_type(col("value")).alias("kind"),
        )
        .agg(
            count(lit(1)).alias("entries"),
            count_if(coalesce("place", lit(0)) == 0).alias("objects"),
        )
    )


def build_field_aggregates() -> list[Column]:
    """Return the per-key ``data_type`` and ``filled_count`` aggregates for the output of :func:`count_fields`.

    A mix of bigint and double widens to double. Any other mix, or an all-null key, falls back to string.
    """
    value_type = col("kind")
    data_type = (
        when(F.min(value_type) == F.max(value_type), F.max(value_type))
        .when(bool_and(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    non_null_count = F.sum(when(value_type.isNotNull(), col("entries")).otherwise(0))
    return [data_type.alias("data_type"), non_null_count.alias("filled_count")]


def describe_fields(files: DataFrame) -> DataFrame:
    """Return each top-level key with its inferred type, its non-null count and the total object count."""
    counts = count_fields(files.select("body"))
    field_stats = (
        counts.filter(col("field_name").isNotNull())
        .groupBy("field_name")
        .agg(*build_field_aggregates())
    )
    return field_stats.withColumn("object_count", counts.agg(F.sum("objects")).scalar())
