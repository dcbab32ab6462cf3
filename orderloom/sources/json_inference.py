"""Schema inference for JSON files: loads them into a table with a typed column for every key found in any file."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    schema_of_variant,
    schema_of_variant_agg,
    to_variant_object,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StringType,
    StructType,
    VariantType,
)

from orderloom.functions.columns import named
from orderloom.functions.text import DECIMAL_NUMBER_REGEX
from orderloom.operators.enrich import add_ingestion_timestamp
from orderloom.schemas import build_schema
from orderloom.sources.json_files import parse_valid_objects
from orderloom.sources.tables import Table, write_table
from orderloom.workspace import checkpoint, configured

_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, StructType):
        is_storable = (
            0 < len(data_type) == len({name.lower() for name in data_type.names})
        )
        return _to_storable_schema(data_type) if is_storable else VariantType()
    if isinstance(data_type, DecimalType) and data_type.scale:
        return DoubleType()
    return StringType() if isinstance(data_type, NullType) else data_type


def _to_storable_schema(schema: StructType) -> StructType:
    return build_schema(
        **{field.name: _to_storable_type(field.dataType) for field in schema}
    )


def _infer_common_schema(objects: DataFrame) -> StructType:
    [variant_ddl] = objects.agg(schema_of_variant_agg("object")).first()
    inferred_type = DataType.fromDDL(
        re.sub(r"(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl)
    )
    return (
        _to_storable_schema(inferred_type)
        if isinstance(inferred_type, StructType)
        else StructType()
    )


def _disambiguate_column_names(keys: list[str]) -> list[str]:
    """Append underscores to resolve case-insensitive name collisions, giving lowercase keys priority."""
    used_names = {"ingestion_timestamp", ""}
    column_names = {}
    for key in sorted(keys, reverse=True):
        column_names[key] = key
        while column_names[key].lower() in used_names:
            column_names[key] += "_"
        used_names.add(column_names[key].lower())
    return [column_names[key] for key in keys]


def load_with_inferred_schema(files: DataFrame, path: str) -> Table:
    """Overwrite the table at ``path`` with one row per object in the valid documents, adding an ingestion timestamp.

    Types are inferred from all objects, including nested ones. Mixed integers and decimals widen to double, and
    all-null keys become strings. Any other mix is stored as a variant, which preserves each value's type.
    """
    with configured(files.sparkSession, _ALLOW_DUPLICATE_KEYS_CONF):
        objects = checkpoint(parse_valid_objects(files))
    schema = _infer_common_schema(objects)
    rows = objects.select(col("object").cast(schema).alias("row")).select("row.*")
    return write_table(
        add_ingestion_timestamp(rows.toDF(*_disambiguate_column_names(schema.names))),
        path,
    )


def value_at(rows: DataFrame, key: str, *inner_keys: str) -> Column:
    """Return the value at a key path in ``rows`` as a variant, regardless of its inferred type; null if missing."""
    if key not in rows.columns:
        return lit(None).cast("variant")
    return try_variant_get(
        to_variant_object(array(named(key))), ".".join(["$[0]", *inner_keys]), "variant"
    )


def as_text(value: Column) -> Column:
    """Cast a variant to a string, formatting whole numbers as integers even if stored as doubles."""
    number = when(schema_of_variant(value) == "DOUBLE", value.try_cast("double"))
    integer_string = when(
        number % 1 == 0, number.try_cast("decimal(38,0)").cast("string")
    )
    return coalesce(integer_string, value.cast("string"))


def as_number(value: Column) -> Column:
    """Cast a variant to a double if it is a number or a numeric string; otherwise return null."""
    text = value.cast("string")
    return when(text.rlike(rf"\A{DECIMAL_NUMBER_REGEX}\z"), text.try_cast("double"))


def as_flag(value: Column) -> Column:
    """Return the value of a boolean variant, or null for any other type."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_texts(value: Column) -> Column:
    """Return the string elements of an array variant, or null for any other type."""
    string_items = F.filter(
        value.try_cast("array<variant>"),
        lambda item: schema_of_variant(item) == "STRING",
    )
    return transform(string_items, lambda item: item.cast("string"))
