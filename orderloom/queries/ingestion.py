"""Ingestion of source files and feeds into bronze.

Each load adds the current timestamp to its rows, which SQL cannot reproduce. The ``*_UNSTAMPED_SQL``
constants define the expected results without ``ingestion_timestamp``.
"""

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit
from pyspark.sql.types import IntegerType, NumericType, StructType, TimestampType

from orderloom.plans.bronze import (
    build_file_validation_report,
    ingest_csv,
    ingest_json,
    ingest_valid_files,
    ingest_with_quarantine,
    load_bronze,
)
from orderloom.plans.lake import Lake
from orderloom.queries.sql_parts import (
    REQUIRED_NOT_NULL,
    CSV_FIELDS,
    CSV_ORDERS,
    JSON_ENTRIES,
    JSON_OBJECTS,
    JSON_ORDERS,
    JSON_TYPE,
    ORDER,
    parse_date_sql,
)
from orderloom.schemas import (
    ACCOUNTING_ORDERS,
    BRONZE_BY_FILE,
    RAW_ORDERS,
    REQUIRED_COLUMNS,
    build_schema,
)
from orderloom.sources.archive import restore_csv_files, restore_json_files
from orderloom.sources.csv_files import read_csv
from orderloom.sources.datasets import load
from orderloom.sources.json_files import describe_fields, read_json_files
from orderloom.sources.json_inference import (
    as_flag,
    as_number,
    as_text,
    as_texts,
    load_with_inferred_schema,
    value_at,
)
from orderloom.sources.tables import Table
from orderloom.workspace import new_scratch_path


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order CSV files into bronze with an ingestion timestamp, dropping rows with null required columns."""
    lake = Lake.scratch(spark)
    restore_csv_files(load(spark, data_dir, "order_csv_lines"), lake.csv_landing)
    ingest_csv(lake)
    return lake.bronze.read()


BRONZE_INGEST_UNSTAMPED_SQL = (
    f"SELECT {ORDER} FROM {CSV_ORDERS} WHERE {REQUIRED_NOT_NULL}"
)


def csv_custom_schema(
    spark: SparkSession, data_dir: str, schema: StructType = ACCOUNTING_ORDERS
) -> DataFrame:
    """Read the order CSV files with the given schema, which by default uses date and decimal types."""
    csv_dir = new_scratch_path(spark, "csv")
    restore_csv_files(load(spark, data_dir, "order_csv_lines"), csv_dir)
    return read_csv(spark, csv_dir, schema)


CSV_CUSTOM_SCHEMA_SQL = rf"""
SELECT f[1] AS order_id, {parse_date_sql("f[2]")} AS order_date, f[3] AS customer_id, f[4] AS product_id,
       f[5] AS product_name, f[6] AS category,
       CASE WHEN regexp_full_match(f[7], '[+-]?\d+') THEN try_cast(f[7] AS BIGINT) END AS quantity,
       try_cast(f[8] AS DECIMAL(12, 2)) AS unit_price, try_cast(f[9] AS DECIMAL(5, 2)) AS discount,
       f[10] AS region
FROM {CSV_FIELDS}"""


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines into bronze and return quarantined rows with their source location and null columns."""
    lake = Lake.scratch(spark)
    ingest_with_quarantine(lake, load(spark, data_dir, "order_csv_lines"))
    return lake.quarantine.read().drop("file_name")


_NULL_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL THEN '{name}' END" for name in REQUIRED_COLUMNS
)
CSV_QUARANTINE_SQL = f"""
SELECT file_id, line_no, line_text, concat_ws(',', {_NULL_COLUMN_EXPRS}) AS null_columns
FROM {CSV_ORDERS} WHERE NOT ({REQUIRED_NOT_NULL})"""


def bronze_delivery_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate CSV files before loading into bronze, reject failing files entirely, and return a per-file report."""
    lake = Lake.scratch(spark, bronze_schema=BRONZE_BY_FILE)
    ingest_valid_files(lake, load(spark, data_dir, "order_csv_lines"))
    return build_file_validation_report(lake)


BRONZE_DELIVERY_GATE_SQL = f"""
SELECT file_id, count(line_no) AS data_lines,
       count({parse_date_sql("order_date")}) FILTER ({REQUIRED_NOT_NULL}) AS sound_lines,
       sound_lines > 0 AND sound_lines >= 0.9 * data_lines AS accepted,
       if(accepted, count(*) FILTER ({REQUIRED_NOT_NULL}), 0) AS stored_rows
FROM (SELECT DISTINCT file_id FROM order_csv_lines) LEFT JOIN {CSV_ORDERS} USING (file_id) GROUP BY file_id"""


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the multi-line JSON order files into bronze, skipping malformed files."""
    lake = Lake.scratch(spark)
    restore_json_files(load(spark, data_dir, "order_json_files"), lake.json_landing)
    ingest_json(lake)
    return lake.bronze.read()


JSON_INGEST_UNSTAMPED_SQL = (
    f"SELECT {ORDER} FROM {JSON_ORDERS} WHERE {REQUIRED_NOT_NULL}"
)


def json_inferred_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON order files with an inferred schema and return the orders with their extra fields."""
    lake = Lake.scratch(spark)
    restore_json_files(load(spark, data_dir, "order_json_files"), lake.json_landing)
    inferred_df = load_with_inferred_schema(
        read_json_files(spark, lake.json_landing), new_scratch_path(spark, "inferred")
    ).read()
    get_value = partial(value_at, inferred_df)
    converters = {
        field.name: as_number if isinstance(field.dataType, NumericType) else as_text
        for field in RAW_ORDERS
    }
    return inferred_df.select(
        *(convert(get_value(name)).alias(name) for name, convert in converters.items()),
        as_text(get_value("shipping", "method")).alias("shipping_method"),
        as_number(get_value("shipping", "days")).alias("shipping_days"),
        array_join(as_texts(get_value("tags")), ",").alias("tags"),
        as_flag(get_value("gift")).alias("gift"),
        as_number(get_value("points")).alias("points"),
        as_text(get_value("coupon")).alias("coupon"),
    )


def _json_number(path: str) -> str:
    return rf"try_cast(regexp_extract(o ->> '$.{path}', '^[-+.\deE]+$') AS DOUBLE)"


JSON_INFERRED_INGEST_SQL = f"""
SELECT o ->> 'order_id' AS order_id, o ->> 'order_date' AS order_date, o ->> 'customer_id' AS customer_id,
       o ->> 'product_id' AS product_id, o ->> 'product_name' AS product_name, o ->> 'category' AS category,
       {_json_number("quantity")} AS quantity, {_json_number("unit_price")} AS unit_price,
       {_json_number("discount")} AS discount, o ->> 'region' AS region,
       o ->> '$.shipping.method' AS shipping_method, {_json_number("shipping.days")} AS shipping_days,
       CASE WHEN json_type(o, 'tags') = 'ARRAY' THEN coalesce(array_to_string(
           [json_extract_string(tag, '$') FOR tag IN json_extract(o, '$.tags[*]') IF json_type(tag) = 'VARCHAR'], ','
       ), '') END AS tags,
       CASE WHEN json_type(o, 'gift') = 'BOOLEAN' THEN (o ->> 'gift') = 'true' END AS gift,
       {_json_number("points")} AS points, o ->> 'coupon' AS coupon
FROM {JSON_OBJECTS}"""


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the JSON order files and report each field's type and non-null count."""
    json_dir = new_scratch_path(spark, "json")
    restore_json_files(load(spark, data_dir, "order_json_files"), json_dir)
    return describe_fields(read_json_files(spark, json_dir))


JSON_SCHEMA_INFERENCE_SQL = f"""
SELECT field_name, {JSON_TYPE} AS data_type, count(kind) AS filled_count,
       (SELECT count(*) FROM {JSON_OBJECTS}) AS object_count
FROM {JSON_ENTRIES} GROUP BY field_name"""


def bronze_append(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Write feed rows received before ``cutoff`` to bronze, then append the rest as a second load."""
    schema = build_schema(
        RAW_ORDERS, load_no=IntegerType(), ingestion_timestamp=TimestampType()
    )
    bronze = Table(spark, new_scratch_path(spark, "bronze"), schema)
    feed = load(spark, data_dir, "order_feed")
    is_before_cutoff = col("received_at") < cutoff
    load_bronze(
        feed.filter(is_before_cutoff).withColumn("load_no", lit(1)), bronze, "overwrite"
    )
    load_bronze(
        feed.filter(~is_before_cutoff).withColumn("load_no", lit(2)), bronze, "append"
    )
    return bronze.read()


BRONZE_APPEND_UNSTAMPED_SQL = f"""
SELECT {ORDER}, CASE WHEN received_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 1 ELSE 2 END AS load_no
FROM order_feed WHERE {REQUIRED_NOT_NULL}"""
