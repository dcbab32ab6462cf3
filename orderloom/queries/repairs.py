"""Queries that repair the issues found by the data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.dates import parse_date
from orderloom.operators.totals import aggregate_sales
from orderloom.plans.bronze import load_bronze
from orderloom.plans.lake import Lake
from orderloom.quality.repairs import (
    fill_labels,
    realign_columns,
    repair_dates,
    standardise_labels,
)
from orderloom.queries.sql_parts import (
    BOOKED_SALES,
    REQUIRED_NOT_NULL,
    CSV_FIELDS,
    ORDER,
    RECEIVED_DAY,
    SALES_AGGREGATES,
    csv_orders_sql,
    parse_date_sql,
    label_mapping_sql,
)
from orderloom.schemas import ORDER_COLUMNS, REQUIRED_COLUMNS
from orderloom.sources.archive import parse_data_lines
from orderloom.sources.datasets import read_booked_sales, load


def csv_header_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files into bronze, mapping columns by header name so that reordered columns stay aligned."""
    lake = Lake.scratch(spark)
    load_bronze(
        parse_data_lines(realign_columns(load(spark, data_dir, "order_csv_lines"))),
        lake.bronze,
    )
    return lake.bronze.read()


_FIELDS_BY_HEADER = f"""(
    SELECT * REPLACE (CASE WHEN list_has_all(names, {list(REQUIRED_COLUMNS)})
                           THEN [f[list_position(names, name)] FOR name IN {list(ORDER_COLUMNS)}] ELSE f END AS f)
    FROM {CSV_FIELDS}
    LEFT JOIN (SELECT file_id, [trim(name, ' ') FOR name IN string_split(lower(line_text), ',')] AS names
               FROM order_csv_lines WHERE line_no = 1) USING (file_id))"""
CSV_HEADER_INGEST_UNSTAMPED_SQL = (
    f"SELECT {ORDER} FROM {csv_orders_sql(_FIELDS_BY_HEADER)} WHERE {REQUIRED_NOT_NULL}"
)


def order_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return feed rows with an unparseable order date, along with the most likely intended date, if any."""
    repaired_df = repair_dates(load(spark, data_dir, "order_feed")).filter(
        col("date_as_sent").isNotNull()
    )
    repaired_date = parse_date(col("order_date")).alias("repaired_date")
    return repaired_df.select("order_id", "received_at", "date_as_sent", repaired_date)


_FALLBACK_DATE_REGEXES = {
    "%Y-%m-%d": r"\d{4}-\d\d?-\d\d?",
    "%Y-%m-%d %H:%M:%S": r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d",
    "%Y%m%d": r"\d{8}",
    "%d.%m.%Y": r"\d\d\.\d\d\.\d{4}",
    "%d/%m/%Y": r"\d\d/\d\d/\d{4}",
    "%m/%d/%Y": r"\d\d/\d\d/\d{4}",
}
_DATE_CANDIDATE_EXPRS = ", ".join(
    parse_date_sql("trim(order_date, ' ')", regex, date_format)
    for date_format, regex in _FALLBACK_DATE_REGEXES.items()
)
ORDER_DATE_REPAIR_SQL = f"""
SELECT order_id, received_at, order_date AS date_as_sent,
       list_max([reading FOR reading IN [{_DATE_CANDIDATE_EXPRS}] IF reading <= {RECEIVED_DAY}]) AS repaired_date
FROM order_feed WHERE order_date IS NOT NULL AND {parse_date_sql("order_date")} IS NULL"""


def missing_label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing product names, categories and regions from booked orders with the same product or customer."""
    return fill_labels(load(spark, data_dir, "booked_orders"))


_LABEL_JOIN_CONDITIONS = {
    "product_name": "t.product_id = o.product_id",
    "category": "t.product_id = o.product_id",
    "region": "t.customer_id = o.customer_id AND t.customer_id <> 'AC-WALKIN'",
}
_FILLED_LABEL_EXPRS = ", ".join(
    f"""coalesce(nullif({label}, ''), (SELECT {label} FROM booked_orders t WHERE {join_condition} AND {label} <> ''
                                       GROUP BY {label} ORDER BY count(*) DESC, {label} LIMIT 1), {label}) AS {label}"""
    for label, join_condition in _LABEL_JOIN_CONDITIONS.items()
)
_MISSING_LABEL_EXPRS = ", ".join(
    f"CASE WHEN coalesce(o.{label}, '') = '' THEN '{label}' END"
    for label in _LABEL_JOIN_CONDITIONS
)
MISSING_LABEL_REPAIR_SQL = f"""
SELECT * REPLACE ({_FILLED_LABEL_EXPRS}), concat_ws(',', {_MISSING_LABEL_EXPRS}) AS missing_labels FROM booked_orders o"""


def standardised_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate booked orders by category and region after standardising label spellings."""
    sales_df = read_booked_sales(spark, data_dir).select(
        "order_id", "category", "region", "net_revenue"
    )
    return aggregate_sales(
        standardise_labels(sales_df).drop("order_id"), "category", "region"
    )


STANDARDISED_TOTALS_SQL = f"""
WITH spelt AS ({label_mapping_sql("booked_orders")})
SELECT c.clean_label AS category, r.clean_label AS region, {SALES_AGGREGATES}
FROM {BOOKED_SALES} s
LEFT JOIN spelt c ON c.field = 'category' AND c.raw_label = s.category
LEFT JOIN spelt r ON r.field = 'region' AND r.raw_label = s.region
GROUP BY c.clean_label, r.clean_label"""
