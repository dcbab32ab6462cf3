"""Repairs for misaligned columns, unparseable dates, and missing or inconsistent labels.

Each returns its input with the invalid values corrected, so it can run upstream of any job.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    desc,
    get,
    lit,
    transform,
    trim,
    when,
)

from orderloom.functions.columns import all_of, concat_matching_names
from orderloom.functions.dates import parse_date, utc_date
from orderloom.functions.text import empty_to_null
from orderloom.operators.cleaning import filter_known_customer_orders, validate_not_null
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import lookup_join
from orderloom.quality.values import build_label_mapping
from orderloom.schemas import ORDER_COLUMNS, REQUIRED_COLUMNS
from orderloom.sources.csv_files import parse_header_names, split_raw_fields

# Date formats that upstream sources send by mistake.
FALLBACK_DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy-MM-dd HH:mm:ss",
    "yyyyMMdd",
    "dd.MM.yyyy",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
)


def realign_columns(lines: DataFrame) -> DataFrame:
    """Reorder the fields of numbered CSV ``lines`` to match the canonical schema, using each file's header.

    Unknown columns are dropped and missing ones are left empty. A header that lacks any required
    column is not trusted, and its file is left unchanged.
    """
    names = parse_header_names(col("line_text"))
    has_required = all_of(array_contains(names, name) for name in REQUIRED_COLUMNS)
    is_aligned = F.slice(names, 1, len(ORDER_COLUMNS)) == lit(list(ORDER_COLUMNS))
    positions = transform(
        lit(list(ORDER_COLUMNS)),
        lambda name: array_position(names, name).cast("int") - 1,
    )
    layouts = lines.filter((col("line_no") == 1) & has_required & ~is_aligned).select(
        "file_id", positions.alias("places")
    )

    needs_realignment = col("places").isNotNull() & (col("line_text") != "")
    split_lines = lookup_join(lines, layouts, ["file_id"], "left").withColumn(
        "fields", when(needs_realignment, split_raw_fields(col("line_text")))
    )
    realigned = array_join(
        transform("places", lambda position: get("fields", position)),
        ",",
        null_replacement="",
    )
    line_text = when(col("fields").isNotNull(), realigned).otherwise(col("line_text"))
    return split_lines.withColumn("line_text", line_text).drop("places", "fields")


def repair_dates(
    feed: DataFrame, formats: Sequence[str] = FALLBACK_DATE_FORMATS
) -> DataFrame:
    """Convert order dates that match one of ``formats`` to ``yyyy-MM-dd``.

    An order cannot arrive before it is placed, so ambiguous dates such as 03/04 resolve to the latest
    candidate on or before the arrival date. ``date_as_sent`` preserves the raw value of every date that
    failed the default parse, whether or not it could be repaired.
    """
    raw_date = col("order_date")
    arrival_date = utc_date(col("received_at"))
    candidates = array(*(parse_date(trim(raw_date), pattern) for pattern in formats))
    latest_candidate = array_max(
        F.filter(candidates, lambda candidate: candidate <= arrival_date)
    )
    flagged = feed.withColumn(
        "date_as_sent", when(parse_date(raw_date).isNull(), raw_date)
    )
    repaired_date = when(
        col("date_as_sent").isNotNull(), latest_candidate.cast("string")
    )
    return flagged.withColumn("order_date", coalesce(repaired_date, raw_date))


def standardise_labels(
    orders: DataFrame, fields: Sequence[str] = ("category", "region")
) -> DataFrame:
    """Replace every label in ``fields`` with its most frequent spelling in ``orders``; blank labels become null."""
    label_mapping = build_label_mapping(orders, fields)
    for field in fields:
        field_mapping = label_mapping.filter(col("field") == field).select(
            col("raw_label").alias(field), "clean_label"
        )
        mapped = lookup_join(orders, field_mapping, [field], "left")
        orders = mapped.withColumn(field, col("clean_label")).drop("clean_label")
    return orders


def _most_frequent_label(orders: DataFrame, key: str, label: str) -> DataFrame:
    """Return the most frequent non-empty ``label`` per ``key`` as ``usual``, breaking ties by lowest value."""
    label_counts = (
        validate_not_null(orders, [key])
        .filter(col(label) != "")
        .groupBy(key, label)
        .count()
    )
    return top_n_per_key(label_counts, [key], [desc("count"), label]).select(
        key, col(label).alias("usual")
    )


def fill_labels(orders: DataFrame) -> DataFrame:
    """Impute null or empty labels with the mode: per product for name and category, per customer for region.

    Regions are not imputed for walk-in customers. ``missing_labels`` lists the labels that an order lacked,
    whether or not they could be filled. It is empty for complete orders, which bypass the joins.
    """
    label_sources = {
        "product_name": ("product_id", orders),
        "category": ("product_id", orders),
        "region": ("customer_id", filter_known_customer_orders(orders)),
    }
    flagged = orders.withColumn(
        "missing_labels",
        concat_matching_names(
            {label: empty_to_null(label).isNull() for label in label_sources}
        ),
    )
    is_complete = col("missing_labels") == ""
    incomplete = flagged.filter(~is_complete)
    for label, (join_key, source_orders) in label_sources.items():
        joined = lookup_join(
            incomplete,
            _most_frequent_label(source_orders, join_key, label),
            [join_key],
            "left",
        )
        incomplete = joined.withColumn(
            label, coalesce(empty_to_null(label), "usual", label)
        ).drop("usual")
    return flagged.filter(is_complete).unionByName(incomplete)
