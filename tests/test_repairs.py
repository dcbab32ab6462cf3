"""Tests for repairing column alignment, dates and labels. The malformed data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import avg, col, date_format, year

from orderloom import cast_and_clean
from orderloom.quality.repairs import (
    fill_labels,
    realign_columns,
    repair_dates,
    standardise_labels,
)
from orderloom.schemas import WALK_IN_ACCOUNT
from orderloom.sources.archive import parse_data_lines
from orderloom.sources.datasets import load
from tests.comparing import assert_same_rows
from tests.samples import HEADER, at, feed, order


def test_columns_are_realigned_by_header_unless_header_is_invalid(spark):
    long_name = 'Mug, 12\\" ' + "x" * 20_000
    files = {
        1: [HEADER, "a,2024-01-02,ann,mug,Mug,Kitchen,2,3.5,0.1,Coast"],
        2: [
            "QUANTITY, unit_price,memo,product_name,order_id,order_date,customer_id,product_id",
            f'2,3.5,gift,"{long_name}",b,2024-01-02,ann,mug',
        ],
        3: ["region,order_id", "c,2024-01-02,ann,mug,Mug,Kitchen,2,3.5,0.1,Coast"],
    }
    rows = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_id long, line_no int, line_text string"
    )
    parsed_df = parse_data_lines(realign_columns(lines_df)).select(
        "order_id", "product_name", "quantity", "region"
    )
    expected = [
        ("a", "Mug", 2, "Coast"),
        ("b", long_name.replace("\\", ""), 2, None),
        ("c", "Mug", 2, "Coast"),
    ]
    assert_same_rows(parsed_df, expected)


def test_ambiguous_date_resolves_to_latest_candidate_not_after_arrival(spark):
    cases = [
        ("03/04/2024", "2024-03-05", date(2024, 3, 4)),
        ("03/04/2024", "2024-04-03", date(2024, 4, 3)),
        ("03/04/2024", "2024-03-01", None),
        (" 2024-3-4", "2024-03-05", date(2024, 3, 4)),
        ("2024-02-30", "2024-03-05", None),
        ("2099-12-31", "2024-03-05", date(2099, 12, 31)),
    ]
    raw_df = feed(
        spark,
        *(
            order(arrival, order_date=text, received_at=at(arrival))
            for text, arrival, _ in cases
        ),
    )
    cleaned_df = cast_and_clean(repair_dates(raw_df)).select("order_id", "order_date")
    assert_same_rows(
        cleaned_df, [(arrival, expected_date) for _, arrival, expected_date in cases]
    )


@pytest.mark.parametrize("pattern", ["dd/MM/yyyy", "MM/dd/yyyy", "yyyyMMdd"])
def test_repair_recovers_nearly_all_dates_in_alternative_formats(
    spark, small_dir, pattern
):
    valid_df = cast_and_clean(load(spark, small_dir, "order_feed")).filter(
        year("order_date") == 2024
    )
    reformatted_df = valid_df.withColumns(
        {"truth": col("order_date"), "order_date": date_format("order_date", pattern)}
    )
    is_correct = col("order_date").eqNullSafe(col("truth").cast("string"))
    assert (
        repair_dates(reformatted_df).agg(avg(is_correct.cast("int"))).first()[0] > 0.99
    )


def test_labels_are_standardised_to_most_frequent_spelling_without_dropping_rows(spark):
    regions = ["Coast", "Coast", " COAST", "Côast", " ", None]
    repaired_df = standardise_labels(
        feed(spark, *(order("a", region=region) for region in regions))
    )
    assert_same_rows(
        repaired_df.groupBy("region").count(), [("Coast", 3), ("Côast", 1), (None, 2)]
    )


def test_imputes_only_missing_labels_and_skips_region_for_walk_in_customers(spark):
    anonymous = {"customer_id": WALK_IN_ACCOUNT}
    raw_df = feed(
        spark,
        order("whole"),
        order("odd one out", category="Toys", **anonymous),
        order("blank", category="", region=None),
        order("stranger", product_id=None, category=None, region="", **anonymous),
        order("no teacher", product_id=None),
    )
    expected = [
        ("whole", "Kitchen", "Coast", ""),
        ("odd one out", "Toys", "Coast", ""),
        ("blank", "Kitchen", "Coast", "category,region"),
        ("stranger", None, "", "category,region"),
        ("no teacher", "Kitchen", "Coast", ""),
    ]
    assert_same_rows(
        fill_labels(raw_df).select("order_id", "category", "region", "missing_labels"),
        expected,
    )
