import logging
from datetime import date

import pytest
from pyspark.sql.functions import col

import orderloom
from orderloom.functions.dates import utc_date
from orderloom.operators.inspection import RowCountObserver
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import NAN, at, feed, order, sales


def test_cleaning_keeps_only_positive_amounts_and_nan(spark):
    raw_df = feed(
        spark,
        order("sound"),
        order("voided", unit_price=NAN),
        *(order("bad quantity", quantity=quantity) for quantity in (0, -1, None)),
        *(order("bad price", unit_price=price) for price in (0.0, -3.0, None)),
    )
    assert_same_rows(
        orderloom.cast_and_clean(raw_df).select("order_id"), [("sound",), ("voided",)]
    )


def test_cleaning_fills_null_discounts_and_preserves_out_of_range_values(spark):
    raw_df = feed(
        spark,
        *(
            order(str(discount), discount=discount)
            for discount in (None, -0.5, 1.5, NAN)
        ),
    )
    assert_same_rows(
        orderloom.cast_and_clean(raw_df).select("discount"),
        [(0.0,), (-0.5,), (1.5,), (NAN,)],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_dates_become_null_without_dropping_rows(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    texts = [
        "2023-02-29",
        "2024-2-9",
        "29/02/2024",
        "2024-02-29 10:00",
        "2024-02-29\n",
        "2024",
        "0000-01-01",
        "",
        None,
    ]
    raw_df = feed(
        spark,
        order("leap", order_date="2024-02-29"),
        *(order("bad", order_date=text) for text in texts),
    )
    expected = [("leap", date(2024, 2, 29))] + [("bad", None)] * len(texts)
    assert_same_rows(
        orderloom.cast_and_clean(raw_df).select("order_id", "order_date"), expected
    )


def test_custom_date_format_is_parsed_strictly(spark):
    raw_df = feed(
        spark,
        *(
            order("a", order_date=text)
            for text in ("05.03.2024", "5.3.2024", "31.04.2024", "2024-03-05")
        ),
    )
    cleaned_df = orderloom.cast_and_clean(raw_df, "dd.MM.yyyy")
    assert_same_rows(
        cleaned_df.select("order_date"),
        [(date(2024, 3, 5),), (None,), (None,), (None,)],
    )


def test_cleaning_is_idempotent(spark):
    cleaned_df = orderloom.cast_and_clean(
        feed(spark, order("a", discount=None), order("b", order_date="?"))
    )
    assert_same_rows(orderloom.cast_and_clean(cleaned_df), cleaned_df)


def test_validate_not_null_keeps_nan_and_empty_strings(spark):
    df = spark.createDataFrame(
        [("", NAN), (None, 1.0), ("x", None)], "text string, number double"
    )
    assert_same_rows(orderloom.validate_not_null(df, ["text", "number"]), [("", NAN)])
    assert_same_rows(orderloom.validate_not_null(df, []), df)


def test_net_revenue_applies_discount_without_clamping(spark):
    raw_df = feed(
        spark,
        *(
            order("a", quantity=4, unit_price=2.5, discount=discount)
            for discount in (0.2, 1.5, None)
        ),
    )
    revenue_df = orderloom.add_revenue_columns(raw_df).select(
        "gross_revenue", "net_revenue"
    )
    assert_same_rows(revenue_df, [(10.0, 8.0), (10.0, -5.0), (10.0, None)])


def test_date_parts_are_null_for_undated_orders(spark):
    orders_df = sales(
        spark, order("a", order_date="2023-12-31"), order("b", order_date=None)
    ).select("order_date")
    assert_same_rows(
        orderloom.add_date_parts(orders_df).drop("order_date"),
        [(2023, 12, 31), (None, None, None)],
    )


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    timestamps = [
        "1969-12-31T23:59:59.999999",
        "2024-03-05T23:59:59.999999",
        "2024-03-06T00:00",
    ]
    dates_df = feed(
        spark, *(order("a", received_at=at(ts)) for ts in timestamps)
    ).select(utc_date(col("received_at")))
    assert_same_rows(dates_df, [(date.fromisoformat(ts[:10]),) for ts in timestamps])


@pytest.mark.parametrize(
    ("mapping", "expected"),
    [
        ({"a": "x", "absent": "y"}, ["x", "b", "c.d"]),
        ({"a": "b", "b": "a"}, ["b", "a", "c.d"]),
        ({"A": "x", "c.d": "e"}, ["x", "b", "e"]),
        ({}, ["a", "b", "c.d"]),
    ],
)
def test_rename_columns(spark, mapping, expected):
    renamed_df = orderloom.rename_columns(
        spark.createDataFrame([(1, 2, 3)], ["a", "b", "c.d"]), mapping
    )
    assert (renamed_df.columns, collect_rows(renamed_df)) == (expected, [(1, 2, 3)])


def test_rename_columns_rejects_duplicate_names(spark):
    with pytest.raises(ValueError, match="region"):
        orderloom.rename_columns(feed(spark), {"category": "region"})


def test_ingestion_timestamp_is_identical_for_all_rows(spark):
    df = spark.range(100, numPartitions=5)
    assert (
        orderloom.add_ingestion_timestamp(df).drop("id").dropna().distinct().count()
        == 1
    )
    replayed_df = orderloom.add_ingestion_timestamp(df, at("2020-01-02T03:04"))
    assert_same_rows(replayed_df.drop("id").distinct(), [(at("2020-01-02T03:04"),)])


def test_row_count_and_schema_are_logged(spark, caplog):
    with caplog.at_level(logging.INFO, "orderloom"):
        info = orderloom.log_dataframe_info(spark.range(7), "week")
    assert info.row_count == orderloom.get_row_count(spark.range(7)) == 7
    assert "week: 7 rows, struct<id:bigint>" in caplog.text


def test_observer_counts_rows_filtered_out_downstream(spark):
    observer = RowCountObserver(spark.range(50))
    observer.rows.filter("id < 0").groupBy("id").count().join(
        spark.range(9), "id"
    ).collect()
    assert observer.count() == 50


def test_profile_does_not_count_nan_or_empty_strings_as_null(spark):
    df = spark.createDataFrame(
        [("", NAN), (None, 1.0), (None, None)], "`a.b` string, c double"
    )
    expected = [
        ("sample", "a.b", 1, "string", 3, 2),
        ("sample", "c", 2, "double", 3, 1),
    ]
    assert_same_rows(orderloom.profile(df, "sample"), expected)
