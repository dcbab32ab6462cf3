"""Test that drift detection flags injected changes and tolerates stable feeds."""

import random
from datetime import timedelta

from pyspark.sql.functions import col, dayofyear, month

from orderloom.quality.drift import (
    detect_schema_drift,
    measure_value_drift,
    detect_volume_anomalies,
)
from tests.comparing import assert_same_rows
from tests.samples import at, feed, order


def test_flags_outages_and_spikes_but_not_weekly_seasonality(spark):
    monday = at("2024-01-01T08:00")
    daily_counts = {day: 12 if day % 7 >= 5 else 4 for day in range(42)} | {
        30: 0,
        31: 1,
        32: 9,
    }
    shop_df = feed(
        spark,
        *(
            order("a", received_at=monday + timedelta(day))
            for day in daily_counts
            for _ in range(daily_counts[day])
        )
    )
    stopped_df = feed(
        spark, *(order("a", received_at=monday + timedelta(day)) for day in range(41))
    )
    alerts_df = detect_volume_anomalies(
        {"shop": shop_df, "stopped": stopped_df}
    ).filter(~col("status").isin("new", "ok"))
    expected = [
        ("shop", 30, "silent"),
        ("shop", 31, "low"),
        ("shop", 32, "high"),
        ("stopped", 41, "silent"),
    ]
    assert_same_rows(
        alerts_df.select("channel", dayofyear("received_day") - 1, "status"), expected
    )


def test_stable_bursty_channel_raises_few_alerts(spark):
    rng = random.Random(0)
    start_ts = at("2024-01-01T08:00")
    daily_counts = {
        start_ts + timedelta(day): rng.choice([0, 3, 10, 25, 60]) for day in range(200)
    }
    bursty_df = feed(
        spark,
        *(
            order("a", received_at=day)
            for day, count in daily_counts.items()
            for _ in range(count)
        )
    )
    assert (
        detect_volume_anomalies({"files": bursty_df})
        .filter(~col("status").isin("new", "ok"))
        .count()
        < 10
    )


def test_detects_added_dropped_and_retyped_fields(spark):
    files = [
        (at("2024-01-31T23:59"), '{"id": 1, "price": 2, "fax": "x"}'),
        (at("2024-02-01T00:00"), '[{"id": 2, "price": 2.5, "gift": true}, {"id": 3}]'),
    ]
    changes_df = detect_schema_drift(
        spark.createDataFrame(files, "received_at timestamp, body string")
    )
    february_df = changes_df.filter(month("month") == 2).select(
        "field_name", "change", "filled_share"
    )
    expected = [
        ("id", "none", 1.0),
        ("price", "retyped", 0.5),
        ("gift", "added", 0.5),
        ("fax", "dropped", 0.0),
    ]
    assert_same_rows(february_df, expected)


def test_drift_distance_is_fraction_of_orders_shifted_between_bins(spark):
    baseline_df = feed(spark, order("a"), order("b", region=None))
    orders_in_cents = [
        order("c", unit_price=1000.0),
        order("d", unit_price=1000.0, region=None),
    ]
    current_df = feed(
        spark,
        *orders_in_cents,
        order("e", unit_price=1000.0, region=None),
        order("f", region=None)
    )
    drift_df = (
        measure_value_drift(current_df, baseline_df)
        .filter("distance > 0")
        .select("column_name", "distance", "rising_bin")
    )
    assert_same_rows(drift_df, [("unit_price", 0.75, "more"), ("region", 0.25, None)])
