"""Detects volume anomalies, schema drift and distribution drift that row-level checks cannot catch."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    dayofweek,
    explode,
    greatest,
    lag,
    lit,
    percentile,
    sequence,
    struct,
    when,
)

from orderloom.functions.dates import utc_date, utc_month
from orderloom.operators.joins import null_safe_join
from orderloom.sources.json_files import count_fields, build_field_aggregates
from orderloom.workspace import checkpoint

_WEEKS_OF_HISTORY = 4
_VOLATILITY_WINDOW_DAYS = 56

# Inclusive upper bounds of the bins for each numeric column; larger values go into an overflow bin.
NUMBER_BINS = {
    "quantity": (1, 2, 3, 5, 10, 20),
    "unit_price": (5, 10, 20, 50, 100, 200),
    "discount": (0, 0.1, 0.25),
}
_CATEGORICAL_COLUMNS = ("category", "region")


def detect_volume_anomalies(
    channels: Mapping[str, DataFrame], factor: float = 2.0
) -> DataFrame:
    """Compare each channel's row count per UTC day of ``received_at`` with its baseline for that weekday.

    The baseline is the median of the previous four weeks, so one anomaly does not mask the next. Each channel is
    reported daily from its own first day to the last day of any channel. The status is ``silent`` on a day with
    no rows, ``low`` or ``high`` if the count deviates by more than ``factor``, and ``new`` without enough history.

    Bursty channels often exceed that threshold, so a day is also ``ok`` if its deviation is within twice the
    75th percentile of the channel's absolute week-over-week changes in the previous eight weeks.
    """
    day = col("received_day")
    row_count = col("row_count")
    baseline_count = col("usual_rows")
    arrivals = (
        channel_df.select(
            lit(name).alias("channel"),
            utc_date(col("received_at")).alias("received_day"),
        )
        for name, channel_df in channels.items()
    )
    daily_counts = checkpoint(
        reduce(DataFrame.union, arrivals).groupBy("channel", day).count()
    )
    first_days = daily_counts.groupBy("channel").agg(F.min(day).alias("first_day"))
    date_spine = first_days.withColumn(
        "last_day", daily_counts.agg(F.max(day)).scalar()
    ).select(
        "channel", explode(sequence("first_day", "last_day")).alias("received_day")
    )
    series = date_spine.join(daily_counts, ["channel", "received_day"], "left").select(
        "channel", day, coalesce("count", lit(0)).alias("row_count")
    )
    weekday_window = (
        Window.partitionBy("channel", dayofweek(day))
        .orderBy(day)
        .rowsBetween(-_WEEKS_OF_HISTORY, -1)
    )
    has_history = count(row_count).over(weekday_window) == _WEEKS_OF_HISTORY
    channel_window = Window.partitionBy("channel").orderBy(day)
    series = series.withColumn(
        "swing", F.abs(row_count - lag(row_count, 7).over(channel_window))
    )
    tolerance = 2 * percentile("swing", 0.75).over(
        channel_window.rowsBetween(-_VOLATILITY_WINDOW_DAYS, -1)
    )
    status = (
        when(baseline_count.isNull(), "new")
        .when(F.abs(row_count - baseline_count) <= tolerance, "ok")
        .when((row_count == 0) & (baseline_count > 0), "silent")
        .when(row_count * factor < baseline_count, "low")
        .when(row_count > baseline_count * factor, "high")
        .otherwise("ok")
    )
    median = when(has_history, percentile(row_count, 0.5).over(weekday_window))
    return (
        series.withColumn("usual_rows", median)
        .withColumn("status", status)
        .drop("swing")
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Compare the fields of the JSON ``files`` received in each UTC month with those of the previous month.

    ``change`` is ``added``, ``dropped``, ``retyped`` or ``none``. ``filled_share`` is the fraction of the
    month's objects in which the field is populated.
    """
    counts = count_fields(
        files.select(utc_month(col("received_at")).alias("month"), "body")
    )
    fields = (
        counts.filter(col("field_name").isNotNull())
        .groupBy("month", "field_name")
        .agg(*build_field_aggregates())
    )
    previous_fields = fields.select(add_months("month", 1), "field_name", "data_type")
    joined = fields.join(
        previous_fields.toDF("month", "field_name", "earlier_type"),
        ["month", "field_name"],
        "full",
    )
    new_type = col("data_type")
    old_type = col("earlier_type")
    change = (
        when(old_type.isNull(), "added")
        .when(new_type.isNull(), "dropped")
        .when(new_type != old_type, "retyped")
    )
    return joined.join(
        counts.groupBy("month").agg(F.sum("objects").alias("objects")), "month"
    ).select(
        "month",
        "field_name",
        new_type,
        old_type,
        change.otherwise("none").alias("change"),
        (coalesce("filled_count", lit(0)) / col("objects")).alias("filled_share"),
    )


def _bin_column(name: str) -> Column:
    if name not in NUMBER_BINS:
        return col(name)
    bins = (
        when(col(name) <= upper_bound, f"up to {upper_bound}")
        for upper_bound in NUMBER_BINS[name]
    )
    return coalesce(*bins, lit("more")).alias(name)


def _compute_bin_shares(orders: DataFrame, *period_keys: str) -> DataFrame:
    """Return the ``share`` of ``orders`` in each bin, per period and column."""
    columns = [*NUMBER_BINS, *_CATEGORICAL_COLUMNS]
    binned = orders.select(*period_keys, *map(_bin_column, columns)).unpivot(
        list(period_keys), columns, "column_name", "bin"
    )
    counts = binned.groupBy(*period_keys, "column_name", "bin").count()
    totals = counts.groupBy(*period_keys, "column_name").agg(
        F.sum("count").alias("order_count")
    )
    return counts.join(totals, [*period_keys, "column_name"]).withColumn(
        "share", col("count") / col("order_count")
    )


def measure_value_drift(orders: DataFrame, baseline: DataFrame) -> DataFrame:
    """Measure the distribution drift of cleaned ``orders`` from ``baseline``, per column and UTC arrival month.

    ``distance`` is the total variation distance, from 0 to 1: the share of orders that would have to change bin
    for the distributions to match. ``rising_bin`` is the value or range whose share grew most.
    """
    monthly_shares = _compute_bin_shares(
        orders.withColumn("month", utc_month(col("received_at"))), "month"
    )
    baseline_shares = _compute_bin_shares(baseline).select(
        "column_name", "bin", col("share").alias("usual_share")
    )
    share_delta = col("share") - coalesce("usual_share", lit(0.0))
    joined = null_safe_join(
        monthly_shares, baseline_shares, ["column_name", "bin"], "left"
    )
    return joined.groupBy("month", "column_name", "order_count").agg(
        F.sum(greatest(share_delta, lit(0.0))).alias("distance"),
        F.max(struct(share_delta.alias("gain"), "bin"))["bin"].alias("rising_bin"),
    )
