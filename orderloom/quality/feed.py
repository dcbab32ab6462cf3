"""Checks on the raw order feed: rule violations, losses between layers, conflicts and lateness."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnan,
    lit,
    struct,
    when,
)

from orderloom.functions.columns import all_not_null, all_of, concat_matching_names
from orderloom.functions.dates import parse_date, utc_date
from orderloom.operators.cleaning import has_positive_amounts, validate_not_null
from orderloom.operators.dedup import top_n_per_key, latest_versions
from orderloom.operators.enrich import add_date_parts
from orderloom.operators.skew import HotKeys, with_group_aggregates
from orderloom.schemas import MONTH_COLUMNS, ORDER_COLUMNS, REQUIRED_COLUMNS

# The greatest lag in days of each band; anything beyond the last is "later".
LAG_BANDS = {"early": -1, "same_day": 0, "week": 7, "month": 30}


def _with_received_day(feed: DataFrame) -> DataFrame:
    return feed.withColumn("received_day", utc_date(col("received_at")))


def _quality_rules() -> dict[str, Column]:
    """Return the condition under which a row breaks each rule. NaN compares above every number."""
    has_labels = all_of(
        coalesce(label, lit("")) != ""
        for label in ("product_name", "category", "region")
    )
    return {
        "missing_required": ~all_not_null(REQUIRED_COLUMNS),
        "bad_date": col("order_date").isNotNull() & col("order_day").isNull(),
        "future_date": col("order_day") > col("received_day"),
        "bad_quantity": col("quantity") <= 0,
        "bad_price": (col("unit_price") <= 0) | isnan("unit_price"),
        "bad_discount": ~col("discount").between(0, 1),
        "missing_label": ~has_labels,
    }


def count_daily_rule_failures(feed: DataFrame) -> DataFrame:
    """Return per UTC arrival day and rule how many rows break it. All rules share one scan."""
    rules = _quality_rules()
    failed_rows = (count_if(broken).alias(rule) for rule, broken in rules.items())
    days = (
        _with_received_day(feed)
        .withColumn("order_day", parse_date(col("order_date")))
        .groupBy("received_day")
        .agg(count(lit(1)).alias("checked_rows"), *failed_rows)
    )
    failures = days.unpivot(
        ["received_day", "checked_rows"], list(rules), "rule", "failed_rows"
    )
    share = col("failed_rows") / col("checked_rows")
    return failures.select(
        "received_day",
        "rule",
        "checked_rows",
        "failed_rows",
        share.alias("failed_share"),
    )


def reconcile_layers(feed: DataFrame) -> DataFrame:
    """Return per UTC arrival day what becomes of the raw rows on their way to silver.

    Each row lacks a required value, has no positive amounts, brings a new order or repeats one.
    """
    rows = _with_received_day(feed)
    is_complete = all_not_null(REQUIRED_COLUMNS)
    is_valid = is_complete & has_positive_amounts()
    days = rows.groupBy("received_day").agg(
        count(lit(1)).alias("raw_rows"),
        count_if(~is_complete).alias("missing_required"),
        count_if(is_complete & ~has_positive_amounts()).alias("non_positive"),
        count_if(is_valid).alias("valid_rows"),
    )
    first_seen = (
        rows.filter(is_valid)
        .groupBy("order_id")
        .agg(F.min("received_day").alias("received_day"))
    )
    new_orders = coalesce("count", lit(0))
    return days.join(
        first_seen.groupBy("received_day").count(), "received_day", "left"
    ).select(
        "received_day",
        "raw_rows",
        "missing_required",
        "non_positive",
        (col("valid_rows") - new_orders).alias("repeated_rows"),
        new_orders.alias("new_orders"),
    )


def find_conflicting_orders(feed: DataFrame) -> DataFrame:
    """Return the orders that came in more than one version, and the columns in which those differ."""

    def varies(name: str) -> Column:
        is_sometimes_null = count(name).between(1, count(lit(1)) - 1)
        return is_sometimes_null | (F.min(name) != F.max(name))

    rows = validate_not_null(feed, ["order_id"]).select(*ORDER_COLUMNS)
    # Most orders come once. They are dropped right after the shuffle, before any column is compared.
    repeated = with_group_aggregates(
        rows, HotKeys.find(rows, ["order_id"]), copies=count(lit(1))
    ).filter("copies > 1")
    versions = repeated.groupBy(*rows.columns).count()
    orders = versions.groupBy("order_id").agg(
        F.sum("count").alias("row_count"),
        count(lit(1)).alias("version_count"),
        concat_matching_names({name: varies(name) for name in ORDER_COLUMNS[1:]}).alias(
            "differing_columns"
        ),
    )
    return orders.filter(col("version_count") > 1)


def profile_arrival_lags(feed: DataFrame) -> DataFrame:
    """Return per order month how many orders first arrived how long after their date, in :data:`LAG_BANDS`."""
    arrivals = feed.select(
        "order_id", parse_date(col("order_date")).alias("order_date"), "received_at"
    )
    usable = validate_not_null(arrivals, ["order_id", "order_date"])
    first = top_n_per_key(usable, ["order_id"], ["received_at", "order_date"])
    lag = datediff(utc_date(col("received_at")), "order_date")
    band = coalesce(
        *(when(lag <= limit, name) for name, limit in LAG_BANDS.items()), lit("later")
    )
    bands = (
        add_date_parts(first)
        .groupBy(*MONTH_COLUMNS, band.alias("lag_band"))
        .agg(count(lit(1)).alias("order_count"), F.max(lag).alias("max_lag_days"))
    )
    month_orders = F.sum("order_count").over(Window.partitionBy(*MONTH_COLUMNS))
    return bands.withColumn("share", col("order_count") / month_orders)


def reconcile_with_partner(feed: DataFrame, partner: DataFrame) -> DataFrame:
    """Compare each order's latest quantity and price in two feeds that both have the house layout."""

    def latest(rows: DataFrame, side: str) -> DataFrame:
        amounts = validate_not_null(rows, ["order_id"]).select(
            "order_id", "quantity", "unit_price", "received_at"
        )
        return latest_versions(amounts).select(
            "order_id", struct("quantity", "unit_price").alias(side)
        )

    ours, theirs = col("feed"), col("partner")
    status = (
        when(theirs.isNull(), "feed_only")
        .when(ours.isNull(), "partner_only")
        .when(ours == theirs, "equal")
        .otherwise("different")
    )
    return (
        latest(feed, "feed")
        .join(latest(partner, "partner"), "order_id", "full")
        .select(
            "order_id",
            status.alias("status"),
            ours["quantity"].alias("feed_quantity"),
            theirs["quantity"].alias("partner_quantity"),
            ours["unit_price"].alias("feed_price"),
            theirs["unit_price"].alias("partner_price"),
        )
    )
