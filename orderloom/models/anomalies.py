"""Computes an anomaly score for each order relative to the other orders for its product and its customer.

Each feature is scored by its surprisal (negative log-likelihood), so feature scores can be summed
and compared. Peer statistics are leave-one-out so that a single outlier cannot mask itself, and
groups with few orders are smoothed towards the global statistics.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    log,
    log1p,
    lower,
    regexp_replace,
    struct,
    try_divide,
)

from orderloom.functions.money import finite_or_null
from orderloom.operators.running import with_row_numbers
from orderloom.operators.skew import lookup_join
from orderloom.workspace import checkpoint

# The peer groups that each numeric feature is compared against. With two groups, the higher surprisal is used.
_PEER_GROUPS = {
    "quantity": ("product", "customer"),
    "price": ("product",),
    "discount": ("product", "customer"),
}
_ASPECTS = (*_PEER_GROUPS, "region")
_OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "discount",
    "region",
)

_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 1e-3
# Fallback score for invalid values, such as a NaN or a negative price.
_INVALID_VALUE_SCORE = 30.0


def _build_moment_aggregates(peer_group: str) -> dict[str, Column]:
    aggregates = {}
    for feature in (
        feature
        for feature, peer_groups in _PEER_GROUPS.items()
        if peer_group in peer_groups
    ):
        value = col(f"{feature}_value")
        prefix = f"{peer_group}_{feature}"
        aggregates |= {
            f"{prefix}_n": count(value),
            f"{prefix}_sum": F.sum(value),
            f"{prefix}_squares": F.sum(value * value),
        }
    return aggregates


def _aggregate(
    orders: DataFrame, keys: Sequence[str], aggregates: dict[str, Column]
) -> DataFrame:
    return orders.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def _compute_numeric_surprisal(
    feature: str, peer_group: str, global_stats: Row
) -> Column:
    """Return the surprisal under a Student's t-distribution fitted to the peers plus one average pseudo-order."""
    value = col(f"{feature}_value")
    prefix = f"{peer_group}_{feature}"
    global_mean, global_mean_square = global_stats[feature]
    mean = try_divide(col(f"{prefix}_sum") - value + global_mean, col(f"{prefix}_n"))
    mean_square = try_divide(
        col(f"{prefix}_squares") - value * value + global_mean_square,
        col(f"{prefix}_n"),
    )
    variance = greatest(mean_square - mean * mean, lit(_MIN_VARIANCE))
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p((value - mean) * (value - mean) / variance / _DEGREES_OF_FREEDOM)
    )


def score_anomalies(orders: DataFrame) -> DataFrame:
    """Return every order with a score per feature, their sum ``anomaly_score`` and the ``main_reason``."""
    features = orders.select(
        *_OUTPUT_COLUMNS,
        log("quantity").alias("quantity_value"),
        finite_or_null(log("unit_price")).alias("price_value"),
        finite_or_null(col("discount")).alias("discount_value"),
        regexp_replace(lower("region"), r"\h+", "").alias("area"),
    )
    value_cols = {feature: col(f"{feature}_value") for feature in _PEER_GROUPS}
    global_stats = features.agg(
        *(array(avg(v), avg(v * v)).alias(feature) for feature, v in value_cols.items())
    ).first()

    customer_area_keys = ["customer_id", "area"]
    customer_aggregates = _build_moment_aggregates("customer")
    customer_window = Window.partitionBy("customer_id")
    area_stats = _aggregate(
        features,
        customer_area_keys,
        customer_aggregates | {"area_orders": count(lit(1))},
    )
    customer_totals = {
        name: F.sum(name).over(customer_window) for name in customer_aggregates
    }
    customer_stats = area_stats.withColumns(
        customer_totals | {"home_orders": F.max("area_orders").over(customer_window)}
    )
    product_stats = _aggregate(
        features, ["product_id"], _build_moment_aggregates("product")
    )
    with_stats = lookup_join(
        lookup_join(features, customer_stats, customer_area_keys),
        product_stats,
        ["product_id"],
    )

    scores = {
        f"{feature}_score": coalesce(
            array_max(
                array(
                    *(
                        _compute_numeric_surprisal(feature, peer_group, global_stats)
                        for peer_group in peer_groups
                    )
                )
            ),
            lit(_INVALID_VALUE_SCORE),
        )
        for feature, peer_groups in _PEER_GROUPS.items()
    }
    scores["region_score"] = log(col("home_orders") / col("area_orders"))
    reasons = (
        struct(col(f"{feature}_score").alias("score"), lit(feature).alias("name"))
        for feature in _ASPECTS
    )
    return with_stats.withColumns(scores).select(
        *_OUTPUT_COLUMNS,
        *scores,
        sum(map(col, scores)).alias("anomaly_score"),
        greatest(*reasons)["name"].alias("main_reason"),
    )


def build_review_queue(orders: DataFrame) -> DataFrame:
    """Return the output of :func:`score_anomalies` with a global ``review_rank``, where 1 is the most anomalous."""
    # Sorting samples its input first, so checkpoint to avoid scoring every order twice.
    return with_row_numbers(
        checkpoint(score_anomalies(orders)),
        [desc("anomaly_score"), "order_id"],
        "review_rank",
    )
