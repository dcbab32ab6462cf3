"""Detects inconsistent label spellings, skewed values and price outliers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, min_by, struct

from orderloom.analytics.products import (
    PRICE_OUTLIER_FACTOR,
    flag_price_outliers,
    build_price_history,
)
from orderloom.functions.text import normalise_label
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.skew import HotKeys, with_group_aggregates
from orderloom.operators.temporal import as_of_join
from orderloom.workspace import checkpoint


def build_label_mapping(
    orders: DataFrame, fields: Sequence[str] = ("category", "region")
) -> DataFrame:
    """Map each label in ``fields`` to the most frequent spelling with the same normalised form (lowest on ties)."""
    counts = (
        orders.unpivot([], list(fields), "field", "raw_label")
        .groupBy("field", "raw_label")
        .agg(count(lit(1)).alias("row_count"))
    )
    # The checkpoint also blocks predicate pushdown, which would run the Python UDF on every order.
    labels = checkpoint(
        counts.withColumn("plain", normalise_label(col("raw_label")))
    ).filter(col("plain") != "")
    most_frequent = min_by("raw_label", struct(-col("row_count"), "raw_label"))
    mapped = with_group_aggregates(
        labels, HotKeys.find(labels, ["field", "plain"]), clean_label=most_frequent
    )
    return mapped.select("field", "raw_label", "clean_label", "row_count")


def profile_most_frequent_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count and most frequent value (lowest on ties) for each of the string ``columns``.

    Null counts as a value, as it does in a shuffle. A high ``top_share`` means the column would be a skewed
    join or partition key, and can reveal a placeholder or a source stuck on one value.
    """
    value_counts = (
        rows.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("count").alias("row_count"),
        count(lit(1)).alias("distinct_values"),
        F.max("count").alias("count"),
    )
    # Broadcast the stats (one row per column) so that only the most frequent values need sorting.
    top_values = top_n_per_key(
        value_counts.join(broadcast(column_stats), ["column_name", "count"]),
        ["column_name"],
        ["value"],
    )
    return top_values.select(
        "column_name",
        "row_count",
        "distinct_values",
        col("value").alias("top_value"),
        (col("count") / col("row_count")).alias("top_share"),
    )


def find_price_outliers(
    orders: DataFrame, factor: float = PRICE_OUTLIER_FACTOR
) -> DataFrame:
    """Return the orders priced more than ``factor`` times above or below their product's lower median."""
    flagged = flag_price_outliers(
        orders.select("order_id", "product_id", "unit_price"), factor
    )
    return flagged.filter(col("direction").isNotNull())


def compare_to_reference_prices(
    orders: DataFrame, reference_orders: DataFrame
) -> DataFrame:
    """Compare another channel's ``orders`` with the product's price in ``reference_orders`` as of the order date.

    ``overcharge`` is the order amount above the reference price, before discount; negative if it was cheaper.
    It is null if the product had no reference price yet or the order has no date. Outliers in the
    reference prices are ignored as likely typos.
    """
    columns = ("order_id", "order_date", "product_id", "quantity", "unit_price")
    inliers = flag_price_outliers(checkpoint(reference_orders.select(*columns))).filter(
        col("direction").isNull()
    )
    prices = build_price_history(inliers).select(
        "product_id", "valid_from", col("unit_price").alias("house_price")
    )
    amounts = checkpoint(orders.select(*columns))
    overcharge = col("quantity") * (col("unit_price") - col("house_price"))
    return as_of_join(amounts, prices, "product_id", "order_date").withColumn(
        "overcharge", overcharge
    )
