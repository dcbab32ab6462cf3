"""Product recommendations from association rules, with best sellers as a fallback.

Only rule consequents are scored, so the cost scales with the number of purchases rather than with
customers times products.
"""

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_if,
    desc,
    explode,
    lit,
    row_number,
)

from orderloom.analytics.baskets import BASKET_KEYS, Baskets
from orderloom.operators.running import with_row_numbers, with_running_totals
from orderloom.operators.skew import HotKeys, lookup_join, join_with_hot_keys
from orderloom.operators.windows import group_window
from orderloom.workspace import checkpoint

# Added to a product's basket count so two chance co-occurrences of a rare product do not form a strong rule.
_CONFIDENCE_SHRINKAGE = 5
_MIN_BASKETS = 2


def _aggregate_pair_votes(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item", "partner").agg(
        F.sum(1 / (col("width") - 1)).alias("votes"), F.count(lit(1)).alias("shared")
    )


def mine_association_rules(baskets: Baskets, min_confidence: float = 0.02) -> DataFrame:
    """Return the rules whose ``partner`` receives at least ``min_confidence`` of the votes of their ``item``.

    Each basket containing an item contributes one vote, split evenly among its other products. An item
    therefore has at most 1 / ``min_confidence`` rules, and baskets wider than that cannot produce a rule
    alone. They are excluded from pair generation and only probed for candidate pairs from narrower baskets.
    """
    max_pairing_width = (
        math.floor(1 / min_confidence) + 1 if min_confidence > 0 else baskets.line_count
    )
    baskets = replace(baskets, wide_above=max(baskets.wide_above, max_pairing_width))
    max_wide_contribution = 1 / baskets.wide_above
    item_counts_df = baskets.lines.groupBy("item").agg(
        (F.count(lit(1)) + _CONFIDENCE_SHRINKAGE).alias("voters")
    )
    rules_df = lookup_join(
        _aggregate_pair_votes(baskets.ordinary_pairs()), item_counts_df, ["item"]
    )
    confidence = col("votes") / col("voters")
    if baskets.has_wide:
        wide_df = baskets.lines.filter(baskets.is_wide())
        rules_df = checkpoint(
            rules_df.filter(confidence >= min_confidence - max_wide_contribution)
        )
        probes_df = join_with_hot_keys(
            wide_df, rules_df.select("item", "partner"), HotKeys.find(wide_df, ["item"])
        )
        matched_df = probes_df.join(
            wide_df.withColumnRenamed("item", "partner"),
            [*BASKET_KEYS, "partner"],
            "left_semi",
        )
        rules_df = (
            rules_df.unionByName(
                _aggregate_pair_votes(matched_df), allowMissingColumns=True
            )
            .groupBy("item", "partner")
            .agg(
                F.sum("votes").alias("votes"),
                F.sum("shared").alias("shared"),
                F.max("voters").alias("voters"),
            )
        )
    strong_rules_df = rules_df.filter(
        (confidence >= min_confidence) & (col("shared") >= _MIN_BASKETS)
    )
    return strong_rules_df.select("item", "partner", confidence.alias("confidence"))


def _find_unpurchased_best_sellers(purchased_df: DataFrame, count: int) -> DataFrame:
    """Return each customer's top ``count`` unpurchased products by buyer count, with their rank as ``place``.

    A customer's j-th unpurchased product has rank j plus the number of their purchased products with fewer
    than j unpurchased ones ranked above. This avoids scanning the ranking per customer, however much they bought.
    """
    popularity_df = with_row_numbers(
        purchased_df.groupBy("item").count(), [desc("count"), "item"], "place"
    ).drop("count")
    ranked_df = lookup_join(purchased_df, popularity_df, ["item"]).select(
        "customer_id", "place", lit(1).alias("owned")
    )
    unpurchased_above = col("place") - col("running_owned")
    unpurchased_ranks = array(
        *(j + count_if(unpurchased_above < j) for j in range(1, count + 1))
    )
    by_customer = with_running_totals(
        ranked_df, ["customer_id"], ["place"], ["owned"]
    ).groupBy("customer_id")
    target_ranks_df = checkpoint(by_customer.agg(unpurchased_ranks.alias("places")))
    return lookup_join(
        target_ranks_df.select("customer_id", explode("places").alias("place")),
        popularity_df,
        ["place"],
    )


def recommend_products(history_df: DataFrame, count: int = 10) -> DataFrame:
    """Recommend up to ``count`` unpurchased products for each known customer in ``history_df``.

    Products associated with the customer's purchases rank first, ordered by summed rule confidence.
    """
    baskets = Baskets.of(history_df)
    purchased_df = checkpoint(baskets.lines.select("customer_id", "item").distinct())
    rule_matches_df = lookup_join(
        purchased_df, mine_association_rules(baskets), ["item"]
    ).select("customer_id", col("partner").alias("item"), "confidence")
    candidates_df = (
        rule_matches_df.unionByName(
            _find_unpurchased_best_sellers(purchased_df, count),
            allowMissingColumns=True,
        )
        .unionByName(
            purchased_df.withColumn("owned", lit(True)), allowMissingColumns=True
        )
        .groupBy("customer_id", "item")
        .agg(
            F.sum("confidence").alias("support"),
            F.min("place").alias("place"),
            F.count("owned").alias("owned"),
        )
        .filter(col("owned") == 0)
    )
    order_by = [col("support").cast("float").desc(), asc_nulls_last("place"), "item"]
    position = row_number().over(group_window(["customer_id"]).orderBy(*order_by))
    ranked_df = candidates_df.select(
        "customer_id", position.alias("position"), col("item").alias("product_id")
    )
    return ranked_df.filter(col("position") <= count)
