"""Weighted PageRank over the product co-purchase graph, where edge weight is the number of shared baskets.

Non-wide baskets are expanded into weighted edges. For a wide basket, the contributions of its products
are summed, and each product receives the total minus its own contribution. This gives the same scores
as materialising every pair, at a cost linear in the basket width.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from orderloom.analytics.baskets import BASKET_KEYS, Baskets
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.skew import (
    HotKeys,
    salted_join,
    join_with_hot_keys,
    with_group_aggregates,
)
from orderloom.workspace import checkpoint

# Iterations in the same query plan reuse a single shuffle of the edges.
_ITERATIONS_PER_PLAN = 10


def _group_items_by_wide_baskets(wide_lines: DataFrame) -> DataFrame:
    """Group items by their set of wide baskets, adding the smallest item id as ``group`` and the count as ``size``."""
    digests = (
        bit_xor(xxhash64(lit(name), *BASKET_KEYS)).alias(name)
        for name in ("digest_a", "digest_b")
    )
    items = checkpoint(wide_lines.groupBy("item").agg(*digests))
    hot_digests = HotKeys.find(items, ["digest_a", "digest_b"])
    return checkpoint(
        with_group_aggregates(
            items, hot_digests, group=F.min("item"), size=count(lit(1))
        ).drop(*hot_digests.columns)
    )


def _count_neighbours(
    baskets: Baskets, wide_lines: DataFrame, edges: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Count each product's distinct neighbours, computing wide-basket neighbours only once per item group."""
    groups = _group_items_by_wide_baskets(wide_lines)
    representatives = groups.filter(col("item") == col("group"))
    representative_lines = checkpoint(
        salted_join(wide_lines, representatives.select("item"), ["item"], "left_semi")
    )
    group_edges = checkpoint(
        baskets.meet(representative_lines).select("item", "partner").distinct()
    )
    with_sizes = salted_join(
        group_edges,
        representatives.select("item", "size").toDF("partner", "size"),
        ["partner"],
    )
    group_degrees = with_sizes.groupBy(col("item").alias("group")).agg(
        (F.sum("size") - 1).alias("neighbours")
    )
    wide_degrees = salted_join(groups, group_degrees, ["group"]).select(
        "item", "neighbours"
    )

    for endpoint in ("item", "partner"):
        edges = join_with_hot_keys(
            edges,
            groups.drop("size").toDF(endpoint, f"{endpoint}_group"),
            hubs.called(endpoint),
            "left",
        )
    join_keys = ["item_group", "partner_group"]
    edges = checkpoint(edges)
    extra_neighbours = salted_join(
        edges, group_edges.toDF(*join_keys), join_keys, "left_anti"
    ).select("item", lit(1))
    return (
        wide_degrees.union(extra_neighbours)
        .groupBy("item")
        .agg(F.sum("neighbours").alias("linked_products"))
    )


def compute_product_pagerank(
    baskets: Baskets, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return the neighbour count and PageRank score of each linked product. Scores sum to 1."""
    lines = baskets.lines.filter(col("width") > 1)
    wide_lines = lines.filter(baskets.is_wide())
    edge_observer = RowCountObserver(
        baskets.ordinary_pairs()
        .groupBy("item", "partner")
        .agg(count(lit(1)).alias("weight"))
    )
    edges = checkpoint(edge_observer.rows)
    hubs = HotKeys.find(edges, ["partner"], edge_observer.count())
    if baskets.has_wide:
        hot_items = HotKeys.find(wide_lines, ["item"])
        hot_baskets = HotKeys.find(wide_lines, BASKET_KEYS)
        degrees = _count_neighbours(baskets, wide_lines, edges, hubs)
    else:
        degrees = edges.groupBy("item").agg(count(lit(1)).alias("linked_products"))

    product_observer = RowCountObserver(
        lines.groupBy("item").agg(F.sum(col("width") - 1).alias("weight"))
    )
    scores = checkpoint(product_observer.rows)
    uniform_score = 1 / max(product_observer.count(), 1)
    scores = scores.withColumn("score", lit(uniform_score))

    rate = (col("score") / col("weight")).alias("rate")
    contribution = (col("weight") * col("rate")).alias("inflow")
    score = ((1 - damping) * uniform_score + damping * F.sum("inflow")).alias("score")
    for iteration in range(1, iterations + 1):
        rates = scores.select("item", rate)
        contributions = join_with_hot_keys(
            edges, rates.toDF("partner", "rate"), hubs
        ).select("item", "weight", contribution)
        if baskets.has_wide:
            with_basket_totals = with_group_aggregates(
                join_with_hot_keys(wide_lines, rates, hot_items),
                hot_baskets,
                gathered=F.sum("rate"),
            )
            contributions = contributions.union(
                with_basket_totals.select(
                    "item", col("width") - 1, col("gathered") - col("rate")
                )
            )
        # Edges are symmetric, so total incoming weight equals total outgoing weight.
        scores = contributions.groupBy("item").agg(
            F.sum("weight").alias("weight"), score
        )
        # Wide-basket handling reads the scores several times, so the plan would grow exponentially without a checkpoint.
        if baskets.has_wide or iteration % _ITERATIONS_PER_PLAN == 0:
            scores = checkpoint(scores)
    return degrees.join(scores, "item").select(
        col("item").alias("product_id"), "linked_products", "score"
    )
