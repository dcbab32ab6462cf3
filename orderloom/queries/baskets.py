"""Market basket analysis of the products that a customer orders on the same day."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.analytics.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from orderloom.analytics.influence import compute_product_pagerank
from orderloom.sources.datasets import load

_BASKETS_CTE = """lines AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY customer_id, order_date) AS basket, product_id FROM booked_orders
    WHERE order_date IS NOT NULL AND customer_id <> 'AC-WALKIN')"""
_PAIRS_CTE = """pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets
    FROM lines a JOIN lines b ON a.basket = b.basket AND a.product_id <> b.product_id GROUP BY ALL)"""


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 2
) -> DataFrame:
    """Find product pairs that are frequently ordered together, with confidence and lift."""
    return find_frequent_pairs(
        Baskets.of(load(spark, data_dir, "booked_orders")), min_baskets
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH {_BASKETS_CTE}, {_PAIRS_CTE}, singles AS (SELECT product_id, count(*) AS baskets FROM lines GROUP BY ALL)
SELECT pairs.*, a.baskets AS baskets_a, b.baskets AS baskets_b, pair_baskets / a.baskets AS confidence,
       pair_baskets * (SELECT max(basket) FROM lines) / (a.baskets * b.baskets) AS lift
FROM pairs JOIN singles a ON a.product_id = product_a JOIN singles b ON b.product_id = product_b
WHERE product_a < product_b AND pair_baskets >= 2"""


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find frequent itemsets of any size as candidates for product bundles."""
    return find_frequent_itemsets(
        Baskets.of(load(spark, data_dir, "booked_orders")), min_baskets
    )


FREQUENT_PRODUCT_SETS_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE},
found(basket, members) AS (
    SELECT basket, [product_id] FROM lines
    UNION ALL
    SELECT basket, list_append(members, product_id) FROM found JOIN lines USING (basket)
    WHERE product_id > members[-1] QUALIFY count(*) OVER (PARTITION BY members, product_id) >= 3),
frequent AS (SELECT members, count(*) AS baskets FROM found WHERE len(members) > 1 GROUP BY members),
contained AS (SELECT list_filter(members, lambda member: member <> dropped) AS members
              FROM (SELECT members, unnest(members) AS dropped FROM frequent))
SELECT array_to_string(members, ',') AS products, len(members)::INT AS set_size, baskets,
       members NOT IN (SELECT members FROM contained) AS maximal
FROM frequent"""


def product_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by PageRank on the co-purchase graph to find those most central to baskets."""
    return compute_product_pagerank(Baskets.of(load(spark, data_dir, "booked_orders")))


PRODUCT_INFLUENCE_RANK_SQL = f"""
WITH RECURSIVE {_BASKETS_CTE}, {_PAIRS_CTE},
nodes AS (SELECT product_a AS product_id, count(*) AS linked_products, sum(pair_baskets) AS weight,
                 count(*) OVER () AS n FROM pairs GROUP BY product_a),
walk(step, product_id, score) AS (
    SELECT 0, product_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, product_b, 0.15 / n + 0.85 * sum(score * pair_baskets / weight)
    FROM walk JOIN nodes USING (product_id) JOIN pairs ON product_a = product_id
    WHERE step < 10 GROUP BY step, product_b, n)
SELECT product_id, linked_products, score FROM walk JOIN nodes USING (product_id) WHERE step = 10"""
