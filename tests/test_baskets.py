"""Test basket analysis against brute-force results, above and below the wide-basket threshold."""

import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from orderloom.analytics.baskets import (
    Baskets,
    find_frequent_itemsets,
    find_frequent_pairs,
)
from orderloom.analytics.influence import compute_product_pagerank
from orderloom.models.recommendations import mine_association_rules
from orderloom.schemas import WALK_IN_ACCOUNT
from tests.comparing import assert_same_rows
from tests.samples import order, sales

_RANDOM = random.Random(11)
BASKET_ITEMS = [
    sorted(_RANDOM.sample("abcdefghijklmnop", width))
    for width in [1, 1, 2, 2, 3, 4, 5, 7, 7, 10] * 3
]
BASKET_ITEMS += [list("avwxyz"), list("vwxyz"), list("uvwxy"), ["lonely"]]
SUPPORT = Counter(
    subset
    for items in BASKET_ITEMS
    for size in range(1, 11)
    for subset in combinations(items, size)
)


def make_basket_orders(basket_items):
    return [
        order("o", customer_id=str(customer), product_id=p)
        for customer, items in enumerate(basket_items)
        for p in items
    ]


@pytest.fixture(scope="module", params=[1, 4, 64], ids="wide above {}".format)
def baskets(spark, request):
    orders = make_basket_orders(BASKET_ITEMS)
    exclusion_cases = ({"order_date": None}, {"customer_id": WALK_IN_ACCOUNT})
    excluded_orders = [
        order("o", product_id=item, **overrides)
        for item in "ab"
        for overrides in exclusion_cases
    ]
    return Baskets.of(
        sales(spark, *orders, *orders[:9], *excluded_orders), request.param
    )


def test_frequent_pairs_match_brute_force(baskets):
    expected = []
    for pair, pair_support in SUPPORT.items():
        if len(pair) == 2 and pair_support >= 2:
            support_a = SUPPORT[pair[:1]]
            support_b = SUPPORT[pair[1:]]
            lift = pair_support * len(BASKET_ITEMS) / support_a / support_b
            expected.append(
                (
                    *pair,
                    pair_support,
                    support_a,
                    support_b,
                    pair_support / support_a,
                    lift,
                )
            )
    assert_same_rows(find_frequent_pairs(baskets), expected)


def test_frequent_itemsets_match_brute_force(baskets):
    frequent_itemsets = {
        items: count
        for items, count in SUPPORT.items()
        if len(items) > 1 and count >= 3
    }
    expected = [
        (
            ",".join(items),
            len(items),
            count,
            not any(set(items) < set(other) for other in frequent_itemsets),
        )
        for items, count in frequent_itemsets.items()
    ]
    assert max(map(len, frequent_itemsets)) >= 4
    assert_same_rows(find_frequent_itemsets(baskets), expected)


def test_pagerank_matches_brute_force(baskets):
    weights = Counter(edge for items in BASKET_ITEMS for edge in permutations(items, 2))
    degrees = Counter(source for source, _ in weights)
    out_weights = Counter(source for source, _ in weights.elements())
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(10):
        previous_scores, scores = scores, dict.fromkeys(degrees, 0.15 / len(degrees))
        for (source, target), weight in weights.items():
            scores[target] += (
                0.85 * previous_scores[source] * weight / out_weights[source]
            )
    assert_same_rows(
        compute_product_pagerank(baskets),
        [(item, degrees[item], score) for item, score in scores.items()],
    )


@pytest.mark.parametrize("least", [0.171, 0.0123])
def test_association_rules_include_wide_baskets_at_any_min_confidence(spark, least):
    basket_items = [
        *BASKET_ITEMS,
        *[list("ab")] * 4,
        *[list("vw")] * 2,
        *[list("cde")] * 6,
    ]
    pair_weights = Counter()
    item_support = Counter(item for items in basket_items for item in items)
    for items in basket_items:
        pair_weights.update(
            {pair: 1 / (len(items) - 1) for pair in permutations(items, 2)}
        )
    confidences = {
        pair: weight / (item_support[pair[0]] + 5)
        for pair, weight in pair_weights.items()
    }
    pair_support = Counter(
        pair for items in basket_items for pair in permutations(items, 2)
    )
    expected = [
        (*pair, value)
        for pair, value in confidences.items()
        if value >= least and pair_support[pair] > 1
    ]
    assert len(expected) >= 4
    assert_same_rows(
        mine_association_rules(
            Baskets.of(sales(spark, *make_basket_orders(basket_items)), wide_above=6),
            least,
        ),
        expected,
    )


def test_full_catalogue_basket_avoids_pair_explosion(spark):
    catalogue_size = 150_000
    retail_df = sales(
        spark,
        *(
            order("o", customer_id=customer, product_id=item)
            for customer in "ab"
            for item in "123"
        ),
    )
    retail_df = retail_df.select("customer_id", "order_date", "product_id")
    bulk_df = spark.range(catalogue_size).selectExpr(
        "'wholesaler'", "DATE '2024-01-01'", "string(id)"
    )
    baskets = Baskets.of(retail_df.union(bulk_df))

    assert [row.pair_baskets for row in find_frequent_pairs(baskets).collect()] == [
        3,
        3,
        3,
    ]
    assert_same_rows(
        find_frequent_itemsets(baskets).filter("maximal"), [("1,2,3", 3, 3, True)]
    )
    ranks_df = (
        compute_product_pagerank(baskets, iterations=2)
        .groupBy("linked_products")
        .agg(F.count("score"), F.sum("score"))
    )
    assert_same_rows(ranks_df, [(catalogue_size - 1, catalogue_size, 1.0)])


def test_neighbour_count_avoids_pair_explosion_for_identical_wide_baskets(spark):
    basket_size = 50_000
    bulk_df = spark.range(2 * basket_size).selectExpr(
        "string(id % 2)", "DATE '2024-01-01'", "string(id DIV 2)"
    )
    ranks_df = compute_product_pagerank(
        Baskets.of(bulk_df.toDF("customer_id", "order_date", "product_id")),
        iterations=1,
    )
    assert_same_rows(
        ranks_df.groupBy("linked_products").count(), [(basket_size - 1, basket_size)]
    )
