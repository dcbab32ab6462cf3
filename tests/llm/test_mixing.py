import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from orderloom.llm import queries, recipe
from orderloom.llm.corpus import load
from orderloom.llm.domains import DomainClassifier
from orderloom.llm.mixing import Mixture, compute_target_shares
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, documents

DOMAIN_ALPHABETS = {"a": "abcdef", "b": "ghijkl", "c": "mnopqr"}


def generate_domain_text(domains, seed):
    """Generate synthetic text with an equal number of words from each of ``domains``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(DOMAIN_ALPHABETS[domain], k=5))
        for domain in domains * rng.randrange(10, 40)
    )


ROWS = [
    (i, generate_domain_text(("a", "a", "a", "a", "b", "b", "c", "ab")[i % 8], i))
    for i in range(400)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labeled_rows = [
        (generate_domain_text(domain, -seed), domain)
        for seed in range(60)
        for domain in DOMAIN_ALPHABETS
    ]
    labeled_rows += [("x", None), (None, "a")]
    return DomainClassifier.fit(
        spark.createDataFrame(labeled_rows, ["text", "domain"]), training_rows=150
    )


def expected_tokens(rows):
    return np.array(
        [
            sum(row.rate * row.tokens * row.posteriors[domain] for row in rows)
            for domain in DOMAIN_ALPHABETS
        ]
    )


def test_expected_tokens_match_targets_and_mixed_documents_get_intermediate_rates(
    spark, classifier
):
    docs_df = documents(spark, ROWS)
    rows = (
        Mixture.fit(docs_df, classifier, {"a": 1, "b": 2, "c": 1})
        .rates(docs_df)
        .orderBy("doc_id")
        .collect()
    )
    total_tokens = sum(len(text.split()) for _, text in ROWS)
    assert np.allclose(
        expected_tokens(rows) / total_tokens, [0.25, 0.5, 0.25], atol=1e-3
    )
    assert [row.domain for row in rows[:7]] == list("aaaabbc") and rows[0].rate < rows[
        7
    ].rate < rows[4].rate
    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.tokens for row in rows) == pytest.approx(
        total_tokens, rel=0.08
    )


def test_infeasible_target_is_approximated_within_rate_bounds(spark, classifier):
    docs_df = documents(spark, ROWS)
    mixture = Mixture.fit(docs_df, classifier, {"a": 0, "b": 1, "c": 3}, max_rate=2)
    rows = mixture.rates(docs_df).orderBy("doc_id").collect()
    assert (rows[0].rate, rows[6].rate) == (0, 2) and all(
        0 <= row.rate <= 2 for row in rows
    )
    assert np.allclose(expected_tokens(rows), mixture.expected)
    assert mixture.expected[1] == pytest.approx(mixture.targets[1], rel=0.1)
    assert mixture.expected[2] < mixture.targets[2]


def test_upsampling_replicates_full_rows_including_edge_cases(spark, classifier):
    docs_df = documents(spark, ROWS + EDGE_CASE_ROWS)
    mixture = Mixture.fit(docs_df, classifier, {}, size=2)
    sampled_df = mixture.sample(docs_df)
    assert sampled_df.columns == docs_df.columns
    extras = tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    assert Counter(map(tuple, sampled_df.collect())) == Counter(
        (*row, *extras) for row in 2 * (ROWS + EDGE_CASE_ROWS)
    )


def test_unweighted_domains_keep_original_share():
    shares = compute_target_shares(
        ("a", "b", "c"), np.array([0.5, 0.3, 0.2]), {"a": 1, "b": 3, "absent": 9}
    )
    assert np.allclose(shares, [0.2, 0.6, 0.2])


def test_empty_input_returns_no_rows_and_untrained_classifier_gives_uniform_rates(
    spark,
):
    empty_df = documents(spark, [])
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    untrained = DomainClassifier.fit(empty_df.withColumn("domain", lit("a")))
    assert Mixture.fit(empty_df, untrained, {"a": 1}).rates(empty_df).collect() == []
    assert [
        row.rate
        for row in Mixture.fit(docs_df, untrained, {"a": 1}, size=0.5)
        .rates(docs_df)
        .collect()
    ] == [0.5, 0.5]


def test_query_true_domain_shares_approximate_target_weights(spark, large_dir):
    labeled_df = load(spark, large_dir, "documents").join(
        load(spark, large_dir, "labels"), "doc_id"
    )
    true_domain = when(col("quality") == 1, col("lang")).otherwise(recipe.LOW_QUALITY)
    labeled_df = labeled_df.select("doc_id", true_domain.alias("true"))
    rates_df = queries.domain_mixing(spark, large_dir).join(labeled_df, "doc_id")
    tokens_by_domain = dict(
        rates_df.groupBy("true").agg(F.sum(col("rate") * col("tokens"))).collect()
    )
    shares = {
        domain: tokens / sum(tokens_by_domain.values())
        for domain, tokens in tokens_by_domain.items()
    }
    assert shares == pytest.approx(recipe.DOMAIN_WEIGHTS, abs=0.03)


def test_fit_is_independent_of_row_order_and_avoids_arrow_copies(spark):
    rows = [
        (generate_domain_text(domain, seed), domain)
        for seed in range(100)
        for domain in DOMAIN_ALPHABETS
    ]
    labeled_df = spark.createDataFrame(rows, ["text", "domain"])
    pool = pa.default_memory_pool()
    bytes_before = pool.total_bytes_allocated()
    model = DomainClassifier.fit(labeled_df)
    assert pool.total_bytes_allocated() - bytes_before < len(rows) * len(model.weights)
    assert np.array_equal(
        model.weights, DomainClassifier.fit(labeled_df.repartition(3)).weights
    )
