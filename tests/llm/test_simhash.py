import random
from itertools import combinations

import pytest
import regex
import xxhash

from orderloom.llm.simhash import (
    fingerprints,
    find_near_duplicate_pairs,
    with_neighbours,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def brute_force_fingerprint(text):
    votes = [0] * 64
    for word in set(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())):
        word_hash, weight = xxhash.xxh64_intdigest(word.encode(), seed=42), min(
            len(word), 8
        )
        votes = [
            vote + (weight if word_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def generate_clustered_fingerprints():
    rng = random.Random(1)
    centers = [0, 2**64 - 1, *[rng.getrandbits(64)] * 3]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for _ in range(300)
    )
    return list(
        enumerate(to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks)
    )


def test_fingerprints_match_brute_force(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "aa bb"),
        (2, " ".join(f"longword{i % 3000}" for i in range(30_000))),
    ]
    expected = [(doc_id, brute_force_fingerprint(text)) for doc_id, text in set(rows)]
    assert_same_rows(fingerprints(documents(spark, rows)), expected)


def test_small_edit_flips_few_bits_and_unrelated_text_flips_about_half(spark):
    rows = [
        (0, generate_text(0, 1000)),
        (1, replace_random_words(generate_text(0, 1000), 0, 3)),
        (2, generate_text(2, 1000, vocabulary=10**6)),
    ]
    original, edited, unrelated = (
        row.fingerprint
        for row in sorted(fingerprints(documents(spark, rows)).collect())
    )
    assert distance(original, edited) <= 6 and 20 <= distance(original, unrelated) <= 44


@pytest.mark.parametrize(
    ("radius", "blocks", "page_rows"), [(3, None, 512), (3, 4, 10), (5, 7, 40)]
)
def test_finds_each_pair_within_hamming_radius_once(spark, radius, blocks, page_rows):
    rows = generate_clustered_fingerprints()
    deduped_rows = sorted(
        (doc_id, fp)
        for fp, doc_id in {fp: doc_id for doc_id, fp in reversed(rows)}.items()
    )
    pairs = [
        (id_a, id_b, distance(fp_a, fp_b))
        for (id_a, fp_a), (id_b, fp_b) in combinations(deduped_rows, 2)
    ]
    df = spark.createDataFrame(rows, "doc_id long, fingerprint long")
    assert_same_rows(
        find_near_duplicate_pairs(df, radius, blocks, page_rows),
        [pair for pair in pairs if pair[2] <= radius],
    )


def test_neighbour_counts_handle_duplicates_nulls_and_conflicting_columns(
    spark, as_on_a_cluster
):
    rows = generate_clustered_fingerprints() + generate_clustered_fingerprints()[:5]
    df = spark.createDataFrame([*rows, (999, None)], "doc_id long, fingerprint long")
    result_df = with_neighbours(
        df.selectExpr("*", "'own' AS key", "'stale' AS n_near"), page_rows=20
    )
    neighbour_ids = [
        [other_id for other_id, other_fp in rows if distance(fp, other_fp) <= 3]
        for _, fp in rows
    ]
    expected = [
        (*row, "own", len(ids) - 1, min(ids)) for row, ids in zip(rows, neighbour_ids)
    ]
    assert_same_rows(result_df, [*expected, (999, None, "own", None, None)])


def test_empty_input_returns_no_rows(spark):
    assert with_neighbours(fingerprints(documents(spark, []))).count() == 0
