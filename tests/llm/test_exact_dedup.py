import hashlib
from collections import defaultdict

import pytest

from orderloom.llm import queries
from orderloom.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    assert_rows_unchanged,
    documents,
    nulls_first,
    generate_text,
)

HOT_KEY_ROWS = [(1000 + i, generate_text("hot", 30)) for i in range(150)]
CASE_VARIANTS = [
    (1, "Abc É"),
    (2, "aBC É"),
    (3, "abc é"),
    (4, "abc  É"),
    (5, "ABC"),
    (6, "abc"),
    (7, "\u212a"),
    (8, "k"),
]
ROWS = (
    CASE_VARIANTS
    + HOT_KEY_ROWS
    + [(100 + i, generate_text(i, 20)) for i in range(250)]
    + EDGE_CASE_ROWS
)


def brute_force_dedup(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[(text or "").encode().lower()].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max(ids, key=nulls_first)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, hashlib.sha256(
                text
            ).hexdigest()


@pytest.mark.parametrize("key_bits", [63, 2])
def test_finds_duplicates_with_multiple_buckets_hot_key_and_hash_collisions(
    spark, as_on_a_cluster, tmp_path, key_bits
):
    result_df = find_exact_duplicates(
        documents(spark, ROWS),
        f"{tmp_path}/index",
        bucket_bytes=8000,
        key_bits=key_bits,
    )
    assert_same_rows(result_df, list(brute_force_dedup(ROWS)))
    entries = (
        HashIndex(spark, f"{tmp_path}/index")
        .entries()
        .select("bucket", "link")
        .collect()
    )
    # Texts with colliding keys count once toward a bucket's load, so the last two of the four keys share a bucket.
    num_buckets = len({entry.bucket for entry in entries})
    assert num_buckets == 3 if key_bits == 2 else num_buckets >= 4
    assert (max(entry.link for entry in entries) > 1) == (key_bits == 2)


def test_hash_directory_doubles_only_to_split_overflowing_buckets():
    assert build_hash_directory([1] * 8, capacity=8) == [0]
    assert build_hash_directory([1] * 8, capacity=4) == [0, 1]
    assert build_hash_directory([3, 3, 1, 1, 1, 0, 1, 0], capacity=4) == [
        0,
        1,
        2,
        2,
        3,
        3,
        3,
        3,
    ]
    assert build_hash_directory([0, 99], capacity=4) == [0, 1]


def test_looks_up_new_documents_in_persisted_index(spark, tmp_path):
    find_exact_duplicates(documents(spark, CASE_VARIANTS), f"{tmp_path}/index")
    new_docs_df = documents(spark, [(20, "aBc"), (21, "new"), (22, None)])
    assert_same_rows(
        HashIndex(spark, f"{tmp_path}/index").lookup(new_docs_df),
        [(20, 6), (21, None), (22, None)],
    )


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    rows = [(1, "A"), (2, "a"), (2, "a"), (3, None), (4, ""), (None, "b"), (None, "a")]
    assert_rows_unchanged(
        drop_exact_duplicates(documents(spark, rows)), [(2, "a"), (4, ""), (None, "b")]
    )


def test_dedup_shuffles_rows_and_retained_keys_once_each(
    spark, as_on_a_cluster, capsys
):
    drop_exact_duplicates(documents(spark, CASE_VARIANTS)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_agrees_with_sql(
        queries.exact_dedup(spark, small_dir), queries.EXACT_DEDUP_SQL, small_dir
    )
