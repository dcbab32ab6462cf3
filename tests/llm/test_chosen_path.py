from itertools import combinations

import numpy as np
import pytest

from orderloom.llm import queries
from orderloom.llm.arrays import Ragged
from orderloom.llm.chosen_path import ChosenPathJoin
from orderloom.llm.corpus import load
from orderloom.llm.scratch import Scratch
from orderloom.llm.tiles import compute_intersection_sizes, assign_tiles
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    replace_random_words,
    nulls_first,
    generate_text,
)

NEAR_DUPLICATES = [
    (i, replace_random_words(generate_text("dense", 120), i, i % 4)) for i in range(120)
]
BOILERPLATE = [
    (200 + i, f"{generate_text('shared', 60)} {generate_text(i, 12 + i % 30)}")
    for i in range(80)
]
CHAIN = [
    (400 - step, " ".join(generate_text("chain", 400).split()[8 * step :][:100]))
    for step in range(20)
]
ROWS = (
    NEAR_DUPLICATES
    + BOILERPLATE
    + CHAIN
    + EDGE_CASE_ROWS
    + [(500, replace_random_words(LONG_TEXT, 0, 1000)), (501, "ONE")]
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_edges(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            similarity := overlap
            / (len(shingle_sets[i]) + len(shingle_sets[j]) - overlap)
        ) >= 0.8:
            yield i, j, similarity


def brute_force_clusters(rows):
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for i, j, _ in brute_force_edges(rows):
        degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
        merged = clusters[i] | clusters[j]
        for member in merged:
            clusters[member] = merged
    cluster_ids = (
        min((rows[index][0] for index in cluster), key=nulls_first)
        for cluster in clusters
    )
    return [
        (doc_id, cluster_id, degree)
        for (doc_id, _), cluster_id, degree in zip(rows, cluster_ids, degrees)
    ]


@pytest.mark.parametrize("bucket_sets", [512, 24])
def test_clusters_and_degrees_match_brute_force(spark, bucket_sets):
    result_df = ChosenPathJoin(bucket_sets=bucket_sets, recall=0.999999).classes(
        documents(spark, ROWS)
    )
    assert_same_rows(result_df, brute_force_clusters(ROWS))


def test_returns_each_pair_once_with_exact_similarity(spark):
    rows = [row for row in NEAR_DUPLICATES if row[0] % 4]
    docs_df = documents(spark, [*rows, (999, rows[0][1])])
    edges_df, membership_df = ChosenPathJoin(bucket_sets=24, recall=0.999999).pairs(
        docs_df
    )
    assert_same_rows(
        edges_df,
        [
            (rows[i][0], rows[j][0], similarity)
            for i, j, similarity in brute_force_edges(rows)
        ],
    )
    assert_same_rows(
        membership_df, [(doc_id, doc_id) for doc_id, _ in rows] + [(999, 1)]
    )


def test_meets_recall_at_threshold_and_excludes_pairs_below_it(spark):
    word_lists = [generate_text(i, 104).split() for i in range(400)]
    rows = [(2 * i, " ".join(words)) for i, words in enumerate(word_lists)]
    rows += [
        (2 * i + 1, " ".join(words[: 84 if i < 300 else 83]))
        for i, words in enumerate(word_lists)
    ]
    edges_df, _ = ChosenPathJoin(recall=0.95).pairs(documents(spark, rows))
    matched_pair_ids = [edge.doc_id // 2 for edge in edges_df.collect()]
    assert len(matched_pair_ids) >= 0.95 * 300 and max(matched_pair_ids) < 300


def test_large_near_duplicate_cluster_is_fully_connected(spark):
    rows = [(i, f"{generate_text('template', 100)} page{i}") for i in range(3000)]
    result_df = ChosenPathJoin().classes(
        documents(spark, [*rows, (3000, rows[5][1]), (3001, "other")])
    )
    assert_same_rows(result_df, [*((i, 0, 3000) for i in range(3001)), (3001, 3001, 0)])


def test_deep_splits_keep_plan_size_and_file_count_bounded(
    spark, configure, monkeypatch, capsys
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    scan_counts = []
    files_per_level = []
    original_store = Scratch.store

    def store_spy(scratch, df):
        df.explain()
        scan_counts.append(capsys.readouterr().out.count("FileScan"))
        stored_df = original_store(scratch, df)
        if "distance" in df.columns:
            files_per_level.append(len(stored_df.inputFiles()))
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_spy)
    rows = NEAR_DUPLICATES + BOILERPLATE
    result_df = ChosenPathJoin(bucket_sets=24, recall=0.999999).classes(
        documents(spark, rows)
    )
    assert_same_rows(result_df, brute_force_clusters(rows))
    assert len(files_per_level) > 2 and set(files_per_level) == {1}
    assert max(scan_counts) <= 2 * len(files_per_level)


def test_tiles_pair_clique_with_rest_of_bucket_but_not_itself(spark):
    columns = (
        "id AS document",
        "1L AS path",
        "1L AS copies",
        "9L AS shingles",
        "array(0L) AS sketch",
    )
    members_df = spark.range(403).selectExpr(
        *columns, "id > 0 AS is_core", "if(id > 2, 7L, NULL) AS clique"
    )
    rows = assign_tiles(members_df, page_sets=20).collect()
    paired_pages = {
        document: {row.facing for row in rows if row.document == document}
        for document in (0, 1, 3)
    }
    assert paired_pages == {0: set(range(21)), 1: set(range(22)), 3: {0, 21}}
    assert len(rows) == 21 + 2 * 22 + 400 * 2


def test_miss_probability_increases_with_depth_and_decreases_with_run_count():
    join = ChosenPathJoin()
    assert join.miss_chance([1]) == pytest.approx(0.16, abs=0.001)
    assert (
        join.miss_chance([1, 1])
        < join.miss_chance([1, 5])
        < join.miss_chance([1])
        < join.miss_chance([5])
    )


def test_computes_pairwise_intersection_sizes():
    sets = Ragged.of_rows(
        [np.array(row, np.int64) for row in ([1, 2, 3], [], [2, 3, 4], [9, 3])]
    )
    assert compute_intersection_sizes(sets)[np.triu_indices(4, 1)].tolist() == [
        0,
        2,
        1,
        0,
        0,
        1,
    ]


def test_dedup_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 0, 1)),
        (3, replace_random_words(text, 0, 1)),
        (7, None),
        (8, ""),
        (None, "alone"),
    ]
    assert_rows_unchanged(
        ChosenPathJoin().drop_near_copies(documents(spark, rows)),
        [rows[1], rows[3], rows[5]],
    )


def test_empty_input_returns_no_rows(spark):
    assert ChosenPathJoin().classes(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = load(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert_same_rows(queries.jaccard_join(spark, small_dir), brute_force_clusters(rows))
