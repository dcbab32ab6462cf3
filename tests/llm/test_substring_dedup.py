import math

import pytest

from orderloom.llm import queries
from orderloom.llm.substring_dedup import SubstringDedup
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_agrees_with_sql,
    documents,
    replace_random_words,
    generate_text,
)

PASSAGE = generate_text("passage", 30)
ROWS = [
    *(
        (i, f"{generate_text(i, i % 20)}\n{PASSAGE}\t{generate_text(-i, 9)}")
        for i in range(1, 200)
    ),
    *(
        (300 + i, replace_random_words(generate_text("near", 90), i, 2))
        for i in range(20)
    ),
    *((400 + i, generate_text(i, 300, vocabulary=2)) for i in range(10)),
    (500, "la " * 400),
    (501, "x " + "la " * 13 + "y"),
    (502, "la " * 12),
    (503, PASSAGE.upper()),
    (504, " ".join("z" * length for length in range(40, 60))),
    (505, " ".join("z" * length for length in range(40, 59)) + " " + "z" * 58 + "y"),
]


def brute_force_dedup(rows, window):
    tokenized_docs = [
        (math.inf if doc_id is None else doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    min_ranks = {}
    for rank, words in tokenized_docs:
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            min_ranks[ngram] = min(min_ranks.get(ngram, rank), rank)
    for (doc_id, _), (rank, words) in zip(rows, tokenized_docs):
        starts = (
            i
            for i in range(len(words) - window + 1)
            if min_ranks[tuple(words[i : i + window])] < rank
        )
        removed = {i for start in starts for i in range(start, start + window)}
        yield doc_id, len(words), len(removed), b" ".join(
            w for i, w in enumerate(words) if i not in removed
        ).decode()


def test_edge_cases_match_brute_force(spark):
    rows = [
        *ROWS,
        *EDGE_CASE_ROWS,
        (2**62 + 1, LONG_TEXT[-5000:]),
        (9000, generate_text("same id", 20)),
    ]
    assert_same_rows(
        SubstringDedup().remove(documents(spark, rows)),
        list(brute_force_dedup(rows, 13)),
    )


@pytest.mark.parametrize(
    ("window", "passes", "fan_out"), [(13, 3, 2), (1, 1, 3), (28, 2, 4096)]
)
def test_small_suffix_groups_match_brute_force_across_windows_passes_and_fan_outs(
    spark, window, passes, fan_out
):
    result_df = SubstringDedup(
        window, group_suffixes=1500, passes=passes, fan_out=fan_out
    ).remove(documents(spark, ROWS))
    assert_same_rows(result_df, list(brute_force_dedup(ROWS, window)))


def test_repeats_are_maximal_and_reference_first_occurrence(spark):
    rows = [
        (1, "a b c d e f"),
        (2, "x b c d e y p q r"),
        (3, "c d e y p q z a b c"),
        (4, "k l m k l m"),
    ]
    expected = [(2, 1, 4, 1, 1), (3, 0, 3, 1, 2), (3, 1, 5, 2, 3), (3, 7, 3, 1, 0)]
    assert_same_rows(SubstringDedup(window=3).repeats(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, small_dir):
    assert_agrees_with_sql(
        queries.substring_dedup(spark, small_dir),
        queries.SUBSTRING_DEDUP_SQL,
        small_dir,
    )
