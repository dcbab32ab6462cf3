"""Tests for toxicity scoring and filtering. All abusive text in this module is synthetic test data."""

import random

import numpy as np
from pyspark.sql.functions import col, when

from orderloom.llm import queries, recipe
from orderloom.llm.corpus import load
from orderloom.llm.label_model import LabelModel
from orderloom.llm.toxicity import ToxicityModel
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_rows_unchanged,
    documents,
    generate_text,
)


def generate_corpus(toxic_words):
    """Generate 400 ``(doc_id, text)`` rows, appending three of the ``toxic_words`` to every fifth text."""
    rng = random.Random(0)
    return [
        (
            i,
            " ".join(
                [
                    generate_text(i, 30, vocabulary=200),
                    *rng.sample(toxic_words, 0 if i % 5 else 3),
                ]
            ),
        )
        for i in range(400)
    ]


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    flag_rates = np.array([[0.02, 0.05, 0.01, 0.1, 0.3], [0.7, 0.6, 0.5, 0.6, 0.3]])
    flags = rng.random((len(y_true), 5)) < flag_rates[y_true.astype(int)]
    flags = np.column_stack([flags, flags[:, 3]])
    vote_masks, counts = np.unique(flags @ (1 << np.arange(6)), return_counts=True)
    model = LabelModel.fit(
        vote_masks, counts, np.full(len(vote_masks), np.nan), voters=6
    )
    assert np.allclose(
        model.accuracies,
        [y_true[flags[:, voter]].mean() for voter in range(6)],
        atol=0.06,
    )
    assert model.correlations[3, 5] > 0.95 and abs(model.correlations[0, 4]) < 0.05
    [correlated_posterior] = model.posterior(np.array([0b101000]))
    assert (
        abs(
            correlated_posterior
            - y_true[flags @ (1 << np.arange(6)) == 0b101000].mean()
        )
        < 0.06
    )


def test_classifier_learns_out_of_lexicon_word_without_labels(spark):
    model = ToxicityModel.fit(
        documents(
            spark, generate_corpus(["idiot", "scum", "pathetic", "bastard", "grobnik"])
        )
    )
    new_word_score, uppercase_score, clean_score = score_texts(
        spark,
        model,
        ["w1 grobnik scum", "«IDIOT»… Pathetic!", generate_text(1, 50, 200)],
    )
    [baseline_score] = score_texts(spark, model, ["w1 scum"])
    assert (
        new_word_score > baseline_score
        and min(new_word_score, uppercase_score) > 0.5
        and clean_score < 0.1
    )


def test_learns_lexicons_from_labels_and_scores_edge_cases_without_truncation(spark):
    rows = generate_corpus(["zarglub", "fniptor", "quobbet", "vrastik", "plimzor"])
    labels = [(i, int(i % 5 == 0)) for i in range(200)] + [
        (0, 0),
        (None, 1),
        (201, None),
        (777, 1),
    ]
    edge_cases = [*EDGE_CASE_ROWS, (9100, f"{LONG_TEXT} zarglub quobbet vrastik")]
    docs_df = documents(spark, rows + edge_cases)
    model = ToxicityModel.fit(
        docs_df,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        training_rows=300,
    )
    assert_rows_unchanged(
        model.drop_toxic(docs_df), [row for row in rows if row[0] % 5] + EDGE_CASE_ROWS
    )


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    model = ToxicityModel.fit(documents(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert max(score_texts(spark, model, [None, "", "plain words"])) < 0.1


def test_held_out_labels_do_not_leak_into_training(spark, small_dir):
    docs_df, labels_df = (
        load(spark, small_dir, name) for name in ("documents", "labels")
    )
    flipped_df = labels_df.withColumn(
        "toxic", when(recipe.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    assert np.allclose(
        recipe.fit_toxicity(docs_df, labels_df).weights,
        recipe.fit_toxicity(docs_df, flipped_df).weights,
        atol=0.01,
    )


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    scored_df = queries.toxicity_scores(spark, large_dir).join(
        load(spark, large_dir, "labels"), "doc_id"
    )
    y_pred, y_true = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect(), bool
    ).T
    assert y_pred[y_true].mean() > 0.9 and y_pred[~y_true].mean() < 0.01
