"""Scores documents for toxicity using weak supervision.

1. Labelling functions (lexicons and regex patterns) vote on every document. If some documents are labelled,
   additional lexicons are mined from them to cover languages and jargon that the hand-written lists miss.
2. A label model estimates the voters' accuracies and correlations, and turns votes into posterior labels.
3. A logistic regression on words and stems is trained on those labels, generalising to terms that no voter covers.

Votes and term counts are computed over the whole corpus. A score depends only on the text.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, greatest, isnotnull, lit

from orderloom.llm.arrays import Ragged
from orderloom.llm.corpus import select_texts, text_or_empty
from orderloom.llm.expressions import deterministic_uniform
from orderloom.llm.fitting import bounded_sample, sigmoid, minimise
from orderloom.llm.label_model import LabelModel
from orderloom.llm.scratch import Scratch
from orderloom.llm.tasks import Batches, chunks, map_batches, make_text_udf
from orderloom.llm.voters import (
    LEXICONS,
    PATTERNS,
    VoterEnsemble,
    Vocabulary,
    lexicon_of,
    extract_term_hashes,
)

THRESHOLD = 0.5
MAX_TRAINING_ROWS = 100_000
MAX_TERMS = 20_000
_NUM_MINED_LEXICONS = 6
# Mine terms until each toxic example contains this many. With only one, unseen texts would often match none.
_TERMS_PER_EXAMPLE = 12
# A predictive term needs a minimum support (toxic documents containing it) and precision (their share of all that do).
_LEAST_SUPPORT = 3.5
_LEXICON_PRECISION = 0.8
_FEATURE_PRECISION = 0.5
_L2_PENALTY = 0.1

# Maps a chunk and its term hashes to a toxicity probability per row.
Labeller = Callable[[pa.RecordBatch, Ragged], np.ndarray]


def _get_ground_truth_labels(chunk: pa.RecordBatch, _: Ragged) -> np.ndarray:
    return chunk["toxic"].to_numpy()


def _compute_posterior_labels(
    panel: VoterEnsemble, model: LabelModel, chunk: pa.RecordBatch, terms: Ragged
) -> np.ndarray:
    labels = chunk["toxic"].to_numpy(zero_copy_only=False)
    return np.where(
        np.isnan(labels), model.posterior(panel.votes(chunk["text"], terms)), labels
    )


def _select_predictive_terms(
    df: DataFrame, labeller: Labeller, min_precision: float, limit: int
) -> np.ndarray:
    """Return the top ``limit`` terms by toxic document count that meet the support and precision thresholds."""

    def count_terms(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            terms = extract_term_hashes(chunk["text"]).distinct()
            dict_encoded = pa.array(terms.values.view(np.int64)).dictionary_encode()
            term_indices = dict_encoded.indices.to_numpy()
            toxic_counts = np.bincount(
                term_indices, labeller(chunk, terms)[terms.owners()]
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": dict_encoded.dictionary,
                    "documents": np.bincount(term_indices),
                    "toxic": toxic_counts,
                }
            )

    counts = map_batches(
        df, count_terms, "term long, documents long, toxic double"
    ).groupBy("term")
    counts = counts.agg(
        F.sum("documents").alias("documents"), F.round(F.sum("toxic"), 3).alias("toxic")
    )
    predictive_terms = counts.filter(
        col("toxic") >= greatest(lit(_LEAST_SUPPORT), min_precision * col("documents"))
    )
    with Scratch(df.sparkSession, "terms") as scratch:
        top_terms = scratch.store(
            predictive_terms.orderBy(desc("toxic"), "term").limit(limit)
        ).toArrow()
    return top_terms["term"].to_numpy().view(np.uint64)


def _collect_training_data(
    df: DataFrame, labeller: Labeller, vocabulary: Vocabulary
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Collect the distinct sets of in-vocabulary terms in a bounded sample, with their total and toxic row counts."""

    def featurise(batches: Batches) -> Batches:
        for chunk in chunks(batches):
            terms = extract_term_hashes(chunk["text"])
            yield pa.record_batch(
                {
                    "terms": vocabulary.found_in(terms).to_lists(),
                    "toxic": labeller(chunk, terms),
                }
            )

    grouped = map_batches(df, featurise, "terms array<int>, toxic double").groupBy(
        "terms"
    )
    terms, counts, toxic_counts = (
        grouped.agg(count("*"), F.sum("toxic")).toArrow().columns
    )
    return (
        Ragged.of_lists(terms.combine_chunks()),
        counts.to_numpy(),
        toxic_counts.to_numpy(),
    )


def _mine_lexicons(labelled_docs: DataFrame, max_terms: int) -> list[np.ndarray]:
    """Select predictive terms by greedy set cover of the toxic examples, and assign them to lexicons round-robin.

    Every rare word in a heavily duplicated toxic text looks predictive. The set cover skips most of them, because
    terms that also cover other texts are selected first.
    """
    candidates = Vocabulary(
        _select_predictive_terms(
            labelled_docs, _get_ground_truth_labels, _LEXICON_PRECISION, max_terms
        )
    )
    examples, counts, toxic_counts = _collect_training_data(
        labelled_docs, _get_ground_truth_labels, candidates
    )
    is_toxic = (2 * toxic_counts > counts)[examples.owners()]
    false_positives = np.bincount(
        examples.values[~is_toxic], minlength=len(candidates.terms)
    )
    terms = examples.values[is_toxic]
    row_indices = examples.owners()[is_toxic]
    selected = []
    coverage = np.zeros(len(counts), int)
    while len(terms):
        gains = (
            np.bincount(terms, minlength=len(candidates.terms)) - 2 * false_positives
        )
        if gains.max() < 2:
            break
        selected.append(gains.argmax())
        coverage[row_indices[terms == selected[-1]]] += 1
        is_active = (coverage[row_indices] < _TERMS_PER_EXAMPLE) & (
            terms != selected[-1]
        )
        terms = terms[is_active]
        row_indices = row_indices[is_active]
    return [
        candidates.terms[selected[start::_NUM_MINED_LEXICONS]]
        for start in range(min(_NUM_MINED_LEXICONS, len(selected)))
    ]


def _fit_label_model(df: DataFrame, panel: VoterEnsemble) -> LabelModel:
    vote_udf = make_text_udf(
        df.sparkSession,
        lambda texts: pa.array(panel.votes(texts, extract_term_hashes(texts))),
        "long",
    )
    vote_counts = (
        df.select(vote_udf(col("text")).alias("votes"), "toxic")
        .groupBy("votes", "toxic")
        .count()
    )
    votes, labels, counts = (
        column.to_numpy() for column in vote_counts.toArrow().sort_by("votes").columns
    )
    return LabelModel.fit(votes, counts, labels, panel.size)


def _compute_log_odds(weights: np.ndarray, features: Ragged) -> np.ndarray:
    return (
        np.bincount(
            features.owners(), weights[features.values], len(features.bounds) - 1
        )
        + weights[-1]
    )


def _fit_weights(
    examples: Ragged, counts: np.ndarray, toxic_counts: np.ndarray, terms: int
) -> np.ndarray:
    """Return one weight per term followed by the bias. An empty, non-toxic pseudo-example keeps the bias finite."""
    examples = Ragged(examples.values, np.append(examples.bounds, examples.bounds[-1]))
    counts, toxic_counts, row_indices = (
        np.append(counts, 1),
        np.append(toxic_counts, 0.01),
        examples.owners(),
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = _compute_log_odds(weights, examples)
        residuals = counts * sigmoid(logits) - toxic_counts
        loss = (
            counts @ np.logaddexp(0, logits)
            - toxic_counts @ logits
            + _L2_PENALTY / 2 * weights[:-1] @ weights[:-1]
        )
        gradient = (
            np.bincount(examples.values, residuals[row_indices], terms)
            + _L2_PENALTY * weights[:-1]
        )
        return loss, np.append(gradient, residuals.sum())

    return minimise(objective, terms + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier's ``vocabulary`` and ``weights``, with the ``label_model`` for the named ``voters``."""

    voters: tuple[str, ...]
    label_model: LabelModel
    vocabulary: Vocabulary
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lexicons: Mapping[str, str] = LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        training_rows: int = MAX_TRAINING_ROWS,
        max_terms: int = MAX_TERMS,
    ) -> "ToxicityModel":
        """Fit the model on ``docs`` and optional ``labels`` with columns ``doc_id`` and ``toxic`` (0 or 1).

        At most ``training_rows`` labels are used, and the classifier is trained on a sample of about as many
        documents. Its features are the voters' terms and at most ``max_terms`` others. Null labels are ignored, and
        conflicting labels resolve to toxic. If the corpus is empty or shows no toxicity, every text scores low.
        """
        if labels is None:
            labels = docs.sparkSession.range(0).select(
                col("id").alias("doc_id"), lit(0).alias("toxic")
            )
        ground_truth = labels.select(
            "doc_id", (col("toxic").cast("int") > 0).cast("double").alias("toxic")
        ).dropna()
        ground_truth = bounded_sample(
            ground_truth.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            training_rows,
            "doc_id",
        )

        df = select_texts(docs).join(broadcast(ground_truth), "doc_id", "left")
        mined_lexicons = _mine_lexicons(df.filter(isnotnull("toxic")), max_terms)
        panel = VoterEnsemble(
            [*map(lexicon_of, lexicons.values()), *mined_lexicons],
            list(patterns.values()),
        )
        label_model = _fit_label_model(df, panel)

        labeller = partial(_compute_posterior_labels, panel, label_model)
        vocabulary = Vocabulary(
            panel.vocabulary.terms,
            _select_predictive_terms(df, labeller, _FEATURE_PRECISION, max_terms),
        )
        sample = df.filter(
            deterministic_uniform("doc_id", "text")
            < training_rows / max(docs.count(), 1)
        )
        weights = _fit_weights(
            *_collect_training_data(sample, labeller, vocabulary), len(vocabulary.terms)
        )
        voter_names = (
            *lexicons,
            *(f"mined_{index}" for index in range(len(mined_lexicons))),
            *patterns,
        )
        return cls(voter_names, label_model, vocabulary, weights)

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            sigmoid(
                _compute_log_odds(
                    self.weights, self.vocabulary.found_in(extract_term_hashes(texts))
                )
            )
        )

    def _score(self, spark: SparkSession) -> Column:
        return make_text_udf(spark, self._scores, "double")(text_or_empty())

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, the probability that the document is toxic.

        Null or empty text gets the same low score as text with no in-vocabulary terms. Term features are binary and
        not normalised by length. Duplicate rows get the same score, and empty input gives empty output.
        """
        return docs.withColumn("score", self._score(docs.sparkSession))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all columns."""
        return docs.filter(self._score(docs.sparkSession) < threshold)
