"""A lightweight domain classifier based on byte trigrams and lexical diversity."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from orderloom.llm.arrays import Ragged, matrix_to_ragged
from orderloom.llm.corpus import text_or_empty
from orderloom.llm.fitting import bounded_sample, minimise
from orderloom.llm.tasks import make_text_udf
from orderloom.llm.words import Words

MAX_TRAINING_ROWS = 10_000
MEMBERSHIP_TYPE = "struct<tokens: long, posteriors: array<double>>"
_TRIGRAM_BITS = 9
_LEXICAL_DIVERSITY_THRESHOLDS = np.linspace(0.1, 0.9, 9)
_NUM_FEATURES = (1 << _TRIGRAM_BITS) + len(_LEXICAL_DIVERSITY_THRESHOLDS) + 2
_L2_PENALTY = 0.03


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word count and feature vector of each text.

    The features are the square roots of hashed byte trigram frequencies, thresholded lexical diversity (the
    fraction of distinct words), the log word count, and a bias term.
    """
    content, offsets = Ragged.of_bytes(texts)
    trigrams = (
        np.ndarray(len(content), "<u4", content.tobytes() + bytes(3), strides=(1,)) << 8
    )
    trigrams *= 0x9E3779B1
    trigrams >>= 32 - _TRIGRAM_BITS
    counts = np.stack(
        [
            np.bincount(row[:-2], minlength=1 << _TRIGRAM_BITS)
            for row in Ragged(trigrams, offsets).rows()
        ]
    )
    words = Words.of(texts).hashes()
    diversity = words.distinct().lengths / np.maximum(words.lengths, 1)
    freqs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    features = [
        np.sqrt(freqs),
        diversity[:, None] < _LEXICAL_DIVERSITY_THRESHOLDS,
        np.log1p(words.lengths) / 5,
        np.ones(len(texts)),
    ]
    return words.lengths, np.column_stack(features).astype(np.float32)


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return matrix_to_ragged(_extract_features(texts)[1]).to_lists()


def _collect_training_data(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the domain labels and feature matrix of a sample, sorted by ``domain`` and ``place``.

    Each batch is copied directly to its sorted positions. Sorting the table would copy all features several times,
    into memory that Arrow does not release afterwards.
    """
    order = pc.sort_indices(
        sample, [("domain", "ascending"), ("place", "ascending")]
    ).to_numpy()
    positions = np.argsort(order)
    features = np.empty((len(sample), _NUM_FEATURES), np.float32)
    offset = 0
    for batch in sample["features"].chunks:
        features[positions[offset : offset + len(batch)]] = (
            batch.flatten().to_numpy().reshape(-1, _NUM_FEATURES)
        )
        offset += len(batch)
    return sample["domain"].to_numpy()[order], features


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial logistic regression, with one column of ``weights`` for each of the ``domains``."""

    domains: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, labelled_docs: DataFrame, training_rows: int = MAX_TRAINING_ROWS
    ) -> "DomainClassifier":
        """Fit on at most ``training_rows`` rows with ``text`` and a non-null ``domain``.

        If there are no such rows, the classifier has the single domain ``unknown``.
        """
        df = labelled_docs.select(
            text_or_empty().alias("text"), col("domain").cast("string").alias("domain")
        ).dropna()
        featurise = make_text_udf(
            df.sparkSession, _extract_feature_lists, "array<float>"
        )
        sample = bounded_sample(df, training_rows, "text", "domain")
        sample = sample.select(
            "domain",
            xxhash64("text").alias("place"),
            featurise(col("text")).alias("features"),
        )
        labels, features = _collect_training_data(sample.toArrow())
        if not len(labels):
            return cls(("unknown",), np.zeros((_NUM_FEATURES, 1)))
        domains, label_indices = np.unique(labels, return_inverse=True)
        one_hot = np.eye(len(domains))[label_indices]

        def objective(coef: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = _log_softmax(
                (features @ coef.reshape(_NUM_FEATURES, -1).astype(np.float32)).astype(
                    float
                )
            )
            gradient = features.T @ (np.exp(log_probs) - one_hot).astype(np.float32)
            return (
                _L2_PENALTY / 2 * coef @ coef - np.sum(one_hot * log_probs),
                _L2_PENALTY * coef + gradient.ravel(),
            )

        return cls(
            tuple(domains),
            minimise(objective, _NUM_FEATURES * len(domains)).reshape(
                _NUM_FEATURES, -1
            ),
        )

    def memberships(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`MEMBERSHIP_TYPE` struct for each text: its word count and per-domain probabilities."""
        token_counts, features = _extract_features(texts)
        # Round because the last digits of a matrix product vary with the batch size.
        posteriors = np.exp(_log_softmax(features @ self.weights)).round(9)
        return pa.StructArray.from_arrays(
            [token_counts, matrix_to_ragged(posteriors).to_lists()],
            ["tokens", "posteriors"],
        )
