"""Resamples a corpus to target domain weights when domain membership is probabilistic.

A document with ``n`` tokens and posteriors ``p``, sampled at rate ``r``, contributes ``r * n * p`` expected tokens
to the domains. The rates minimise the squared error between those totals and the targets, bounded by 0 and a maximum
rate, using accelerated projected gradient descent (Beck and Teboulle, 2009). The residual is whitened by the Gram
matrix of the posteriors, which makes 1 the right step size. If the targets are feasible, the rates therefore stay
close to the initial uniform rate; otherwise the totals get as close to the targets as possible.

Each step is one aggregation over all documents. A document's gradient is its posteriors times a vector with one
entry per domain, so the list of those vectors defines every rate, and rates never need to be stored or joined.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    element_at,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    zip_with,
)

from orderloom.llm.corpus import text_or_empty
from orderloom.llm.domains import MEMBERSHIP_TYPE, DomainClassifier
from orderloom.llm.expressions import typed_literal, indices, let, deterministic_uniform
from orderloom.llm.scratch import Scratch
from orderloom.llm.tasks import make_text_udf

# Repeating text more often than this has diminishing returns (Muennighoff et al., 2023).
MAX_RATE = 4.0
TOLERANCE = 1e-4
_MAX_ITERATIONS = 100


def compute_target_shares(
    domains: tuple[str, ...], base_shares: np.ndarray, weights: Mapping[str, float]
) -> np.ndarray:
    """Return each domain's target share. Unweighted domains keep their base share; others split the rest by weight."""
    if not all(0 <= weight < np.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    requested = np.array([weights.get(domain, np.nan) for domain in domains], float)
    is_unset = np.isnan(requested)
    return np.where(
        is_unset,
        base_shares,
        base_shares[~is_unset].sum() * requested / (np.nansum(requested) or 1),
    )


def _with_memberships(
    docs: DataFrame, classifier: DomainClassifier, *columns: Column
) -> DataFrame:
    membership = make_text_udf(
        docs.sparkSession, classifier.memberships, MEMBERSHIP_TYPE
    )(text_or_empty())
    return (
        docs.select(*columns, membership.alias("membership"))
        .select("*", "membership.*")
        .drop("membership")
    )


def _compute_expected_domain_tokens(
    df: DataFrame, rates: Column, num_rates: int, num_domains: int
) -> np.ndarray:
    """Return the expected token count per domain for each of the ``num_rates`` per-document sampling rates."""
    exploded = df.select(
        "tokens", "posteriors", posexplode(rates).alias("which", "rate")
    )
    sums = (
        F.sum(col("rate") * col("tokens") * col("posteriors")[domain])
        for domain in range(num_domains)
    )
    totals = np.zeros((num_rates, num_domains))
    for rate_index, *token_counts in exploded.groupBy("which").agg(*sums).collect():
        totals[rate_index] = token_counts
    return totals


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. ``targets`` and ``expected`` hold the target and expected token counts per domain."""

    classifier: DomainClassifier
    max_rate: float
    even_rate: float
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[dict, ...] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        size: float = 1.0,
        max_rate: float = MAX_RATE,
        tolerance: float = TOLERANCE,
    ) -> "Mixture":
        """Fit sampling rates on all ``docs`` for a budget of ``size`` times their token count.

        The budget is allocated by :func:`compute_target_shares`. Tokens are whitespace-separated words. Fitting stops
        when every domain total is within ``tolerance`` times the budget of its target, or the totals have converged.
        """
        if size < 0 or max_rate <= 0:
            raise ValueError("size must not be negative, and max_rate must be positive")
        num_domains = len(classifier.domains)
        with Scratch(docs.sparkSession, "mixing") as scratch:
            memberships = scratch.store(_with_memberships(docs, classifier))
            gram = _compute_expected_domain_tokens(
                memberships, col("posteriors"), num_domains, num_domains
            )
            totals = gram.sum(axis=0)
            whitening = np.linalg.pinv(gram, 1e-9, hermitian=True)
            budget = size * totals.sum()
            uniform_rate = float(min(size, max_rate))
            targets = budget * compute_target_shares(
                classifier.domains, totals / (totals.sum() or 1), weights
            )

            mixture = cls(
                classifier,
                float(max_rate),
                uniform_rate,
                targets,
                uniform_rate * totals,
            )
            lookahead, max_change = mixture.expected, np.inf
            for iteration in range(_MAX_ITERATIONS):
                if (
                    min(np.abs(targets - mixture.expected).max(), 10 * max_change)
                    <= tolerance * budget
                ):
                    break
                step = {
                    "pull": (whitening @ (targets - lookahead)).tolist(),
                    "momentum": iteration / (iteration + 3),
                }
                mixture = replace(mixture, steps=(*mixture.steps, step))
                expected, lookahead = _compute_expected_domain_tokens(
                    memberships, mixture._descent(), 2, num_domains
                )
                max_change, mixture = np.abs(
                    expected - mixture.expected
                ).max(), replace(mixture, expected=expected)
        return mixture

    def _descent(self) -> Column:
        """Return a document's rate after all steps, and the lookahead point where the next gradient is evaluated."""

        def apply_step(state: Column, step: Column) -> Column:
            terms = zip_with(
                "posteriors",
                step["pull"],
                lambda posterior, direction: posterior * direction,
            )
            updated = aggregate(terms, state[1], lambda acc, x: acc + x)
            projected = least(greatest(updated, lit(0.0)), lit(self.max_rate))
            return let(
                projected,
                lambda rate: array(rate, rate + step["momentum"] * (rate - state[0])),
            )

        steps = typed_literal(
            self.steps, "array<struct<pull: array<double>, momentum: double>>"
        )
        return aggregate(
            steps, typed_literal([self.even_rate] * 2, "array<double>"), apply_step
        )

    def _drawn(self, docs: DataFrame, passthrough: Column, seed: int) -> DataFrame:
        uniform = deterministic_uniform(lit(seed), "doc_id", text_or_empty()).alias(
            "lot"
        )
        rates = _with_memberships(
            docs, self.classifier, passthrough, uniform
        ).withColumn("rate", self._descent()[0])
        return rates.withColumn("copies", floor(col("rate") + col("lot")).cast("int"))

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, the predicted ``domain``, ``posteriors``, ``tokens``, ``rate`` and ``copies`` per row.

        ``copies`` is the rate, stochastically rounded using a hash of id, text and ``seed``, so duplicate rows get the
        same value. Texts are not truncated. Null or empty texts have no tokens, so their rates affect no totals.
        Domain ties are broken by name. Other columns are ignored, and empty input produces empty output.
        """
        domains = lit(list(self.classifier.domains))
        prediction = element_at(
            domains, array_position("posteriors", array_max("posteriors")).cast("int")
        )
        posteriors = map_from_arrays(domains, "posteriors").alias("posteriors")
        copy_counts = self._drawn(docs, col("doc_id"), seed)
        return copy_counts.select(
            "doc_id", prediction.alias("domain"), posteriors, "tokens", "rate", "copies"
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row, with all its columns, repeated ``copies`` times as computed by :meth:`rates`."""
        copy_counts = self._drawn(docs, struct("*").alias("row"), seed)
        return copy_counts.select("row", explode(indices(col("copies")))).select(
            "row.*"
        )
