"""Estimates the accuracies of noisy voters (labelling functions), and their dependencies, from their agreement.

This is the generative model of weak supervision (Ratner et al., "Data Programming", 2016), in which a latent label
generates the votes. Voters that remain strongly correlated given the label are modelled as dependent along a spanning
forest (Chow and Liu, 1968), so redundant voters are not double-counted. Accuracies and dependencies are both fitted
by expectation maximisation. Known labels are optional; when present, they anchor the latent label.
"""

from dataclasses import dataclass, replace

import numpy as np

from orderloom.llm.fitting import sigmoid

# Prior for each voter: its false and true positive rates, and the strength of that prior.
_PRIOR_RATES = np.array([0.001, 0.2])
_PRIOR_PSEUDOCOUNT = 1.0
# Weaker correlations are ignored. Otherwise the model would use them, rather than the label, to explain agreement.
_DEPENDENCY_CORRELATION_THRESHOLD = 0.7
# Cap on the total weight of unlabelled rows, so that they do not outweigh known labels (Nigam et al., 2000).
_UNLABELLED_ROWS = 200
_MAX_ITERATIONS = 200


def _unpack_votes(votes: np.ndarray, voters: int) -> np.ndarray:
    return votes[:, None] >> np.arange(voters) & 1


def _find_dependency_parents(correlations: np.ndarray) -> np.ndarray:
    """Return each voter's parent in a maximum spanning forest, using Prim's algorithm. A root is its own parent."""
    parents = np.arange(len(correlations))
    visited = np.arange(len(correlations)) == 0
    while not visited.all():
        edge_weights = np.where(visited[:, None] & ~visited, correlations, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        visited[child] = True
        if correlations[parent, child] >= _DEPENDENCY_CORRELATION_THRESHOLD:
            parents[child] = parent
    return parents


@dataclass(frozen=True)
class LabelModel:
    """Generative label model with a class ``prior`` and the voters' ``parents`` in the dependency forest.

    ``pairs[label, vote of a, vote of b, a, b]`` is the joint probability of two votes given the label.
    """

    prior: np.ndarray
    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray, voters: int
    ) -> "LabelModel":
        """Fit on row ``counts`` grouped by ``votes`` (one bit per voter) and ``labels`` (NaN if unlabelled)."""
        flags = _unpack_votes(votes, voters)
        is_latent = np.isnan(labels)
        posteriors = np.where(is_latent, 1 - 0.5 ** flags.sum(axis=1), labels)
        if np.any(labels > 0):
            counts = counts * np.where(
                is_latent,
                _UNLABELLED_ROWS / max(counts[is_latent].sum(), _UNLABELLED_ROWS),
                1,
            )
        for _ in range(_MAX_ITERATIONS):
            model = cls._estimate(
                flags, np.stack([1 - posteriors, posteriors]) * counts
            )
            previous = posteriors
            posteriors = np.where(is_latent, model.posterior(votes), labels)
            if np.allclose(previous, posteriors, atol=1e-5):
                break
        return model

    @classmethod
    def _estimate(cls, flags: np.ndarray, weights: np.ndarray) -> "LabelModel":
        one_hot = np.stack([1.0 - flags, flags])
        class_counts = weights.sum(axis=1) + _PRIOR_PSEUDOCOUNT
        rates = (
            weights @ flags + _PRIOR_PSEUDOCOUNT * _PRIOR_RATES[:, None]
        ) / class_counts[:, None]
        marginals = np.stack([1 - rates, rates], axis=1)
        independent = np.einsum("lua,lvb->luvab", marginals, marginals)
        pair_counts = np.array(
            [
                [[a.T * weight @ b for b in one_hot] for a in one_hot]
                for weight in weights
            ]
        )
        pairs = (pair_counts + _PRIOR_PSEUDOCOUNT * independent) / class_counts[
            :, None, None, None, None
        ]
        independent_model = cls(
            class_counts / class_counts.sum(), pairs, np.arange(flags.shape[1])
        )
        return replace(
            independent_model,
            parents=_find_dependency_parents(independent_model.correlations),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of a positive label for each combination of ``votes``."""
        voters = np.arange(len(self.parents))
        flags = _unpack_votes(votes, len(voters))
        joint_probs = self.pairs[..., self.parents, voters]
        unnormalised = np.where(
            self.parents == voters, joint_probs.sum(axis=1, keepdims=True), joint_probs
        )
        log_probs = np.log(unnormalised / unnormalised.sum(axis=2, keepdims=True))
        log_likelihood_ratio = (log_probs[1] - log_probs[0])[
            flags[:, self.parents], flags, voters
        ].sum(axis=1)
        return sigmoid(log_likelihood_ratio + np.log(self.prior[1] / self.prior[0]))

    @property
    def flag_rates(self) -> np.ndarray:
        """The false positive rate and true positive rate of each voter."""
        return self.pairs[:, :, 1, 0].sum(axis=1)

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each voter: the probability that a row it flags is positive."""
        return self.prior[1] * self.flag_rates[1] / (self.prior @ self.flag_rates)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise correlations between voters, conditional on the label."""
        rates = self.flag_rates
        covariance = np.tensordot(
            self.prior, self.pairs[:, 1, 1] - rates[:, :, None] * rates[:, None], 1
        )
        std = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)
