"""A generative label model fitted to the counts of each vote combination.

Given the latent label, each voter depends on at most one other voter. These dependencies form the
tree that maximises conditional mutual information (Chow and Liu, 1968), which avoids double
counting correlated voters. Expectation maximisation (EM) fits the tree and its conditional
probabilities. Known labels constrain the fit when available, but are optional.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SMOOTHING = 0.1
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        prior: The prior probability that a document is toxic.
        parents: Each voter's parent in the dependency tree. A root is its own parent.
        rates: The probability that a voter fires, indexed by label, voter and parent vote.
        accuracies: Each voter's precision: the probability that a document it flags is toxic.
        correlations: Pairwise voter correlations, conditional on the label.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        initial_probs: np.ndarray,
        shrinkage: float = 0.0,
        min_correlation: float = 0.3,
    ) -> LabelModel:
        """Fit to rows of binary ``votes`` weighted by ``counts``. Missing ``labels`` are NaN.

        ``initial_probs`` is each row's initial toxicity probability, which breaks the symmetry
        between the two classes. Every iteration blends it into the posterior with weight
        ``shrinkage``, since without labels nothing else stops a group of correlated voters from
        being explained away as a shared error. Voters whose absolute correlation is below
        ``min_correlation`` are treated as independent.
        """
        is_labelled = ~np.isnan(labels)
        n_labelled = counts[is_labelled].sum()
        n_unlabelled = counts[~is_labelled].sum()
        # Upweight scarce labelled rows so that unlabelled rows do not dominate the fit.
        weights = counts * np.where(
            is_labelled, max(1.0, n_unlabelled / max(n_labelled, 100)), 1.0
        )
        probs = np.where(is_labelled, labels, initial_probs)
        for _ in range(_MAX_ITERATIONS):
            model = cls._estimate(
                votes, weights * np.stack([1 - probs, probs]), min_correlation
            )
            blended_probs = shrinkage * initial_probs + (
                1 - shrinkage
            ) * model.posterior(votes)
            prev_probs = probs
            probs = np.where(is_labelled, labels, blended_probs)
            if np.abs(probs - prev_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior toxicity probability for each row of votes."""
        rates = self.rates[:, np.arange(len(self.parents)), votes[:, self.parents]]
        clean_loglik, toxic_loglik = np.log(np.where(votes, rates, 1 - rates)).sum(
            axis=2
        )
        return sigmoid(
            toxic_loglik - clean_loglik + np.log(self.prior / (1 - self.prior))
        )

    @classmethod
    def _estimate(
        cls, votes: np.ndarray, weights: np.ndarray, min_correlation: float
    ) -> LabelModel:
        """Return the maximum-likelihood model for per-row clean and toxic ``weights`` (M-step)."""
        one_hot = np.stack([1 - votes, votes], axis=2).astype(float)
        # Axes: label, voter i, voter j, vote of i, vote of j.
        joint = (
            np.einsum("yr,ria,rjb->yijab", weights, one_hot, one_hot, optimize=True)
            + _SMOOTHING
        )
        marginal_i = joint.sum(axis=4, keepdims=True)
        marginal_j = joint.sum(axis=3, keepdims=True)
        totals = joint.sum(axis=(3, 4), keepdims=True)
        mutual_info = (joint * np.log(joint * totals / (marginal_i * marginal_j))).sum(
            axis=(0, 3, 4)
        )
        covariance = (joint - marginal_i * marginal_j / totals)[..., 1, 1].sum(axis=0)
        stddev = np.sqrt(np.maximum(np.diag(covariance), 1))
        correlations = covariance / np.outer(stddev, stddev)

        voters = np.arange(votes.shape[1])
        parents = _maximum_spanning_forest(
            mutual_info * (np.abs(correlations) >= min_correlation)
        )
        vote_counts = weights @ votes + _SMOOTHING
        class_counts = weights.sum(axis=1) + 2 * _SMOOTHING
        conditional_rates = (
            joint[:, voters, parents, 1, :] / marginal_j[:, voters, parents, 0, :]
        )
        marginal_rates = (vote_counts / class_counts[:, None])[:, :, None]
        rates = np.where(
            (parents == voters)[:, None], marginal_rates, conditional_rates
        )
        return cls(
            class_counts[1] / class_counts.sum(),
            parents,
            rates,
            vote_counts[1] / vote_counts.sum(0),
            correlations,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _maximum_spanning_forest(weights: np.ndarray) -> np.ndarray:
    """Return node parents in the maximum spanning forest of positive edges; a root is its own."""
    parents = np.arange(len(weights))
    best_weights = np.zeros(len(weights))
    is_unvisited = np.ones(len(weights), bool)
    while is_unvisited.any():
        node = np.where(is_unvisited, best_weights, -1).argmax()
        is_unvisited[node] = False
        is_better = is_unvisited & (weights[node] > best_weights)
        parents[is_better], best_weights[is_better] = node, weights[node, is_better]
    return parents
