"""A generative label model that turns the votes of labelling functions (LFs) into soft labels.

The true class is latent. Given the class, each LF depends on at most one other, so correlated LFs
are not double-counted. The dependencies form the forest that maximises conditional mutual
information (Chow and Liu, 1968). The model is fitted by expectation maximisation on the counts of
distinct vote patterns. Known labels are used when available but are not required.
"""

from dataclasses import dataclass

import numpy as np

from yardbook.llm.documents import sigmoid

_SMOOTHING = 0.5
_NUM_ITERATIONS = 40
_ANCHOR_SHARE = 0.5


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters of the label model.

    ``fires[c, j, v]`` is the probability that LF j fires, given class c and its parent's vote v. A
    root LF has a ``parent`` of -1 and uses v = 0. ``accuracy`` is the fraction of each LF's votes
    that are correct, and ``correlation`` is the within-class correlation of each pair of LFs.
    """

    prior: float
    parent: np.ndarray
    fires: np.ndarray
    accuracy: np.ndarray
    correlation: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        log_odds = np.full(len(votes), np.log(self.prior / (1 - self.prior)))
        for lf, parent in enumerate(self.parent):
            fire_probs = self.fires[
                :, lf, (votes[:, parent] & (parent >= 0)).astype(int)
            ]
            clean_likelihood, toxic_likelihood = np.where(
                votes[:, lf], fire_probs, 1 - fire_probs
            )
            log_odds += np.log(toxic_likelihood / clean_likelihood)
        return sigmoid(log_odds)


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model to vote patterns, their document ``counts`` and ``labels`` (NaN if unknown).

    The correlation threshold drops with each iteration, so the strongest dependencies are added
    first. Redundant LFs are thus modelled before they can be mistaken for class signal, and class
    signal before it can be mistaken for a dependency.
    """
    is_labelled = ~np.isnan(labels)
    weights = counts.astype(float)
    if is_labelled.any():
        # Upweight labelled rows so that they anchor the classes regardless of corpus size.
        weights[is_labelled] *= max(
            1, _ANCHOR_SHARE * weights.sum() / weights[is_labelled].sum()
        )
    posterior = 1 - 0.3 ** votes.sum(axis=1)
    for min_correlation in np.linspace(0.8, 0.1, _NUM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        joint = np.stack(
            [_joint_counts(votes, weights * p) for p in (1 - posterior, posterior)]
        )
        parent = _dependency_forest(joint, min_correlation)
        model = _estimate_parameters(
            joint, parent, (weights @ posterior + _SMOOTHING) / (weights.sum() + 2)
        )
        posterior = model.posterior(votes)
    return model


def _joint_counts(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted counts, where ``[j, k, a, b]`` counts LF j voting a and LF k voting b."""
    both = votes.T @ (votes * weights[:, None])
    only_first = both.diagonal()[:, None] - both
    neither = weights.sum() - both - only_first - only_first.T
    return (
        np.array([[neither, only_first.T], [only_first, both]])
        .transpose(2, 3, 0, 1)
        .clip(0)
    )


def _estimate_parameters(
    joint: np.ndarray, parent: np.ndarray, prior: float
) -> LabelModel:
    lfs = np.arange(len(parent))
    marginals = joint[:, lfs, lfs].sum(axis=3, keepdims=True)
    counts = np.where((parent >= 0)[:, None, None], joint[:, lfs, parent], marginals)
    # Smooth both classes towards the same rate, so that an LF that never fires is uninformative.
    pooled_rate = (counts[:, :, 1].sum(axis=0) + _SMOOTHING) / (
        counts.sum(axis=(0, 2)) + 2 * _SMOOTHING
    )
    fire_probs = (counts[:, :, 1] + pooled_rate) / (counts.sum(axis=2) + 1)

    incorrect, correct = marginals[:, :, 1, 0] + _SMOOTHING
    return LabelModel(
        prior, parent, fire_probs, correct / (correct + incorrect), _correlation(joint)
    )


def _correlation(joint: np.ndarray) -> np.ndarray:
    covariance = (joint - _expected_joint_counts(joint))[..., 1, 1].sum(axis=0)
    std = np.sqrt(covariance.diagonal().clip(1e-12))
    return covariance / np.outer(std, std)


def _expected_joint_counts(joint: np.ndarray) -> np.ndarray:
    row_totals, column_totals = (joint.sum(axis=axis, keepdims=True) for axis in (4, 3))
    return (
        row_totals * column_totals / joint.sum(axis=(3, 4), keepdims=True).clip(1e-12)
    )


def _dependency_forest(joint: np.ndarray, min_correlation: float) -> np.ndarray:
    """Run Prim's algorithm over the dependencies whose gain justifies two extra parameters."""
    gain = (
        joint * np.log((joint + 1e-12) / (_expected_joint_counts(joint) + 1e-12))
    ).sum(axis=(0, 3, 4))
    gain -= np.log1p(joint.sum(axis=(0, 3, 4)))
    gain[np.abs(_correlation(joint)) < min_correlation] = 0
    parent = np.full(len(gain), -1)
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        lf = np.flatnonzero(unvisited)[best_gain[unvisited].argmax()]
        unvisited[lf] = False
        improved = unvisited & (gain[lf] > best_gain)
        parent[improved], best_gain[improved] = lf, gain[lf, improved]
    return parent
