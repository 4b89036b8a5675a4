"""Train a linear classifier on positive and unlabelled (PU) examples, with no labelled negatives.

Unlabelled text is a mixture of positives (a fraction ``prior``) and negatives. The negative-class risk is therefore
the unlabelled risk minus ``prior`` times the same risk on positives. This estimator is unbiased, but a model that
overfits its positives drives it below zero, so it is constrained to be non-negative (Kiryo et al., 2017).
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

STEPS = 120
STEP_SIZE = 0.3
FOLDS = 2

# Dense features are numerous and correlated. With the full step size, their combined update would overshoot.
DENSE_STEP_SIZE = 0.02

# Dropout: each step keeps only this fraction of the terms, to prevent co-adaptation of terms that tend to co-occur.
TERM_KEEP_PROBABILITY = 0.5

# The estimated prior is lowered by this many standard errors. An overestimate forces negatives to be classified as
# positive, whereas a slight underestimate does not move the decision boundary.
PRIOR_MARGIN = 2.0


@dataclass(frozen=True)
class Features:
    """A feature matrix with one row per text: ``dense`` columns, then ``n_terms`` sparse columns in COO format."""

    dense: np.ndarray
    n_terms: int
    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Return the sigmoid of each row's logit. The first weight is the bias."""
        bias, dense_weights, term_weights = np.split(
            weights, [1, 1 + self.dense.shape[1]]
        )
        logits = bias + np.einsum(
            "ij,j->i", self.dense, dense_weights.astype(self.dense.dtype)
        )
        logits += np.bincount(
            self.texts, self.values * term_weights[self.terms], len(self.dense)
        )
        return (1 + np.tanh(logits / 2)) / 2

    def gradient(self, logit_grads: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient with respect to each row's logit."""
        term_grads = np.bincount(
            self.terms, self.values * logit_grads[self.texts], self.n_terms
        )
        return np.concatenate(
            [
                [logit_grads.sum()],
                logit_grads.astype(self.dense.dtype) @ self.dense,
                term_grads,
            ]
        )


def non_negative_risk(
    scores: np.ndarray,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    prior: float,
    miss_cost: float = 1.0,
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and the training gradient for each score.

    A false negative costs ``miss_cost`` times as much as a false positive. While the estimated negative-class risk
    is below zero, the returned gradient is the one that pushes it back up.
    """
    pos_weights = prior * is_positive / is_positive.sum()
    unl_weights = is_unlabelled / is_unlabelled.sum()
    positive_risk = miss_cost * pos_weights @ (1 - scores)
    negative_risk = (unl_weights - pos_weights) @ scores
    if negative_risk < 0:
        return positive_risk, pos_weights - unl_weights
    return positive_risk + negative_risk, unl_weights - (1 + miss_cost) * pos_weights


def fit_weights(
    features: Features,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    *,
    penalty: float,
    prior: float | None = None,
    max_prior: float = 1.0,
    miss_cost: float = 1.0,
) -> tuple[np.ndarray, float]:
    """Return the weights that minimise ``non_negative_risk``, and the prior (given, or estimated up to ``max_prior``).

    An initial model only separates positive from unlabelled rows, which needs no prior. It is cross-fitted so that
    its out-of-fold scores can estimate the prior, and its weights warm-start the optimisation.
    """
    positive_mean = features.dense[is_positive].mean(axis=0)
    features = replace(features, dense=features.dense - positive_mean)
    fold = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive)) % FOLDS
    )
    fold_weights = [
        _fit_logistic_regression(
            features, is_positive & (fold != k), is_unlabelled & (fold != k), penalty
        )
        for k in range(FOLDS)
    ]
    if prior is None:
        oof_scores = np.choose(
            fold, [features.scores(weights) for weights in fold_weights]
        )
        prior = min(
            estimate_prior(oof_scores[is_positive], oof_scores[is_unlabelled]),
            max_prior,
        )

    def logit_grad_fn(scores: np.ndarray) -> np.ndarray:
        return (
            non_negative_risk(scores, is_positive, is_unlabelled, prior, miss_cost)[1]
            * scores
            * (1 - scores)
            / prior
        )

    weights = _minimize_with_adam(
        features, np.mean(fold_weights, axis=0), logit_grad_fn, penalty
    )
    weights[0] -= positive_mean @ weights[1 : 1 + len(positive_mean)]
    return weights, prior


def estimate_prior(positive_scores: np.ndarray, unlabelled_scores: np.ndarray) -> float:
    """Conservatively estimate the fraction of positives among unlabelled rows, from the scores of both samples.

    Above a high enough score all unlabelled rows are positive, so the prior is the ratio of the two samples' tail
    fractions. The chosen threshold minimises the upper confidence bound on that ratio (Garg et al., 2021).
    At least half of the positives must lie above it, so that a small subgroup cannot dominate the estimate.
    """
    thresholds = np.unique(
        positive_scores[positive_scores <= np.median(positive_scores)]
    )

    def estimate_tail(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        fraction = (
            len(scores) - np.searchsorted(np.sort(scores), thresholds) + 0.5
        ) / (len(scores) + 1)
        return fraction, (1 - fraction) / (fraction * len(scores))

    (pos_tail, pos_variance), (unl_tail, unl_variance) = estimate_tail(
        positive_scores
    ), estimate_tail(unlabelled_scores)
    ratio = unl_tail / pos_tail
    margin = np.exp(PRIOR_MARGIN * np.sqrt(pos_variance + unl_variance))
    best = np.argmin(ratio * margin**2)
    return float(min(ratio[best], 1) / margin[best])


def _fit_logistic_regression(
    features: Features,
    is_positive: np.ndarray,
    is_unlabelled: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a class-balanced logistic regression of positive against unlabelled rows and return its weights."""
    pos_weights, unl_weights = (
        mask / max(mask.sum(), 1) for mask in (is_positive, is_unlabelled)
    )
    initial_weights = np.zeros(1 + features.dense.shape[1] + features.n_terms)
    return _minimize_with_adam(
        features,
        initial_weights,
        lambda scores: unl_weights * scores - pos_weights * (1 - scores),
        penalty,
    )


def _minimize_with_adam(
    features: Features,
    weights: np.ndarray,
    logit_grad_fn: Callable[[np.ndarray], np.ndarray],
    penalty: float,
) -> np.ndarray:
    """Run Adam with linear learning rate decay and an L1 ``penalty`` that zeroes out uninformative features."""
    rng = np.random.default_rng(0)
    step_sizes = np.repeat(
        [STEP_SIZE, DENSE_STEP_SIZE, STEP_SIZE],
        [1, features.dense.shape[1], features.n_terms],
    )
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(STEPS):
        masked = replace(
            features,
            values=features.values
            * (rng.random(len(features.values)) < TERM_KEEP_PROBABILITY),
        )
        gradient = masked.gradient(logit_grad_fn(masked.scores(weights)))
        first_moment += 0.3 * (gradient - first_moment)
        second_moment += (gradient**2 - second_moment) / min(step + 1, 20)
        learning_rate = (
            step_sizes * (1 - step / STEPS) / (np.sqrt(second_moment) + penalty)
        )
        weights = weights - learning_rate * first_moment
        weights[1:] -= np.clip(
            weights, -learning_rate * penalty, learning_rate * penalty
        )[1:]
    return weights
