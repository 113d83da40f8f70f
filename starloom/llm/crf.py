"""A linear-chain conditional random field (CRF) with labels 0 and 1, vectorized over sequences.

Sequences are concatenated; `positions` holds each element's index within its sequence.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_LOG_ODDS = 30.0


class LinearChainCRF(NamedTuple):
    """Feature weights for label 1, and transition scores between consecutive labels."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each element's marginal probability of label 1, given its whole sequence."""
        return self.forward_backward(features, positions)[0][:, :, 1].sum(axis=1)

    def forward_backward(
        self, features: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Return each element's (previous, current) label marginals and the sum of log Z."""
        log_odds = np.einsum("ij,j->i", features, self.weights).clip(
            -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        potentials = np.where(
            positions[:, None, None] > 0, np.exp(self.transitions), 1.0
        )
        potentials[:, :, 1] *= np.exp(log_odds)[:, None]
        lengths = np.diff(np.flatnonzero(positions == 0), append=len(positions))
        remaining = np.repeat(lengths, lengths) - 1 - positions

        forward = np.roll(_compute_messages(potentials, positions), 1, axis=0)
        backward = np.roll(
            _compute_messages(potentials[::-1].swapaxes(1, 2), remaining[::-1]),
            1,
            axis=0,
        )[::-1]
        forward[positions == 0] = backward[remaining == 0] = 0.5
        forward_scores = forward[:, :, None] * potentials
        joint = forward_scores * backward[:, None, :]
        return joint / _matrix_sums(joint), float(
            np.log(_matrix_sums(forward_scores)).sum()
        )


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    positions: np.ndarray,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood.

    The regularization term is `l2_penalty` times half the squared norm of the parameters.
    """
    non_initial = np.flatnonzero(positions > 0)
    transition_counts = np.bincount(
        2 * labels[non_initial - 1] + labels[non_initial], minlength=4
    )
    observed = np.concatenate((labels @ features, transition_counts))

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        joint, log_partition = model.forward_backward(features, positions)
        log_odds = np.einsum("ij,j->i", features, model.weights).clip(
            -MAX_LOG_ODDS, MAX_LOG_ODDS
        )
        score = log_odds[labels == 1].sum() + transition_counts @ params[-4:]
        expected_features = np.einsum("i,ij->j", joint[:, :, 1].sum(axis=1), features)
        expected = np.concatenate(
            (expected_features, joint[non_initial].sum(axis=0).ravel())
        )
        loss = log_partition - score + l2_penalty * params @ params / 2
        return loss, expected - observed + l2_penalty * params

    return build_model(_minimize_lbfgs(loss_and_gradient, np.zeros(len(observed))))


def _matrix_sums(matrices: np.ndarray) -> np.ndarray:
    return np.einsum("nij->n", matrices)[:, None, None]


def _compute_messages(potentials: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Compute the label distribution after each sequence prefix with a recursive-doubling scan."""
    products = potentials / _matrix_sums(potentials)
    stride, active = 1, np.flatnonzero(positions > 0)
    while len(active):
        combined = products[active - stride] @ products[active]
        products[active] = combined / _matrix_sums(combined)
        stride *= 2
        active = active[positions[active] >= stride]
    return products[:, 0] + products[:, 1]


def _minimize_lbfgs(
    objective: Callable, params: np.ndarray, max_iter: int = 100
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_iter):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )
        step = direction / max(np.abs(direction).max(), 1)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step + 1e-9:
            step = step / 2
        history.append((step, trial[1] - gradient))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= 1e-4 * max(loss, 1):
            break
    return params
