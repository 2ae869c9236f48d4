"""A binary linear-chain conditional random field (CRF), vectorized over many sequences.

Sequences are concatenated, one feature row per item, and sequence ``i`` starts at ``offsets[i]``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tillroll.llm.arrays import list_positions

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 60
_CONVERGENCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class ChainCrf:
    """``weights`` score label 1 against label 0; ``transitions[a, b]`` scores b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1, given its full sequence."""
        _, forward, backward = self.messages(features, offsets)
        log_scores = forward + backward
        return np.exp(log_scores[:, 1] - np.logaddexp(*log_scores.T))

    def messages(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each item's 2x2 potential and its forward and backward messages in log space."""
        positions = list_positions(offsets)
        potentials = self.transitions * (positions > 0)[:, None, None]
        potentials[:, :, 1] += (features @ self.weights)[:, None]
        next_potentials = np.roll(
            potentials * (positions > 0)[:, None, None], -1, axis=0
        )
        reverse_positions = list_positions(offsets[-1] - offsets[::-1])
        backward = _log_prefix_products(
            next_potentials[::-1].transpose(0, 2, 1), reverse_positions
        )[::-1]
        return potentials, _log_prefix_products(potentials, positions), backward


def fit_chain_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> ChainCrf:
    """Fit a CRF by maximum likelihood with L2 regularization ``penalty / 2 * ||params||^2``."""
    non_initial = np.flatnonzero(list_positions(offsets) > 0)
    transition_counts = np.bincount(
        labels[non_initial - 1] * 2 + labels[non_initial], minlength=4
    )
    observed = np.concatenate([labels @ features, transition_counts])

    def build_crf(params: np.ndarray) -> ChainCrf:
        return ChainCrf(params[:-4], params[-4:].reshape(2, 2))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials, forward, backward = build_crf(params).messages(features, offsets)
        log_z = np.logaddexp(*(forward + backward).T)
        scaled_backward = backward - log_z[:, None]
        pair_probs = np.exp(
            forward[non_initial - 1, :, None]
            + potentials[non_initial]
            + scaled_backward[non_initial, None, :]
        )
        positive_probs = np.exp(forward + scaled_backward)[:, 1]
        expected = np.concatenate(
            [positive_probs @ features, pair_probs.sum(axis=0).ravel()]
        )
        loss = log_z[offsets[:-1]].sum() + params @ (penalty / 2 * params - observed)
        return loss, expected - observed + penalty * params

    approx_hessian = np.eye(len(observed)) * penalty
    approx_hessian[:-4, :-4] += features.T @ features / 100
    approx_hessian[-4:, -4:] += np.diag(transition_counts) / 100
    return build_crf(_minimize_lbfgs(loss_and_gradient, np.linalg.inv(approx_hessian)))


def _log_prefix_products(matrices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the first row of each cumulative matrix product per sequence, in log space.

    The stride doubles on every pass, so the number of passes is logarithmic in sequence length.
    """
    products, stride = matrices.copy(), 1
    while len(rows := np.flatnonzero(positions >= stride)):
        left = products[rows - stride]
        right = products[rows]
        products[rows] = np.logaddexp(
            left[:, :, :1] + right[:, :1], left[:, :, 1:] + right[:, 1:]
        )
        stride *= 2
    return products[:, 0]


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Run L-BFGS from zero on a strictly convex objective that returns its loss and gradient."""
    params = np.zeros(len(preconditioner))
    loss, gradient = objective(params)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = preconditioner @ step
        if history:
            param_delta, grad_delta = history[-1]
            step *= (
                param_delta @ grad_delta / (grad_delta @ preconditioner @ grad_delta)
            )
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step += param_delta * (
                alpha - grad_delta @ step / (param_delta @ grad_delta)
            )

        while (trial := objective(params + step))[0] > loss + gradient @ step / 100:
            step /= 2
        params = params + step
        if loss - trial[0] <= _CONVERGENCE_TOLERANCE * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        loss, gradient = trial
    return params
