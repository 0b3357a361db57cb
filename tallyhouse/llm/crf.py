"""A binary linear-chain conditional random field (CRF), vectorized over a batch of sequences.

Sequences are concatenated into one feature matrix with one row per item, and ``lengths`` gives the
number of rows in each sequence.
"""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

# Maps a parameter vector to the objective's value and gradient.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_LBFGS_HISTORY_SIZE = 10
# The Armijo sufficient-decrease constant, and the relative tolerance on the expected decrease for convergence.
_SUFFICIENT_GAIN, _NEGLIGIBLE_GAIN = 1e-4, 1e-7


def _row_indices_by_step(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, starting from the second position."""
    positions = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    return np.split(
        np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))
    )[1:-1]


def _lbfgs_direction(
    grad: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction by two-loop recursion over recent parameter and gradient changes."""
    if not history:
        return -grad / max(1.0, np.linalg.norm(grad))
    direction, alphas = -grad, []
    for param_delta, grad_delta in reversed(history):
        alphas.append(param_delta @ direction / (param_delta @ grad_delta))
        direction -= alphas[-1] * grad_delta
    param_delta, grad_delta = history[-1]
    direction *= param_delta @ grad_delta / (grad_delta @ grad_delta)
    for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (
            alpha - grad_delta @ direction / (param_delta @ grad_delta)
        ) * param_delta
    return direction


def _minimize(objective: Objective, params: np.ndarray, max_iter: int) -> np.ndarray:
    """Minimize a strictly convex function with L-BFGS, stopping at convergence or after ``max_iter`` iterations."""
    history, (loss, grad) = deque(maxlen=_LBFGS_HISTORY_SIZE), objective(params)
    step = _lbfgs_direction(grad, history)
    for _ in range(max_iter):
        expected_decrease = -(grad @ step)
        if expected_decrease <= _NEGLIGIBLE_GAIN * max(1.0, loss):
            break
        new_loss, new_grad = objective(params + step)
        if loss - new_loss >= _SUFFICIENT_GAIN * expected_decrease:
            history.append((step, new_grad - grad))
            params = params + step
            loss = new_loss
            grad = new_grad
            step = _lbfgs_direction(grad, history)
        else:
            step = step / 2
    return params


@dataclass(frozen=True)
class ChainCRF:
    """A binary CRF. ``weights`` score label 1 relative to 0, and ``transitions[a, b]`` scores ``b`` after ``a``."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability of label 1 for each row, given its whole sequence."""
        forward, backward, _ = self._messages(features, _row_indices_by_step(lengths))
        log_scores = forward + backward
        return np.exp(log_scores[:, 1] - np.logaddexp(*log_scores.T))

    def _messages(
        self, features: np.ndarray, steps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return forward, backward and emission log scores by row and label. Forward includes the row's emission."""
        emissions = np.column_stack([np.zeros(len(features)), features @ self.weights])
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for rows in steps:
            path_scores = forward[rows - 1, :, None] + self.transitions
            forward[rows] += np.logaddexp(path_scores[:, 0], path_scores[:, 1])
        for rows in reversed(steps):
            path_scores = self.transitions + (emissions[rows] + backward[rows])[:, None]
            backward[rows - 1] = np.logaddexp(path_scores[..., 0], path_scores[..., 1])
        return forward, backward, emissions

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        l2_penalty: float = 0.1,
        max_iter: int = 100,
    ) -> "ChainCRF":
        """Maximize the L2-regularized conditional log-likelihood of ``labels``. Sequences must be non-empty."""
        steps = _row_indices_by_step(lengths)
        last_rows = np.cumsum(lengths) - 1
        non_first_rows = np.setdiff1d(np.arange(len(labels)), last_rows - lengths + 1)
        observed_transitions = np.bincount(
            2 * labels[non_first_rows - 1] + labels[non_first_rows], minlength=4
        )
        observed = np.concatenate([labels @ features, observed_transitions])

        def unpack(params: np.ndarray) -> "ChainCRF":
            return cls(params[:-4], params[-4:].reshape(2, 2))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            model = unpack(params)
            forward, backward, emissions = model._messages(features, steps)
            log_normalizer = np.logaddexp(*(forward + backward).T)
            positive_probs = np.exp(forward[:, 1] + backward[:, 1] - log_normalizer)
            suffix_scores = emissions + backward - log_normalizer[:, None]
            expected_transitions = np.exp(
                forward[non_first_rows - 1, :, None]
                + model.transitions
                + suffix_scores[non_first_rows, None]
            ).sum(axis=0)
            expected = np.concatenate(
                [positive_probs @ features, expected_transitions.ravel()]
            )
            loss = (
                log_normalizer[last_rows].sum()
                - observed @ params
                + l2_penalty * (params @ params) / 2
            )
            return loss, expected - observed + l2_penalty * params

        return unpack(_minimize(objective, np.zeros(len(observed)), max_iter))
