"""A linear-chain conditional random field (CRF), vectorized over batches of sequences.

All sequences are concatenated into one array, with boundaries given by ``offsets``. Each step of a
recursion processes one timestep across all sequences that are long enough.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from windrow.llm.ragged import RaggedArray

LBFGS_HISTORY_SIZE = 10
RELATIVE_TOLERANCE = 1e-6
# Clipping losses keeps the upper bound valid and preserves precision in long sums.
MAX_COUNTED_LOSS = 100


class Crf(NamedTuple):
    """CRF parameters: emission ``weights[feature, label]`` and ``transitions[from, to]`` scores."""

    weights: np.ndarray
    transitions: np.ndarray


def marginals(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability of each label at each position, given the full sequence."""
    return _forward_backward(emissions, transitions, _positions_by_timestep(offsets))[0]


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Decode the most likely labels of each sequence, optimized for label 0 being the most common.

    A run of other labels is on the best path only if it outscores label 0. Prefix sums of an upper
    bound on each position's gain rule out positions where no such run is possible. Those are fixed
    to label 0, splitting the sequence into short segments that are decoded independently.
    """
    transition_gains = (transitions - transitions[0, 0]).max(axis=0).clip(0)
    upper_bounds = np.full(len(emissions), -np.inf)
    for label in range(1, len(transitions)):
        np.maximum(
            upper_bounds,
            emissions[:, label] + transition_gains[label],
            out=upper_bounds,
        )
    sums = np.append(
        0, np.cumsum((upper_bounds - emissions[:, 0]).clip(-MAX_COUNTED_LOSS))
    )
    max_run_gains = np.maximum.accumulate(sums[:0:-1])[::-1] - np.minimum.accumulate(
        sums[:-1]
    )
    needs_decoding = max_run_gains + transition_gains[0] > 0

    positions = np.flatnonzero(needs_decoding)
    is_seq_start = np.zeros(len(emissions) + 1, bool)
    is_seq_start[offsets] = True
    is_fixed = np.append(~needs_decoding, False)
    follows_fixed = is_fixed[positions - 1] & ~is_seq_start[positions]
    scores = emissions[positions].astype(np.float64)
    scores[follows_fixed] += transitions[0]
    scores[is_fixed[positions + 1] & ~is_seq_start[positions + 1]] += transitions[:, 0]
    segment_offsets = np.append(
        np.flatnonzero(follows_fixed | is_seq_start[positions]), len(positions)
    )

    labels = np.zeros(len(emissions), np.int64)
    labels[positions] = _viterbi_decode(
        scores, transitions, _positions_by_timestep(segment_offsets)
    )
    return labels


def fit(
    features: np.ndarray,
    labels: RaggedArray,
    n_labels: int,
    *,
    penalty: float,
    iterations: int = 80,
) -> Crf:
    """Fit a CRF to sequences of ``labels`` by maximum likelihood, with an L2 ``penalty``.

    ``features`` has one row per position. Empty input produces all-zero weights.
    """
    steps = _positions_by_timestep(labels.offsets)
    observed = np.eye(n_labels)[labels.values]
    observed_pairs = sum(
        (observed[idx - 1].T @ observed[idx] for idx in steps[1:]),
        np.zeros((n_labels,) * 2),
    )

    def unpack(params: np.ndarray) -> Crf:
        return Crf(*np.split(params.reshape(-1, n_labels), [-n_labels]))

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = unpack(params)
        emissions = features @ weights.astype(features.dtype)
        expected, expected_pairs, log_partition = _forward_backward(
            emissions, transitions, steps
        )
        score = (emissions * observed).sum() + (transitions * observed_pairs).sum()
        grads = (
            features.T @ (expected - observed).astype(features.dtype),
            expected_pairs - observed_pairs,
        )
        gradient = np.concatenate(grads).ravel() + penalty * params
        return log_partition - score + penalty * (params @ params) / 2, gradient

    return unpack(
        _minimize(
            compute_loss,
            np.zeros((features.shape[1] + n_labels) * n_labels),
            iterations,
        )
    )


def _positions_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Return, for each timestep, its flat index in every sequence that is long enough."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    batch_sizes = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    return [starts[:batch_size] + step for step, batch_size in enumerate(batch_sizes)]


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the marginals, expected transition counts and log partition function."""
    max_scores = emissions.max(axis=1, keepdims=True).astype(np.float64)
    emission_factors = np.exp(emissions - max_scores)
    transition_factors = np.exp(transitions)
    forward = np.empty_like(emission_factors)
    backward = np.ones_like(emission_factors)
    scales = np.ones_like(max_scores)
    for step, idx in enumerate(steps):
        unscaled = emission_factors[idx] * (
            forward[idx - 1] @ transition_factors if step else 1
        )
        scales[idx] = scale = unscaled.sum(axis=1, keepdims=True)
        forward[idx] = unscaled / scale
    pair_sums = np.zeros_like(transition_factors)
    for idx in reversed(steps[1:]):
        message = emission_factors[idx] * backward[idx] / scales[idx]
        backward[idx - 1] = message @ transition_factors.T
        pair_sums += forward[idx - 1].T @ message
    return (
        forward * backward,
        pair_sums * transition_factors,
        float((np.log(scales) + max_scores).sum()),
    )


def _viterbi_decode(
    scores: np.ndarray, transitions: np.ndarray, steps: list[np.ndarray]
) -> np.ndarray:
    for idx in steps[1:]:
        scores[idx] += (scores[idx - 1][:, :, None] + transitions).max(axis=1)
    labels = scores.argmax(axis=1)
    for idx in reversed(steps[1:]):
        labels[idx - 1] = (scores[idx - 1] + transitions.T[labels[idx]]).argmax(axis=1)
    return labels


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize a strictly convex ``loss_fn`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(params)
    for _ in range(iterations):
        step = _descent_direction(gradient, history)
        while (expected_decrease := -gradient @ step) > RELATIVE_TOLERANCE * (
            abs(loss) + 1
        ):
            new_loss, new_gradient = loss_fn(params + step)
            if new_loss <= loss - 1e-4 * expected_decrease:
                break
            step /= 2
        else:
            return params
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _descent_direction(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
