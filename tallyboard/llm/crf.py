"""A linear-chain conditional random field, vectorised over batches of sequences.

Sequences are concatenated into one array of *symbols*, each of which has a few features. A label's
score at a position is the sum of the feature weights in a window around it, plus the transition
weight from the previous label.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

_WINDOW_RADIUS = 2
_WINDOW_SIZE = 2 * _WINDOW_RADIUS + 1
_DECODE_BATCH_SIZE = 1024
_TRAIN_BATCH_SIZE = 256
_LEARNING_RATE = 0.5


class _Batch:
    """A batch of sequences, sorted longest first and packed in time-major order.

    ``steps[n]`` is the slice for time step ``n``. A sequence has the same offset in every slice.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        longest_first = np.argsort(-lengths, kind="stable")
        starts = starts[longest_first]
        lengths = lengths[longest_first]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths[0]))
        offsets = np.append(0, np.cumsum(batch_sizes))
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        sequence_index = np.arange(offsets[-1]) - offsets[step]
        remaining = lengths[sequence_index] - step
        self.steps = [slice(*bounds) for bounds in pairwise(offsets.tolist())]
        self.positions = starts[sequence_index] + step
        # Symbol -1 pads the positions before and after a sequence.
        self.window = [
            np.where(
                (-step <= shift) & (shift < remaining),
                symbols.take(self.positions + shift, mode="clip"),
                -1,
            )
            for shift in range(-_WINDOW_RADIUS, _WINDOW_RADIUS + 1)
        ]


@dataclass(frozen=True)
class Crf:
    """Weights ``emissions[window index, symbol, label]`` and ``transitions[label, next label]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, symbols: np.ndarray, start_mask: np.ndarray) -> np.ndarray:
        """Return the most likely labels using Viterbi; ``start_mask`` marks sequence starts."""
        starts, lengths = _sequence_starts_and_lengths(start_mask)
        labels = np.zeros(len(symbols), np.int64)
        for indices in _iter_chunks(np.argsort(lengths), _DECODE_BATCH_SIZE):
            batch = _Batch(symbols, starts[indices], lengths[indices])
            labels[batch.positions] = self._viterbi(batch)
        return labels

    def _scores(self, batch: _Batch) -> np.ndarray:
        scores = self.emissions[0].take(batch.window[0], axis=0)
        for table, symbols in zip(self.emissions[1:], batch.window[1:]):
            scores += table.take(symbols, axis=0)
        return scores

    def _viterbi(self, batch: _Batch) -> np.ndarray:
        scores, trellis = self._scores(batch), []
        for step in batch.steps:
            step_scores = np.ascontiguousarray(scores[step].T)
            if trellis:
                step_scores += (
                    trellis[-1][:, None, : step_scores.shape[1]]
                    + self.transitions[:, :, None]
                ).max(0)
            trellis.append(step_scores)
        path = [np.zeros(0, np.int64)]
        for step_scores in reversed(trellis):
            step_scores[:, : len(path[-1])] += self.transitions.take(path[-1], axis=1)
            path.append(step_scores.argmax(0))
        return np.concatenate(path[::-1])

    def gradient(
        self, batch: _Batch, labels: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the negative log-likelihood and its emission and transition gradients.

        Uses the forward-backward algorithm.
        """
        targets = labels[batch.positions]
        scores = self._scores(batch)
        scores -= scores.max(1, keepdims=True)
        rows = np.arange(len(targets))
        exp_scores = np.exp(scores)
        exp_transitions = np.exp(self.transitions)
        step_pairs = [
            (slice(a.start, a.start + b.stop - b.start), b)
            for a, b in pairwise(batch.steps)
        ]

        forward = exp_scores.copy()
        scale = np.ones((len(targets), 1))
        for prev_step, step in [(None, batch.steps[0]), *step_pairs]:
            if prev_step:
                forward[step] *= forward[prev_step] @ exp_transitions
            scale[step] = forward[step].sum(1, keepdims=True)
            forward[step] /= scale[step]

        backward = np.ones_like(exp_scores)
        expected = np.zeros_like(exp_transitions)
        observed = np.zeros_like(exp_transitions)
        for prev_step, step in reversed(step_pairs):
            message = backward[step] * exp_scores[step] / scale[step]
            backward[prev_step] = message @ exp_transitions.T
            expected += forward[prev_step].T @ message
            np.add.at(observed, (targets[prev_step], targets[step]), 1)

        score_grad = forward * backward
        score_grad[rows, targets] -= 1
        emission_grads = [
            _sum_by_key(symbols, score_grad, self.emissions.shape[1])
            for symbols in batch.window
        ]
        loss = (
            np.log(scale).sum()
            - scores[rows, targets].sum()
            - (observed * self.transitions).sum()
        )
        return loss, np.stack(emission_grads), expected * exp_transitions - observed


def fit_crf(
    symbols: np.ndarray,
    start_mask: np.ndarray,
    labels: np.ndarray,
    features: np.ndarray,
    label_count: int,
    l2_penalty: float = 0.05,
    tolerance: float = 0.02,
) -> Crf:
    """Fit a CRF by maximising the L2-regularised log-likelihood with AdaGrad.

    Training stops when an epoch's relative loss improvement no longer exceeds ``tolerance``.
    ``features[symbol]`` lists the feature ids of a symbol.
    """
    features = np.vstack([features, np.full(features.shape[1], features.max() + 1)])
    weights = np.zeros((features.max() + 1, _WINDOW_SIZE, label_count))
    transitions = np.zeros((label_count, label_count))
    accumulators = [np.full_like(weights, 1e-2), np.full_like(transitions, 1e-2)]

    def build_model(dtype: type) -> Crf:
        emissions = weights[features].sum(1).swapaxes(0, 1)
        return Crf(np.ascontiguousarray(emissions, dtype), transitions.astype(dtype))

    starts, lengths = _sequence_starts_and_lengths(start_mask)
    batch_indices = _iter_chunks(
        np.random.default_rng(0).permutation(len(starts)), _TRAIN_BATCH_SIZE
    )
    batches = [
        _Batch(symbols, starts[indices], lengths[indices]) for indices in batch_indices
    ]
    prev_loss = np.inf
    while True:
        loss = l2_penalty / 2 * ((weights**2).sum() + (transitions**2).sum())
        for batch in batches:
            batch_loss, emission_grad, transition_grad = build_model(
                np.float64
            ).gradient(batch, labels)
            emission_grad = emission_grad.swapaxes(0, 1).reshape(len(features), -1)
            weight_grad = sum(
                _sum_by_key(column, emission_grad, len(weights))
                for column in features.T
            )
            grads = weight_grad.reshape(weights.shape), transition_grad
            for params, grad, squared_grad_sum in zip(
                (weights, transitions), grads, accumulators
            ):
                grad += l2_penalty / len(batches) * params
                squared_grad_sum += grad**2
                params -= _LEARNING_RATE * grad / np.sqrt(squared_grad_sum)
            loss += batch_loss
        if not loss < (1 - tolerance) * prev_loss:
            return build_model(np.float32)
        prev_loss = loss


def _sequence_starts_and_lengths(
    start_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(start_mask)
    return starts, np.diff(starts, append=len(start_mask))


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))


def _sum_by_key(keys: np.ndarray, rows: np.ndarray, key_count: int) -> np.ndarray:
    width = rows.shape[1]
    flat_indices = (keys % key_count)[:, None] * width + np.arange(width)
    return np.bincount(flat_indices.ravel(), rows.ravel(), key_count * width).reshape(
        -1, width
    )
