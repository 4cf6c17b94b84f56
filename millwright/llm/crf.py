"""A linear-chain conditional random field with sparse features (Lafferty, McCallum and Pereira, 2001).

The model assigns a label to each *item* in a sequence, such as each word or line of a text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millwright.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ragged_range,
)
from millwright.llm.batches import slice_by_size
from millwright.llm.optimization import minimize, sum_vectors

# Per-item offsets and a flat array of feature slots (weight indices). Every item has at least one feature.
Features = tuple[np.ndarray, np.ndarray]

_FEATURES_PER_BATCH = 2**20
_CHUNK_LENGTH = 512


class Examples(NamedTuple):
    """Labelled sequences of the given ``lengths``. ``items`` maps each sequence position to its feature row."""

    offsets: np.ndarray
    slots: np.ndarray
    items: np.ndarray
    labels: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class ChainCRF:
    """A linear-chain CRF with emission ``weights`` and label-to-label ``transitions``.

    A feature's per-label weights are stored contiguously, starting at its slot. Hashed slots may overlap, so the
    number of weights need not grow with the number of features or labels.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray, n_labels: int) -> ChainCRF:
        """Build a model from a flat ``parameters`` vector holding the transitions followed by the weights."""
        return cls(
            parameters[n_labels**2 :],
            parameters[: n_labels**2].reshape(n_labels, n_labels),
        )

    def scores(self, features: Features) -> np.ndarray:
        """Compute log-space emission scores per item and label, shifted so that each item's maximum is 0."""
        offsets, slots = features
        scores = np.empty((len(self.transitions), len(offsets) - 1), np.float32)
        for chunk in slice_by_size(pa.array(np.diff(offsets)), _FEATURES_PER_BATCH):
            idx = slots[offsets[chunk.start] : offsets[chunk.stop]].astype(np.intp)
            for label in range(len(scores)):
                scores[label, chunk] = np.add.reduceat(
                    self.weights[label:][idx], offsets[chunk] - offsets[chunk.start]
                )
        return np.ascontiguousarray((scores - scores.max(axis=0)).T)

    def marginals(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal label probabilities, conditioned on its entire sequence."""
        return Lattice(np.exp(scores), lengths, self.transitions).marginals()

    def likelihood(self, examples: Examples) -> np.ndarray:
        """Return a vector holding the log-likelihood of the labels, followed by its gradient in parameter order."""
        offsets, slots, items, labels, lengths = (
            array.astype(np.intp) for array in examples
        )
        scores = self.scores((offsets, slots))
        lattice = Lattice(np.exp(scores).take(items, axis=0), lengths, self.transitions)
        result = np.zeros(1 + self.transitions.size + len(self.weights))
        gradient = ChainCRF.of(result[1:], len(self.transitions))

        prev_idx = np.flatnonzero(np.diff(lengths_to_segment_ids(lengths)) == 0)
        np.add.at(gradient.transitions, (labels[prev_idx], labels[prev_idx + 1]), 1)
        gold_score = (
            scores[items, labels].sum(dtype=float)
            + (gradient.transitions * np.log(lattice.moves)).sum()
        )
        result[0] = gold_score - lattice.log_total()
        gradient.transitions[:] -= lattice.expected_transitions()
        for label, expected in enumerate(lattice.marginals().T):
            residuals = np.bincount(items, (labels == label) - expected, len(scores))
            np.add.at(
                gradient.weights[label:], slots, np.repeat(residuals, np.diff(offsets))
            )
        return result


class Lattice:
    """Forward-backward inference over concatenated sequences with the given ``lengths``."""

    def __init__(
        self, potentials: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
    ) -> None:
        self._potentials = potentials
        self._lengths = lengths
        self.moves = np.exp(transitions.clip(-20, 20), dtype=np.float32)
        self._forward = potentials * _forward_messages(potentials, lengths, self.moves)
        self._backward = _forward_messages(
            potentials[::-1], lengths[::-1], self.moves.T
        )[::-1]

    def marginals(self) -> np.ndarray:
        """Return each item's marginal label probabilities."""
        unnormalized = self._forward * self._backward
        return np.divide(unnormalized, _row_sums(unnormalized), out=unnormalized)

    def log_total(self) -> float:
        """Return the log partition function, the log of the total weight of all label sequences."""
        return float(np.log(_row_sums(self._forward)).sum(dtype=float))

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label-to-label transition."""
        prev_idx = np.flatnonzero(np.diff(lengths_to_segment_ids(self._lengths)) == 0)
        forward = self._forward[prev_idx]
        backward = (self._backward * self._potentials)[prev_idx + 1]
        return self.moves * (
            forward.T.astype(float)
            @ (backward / _row_sums(forward @ self.moves * backward))
        )


def train_crf(
    examples: DataFrame,
    n_slots: int,
    n_labels: int,
    passes: int,
    l2_penalty: float = 1.0,
) -> ChainCRF:
    """Train a CRF by maximizing the log-likelihood minus ``l2_penalty / 2`` times the sum of squared parameters.

    ``examples`` is a staged table whose rows hold :class:`Examples` as packed ``arrays``. Each pass runs one Spark
    job over the full table. With no examples, the model predicts a uniform distribution over labels.
    """
    sc = examples.sparkSession.sparkContext
    size = n_labels**2 + n_slots + n_labels

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        model = sc.broadcast(ChainCRF.of(parameters.astype(np.float32), n_labels))
        totals = sum_vectors(
            examples,
            lambda *arrays: model.value.likelihood(Examples(*arrays)),
            1 + size,
        )
        model.destroy()
        return (
            l2_penalty / 2 * np.square(parameters).sum() - totals[0],
            l2_penalty * parameters - totals[1:],
        )

    curvature = l2_penalty + sum_vectors(
        examples, partial(_estimate_curvature, size, n_labels), size
    )
    return ChainCRF.of(
        minimize(compute_loss_and_gradient, curvature, passes).astype(np.float32),
        n_labels,
    )


def _estimate_curvature(size: int, n_labels: int, *arrays: np.ndarray) -> np.ndarray:
    """Estimate each parameter's curvature from how often it is used.

    An item's features share the same gradient direction, so each use is weighted by the item's feature count.
    """
    examples = Examples(*arrays)
    counts = np.zeros(size)
    model = ChainCRF.of(counts, n_labels)
    n_features = np.diff(examples.offsets)
    model.transitions[:] = len(examples.items) / n_labels / 16
    weighted_counts = np.repeat(
        np.bincount(examples.items, minlength=len(n_features)) * n_features / 16,
        n_features,
    )
    for label in range(n_labels):
        np.add.at(model.weights[label:], examples.slots, weighted_counts)
    return counts


def _forward_messages(
    potentials: np.ndarray, lengths: np.ndarray, transition_potentials: np.ndarray
) -> np.ndarray:
    """Compute the incoming forward message for each item and label.

    Long sequences are split into chunks that are processed together. A chunk is recomputed until the message from
    the previous chunk converges. This is exact, and fast because the influence of the initial state decays quickly.
    """
    n_chunks = -(-lengths // _CHUNK_LENGTH)
    chunk_offsets = _CHUNK_LENGTH * ragged_range(np.zeros_like(n_chunks), n_chunks)
    starts = np.repeat(lengths_to_offsets(lengths)[:-1], n_chunks) + chunk_offsets
    remaining = np.repeat(lengths, n_chunks) - chunk_offsets
    chunk_sizes = np.minimum(remaining, _CHUNK_LENGTH)
    messages = np.empty(potentials.shape, np.float32)
    chunk_inputs = np.ones((len(starts), len(transition_potentials)), np.float32)

    stale = np.arange(len(starts))
    while len(stale):
        # Sort longest first so the active chunks at each step form a prefix that one matrix product can advance.
        stale = stale[np.argsort(-chunk_sizes[stale], kind="stable")]
        widths = len(stale) - np.cumsum(np.bincount(chunk_sizes[stale]))[:-1]
        packed_idx = starts[stale][
            ragged_range(np.zeros_like(widths), widths)
        ] + lengths_to_segment_ids(widths)
        packed = potentials[packed_idx]
        state = chunk_inputs[stale]
        for start, width in zip(lengths_to_offsets(widths).tolist(), widths.tolist()):
            alpha = state[:width] * packed[start : start + width]
            packed[start : start + width] = state[:width]
            state[:width] = (alpha / _row_sums(alpha)).dot(transition_potentials)
        messages[packed_idx] = packed

        has_next = remaining[stale] > _CHUNK_LENGTH
        next_idx = stale[has_next] + 1
        state = state[has_next]
        stale = next_idx[
            ~np.isclose(
                state, chunk_inputs[next_idx], rtol=1e-6, atol=0, equal_nan=True
            ).all(axis=1)
        ]
        chunk_inputs[next_idx] = state
    return messages


def _row_sums(values: np.ndarray) -> np.ndarray:
    return np.einsum("ij->i", values)[:, None]
