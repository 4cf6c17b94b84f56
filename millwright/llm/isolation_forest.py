"""Isolation forest: anomalous rows take fewer random splits to isolate (Liu, Ting and Zhou, 2008)."""

from __future__ import annotations

import math

import numpy as np


class IsolationForest:
    """An ensemble of trees fitted on small random subsamples of ``rows``, stored as complete binary trees.

    A random split always falls within a node's training range, so it cannot by itself distinguish a row far outside
    that range from the most extreme training row. As in the same authors' SCiForest, a row's path therefore ends
    at a node if the row lies outside the node's range by more than the width of that range.
    """

    def __init__(
        self,
        rows: np.ndarray,
        n_trees: int = 100,
        rows_per_tree: int = 256,
        seed: int = 0,
    ) -> None:
        rng = np.random.default_rng(seed)
        sample_size = min(rows_per_tree, len(rows))
        self._height = math.ceil(math.log2(max(sample_size, 2)))
        self._usual_path = average_path_length(sample_size)
        shape = (n_trees, 2 ** (self._height + 1))
        self._features = np.zeros(shape, np.int64)
        self._splits = np.full(shape, np.inf)
        self._paths = np.zeros(shape)
        self._lows = np.full(shape, -np.inf)
        self._highs = np.full(shape, np.inf)
        for tree in range(n_trees):
            self._grow(
                tree, 1, rows[rng.choice(len(rows), sample_size, replace=False)], rng
            )

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: about 0.5 for an average path length, and higher for shorter paths."""
        trees = np.arange(len(self._paths))
        nodes = np.ones((len(rows), len(trees)), np.int64)
        isolation_depths = np.full(nodes.shape, np.inf)
        for depth in range(self._height):
            values = np.take_along_axis(rows, self._features[trees, nodes], axis=1)
            out_of_range = (values < self._lows[trees, nodes]) | (
                values > self._highs[trees, nodes]
            )
            isolation_depths = np.where(
                out_of_range, np.minimum(isolation_depths, depth + 1), isolation_depths
            )
            nodes = 2 * nodes + (values > self._splits[trees, nodes])
        path_lengths = np.minimum(self._paths[trees, nodes], isolation_depths).mean(
            axis=1
        )
        return (
            2.0 ** (-path_lengths / self._usual_path)
            if self._usual_path
            else np.full(len(rows), 0.5)
        )

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        varying_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self._height or not len(varying_features):
            self._paths[tree, node << self._height - depth] = (
                depth + average_path_length(len(rows))
            )
            return
        feature = varying_features[rng.integers(len(varying_features))]
        low = rows[:, feature].min()
        high = rows[:, feature].max()
        split = rng.uniform(low, high)
        self._features[tree, node], self._splits[tree, node] = feature, split
        self._lows[tree, node], self._highs[tree, node] = 2 * low - high, 2 * high - low
        self._grow(tree, 2 * node, rows[rows[:, feature] <= split], rng)
        self._grow(tree, 2 * node + 1, rows[rows[:, feature] > split], rng)


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` rows."""
    return 2 * sum(1 / size for size in range(2, n_rows + 1))
