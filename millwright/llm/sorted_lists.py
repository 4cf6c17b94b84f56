"""Top-k inner product search in score windows, using the threshold algorithm of Fagin, Lotem and Naor (2003)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from millwright.llm.arrays import lengths_to_segment_ids, ragged_range

_INITIAL_DEPTH = 8


class SearchResult(NamedTuple):
    """The top ``rows`` for all ``windows``, their ``scores``, and the number of rows visited (``n_met``)."""

    windows: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_met: int


class SortedLists:
    """An index over integer vectors, with one list of row indices per dimension, sorted by that dimension."""

    def __init__(self, vectors: np.ndarray) -> None:
        self._vectors = vectors
        ascending = np.argsort(vectors.T, axis=1, kind="stable")
        self._lists = np.stack([ascending, ascending[:, ::-1]])

    def search(
        self,
        query: np.ndarray,
        lower_bounds: np.ndarray,
        upper_bounds: np.ndarray,
        k: int,
        exclude_mask: np.ndarray,
    ) -> SearchResult:
        """Return the top ``k`` non-excluded rows in each inclusive score window, breaking ties by lower row index.

        Lists are scanned in descending order where the query is positive and ascending order where it is negative.
        Every visited row is scored in full. The last values read give an upper bound on the score of any unvisited
        row, so the search stops once that bound is strictly below every window's cutoff: its k-th best score, which
        an earlier row could still tie, or its lower bound if it has fewer than ``k`` rows.
        """
        dimensions = np.flatnonzero(query) if query.any() else np.zeros(1, np.int64)
        weights = query[dimensions]
        directions = (weights > 0).astype(np.int64)
        rows = scores = np.zeros(0, np.int64)
        starts = counts = np.zeros(len(lower_bounds), np.int64)
        unvisited = ~exclude_mask
        n_visited = 0
        depth = 0
        min_cutoff = lower_bounds.min()
        while unvisited.any():
            entries = self._lists[
                directions, dimensions, depth : max(2 * depth, _INITIAL_DEPTH)
            ]
            depth += entries.shape[1]
            still_unvisited = unvisited.copy()
            still_unvisited[entries] = False
            new_rows = np.flatnonzero(unvisited != still_unvisited)
            unvisited = still_unvisited
            n_visited += len(new_rows)

            rows = np.concatenate([rows, new_rows])
            scores = np.concatenate(
                [
                    scores,
                    np.einsum("ij,j->i", self._vectors.take(new_rows, axis=0), query),
                ]
            )
            candidates = np.flatnonzero(
                (scores >= min_cutoff) & (scores <= upper_bounds.max())
            )
            candidates = candidates[np.lexsort([rows[candidates], -scores[candidates]])]
            rows = rows[candidates]
            scores = scores[candidates]
            starts = np.searchsorted(-scores, -upper_bounds)
            counts = np.clip(
                np.searchsorted(-scores, -lower_bounds, side="right") - starts, 0, k
            )
            cutoffs = np.concatenate(
                [scores[starts[counts == k] + k - 1], lower_bounds[counts < k]]
            )
            min_cutoff = cutoffs.min()
            if self._vectors[entries[:, -1], dimensions] @ weights < min_cutoff:
                break
        top_indices = ragged_range(starts, counts)
        return SearchResult(
            lengths_to_segment_ids(counts),
            rows[top_indices],
            scores[top_indices],
            n_visited,
        )
