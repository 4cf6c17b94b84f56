"""An FM-index over an integer sequence, with batched count and locate queries for phrases.

See Ferragina and Manzini, "Opportunistic data structures with applications", 2000.
"""

from __future__ import annotations

import numpy as np

from millwright.llm.arrays import BitVector, lengths_to_offsets, run_start_mask


class WaveletTree:
    """Answers rank queries (occurrences of a symbol before a position) in one step per bit of the symbol.

    Each level of the tree is one bit vector, in which all left children come before all right children. This layout,
    also known as the wavelet matrix, needs no pointers.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels: list[tuple[int, BitVector, int]] = []
        for shift in reversed(range(int(symbols.max()).bit_length())):
            goes_right = (symbols & 1 << shift) != 0
            left = np.compress(~goes_right, symbols)
            self._levels.append((1 << shift, BitVector(goes_right), len(left)))
            symbols = np.concatenate([left, np.compress(goes_right, symbols)])
        leaves = np.flatnonzero(run_start_mask(symbols))
        self._leaf_starts = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_starts[symbols[leaves]] = leaves

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the corresponding position. Every symbol must exist in the tree."""
        for bit, level, n_left in self._levels:
            ones = level.rank(positions)
            positions = np.where(symbols & bit, n_left + ones, positions - ones)
        return positions - self._leaf_starts[symbols]

    def symbol_and_rank(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol at each position and its number of earlier occurrences."""
        symbols = np.zeros(len(positions), np.int64)
        for bit, level, n_left in self._levels:
            goes_right = level[positions]
            ones = level.rank(positions)
            symbols += goes_right * bit
            positions = np.where(goes_right, n_left + ones, positions - ones)
        return symbols, positions - self._leaf_starts[symbols]


class FMIndex:
    """Stores the Burrows-Wheeler transform in a wavelet tree, with suffixes sampled every ``stride`` text positions.

    Symbols must be positive.
    """

    def __init__(self, symbols: np.ndarray, stride: int = 16) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = build_suffix_array(text)
        self._preceding = WaveletTree(text[suffixes - 1])
        self._first_rows = lengths_to_offsets(np.bincount(text))
        is_sampled = suffixes % stride == 0
        self._sampled_rows = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first matching suffix array row and match count of each phrase ``symbols[end - length : end]``."""
        in_alphabet = np.isin(symbols, np.flatnonzero(np.diff(self._first_rows))[1:])
        ranges = np.tile([0, self._first_rows[-1]], (len(ends), 1))
        active = np.arange(len(ends))
        for n_matched in range(lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (ranges[active, 0] < ranges[active, 1])
            ]
            can_match = in_alphabet[ends[active] - 1 - n_matched]
            ranges[active[~can_match]] = 0
            active = active[can_match]
            next_symbols = symbols[ends[active] - 1 - n_matched, None]
            ranges[active] = self._first_rows[next_symbols] + self._preceding.rank(
                next_symbols, ranges[active]
            )
        return ranges[:, 0], ranges[:, 1] - ranges[:, 0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each suffix array row by following the LF mapping back to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._sampled_rows[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            symbols, ranks = self._preceding.symbol_and_rank(rows[~is_sampled])
            rows = self._first_rows[symbols] + ranks
            pending = pending[~is_sampled]
            steps = steps + 1
        return positions


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The text must end in a unique smallest symbol."""
    suffixes = np.arange(len(text))
    tied_rows = np.arange(len(text))
    ranks = text.astype(np.int64)
    prefix_length = 1
    while len(tied_rows):
        tied = suffixes[tied_rows]
        keys = ranks[tied] << 32 | ranks.take(tied + prefix_length, mode="clip")
        order = np.argsort(keys)
        tied = tied[order]
        is_run_start = run_start_mask(keys[order])
        suffixes[tied_rows], ranks[tied] = tied, np.maximum.accumulate(
            tied_rows * is_run_start
        )
        tied_rows = tied_rows[~(is_run_start & np.roll(is_run_start, -1))]
        prefix_length = 2 * prefix_length
    return suffixes
