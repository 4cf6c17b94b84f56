"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts from a single state with a transition for every byte. Each merge of ``left`` and ``right`` then
updates the automaton as follows (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024):

- wherever a ``left`` transition is followed by a ``right`` transition, one for the merged token spans both;
- ``left`` transitions are redirected to a new copy of their target state that has no ``right`` transition.

All transitions with the same label share a target state, so the transition table needs one row per token. Each row
lists the transitions missing from its state. Tokens are numbered so that each merge removes one contiguous id range:
``right`` and the tokens that later merges build by appending to it.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from millwright.llm.arrays import BitVector, binary_to_numpy

_NO_TOKEN = -1


class TokenAutomaton:
    """The DFA for a list of BPE merges. Each token must be created at most once, and before it is used.

    Attributes:
        labels: The bytes of each token, indexed by the automaton's internal token id.
    """

    def __init__(self, merges: Sequence[tuple[bytes, bytes]]) -> None:
        self.labels, subtree_sizes = _order_tokens_depth_first(merges)
        token_ids = {label: token_id for token_id, label in enumerate(self.labels)}
        # Each row holds the bounds of its missing id ranges. The row is None for unreachable tokens.
        rows: list[array | None] = [
            array("i") if len(label) == 1 else None for label in self.labels
        ]
        for left_label, right_label in merges:
            left = token_ids[left_label]
            right = token_ids[right_label]
            merged = token_ids[left_label + right_label]
            if (
                rows[left] is not None
                and rows[right] is not None
                and bisect_right(rows[left], right) % 2 == 0
            ):
                rows[merged] = rows[right]
                rows[left] = _insert_range(
                    rows[left], right, right + subtree_sizes[right]
                )
            subtree_sizes[left] -= subtree_sizes[merged]

        self._row_offsets = list(
            accumulate((len(row or ()) for row in rows), initial=0)
        )
        self._missing = array("i", b"".join(row.tobytes() for row in rows if row))
        reachable_ids = {
            label: token_id
            for label, token_id in token_ids.items()
            if rows[token_id] is not None
        }
        self._prefixes = _PrefixTree(reachable_ids)
        self._lengths = [len(label) for label in self.labels]
        self._next_shorter = [
            _longest_token(label[:-1], reachable_ids) for label in self.labels
        ]

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word along its unique accepted path, and return the offsets and token ids.

        The longest matching token is tried first at each position. Only one path reaches any position, so
        backtracking never repeats a step and the running time is linear in the word length.
        """
        offsets, data = binary_to_numpy(words)
        longest_matches = memoryview(self._prefixes.longest_tokens(offsets, data))
        missing = self._missing
        row_offsets = self._row_offsets
        lengths = self._lengths
        next_shorter = self._next_shorter
        path, token_offsets = [], [0]
        for start, end in pairwise(offsets.tolist()):
            pos = start
            while pos < end:
                token = longest_matches[pos]
                while pos > start:
                    row_start = row_offsets[path[-1]]
                    if token == _NO_TOKEN:
                        token = path.pop()
                        pos -= lengths[token]
                    elif (
                        bisect_right(
                            missing, token, row_start, row_offsets[path[-1] + 1]
                        )
                        - row_start
                    ) % 2 == 0:
                        break
                    token = next_shorter[token]
                path.append(token)
                pos += lengths[token]
            token_offsets.append(len(path))
        return np.array(token_offsets), np.array(path, np.int32)


class _PrefixTree:
    """A trie that finds the longest matching token at every byte position.

    Nodes are numbered breadth-first, so the k-th edge leads to node k.
    """

    def __init__(self, token_ids: dict[bytes, int]) -> None:
        prefixes = {
            label[:length] for label in token_ids for length in range(len(label) + 1)
        }
        nodes = {
            prefix: node
            for node, prefix in enumerate(sorted(prefixes, key=lambda p: (len(p), p)))
        }
        edges = np.zeros(256 * len(nodes), bool)
        edges[[256 * nodes[prefix[:-1]] + prefix[-1] for prefix in nodes if prefix]] = (
            True
        )
        self._edges = BitVector(edges)
        self._tokens = np.array(
            [_longest_token(prefix, token_ids) for prefix in nodes], np.int32
        )

    def longest_tokens(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(data), np.int64)
        starts = np.arange(len(data))
        depth = 0
        ends = np.repeat(offsets[1:], np.diff(offsets))
        while len(starts):
            edges = nodes[starts] << 8 | data[starts + depth]
            has_edge = self._edges[edges]
            starts, depth = starts[has_edge], depth + 1
            nodes[starts] = self._edges.rank(edges[has_edge]) + 1
            starts = starts[starts + depth < ends[starts]]
        return self._tokens[nodes]


def _order_tokens_depth_first(
    merges: Sequence[tuple[bytes, bytes]],
) -> tuple[list[bytes], list[int]]:
    """Return the tokens in depth-first preorder, along with the size of each token's subtree.

    A merged token is a child of its left part, and children are visited latest merge first.
    """
    children: dict[bytes, list[bytes]] = {bytes([value]): [] for value in range(256)}
    stack = list(children)
    for left, right in merges:
        if left not in children or right not in children or left + right in children:
            raise ValueError(
                f"the merge of {left!r} and {right!r} comes before one of its parts or repeats a token"
            )
        children[left].append(left + right)
        children[left + right] = []
    labels = []
    subtree_sizes = dict.fromkeys(children, 1)
    while stack:
        labels.append(stack.pop())
        stack.extend(children[labels[-1]])
    for left, right in reversed(merges):
        subtree_sizes[left] += subtree_sizes[left + right]
    return labels, [subtree_sizes[label] for label in labels]


def _insert_range(bounds: array, start: int, end: int) -> array:
    """Return the sorted bounds of disjoint half-open ranges with ``[start, end)`` merged in."""
    low = bisect_left(bounds, start)
    high = bisect_right(bounds, end)
    return (
        bounds[:low]
        + array("i", [start] * (low % 2 == 0) + [end] * (high % 2 == 0))
        + bounds[high:]
    )


def _longest_token(prefix: bytes, token_ids: dict[bytes, int]) -> int:
    while prefix and prefix not in token_ids:
        prefix = prefix[:-1]
    return token_ids.get(prefix, _NO_TOKEN)
