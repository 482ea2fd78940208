"""Vectorized byte-pair encoding (BPE) merges over a batch of words, using an index of pair positions."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from platewatch.llm.arrays import RaggedArray, run_offsets

_NO_RANK = -1


class PairIndex:
    """A priority queue of mergeable pair positions, grouped by merge rank and popped lowest rank first."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        packed = np.sort(
            ((ranks.astype(np.int64) << 32) | positions)[ranks != _NO_RANK]
        )
        positions = packed.astype(np.int32)
        ranks = packed >> 32
        offsets = run_offsets(ranks)
        for rank, (start, stop) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self._positions:
                heapq.heappush(self._active, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def drain(self) -> Iterator[tuple[int, np.ndarray]]:
        """Pop and yield each active rank with its positions, including ranks added during iteration."""
        while self._active:
            rank = heapq.heappop(self._active)
            yield rank, np.concatenate(self._positions.pop(rank), dtype=np.intp)


class MergeRules:
    """BPE merge rules in rank order, one (left, right, merged) symbol triple per row."""

    def __init__(self, rules: np.ndarray, symbols: int):
        self._left, self._right, self._made = rules.astype(np.int32).reshape(-1, 3).T
        # Sentinel symbol that appears in no rule. It separates words and replaces symbols consumed by a merge.
        self._gap = symbols
        ranks = np.arange(len(self._made), dtype=np.int32)
        rank_by_symbol = np.full(symbols, _NO_RANK)
        rank_by_symbol[self._made] = ranks
        if (
            np.maximum(rank_by_symbol[self._left], rank_by_symbol[self._right]) >= ranks
        ).any():
            raise ValueError("A merge uses a token that a later merge makes")
        keys = self._pair_keys(self._left, self._right)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_RANK))

    def _pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * np.int64(self._gap + 1) + right

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._pair_keys(left, right)
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], _NO_RANK)

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Merge the symbols of every word until no rule applies.

        All words share one doubly linked list. Each rule is applied at all of its positions in one step, and only the
        adjacent pairs are reindexed. Stale index entries are skipped when popped, so the cost is proportional to the
        number of symbols, regardless of word length.
        """
        symbols = np.insert(words.values, words.offsets, self._gap)
        all_positions = np.arange(len(symbols), dtype=np.int32)
        prev_pos = all_positions - 1
        next_pos = all_positions + 1
        pair_ranks = np.full(len(symbols), _NO_RANK, np.int32)
        index = PairIndex()

        def index_pairs(positions: np.ndarray) -> None:
            pair_ranks[positions] = ranks = self._ranks_of(
                symbols[positions], symbols[next_pos[positions]]
            )
            index.add(positions, ranks)

        for positions in np.array_split(
            all_positions[:-1], len(all_positions) // (1 << 18) + 1
        ):
            index_pairs(positions)
        for rank, positions in index.drain():
            positions = positions[pair_ranks[positions] == rank]
            if not len(positions):
                continue
            if self._left[rank] == self._right[rank]:
                positions = _drop_overlapping_pairs(np.unique(positions), next_pos)
            right_pos = next_pos[positions]
            symbols[positions], symbols[right_pos], pair_ranks[right_pos] = (
                self._made[rank],
                self._gap,
                _NO_RANK,
            )
            next_pos[positions] = successors = next_pos[right_pos]
            prev_pos[successors] = positions
            index_pairs(np.concatenate([prev_pos[positions], positions]))
        return RaggedArray(
            symbols, words.offsets + np.arange(len(words.offsets))
        ).where(symbols != self._gap)


def _drop_overlapping_pairs(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of identical symbols, starting with the leftmost, so merges do not overlap."""
    indices = np.arange(len(positions))
    is_run_start = np.append(True, next_pos[positions[:-1]] != positions[1:])
    return positions[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]
