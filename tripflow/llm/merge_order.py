"""Byte-pair encoding (BPE) merge order expressed as transition weights between adjacent pieces.

A segmentation is the BPE tokenization if and only if every adjacent pair of pieces stays separate when encoded in
isolation (Berglund and van der Merwe, 2023). A weighted acceptor whose state is the previous piece, with arc weight 0
for such pairs and infinity otherwise, therefore accepts exactly that segmentation. One arc per pair of pieces is too
much to store, so arc weights are computed lazily.
"""

from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import numpy as np

_NO_MERGE_RANK = np.iinfo(np.int32).max
_CACHE_BITS = 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class MergeOrder:
    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        """Build merge tables for the mergeable pieces in `ids`. Higher scores merge first; ties go to the leftmost."""
        rank_by_id = np.unique(-scores, return_inverse=True)[1].tolist()
        ranks = {piece: rank_by_id[piece_id] for piece, piece_id in ids.items()}
        self._size = len(scores)
        max_steps = max(map(len, ids), default=1)
        merges = sorted(
            (ids[piece[:split_pos]] * self._size + ids[piece[split_pos:]], rank)
            for piece, rank in ranks.items()
            for split_pos in range(1, len(piece))
            if piece[:split_pos] in ids and piece[split_pos:] in ids
        )
        self._pairs, self._pair_ranks = np.array(
            [*merges, (self._size**2, _NO_MERGE_RANK)], np.int64
        ).T.copy()

        # Indexed by (piece, merge step): the rank of the next merge, and the piece's first and last symbols.
        self._next_rank = np.full((self._size, max_steps), _NO_MERGE_RANK, np.int32)
        self._first, self._last = (
            np.tile(np.arange(self._size, dtype=np.int32)[:, None], max_steps)
            for _ in range(2)
        )
        self.reachable = {}
        for piece, piece_id in ids.items():
            history = _compute_merge_history(piece, ranks)
            if history and all(char in ids for char in piece):
                self.reachable[piece] = piece_id
                self._next_rank[piece_id, : len(history)] = [
                    rank for rank, _, _ in history
                ]
                self._first[piece_id, : len(history)] = [
                    ids[first] for _, first, _ in history
                ]
                self._last[piece_id, : len(history)] = [
                    ids[last] for _, _, last in history
                ]
        self._cached_pairs = self._cached_weights = None

    def weights(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return 0 where the right piece may follow the left piece, and infinity elsewhere."""
        if self._cached_pairs is None:
            self._cached_pairs = np.full(1 << _CACHE_BITS, -1, np.int64)
            self._cached_weights = np.zeros(1 << _CACHE_BITS, np.float32)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = _hash_to_cache_slots(pair_keys)
        weights = self._cached_weights.take(slots)
        cache_misses = np.flatnonzero(self._cached_pairs.take(slots) != pair_keys)
        if len(cache_misses):
            new_keys, inverse_idx = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            new_weights = np.where(
                self._stay_apart(*np.divmod(new_keys, self._size)), 0, np.inf
            )
            weights[cache_misses] = new_weights[inverse_idx]
            target_slots, first_idx = np.unique(
                _hash_to_cache_slots(new_keys), return_index=True
            )
            self._cached_pairs[target_slots], self._cached_weights[target_slots] = (
                new_keys[first_idx],
                new_weights[first_idx],
            )
        return weights

    def single_weight(self) -> Callable[[int, int], float]:
        """Return a memoized scalar version of `weights` for a single pair of pieces."""
        tables = self._first, self._last, self._next_rank, self._pairs, self._pair_ranks
        first, last, next_rank, pairs, pair_ranks = (
            memoryview(table.ravel()) for table in tables
        )

        @lru_cache(maxsize=1 << 18)
        def compute_weight(left: int, right: int) -> float:
            left = left * self._first.shape[1]
            right = right * self._first.shape[1]
            while True:
                merge_idx = bisect_left(
                    pairs, boundary_key := last[left] * self._size + first[right]
                )
                left_rank = next_rank[left]
                right_rank = next_rank[right]
                if (
                    pairs[merge_idx] == boundary_key
                    and left_rank > pair_ranks[merge_idx] <= right_rank
                ):
                    return np.inf
                if min(left_rank, right_rank) == _NO_MERGE_RANK:
                    return 0.0
                left = left + (left_rank <= right_rank)
                right = right + (left_rank > right_rank)

        return compute_weight

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in rank order and return True where no cross-boundary merge takes priority."""
        is_separate = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        left = left * self._first.shape[1]
        right = right * self._first.shape[1]
        while len(pair_idx):
            boundary_key = self._last.take(left).astype(
                np.int64
            ) * self._size + self._first.take(right)
            merge_idx = np.searchsorted(self._pairs, boundary_key)
            boundary_rank = np.where(
                self._pairs[merge_idx] == boundary_key,
                self._pair_ranks[merge_idx],
                _NO_MERGE_RANK,
            )
            left_rank = self._next_rank.take(left)
            right_rank = self._next_rank.take(right)
            crosses_boundary = (boundary_rank < left_rank) & (
                boundary_rank <= right_rank
            )
            is_separate[pair_idx[crosses_boundary]] = False
            active = ~crosses_boundary & (
                np.minimum(left_rank, right_rank) < _NO_MERGE_RANK
            )
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
        return is_separate


def _hash_to_cache_slots(pair_keys: np.ndarray) -> np.ndarray:
    return (
        pair_keys.view(np.uint64) * _HASH_MULTIPLIER >> np.uint64(64 - _CACHE_BITS)
    ).view(np.int64)


def _compute_merge_history(
    piece: str, ranks: dict[str, int]
) -> list[tuple[int, str, str]]:
    """Return (next rank, first symbol, last symbol) before each merge and after the last, or [] if unreachable."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        rank, pos = min(
            (ranks.get(a + b, _NO_MERGE_RANK), pos)
            for pos, (a, b) in enumerate(zip(symbols, symbols[1:]))
        )
        if rank == _NO_MERGE_RANK:
            return []
        history.append((rank, symbols[0], symbols[-1]))
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
    return [*history, (_NO_MERGE_RANK, piece, piece)]
