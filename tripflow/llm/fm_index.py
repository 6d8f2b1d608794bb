"""A bidirectional FM-index over one vocabulary shard, with vectorized search for many words at once.

The indexed text is a cyclic concatenation of the words, each preceded by a delimiter. A pattern is represented by its
suffix array intervals in that text and in the reversed text. The two intervals are kept in sync, so the pattern can be
extended in either direction (Schnattinger, Ohlebusch and Gog, 2010).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import to_code_points, lengths_to_offsets, find_run_starts

DELIMITER = 0
LEFT, RIGHT = -1, 1


class Matches(NamedTuple):
    """Partial matches, each with its query index, the position of the next symbol to match, and its two intervals."""

    search: np.ndarray
    place: np.ndarray
    forward: np.ndarray
    backward: np.ndarray
    size: np.ndarray

    def take(self, indexer: np.ndarray) -> "Matches":
        return Matches(*(values[indexer] for values in self))

    @staticmethod
    def joined(parts: list["Matches"]) -> "Matches":
        return Matches(*map(np.concatenate, zip(*parts)))


class WaveletMatrix:
    """A wavelet matrix over the Burrows-Wheeler transform, with one level per symbol bit (Claude et al., 2015)."""

    def __init__(self, symbols: np.ndarray):
        sorted_starts = lengths_to_offsets(np.bincount(symbols))[:-1]
        self._levels = []
        for bit in reversed(range(int(symbols.max()).bit_length())):
            is_one = (symbols >> bit & 1).astype(bool)
            self._levels.append((bit, lengths_to_offsets(~is_one).astype(np.int32)))
            symbols = np.concatenate([symbols[~is_one], symbols[is_one]])
        starts = find_run_starts(symbols)
        self._to_rank = sorted_starts - starts[np.argsort(symbols[starts])]

    def follow(
        self, start: np.ndarray, size: np.ndarray, symbol: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step, prepending each interval's symbol.

        Return the new start and size, and the number of suffixes in the interval preceded by a smaller symbol.
        """
        n_smaller = 0
        for bit, rank0 in self._levels:
            is_one = (symbol >> bit & 1).astype(bool)
            zeros_before = rank0[start]
            n_zeros = rank0[start + size] - zeros_before
            start = np.where(is_one, rank0[-1] + start - zeros_before, zeros_before)
            size = np.where(is_one, size - n_zeros, n_zeros)
            n_smaller = n_smaller + n_zeros * is_one
        return start + self._to_rank[symbol], size, n_smaller

    def branch(self, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, ...]:
        """Enumerate each interval's preceding symbols. Return the interval index, symbol, and outputs of `follow`."""
        interval_idx = np.arange(len(start))
        symbol = np.zeros_like(start)
        n_smaller = np.zeros_like(start)
        for bit, rank0 in self._levels:
            zeros_before = rank0[start]
            n_zeros = rank0[start + size] - zeros_before
            zero_branch = interval_idx, symbol, zeros_before, n_zeros, n_smaller
            one_branch = (
                interval_idx,
                symbol | 1 << bit,
                rank0[-1] + start - zeros_before,
                size - n_zeros,
                n_smaller + n_zeros,
            )
            is_nonempty = np.concatenate([n_zeros, size - n_zeros]) > 0
            interval_idx, symbol, start, size, n_smaller = (
                np.concatenate(pair)[is_nonempty]
                for pair in zip(zero_branch, one_branch)
            )
        return interval_idx, symbol, start + self._to_rank[symbol], size, n_smaller


class VocabularyIndex:
    """An index of distinct, non-empty words. Each word is identified by its position in the input array."""

    def __init__(self, words: pa.Array):
        code_points, offsets = to_code_points(words)
        code_point_to_symbol = np.cumsum(np.bincount(code_points) > 0, dtype=np.int32)
        self._text = np.insert(code_point_to_symbol[code_points], offsets, DELIMITER)
        self._starts = offsets[:-1] + np.arange(1, len(offsets))
        self.lengths = np.diff(offsets)
        forward = build_suffix_array(self._text)
        backward = build_suffix_array(self._text[::-1])
        self._preceding = {
            LEFT: WaveletMatrix(self._text[:-1][forward - 1]),
            RIGHT: WaveletMatrix(self._text[:0:-1][backward - 1]),
        }
        self._word_at_rank = np.searchsorted(self._starts, forward[: len(words)])

    def neighbours(
        self, words: np.ndarray, start: np.ndarray, stop: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (word, neighbour) pairs that differ by substituting or deleting one code point in `word[start:stop]`.

        Each span must lie within one half of its word; the second half starts at `length // 2`. Only the last of a run
        of identical code points is deleted, so non-overlapping spans never produce duplicate pairs.
        """
        directions = np.where(start < self.lengths[words] // 2, LEFT, RIGHT)
        pairs = []
        for direction in (LEFT, RIGHT):
            mask = directions == direction
            matches = self._search(words[mask], start[mask], stop[mask], direction)
            pairs.append(
                (words[mask][matches.search], self._word_at_rank[matches.forward])
            )
        return tuple(map(np.concatenate, zip(*pairs)))

    def _search(
        self, words: np.ndarray, start: np.ndarray, stop: np.ndarray, direction: int
    ) -> Matches:
        """Match one half exactly from the middle outwards, then reverse direction and match the other with one edit."""
        word_starts = self._starts[words]
        zeros = np.zeros(len(words), np.int64)
        low = word_starts + start
        high = word_starts + stop - 1
        pivot = word_starts + self.lengths[words] // 2 - (direction == LEFT)
        last = high if direction == RIGHT else low
        initial_matches = Matches(
            np.arange(len(words)),
            pivot - direction,
            zeros,
            zeros,
            zeros + len(self._text) - 1,
        )
        # The query word is itself in the index, so an exact match that occurs only once cannot yield a neighbour.
        exact = self._to_delimiter(initial_matches, -direction, min_size=2)
        exact = exact._replace(place=pivot[exact.search])
        edited = [exact.take(zeros[:0])]
        while len(exact.search):
            in_span = (low[exact.search] <= exact.place) & (
                exact.place <= high[exact.search]
            )
            edited += self._with_an_error(exact.take(in_span), direction)
            exact = self._extended(
                exact.take(exact.place != last[exact.search]), direction
            )
            exact = exact.take(exact.size > 1)
        return self._to_delimiter(Matches.joined(edited), direction, min_size=1)

    def _with_an_error(self, matches: Matches, direction: int) -> list[Matches]:
        """Return the matches obtained by substituting the word's next symbol and those obtained by deleting it."""
        match_idx, symbol, *intervals = self._preceding[direction].branch(
            _get_leading_interval(matches, direction), matches.size
        )
        is_substitution = (symbol != self._text[matches.place[match_idx]]) & (
            symbol != DELIMITER
        )
        deletions = matches.take(
            self._text[matches.place] != self._text[matches.place + 1]
        )
        substitutions = _advance_matches(
            matches.take(match_idx), direction, *intervals
        ).take(is_substitution)
        return [substitutions, deletions._replace(place=deletions.place + direction)]

    def _to_delimiter(self, matches: Matches, direction: int, min_size: int) -> Matches:
        """Match the rest of each word exactly, up to and including the delimiter."""
        completed = [matches.take(slice(0))]
        while len(matches.search):
            at_delimiter = self._text[matches.place] == DELIMITER
            matches = self._extended(matches, direction)
            meets_min_size = matches.size >= min_size
            if at_delimiter.any():
                completed.append(matches.take(meets_min_size & at_delimiter))
            matches = matches.take(meets_min_size & ~at_delimiter)
        return Matches.joined(completed)

    def _extended(self, matches: Matches, direction: int) -> Matches:
        start = _get_leading_interval(matches, direction)
        symbol = self._text[matches.place]
        return _advance_matches(
            matches,
            direction,
            *self._preceding[direction].follow(start, matches.size, symbol)
        )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort all positions except the final delimiter by their suffix, compared up to the next delimiter.

    Uses prefix doubling. Keys are bit-packed and only replaced by their ranks when packing would exceed 62 bits.
    """
    delimiters = np.flatnonzero(text == DELIMITER)
    positions = np.arange(len(text) - 1)
    suffix_lengths = np.repeat(delimiters[1:], np.diff(delimiters)) - positions
    keys = text[:-1].astype(np.int64)
    prefix_length = 1
    while prefix_length < suffix_lengths.max():
        if keys.max() >> 31:
            keys = np.unique(keys, return_inverse=True)[1] + 1
        keys = keys << int(keys.max()).bit_length() | np.roll(keys, -prefix_length) * (
            prefix_length < suffix_lengths
        )
        prefix_length *= 2
    return np.argsort(keys)


def _get_leading_interval(matches: Matches, direction: int) -> np.ndarray:
    """Return the interval starts in the text (forward or reversed) where extending in `direction` prepends a symbol."""
    return matches.forward if direction == LEFT else matches.backward


def _advance_matches(
    matches: Matches,
    direction: int,
    start: np.ndarray,
    size: np.ndarray,
    n_smaller: np.ndarray,
) -> Matches:
    intervals = (
        (start, matches.backward + n_smaller)
        if direction == LEFT
        else (matches.forward + n_smaller, start)
    )
    return Matches(matches.search, matches.place + direction, *intervals, size)
