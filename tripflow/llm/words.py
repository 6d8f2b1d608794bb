"""Vectorized whitespace tokenization, with 64-bit hashes of words and word n-grams."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.arrays import (
    binary_array,
    to_byte_buffer,
    list_array,
    lengths_to_offsets,
    ranges,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words:
    """The words in a batch of texts, split on space, tab, line feed, vertical tab, form feed and carriage return.

    Words are indexed across the whole batch; text `i` has indices `offsets[i]` up to, but excluding, `offsets[i + 1]`.
    """

    def __init__(self, texts: pa.Array):
        self.data, text_offsets = to_byte_buffer(texts)
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def array(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices` (all by default) as a binary array."""
        indices = np.arange(len(self.starts)) if indices is None else indices
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return binary_array(self.data, boundaries).take(2 * indices)

    def joined(self, keep_mask: np.ndarray | None = None) -> pa.Array:
        """Return each text's words as bytes joined by single spaces, optionally filtered by `keep_mask`."""
        indices = (
            np.arange(len(self.starts))
            if keep_mask is None
            else np.flatnonzero(keep_mask)
        )
        return pc.binary_join(
            list_array(self.array(indices), np.searchsorted(indices, self.offsets)),
            b" ",
        )

    def hashes(self) -> np.ndarray:
        """Return one hash per word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, n_extra_blocks)
        block_offsets = 8 * ranges(1, n_extra_blocks)
        block_hashes = mix64(
            uint64_view[self.starts[word_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(block_hashes + block_offsets.astype(np.uint64) * GOLDEN),
            lengths_to_offsets(n_extra_blocks)[:-1],
        )
        return mix64(hashes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    return values ^ (values >> np.uint64(31))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of `width` values."""
    return _rolling_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN + right)
    )


def rolling_min(values: np.ndarray, width: int) -> np.ndarray:
    return _rolling_reduce(values, width, np.minimum)


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce sliding windows by doubling their size at each step. The last step may overlap two to reach `width`."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        values = combine(values[:-step], values[step:])
        window_size += step
    return values
