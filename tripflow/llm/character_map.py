"""SentencePiece normalisation rules, such as NFKC or case folding, implemented as a byte-level transducer."""

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import TERMINATOR, binary_array, ranges, to_terminated_bytes


class CharacterMap:
    """Applies leftmost-longest match replacement and copies unmatched bytes unchanged.

    A model file stores the rules as the byte size of a double-array trie, its 32-bit units, and then the null-terminated
    replacement strings. Each unit packs the label of its incoming transition, a flag for whether a rule ends there, and
    the offset of its children. The child at exactly that offset holds the offset of the rule's replacement string.
    """

    def __init__(self, precompiled_charsmap: bytes):
        trie_size = int.from_bytes(precompiled_charsmap[:4], "little")
        units = np.frombuffer(
            precompiled_charsmap, "<u4", trie_size // 4, offset=4
        ).astype(np.int64)
        self._label = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._place = units & 0x7FFFFFFF
        self._children = np.arange(len(units)) ^ (units >> 10) << np.where(
            units & 0x200, 8, 0
        )
        self._replacements = np.frombuffer(
            precompiled_charsmap, np.uint8, offset=4 + trie_size
        )
        self._replacement_ends = np.flatnonzero(self._replacements == 0)

    def rewrite(self, texts: pa.Array) -> pa.Array:
        data, _, _ = to_terminated_bytes(texts)
        match_ends, replacement_starts = self._longest_matches(data)
        match_starts = _select_leftmost_matches(match_ends)
        match_ends = match_ends[match_starts]
        replacement_starts = replacement_starts[match_starts]
        replacement_ends = self._replacement_ends[
            np.searchsorted(self._replacement_ends, replacement_starts)
        ]
        # Unmatched spans alternate with replacements. Replacements are appended to `data`, hence the len(data) offset.
        span_starts = np.append(
            0, np.column_stack([len(data) + replacement_starts, match_ends])
        )
        span_ends = np.append(
            np.column_stack([match_starts, len(data) + replacement_ends]), len(data)
        )
        output = np.concatenate([data, self._replacements])[
            ranges(span_starts, span_ends - span_starts)
        ]
        offsets = np.append(
            0, np.flatnonzero(output == TERMINATOR) - np.arange(len(texts))
        )
        return binary_array(output[output != TERMINATOR], offsets).cast(pa.string())

    def _longest_matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each start position, return the end of the longest match (0 if none) and the offset of its replacement."""
        match_ends, replacement_starts = np.zeros((2, len(data)), np.int64)
        starts = positions = np.arange(len(data))
        children = np.full(len(data), self._children[0])
        while len(starts):
            unit_ids = children ^ data[positions]
            active = np.flatnonzero(self._label[unit_ids] == data[positions])
            starts = starts[active]
            positions = positions[active] + 1
            unit_ids = unit_ids[active]
            children = self._children[unit_ids]
            matched = self._ends_rule[unit_ids]
            match_ends[starts[matched]], replacement_starts[starts[matched]] = (
                positions[matched],
                self._place[children[matched]],
            )
        return match_ends, replacement_starts


def _select_leftmost_matches(match_ends: np.ndarray) -> np.ndarray:
    """Greedily select non-overlapping matches from left to right and return their start positions."""
    match_starts = np.flatnonzero(match_ends)
    selected = []
    previous_end = 0
    for start, end in zip(match_starts.tolist(), match_ends[match_starts].tolist()):
        if start >= previous_end:
            selected.append(start)
            previous_end = end
    return np.array(selected, np.int64)
