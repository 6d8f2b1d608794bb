"""Vectorized exact text metrics for quality rules, grouped so that related metrics share one computation."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.arrays import (
    to_byte_buffer,
    to_code_points,
    flatten_lists,
    offsets_to_segment_ids,
    segment_sums,
)
from tripflow.llm.words import Words

SYMBOLS = "#*$%&|<>"
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_BULLET_LINE_PATTERN = r"\n[ \t]*[-*•‣◦] "
_ELLIPSIS_LINE_PATTERN = r"(?m)(?:\.\.\.|…)[ \t\r]*$"


class Probe(NamedTuple):
    """A group of metrics computed in one pass. `compute` returns one integer per text for each name in `measures`."""

    measures: tuple[str, ...]
    compute: Callable[[pa.Array], Sequence[np.ndarray]]


def _count_words(texts: pa.Array) -> list[np.ndarray]:
    """Count the words in each text and the code points in those words."""
    words = Words(texts)
    data, offsets = to_byte_buffer(texts)
    return [
        words.counts,
        segment_sums(~_is_whitespace(data) & (data & 0xC0 != 0x80), offsets),
    ]


def _count_symbols(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    return [np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL[data]), offsets))]


def _count_lines(texts: pa.Array) -> list[np.ndarray]:
    """Count the non-blank lines in each text and how many of them duplicate an earlier line."""
    lines, offsets = flatten_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.match_substring_regex(lines, _WORD_CHAR_PATTERN).to_numpy(
        zero_copy_only=False
    )
    text_ids = offsets_to_segment_ids(offsets)[has_word]
    unique_indices = np.unique(
        _pairs(text_ids, _factorize(lines)[has_word]), return_index=True
    )[1]
    n_lines = np.bincount(text_ids, minlength=len(texts))
    return [
        n_lines,
        n_lines - np.bincount(text_ids[unique_indices], minlength=len(texts)),
    ]


def _count_repetitions(texts: pa.Array) -> list[np.ndarray]:
    """Count the words covered by repeated trigrams in each text and the occurrences of its most frequent word.

    Unigrams, bigrams and trigrams are dictionary-encoded per text, so hash collisions cannot affect the counts.
    """
    words = Words(texts)
    text_ids = offsets_to_segment_ids(words.offsets)
    unigrams = _pairs(text_ids, _factorize(words.array()))
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = _pairs(
        _pairs(unigrams[starts], unigrams[starts + 1]), unigrams[starts + 2]
    )
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    is_covered = np.zeros(len(unigrams), bool)
    is_covered[repeat_starts] = is_covered[repeat_starts + 1] = is_covered[
        repeat_starts + 2
    ] = True
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, text_ids, np.bincount(unigrams)[unigrams])
    return [segment_sums(is_covered, words.offsets), top_word_counts]


def _count_letters(texts: pa.Array) -> list[np.ndarray]:
    """Count the letters (in any script), uppercase letters and words containing a letter in each text."""
    code_points, offsets = to_code_points(texts)
    is_letter = np.strings.isalpha(code_points.view("<U1"))
    is_boundary = np.append(_is_whitespace(code_points), True)
    is_boundary[offsets] = True
    letters = np.flatnonzero(is_letter)
    first_letters = letters[np.diff(np.cumsum(is_boundary)[letters], prepend=0) > 0]
    capitals = np.flatnonzero(is_letter & np.strings.isupper(code_points.view("<U1")))
    return [
        np.diff(np.searchsorted(positions, offsets))
        for positions in (letters, capitals, first_letters)
    ]


def _count_bullet_and_ellipsis_lines(texts: pa.Array) -> list[np.ndarray]:
    """Count the lines that start with a bullet and the lines that end with an ellipsis."""
    newline_prefixed = pc.utf8_replace_slice(texts, 0, 0, "\n")
    return [
        _count_matches(newline_prefixed, _BULLET_LINE_PATTERN),
        _count_matches(texts, _ELLIPSIS_LINE_PATTERN),
    ]


def _count_placeholders(texts: pa.Array) -> list[np.ndarray]:
    return [_count_matches(texts, "(?i)lorem ipsum")]


PROBES = (
    Probe(("n_words", "word_chars"), _count_words),
    Probe(("n_symbols",), _count_symbols),
    Probe(("n_lines", "n_dup_lines"), _count_lines),
    Probe(("n_repeat_words", "n_top_word"), _count_repetitions),
    Probe(("n_letters", "n_capitals", "n_lettered_words"), _count_letters),
    Probe(("n_bullet_lines", "n_ellipsis_lines"), _count_bullet_and_ellipsis_lines),
    Probe(("n_placeholders",), _count_placeholders),
)


def _is_whitespace(values: np.ndarray) -> np.ndarray:
    return (values == 0x20) | ((values >= 0x09) & (values <= 0x0D))


def _count_matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.count_substring_regex(texts, pattern).fill_null(0).to_numpy()


def _factorize(values: pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _factorize(pa.array(left << 32 | right, pa.int64()))
