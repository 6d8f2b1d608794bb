"""Greedy WordPiece token counting in linear time (Song, Salcianu, Song, Dopson and Zhou, 2021).

The vocabulary is stored in a trie with one root for word-initial pieces and one for continuation pieces. When a state
has no transition for the next byte, greedy matching would emit some pieces and resume on the remaining bytes. Both are
precomputed: the state's failure link gives the state to resume from, and its pop count the number of pieces emitted.
Matching therefore never backtracks or materializes a piece.
"""

from collections import deque
from collections.abc import Iterable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.arrays import TERMINATOR, segment_sums, to_terminated_bytes
from tripflow.llm.byte_trie import FEW_WALKS, ROOT, ByteTrie, add_path
from tripflow.llm.frames import to_valid_utf8, with_computed_columns
from tripflow.llm.vocabularies import resolve_model_path, read_word_pieces
from tripflow.llm.words import Words

_CONTINUATION, _NOWHERE = 1, -1


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    text_column: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns (all by default) plus n_words, n_tokens and n_unknown, without a shuffle.

    Words are split on ASCII whitespace and are not normalized. Each is tokenized by greedy longest match; a word that
    cannot be tokenized counts as a single unknown token. There is no word length limit. Null or blank texts get zero
    counts, and duplicate rows are counted separately.
    """
    schema = "n_words long, n_tokens long, n_unknown long"
    return with_computed_columns(
        docs,
        to_valid_utf8(text_column),
        _load(resolve_model_path(vocabulary_path)).count_texts,
        schema,
        keep,
    )


class LongestMatchCounter:
    def __init__(self, initial: Iterable[str], continuing: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_states = {
            add_path(children, ROOT, piece.encode()) for piece in initial
        }
        terminal_states |= {
            add_path(children, _CONTINUATION, piece.encode()) for piece in continuing
        }
        failure = [_NOWHERE] * len(children)
        pops = [0] * len(children)
        queue = deque([ROOT, _CONTINUATION])
        while queue:
            parent = queue.popleft()
            for byte, state in children[parent].items():
                queue.append(state)
                if state in terminal_states:
                    failure[state], pops[state] = _CONTINUATION, 1
                    continue
                fallback, n_pops = failure[parent], pops[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, n_pops = failure[fallback], n_pops + pops[fallback]
                if fallback != _NOWHERE:
                    failure[state], pops[state] = children[fallback][byte], n_pops
        self._trie = ByteTrie(children)
        self._failure = np.array(failure, np.int32)
        self._pops = np.array(pops, np.int32)

    def count_words(self, words: pa.Array) -> np.ndarray:
        """Return the number of pieces in each word, or 0 if it cannot be tokenized.

        All words advance in lockstep, by one transition or failure link per iteration.
        """
        data, pos, _ = to_terminated_bytes(words)
        counts = np.zeros(len(words), np.int64)
        word_ids = np.arange(len(words))
        state, n_pops = np.full(len(words), ROOT, np.int32), np.zeros(
            len(words), np.int32
        )
        while len(word_ids) > FEW_WALKS:
            byte = data.take(pos)
            next_state = self._trie.step(state, byte)
            is_mismatch = next_state == ROOT
            finished = np.flatnonzero((state == _CONTINUATION) & (byte == TERMINATOR))
            counts[word_ids[finished]] = n_pops[finished]
            n_pops += self._pops.take(state) * is_mismatch
            state, pos = (
                np.where(is_mismatch, self._failure.take(state), next_state),
                pos + ~is_mismatch,
            )
            active = np.flatnonzero(state != _NOWHERE)
            word_ids, state, pos, n_pops = (
                word_ids[active],
                state[active],
                pos[active],
                n_pops[active],
            )
        counts[word_ids] = [
            self._finish(data, *cursor)
            for cursor in np.column_stack([state, pos, n_pops]).tolist()
        ]
        return counts

    def _finish(self, data: np.ndarray, state: int, pos: int, n_pops: int) -> int:
        """Finish counting one of the few remaining words in a scalar loop, since it may be very long."""
        step, (data, failure, pops) = self._trie.single_step(), map(
            memoryview, (data, self._failure, self._pops)
        )
        while state != _NOWHERE:
            if state == _CONTINUATION and data[pos] == TERMINATOR:
                return n_pops
            if next_state := step(state, data[pos]):
                state, pos = next_state, pos + 1
            else:
                state, n_pops = failure[state], n_pops + pops[state]
        return 0

    def count_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = Words(texts)
        encoded = words.array().dictionary_encode()
        counts = self.count_words(encoded.dictionary)[encoded.indices.to_numpy()]
        n_unknown = segment_sums(counts == 0, words.offsets)
        return words.counts, segment_sums(counts, words.offsets) + n_unknown, n_unknown


@lru_cache(maxsize=4)
def _load(path: str) -> LongestMatchCounter:
    return LongestMatchCounter(*read_word_pieces(path))
