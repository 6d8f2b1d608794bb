import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import split_words
from tripflow.llm.arrays import iter_chunks
from tripflow.llm.words import Words, rolling_hashes, rolling_min

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab \t\n\x0b\x00é ", max_size=60), max_size=8
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = list(map(split_words, texts))
    all_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [text.decode() for text in words.joined().to_pylist()] == list(
        map(" ".join, expected)
    )
    assert (
        len(set(zip(all_words, words.hashes().tolist(), strict=True)))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
@settings(deadline=None)
def test_rolling_hashes_distinguish_windows_and_rolling_min_matches_reference(
    values, width
):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    array = np.array(values, np.uint64)
    hashes = rolling_hashes(array + np.uint64(1), width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert rolling_min(array, width).tolist() == list(map(min, windows))


def test_iter_chunks_keeps_all_rows_and_isolates_oversized_text():
    batch = pa.record_batch(
        [pa.array(["aa", None, "bb", "c" * 50, "d"])], names=["text"]
    )
    assert list(
        map(len, iter_chunks([batch, batch.slice(0, 0)], "text", max_bytes=4))
    ) == [3, 1, 1]
