import random
import re
import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, split_words
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm.token_counts import LongestMatchCounter, count_tokens
from tripflow.llm.vocabularies import resolve_model_path, read_word_pieces

PIECES_STRATEGY = st.sets(st.text("abé", min_size=1, max_size=5), max_size=25)


def count_greedy_tokens(
    word: str, initial_pieces: set[str], continuation_pieces: set[str]
) -> int:
    count, pieces = 0, initial_pieces
    while word:
        match_length = next(
            (
                size
                for size in range(min(len(word), 20), 0, -1)
                if word[:size] in pieces
            ),
            0,
        )
        if not match_length:
            return 0
        word, count, pieces = word[match_length:], count + 1, continuation_pieces
    return count


@given(
    PIECES_STRATEGY,
    PIECES_STRATEGY,
    st.lists(st.text("abé", min_size=1, max_size=14), max_size=20),
    st.sampled_from([1, 20]),
)
@settings(deadline=None, max_examples=300)
def test_failure_link_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words, n_copies
):
    words = words * n_copies
    counts = LongestMatchCounter(initial_pieces, continuation_pieces).count_words(
        pa.array(words, pa.string())
    )
    assert counts.tolist() == [
        count_greedy_tokens(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_counts_one_megabyte_word_within_time_limit():
    pieces = {"a", "c", "g", "t", "ac", "acg", "gt"}
    word = "".join(random.Random(1).choices("acgt", k=1 << 20))
    start_time = time.process_time()
    counts = LongestMatchCounter(pieces, pieces).count_words(
        pa.array([word, word + "x"])
    )
    assert time.process_time() - start_time < 15
    assert counts.tolist() == [len(re.findall("acg|ac|gt|.", word)), 0]


def test_counts_edge_case_duplicate_and_long_texts_with_published_vocabulary(spark):
    initial_pieces, continuation_pieces = map(
        set, read_word_pieces(resolve_model_path())
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                "Unbelievably, ##s isn't \U0010fffdunknown",
                "long text " * 150_000,
            ]
        ),
        (None, "a"),
        (3, "a"),
    ]
    doc_counts = [
        (
            doc_id,
            [
                count_greedy_tokens(word, initial_pieces, continuation_pieces)
                for word in split_words(text)
            ],
        )
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_counts
    ]
    assert_same_rows(
        count_tokens(create_documents_df(spark, rows)).select(
            "doc_id", "n_words", "n_tokens", "n_unknown"
        ),
        expected,
    )
    assert collect_rows(count_tokens(create_documents_df(spark, []))) == []


@pytest.mark.parametrize("name", ["vocab.txt", "tokenizer.json"])
def test_counts_from_wordpiece_files_match_tokenizers_library(spark, tmp_path, name):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    reference = Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(pieces)})
    )
    (tmp_path / name).write_text(
        reference.to_str() if name.endswith("json") else "\n".join(pieces)
    )
    words = ["abcdz", "abcdx", "abcz", "abcd", "b", "abcdyb"]
    counts_df = count_tokens(
        create_documents_df(spark, enumerate(words)), str(tmp_path / name)
    )
    assert_same_rows(
        counts_df.select("text", "n_tokens"),
        [(word, len(reference.encode(word))) for word in words],
    )
