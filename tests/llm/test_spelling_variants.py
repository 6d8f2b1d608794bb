"""Tests for spelling variant grouping. All words and misspellings are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm import spelling_variants
from tripflow.llm.fm_index import VocabularyIndex
from tripflow.llm.spelling_variants import group_spelling_variants, extract_words

LONG_WORDS_STRATEGY = st.text("ab", min_size=17, max_size=19)


def is_one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(left, right)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def brute_force_spelling_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        for word in counts
    }
    parents = {
        word: top_neighbour[word]
        for word in counts
        if counts[top_neighbour[word]] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def create_words_df(spark, counts: dict):
    return create_documents_df(
        spark, [(word,) for word in Counter(counts).elements()], "word string"
    )


@given(
    st.sets(
        st.text("ab\x00é\U0001f695", min_size=1, max_size=5) | LONG_WORDS_STRATEGY,
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_searching_both_halves_finds_each_equal_length_or_shorter_neighbour_once(words):
    words = list(
        words
        | {word[1:] for word in words if word[1:]}
        | {word[:-1] + "b" for word in words}
    )
    index = VocabularyIndex(pa.array(words))
    word_ids = np.arange(len(words))
    half_bounds = np.append(0 * word_ids, index.lengths // 2), np.append(
        index.lengths // 2, index.lengths
    )
    non_empty = half_bounds[0] < half_bounds[1]
    pairs = zip(
        *index.neighbours(
            np.tile(word_ids, 2)[non_empty],
            half_bounds[0][non_empty],
            half_bounds[1][non_empty],
        )
    )
    expected = [
        (a, b)
        for a in words
        for b in words
        if len(a) >= len(b) and is_one_edit_apart(a, b)
    ]
    assert sorted((words[a], words[b]) for a, b in pairs) == sorted(expected)


def test_resolves_canonical_forms_with_ties_min_ratio_and_long_chain(spark):
    counts = {"a" * n: 3 << (n - 5) for n in range(5, 14)}
    counts |= {"house": 3, "mouse": 6, "houses": 6, "hôuse": 6, "horse": 5, "alone": 3}
    variants_df = group_spelling_variants(
        create_words_df(spark, counts | {"hose": 99, "louse": 2, None: 5, "": 5})
    )
    assert_same_rows(variants_df, brute_force_spelling_variants(counts))
    assert collect_rows(
        variants_df.filter("word IN ('house', 'aaaaa')").orderBy("word")
    ) == [
        ("aaaaa", "aaaaaa", "a" * 13, 3, 1, 6),
        ("house", "houses", "houses", 3, 4, 6),
    ]


def test_splits_skewed_candidate_group_without_changing_result(spark):
    rng = random.Random(1)
    suffixes = {"".join(rng.choices("abc", k=rng.randint(4, 6))) for _ in range(500)}
    counts = {"prefix" + suffix: rng.randint(1, 9) for suffix in suffixes} | {
        suffix: rng.randint(1, 9) for suffix in suffixes
    }
    variants_df = group_spelling_variants(
        create_words_df(spark, counts), min_length=1, min_count=1, shard_bytes=400
    )
    assert_same_rows(variants_df, brute_force_spelling_variants(counts))
    vocabulary_df = create_documents_df(
        spark, counts.items(), "word string, n long"
    ).select("word", "n")
    max_group_sizes = (
        max(
            count
            for _, count in spelling_variants._build_candidate_groups(
                vocabulary_df, shard_bytes
            )
            .groupBy("group")
            .count()
            .collect()
        )
        for shard_bytes in (400, 1 << 20)
    )
    assert next(max_group_sizes) < 100 < next(max_group_sizes)


def test_handles_edge_case_texts_empty_input_and_invalid_min_ratio(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2500 + "y" + "x" * 2499,
        "ÉCOLE, École; 7écolesĀ" * 20_000,
    ]
    words_df = extract_words(
        create_documents_df(spark, [*enumerate(texts), *[(None, "x" * 5000)] * 2])
    )
    counts = {"x" * 5000: 3, texts[-2]: 1, "École": 40_000, "écoles": 20_000}
    assert_same_rows(
        group_spelling_variants(words_df, min_count=1),
        brute_force_spelling_variants(counts),
    )
    assert (
        collect_rows(
            group_spelling_variants(extract_words(create_documents_df(spark, [])))
        )
        == []
    )
    with pytest.raises(ValueError, match="min_ratio"):
        group_spelling_variants(words_df, min_ratio=1)
