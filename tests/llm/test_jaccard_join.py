import random
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search_settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    deduplicate_by_max_value,
    random_words,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm import jaccard_join
from tripflow.llm.components import connected_components
from tripflow.llm.jaccard_join import find_near_duplicates
from tripflow.llm.jaccard_tiles import BlockIndex, Tile, compute_link_matrix
from tripflow.operators import skew
from tripflow.sources.columnar import create_local_df


def links(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_near_duplicates(rows, width: int, threshold: Fraction) -> list[tuple]:
    shingles = {}
    for doc_id, text in deduplicate_by_max_value(rows).items():
        words = split_words(text.encode().lower().decode())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, min(len(words), 1)))
        }
    neighbors = {
        doc_id: [
            other
            for other in shingles
            if other != doc_id and links(shingles[doc_id], shingles[other], threshold)
        ]
        for doc_id in shingles
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        component_ids = {
            doc_id: min(component_ids[other] for other in [doc_id, *neighbors[doc_id]])
            for doc_id in shingles
        }
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id in shingles
    ]


def make_tile(shingle_sets: list[set], first_id: int = 0) -> Tile:
    rows = [
        {
            "set_id": set_id,
            "size": len(shingles),
            "copies": 1,
            "shared": sorted(shingles),
        }
        for set_id, shingles in enumerate(shingle_sets, first_id)
    ]
    return Tile(pa.array(rows))


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> str:
    """Replace `n_edits` random words. Replacements depend only on position, so different texts share edits."""
    positions = rng.sample(range(len(words)), n_edits)
    return " ".join(
        f"edit{i}" if i in positions else word for i, word in enumerate(words)
    )


@pytest.fixture
def compared_pairs(monkeypatch):
    """Record the number of tile pairs in each comparison pass of the join."""
    pair_counts = []
    original_compare = jaccard_join._compared

    def compare_spy(tiles_df, pairs_df, threshold):
        pair_counts.append(pairs_df.count())
        return original_compare(tiles_df, pairs_df, threshold)

    monkeypatch.setattr(jaccard_join, "_compared", compare_spy)
    return pair_counts


def test_templated_documents_share_comparison_results(spark, compared_pairs):
    similar_base, dissimilar_base, bridged_base = (
        [f"{prefix}{i}" for i in range(20)] for prefix in "abc"
    )
    texts = [[*similar_base, f"serial{n}"] for n in range(50)]
    texts += [[*dissimilar_base, *(f"own{n}-{k}" for k in range(4))] for n in range(5)]
    texts += [
        [*bridged_base, *(f"more{n}-{k}" for k in range(4))] for n in range(5)
    ] + [bridged_base]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), shingle_words=1, tile_sets=2
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 1, Fraction(4, 5)))
    assert compared_pairs == [1]


def test_hot_shingle_is_salted_without_losing_links(spark, monkeypatch):
    grid_calls, original_grid = [], skew._grid
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    monkeypatch.setattr(skew, "PAIRS_PER_TASK", 9)
    monkeypatch.setattr(
        skew,
        "_grid",
        lambda *counts: grid_calls.append(counts) or original_grid(*counts),
    )
    rng = random.Random(1)
    words = [f"word{i}" for i in range(24)]
    rows = [(doc_id, apply_random_edits(words, 2, rng)) for doc_id in range(60)]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), shingle_words=1, tile_sets=2
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 1, Fraction(4, 5)))
    assert grid_calls


def test_large_cluster_needs_few_comparisons_without_link_counts(spark, compared_pairs):
    rng = random.Random(3)
    base = [f"b{i}" for i in range(60)]
    rows = [(doc_id, apply_random_edits(base, 2, rng)) for doc_id in range(800)]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows),
        shingle_words=1,
        count_links=False,
        tile_sets=8,
    )
    assert_same_rows(result_df, [(doc_id, 60, 0) for doc_id, _ in rows])
    n_tiles = len(rows) // 8
    assert sum(compared_pairs) < n_tiles**2 / 2 / 10


def test_preserves_links_between_clusters_and_to_unclustered_sets(
    spark, compared_pairs
):
    rng = random.Random(4)
    words = [f"b{i}" for i in range(200)]
    bases = [words[:60], words[14:74], words[140:]]
    texts = [apply_random_edits(base, 2, rng) for base in bases for _ in range(70)]
    texts += [
        apply_random_edits(base, n_edits, rng)
        for base in bases
        for n_edits in range(3, 10)
    ]
    texts += [
        " ".join(words[start : start + 60]) for start in (0, 5, 10, 14)
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows),
        shingle_words=1,
        count_links=False,
        tile_sets=4,
    )
    assert_same_rows(
        result_df,
        [row[:3] for row in brute_force_near_duplicates(rows, 1, Fraction(4, 5))],
    )
    assert len(compared_pairs) == 2


def test_clusters_chains_and_edge_cases_match_brute_force_across_tiles_and_shards(
    spark,
):
    rng = random.Random(1)
    base = random_words(120, 1)
    chain = random_words(400, 2)
    passage = random_words(60, 3)
    texts = [
        " ".join("edit" if rng.random() < 0.015 else word for word in base)
        for _ in range(60)
    ]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        " ".join(passage + random_words(n_extra, n_extra))
        for n_extra in range(0, 60, 3)
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "One  two", "one\ntwo", "one two three", "É", "é"]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, start=-5),
        (None, texts[0]),
        (500, "one two"),
        (500, "one two"),
        (500, "A"),
    ]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), tile_sets=4, shard_bytes=5000
    )
    assert_same_rows(result_df, brute_force_near_duplicates(rows, 5, Fraction(4, 5)))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"t{i}" for i in range(20)]
    long_doc = [f"l{i}" for i in range(200_000)]
    texts = [
        words[:17],
        words,
        words[:14],
        long_doc,
        long_doc[:170_000],
        long_doc[:100_000] + random_words(100_000, 1, 10**9),
    ]
    rows = list(enumerate(map(" ".join, texts)))
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), shingle_words=1, threshold=0.85
    )
    assert_same_rows(
        result_df.select("doc_id", "component_id"),
        [(0, 0), (1, 0), (2, 2), (3, 3), (4, 3), (5, 5)],
    )


SHINGLE_SETS_STRATEGY = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=7
)


@given(
    SHINGLE_SETS_STRATEGY,
    SHINGLE_SETS_STRATEGY,
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(4, 5), Fraction(1)]),
)
@search_settings(deadline=None, max_examples=300)
def test_pruning_and_derived_overlaps_preserve_all_links(
    left_sets, right_sets, threshold
):
    expected = [
        [links(left, right, threshold) for right in right_sets] for left in left_sets
    ]
    assert (
        compute_link_matrix(
            make_tile(left_sets), make_tile(right_sets, 100), threshold
        ).tolist()
        == expected
    )


def test_block_index_applies_size_and_positional_filters():
    probe_tile = make_tile([set(range(10, 20))])
    indexed_tile = make_tile(
        [set(range(10, 20)), set(range(10, 40)), {0, 1, *range(10, 18)}]
    )
    probes, index = (
        BlockIndex(tile, tile.shingles.astype(np.int64), Fraction(4, 5))
        for tile in (probe_tile, indexed_tile)
    )
    assert index.candidates(probes).tolist() == [0]


def test_connected_components_handles_long_shuffled_chain(spark):
    nodes = random.Random(2).sample(range(1000), 60)
    edges_df = create_local_df(
        spark,
        [*zip(nodes, nodes[1:]), (2000, 2001), (2001, 2000), (3000, 3000)],
        "a long, b long",
    )
    expected = [(node, min(nodes)) for node in nodes if node != min(nodes)] + [
        (2001, 2000)
    ]
    assert_same_rows(connected_components(edges_df), expected)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input_has_no_links(spark, rows):
    assert sorted(
        collect_rows(find_near_duplicates(create_documents_df(spark, rows)))
    ) == [(doc_id, 0, doc_id, 0) for doc_id, _ in rows]
