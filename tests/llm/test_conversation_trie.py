"""Tests for the conversation trie. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, split_words
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.llm import conversation_trie
from tripflow.llm.conversation_trie import (
    build_trie,
    turn_id,
    with_end_digests,
    with_last_turns,
)

SCHEMA = "conv_id long, turn long, role string, text string"
COLUMNS = "conv_id depth parent_conv_id n_convs n_ends n_children n_leaves saved_tokens ends_sha256".split()


def brute_force_trie_nodes(conversations: dict[int, list[tuple]]) -> list[tuple]:
    ids_by_prefix = {}
    for conv_id, turns in sorted(conversations.items()):
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(turns[:depth], []).append(conv_id)
    parents = {node[:-1] for node in ids_by_prefix if node}
    rows = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = [
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        ]
        rows.append(
            (
                *(
                    conv_ids[0],
                    len(node),
                    ids_by_prefix[node[:-1]][0] if node else None,
                    len(conv_ids),
                    len(terminal_ids),
                ),
                sum(len(other) == len(node) + 1 for other in subtree),
                sum(other not in parents for other in subtree),
                sum(
                    (len(ids_by_prefix[other]) - 1) * len(split_words(other[-1][1]))
                    for other in subtree
                    if other
                ),
                hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
            )
        )
    return rows


def create_turns_df(spark, conversations: dict[int, list[tuple]]):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_documents_df(spark, rows, SCHEMA)


@pytest.mark.parametrize("containers", [1, 8, 1000])
def test_trie_is_independent_of_container_count(spark, monkeypatch, containers):
    monkeypatch.setattr(conversation_trie, "MIN_CONTAINER_PATHS", 1)
    rng = random.Random(1)
    turn_choices = [("user", "hello there"), ("bot", "hello there"), ("user", "a b c")]
    conv_ids = [*range(-9, 120), *(rng.randrange(-(2**63), 2**63) for _ in range(60))]
    conversations = {
        conv_id: rng.choices(turn_choices, [5, 1, 1], k=rng.randrange(7))
        for conv_id in conv_ids
    }
    conv_ids_df = create_documents_df(
        spark, [(conv_id,) for conv_id in conv_ids * 2], "conv_id long"
    )
    trie = build_trie(
        create_turns_df(spark, conversations), conv_ids_df, containers=containers
    )
    assert_same_rows(
        with_end_digests(trie).select(COLUMNS), brute_force_trie_nodes(conversations)
    )
    lengths_df = trie.ends.join(trie.nodes.select("node_id", "depth"), "node_id").drop(
        "node_id"
    )
    assert_same_rows(
        lengths_df, [(conv_id, len(turns)) for conv_id, turns in conversations.items()]
    )


def test_long_hot_prefix_is_split_into_small_containers(spark, monkeypatch):
    prefix = [("user", f"step {n}") for n in range(40)]
    conversations = {
        conv_id: [*prefix[: 20 + conv_id % 21], ("bot", f"answer {conv_id % 90}")]
        for conv_id in range(300)
    }
    conversations |= dict.fromkeys(range(300, 500), prefix)
    original_sweep = conversation_trie._swept
    max_container_sizes = []

    def sweep_spy(paths_df):
        container_sizes_df = paths_df.groupBy(
            expr("substring(path, 1, 16 * (head_depth + 1))")
        ).count()
        max_container_sizes.append(container_sizes_df.agg(F.max("count")).first()[0])
        return original_sweep(paths_df)

    monkeypatch.setattr(conversation_trie, "_swept", sweep_spy)
    monkeypatch.setattr(conversation_trie, "MIN_CONTAINER_PATHS", 1)
    trie = build_trie(create_turns_df(spark, conversations), containers=10)
    assert_same_rows(
        with_end_digests(trie).select(COLUMNS), brute_force_trie_nodes(conversations)
    )
    assert len(max_container_sizes) == 2 and max(max_container_sizes) <= 30


def test_handles_edge_case_turns_and_joins_back_to_text(spark):
    long_text = "word " * 300_000
    rows = [
        (1, 5, "ab", "c"),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "a", "bc"),
        (None, 0, "user", "lost"),
    ]
    rows += [
        (3, 0, "user", long_text),
        (3, 0, "user", long_text),
        (4, 7, "user", long_text),
    ]
    rows += [
        (conv_id, 0, "user", text)
        for conv_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
    ]
    expected = {
        1: [("", ""), ("ab", "c")],
        2: [("", ""), ("a", "bc")],
        3: [("user", long_text)] * 2,
        4: [("user", long_text)],
    }
    expected |= {
        conv_id: [("user", text)]
        for conv_id, text in enumerate(EDGE_CASE_TEXTS, start=10)
    }
    turns_df = create_documents_df(spark, rows, SCHEMA)
    nodes_df = with_end_digests(build_trie(turns_df))
    assert_same_rows(nodes_df.select(COLUMNS), brute_force_trie_nodes(expected))
    joined_df = nodes_df.filter("depth = 2 AND conv_id < 3").join(
        turns_df.withColumn("turn_id", turn_id()), ["conv_id", "turn_id"]
    )
    assert_same_rows(joined_df.select("role", "text"), [("ab", "c"), ("a", "bc")])

    tied_df = create_documents_df(
        spark,
        [(1, 0, "u", "x"), (1, 0, "u", "y"), (2, 0, "u", "y"), (2, 0, "u", "x")],
        SCHEMA,
    )
    assert_same_rows(
        build_trie(tied_df).nodes.select("depth", "n_convs"), [(0, 2), (1, 2), (2, 2)]
    )


def test_conversations_can_be_reconstructed_from_nodes(spark):
    rng = random.Random(2)
    turn_choices = [("user", "hi"), ("bot", "hi"), (None, "é\n"), ("user", None)]
    conversations = {
        conv_id: rng.choices(turn_choices, [5, 1, 1, 1], k=rng.randrange(1, 7))
        for conv_id in range(60)
    }
    turns_df = create_turns_df(spark, conversations).withColumn("turn_id", lit("clash"))
    trie = build_trie(turns_df)
    rows = with_last_turns(trie.nodes, turns_df).collect()
    nodes_by_id = {bytes(node.node_id): node for node in rows}

    def reconstruct_turns(node_id: bytes) -> list[tuple]:
        node = nodes_by_id[bytes(node_id)]
        return (
            [*reconstruct_turns(node.parent_id), (node.role, node.text)]
            if node.depth
            else []
        )

    assert len(rows) == len(nodes_by_id) < sum(map(len, conversations.values()))
    expected = {
        conv_id: [(role or "", text or "") for role, text in turns]
        for conv_id, turns in conversations.items()
    }
    assert {
        conv_id: reconstruct_turns(end_node_id)
        for conv_id, end_node_id in trie.ends.collect()
    } == expected


def test_empty_input_has_no_root_and_zero_containers_raises(spark):
    assert (
        collect_rows(
            with_end_digests(build_trie(create_documents_df(spark, [], SCHEMA)))
        )
        == []
    )
    with pytest.raises(ValueError, match="at least one"):
        build_trie(create_documents_df(spark, [], SCHEMA), containers=0)
