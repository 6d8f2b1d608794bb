"""Build the prefix trie of a set of conversations as a burst trie (Heinz, Zobel and Williams, 2002).

Each turn is hashed to a short id, so no text is shuffled, and identical conversations are aggregated into one weighted
path. All paths start in one container. An oversized container bursts: its prefix becomes a head (a trie node above the
containers), and its paths are split into new containers by their next turn. The final containers are partitioned into
shards, where Spark sorts them and a single sweep converts them to nodes.

Each container's totals are then treated as a weighted path that ends at its head, and the same sweep over those few
paths produces the head nodes.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    sha2,
    shiftright,
    size,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripflow.llm.arrays import iter_chunks
from tripflow.llm.frames import column, join_lookup, materialize

MIN_CONTAINER_PATHS = 64
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ID_BYTES = 16
_IDS_PER_PIECE_BITS = 14
_AGGREGATE_COLUMNS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_NODE_SCHEMA = pa.schema(
    [(name, pa.binary()) for name in ("node_id", "parent_id", "turn_id")]
    + [
        (name, pa.int64())
        for name in (
            "depth",
            "n_words",
            "conv_id",
            "parent_conv_id",
            *_AGGREGATE_COLUMNS,
        )
    ]
)
_SWEEP_SCHEMA = pa.schema(
    [*_NODE_SCHEMA, ("head_path", pa.binary()), ("head_words", pa.list_(pa.int64()))]
)
_DIGEST_SCHEMA = pa.schema([*_NODE_SCHEMA, ("ends_sha256", pa.string())])


class PrefixTrie(NamedTuple):
    """`nodes` has one row per distinct conversation prefix, and `ends` maps each conv_id to its last `node_id`.

    | Column of `nodes` | Meaning |
    | --- | --- |
    | node_id, parent_id, turn_id | Digests of the prefix, the prefix without its last turn, and the last turn |
    | depth, n_words | The number of turns, and the number of words in the last turn |
    | conv_id, parent_conv_id | The minimum conversation id with this prefix, and with the parent's prefix |
    | n_convs, n_ends | The number of conversations with this prefix, and how many of them end here |
    | n_children, n_leaves | The number of children, and the number of leaves in the node's subtree |
    | saved_tokens | The words saved in the node's subtree if every shared prefix is processed once |

    The root has depth 0, no words, and nulls for its parent and its turn.
    """

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    containers: int | None = None,
) -> PrefixTrie:
    """Build the trie from a table with one row per turn. `conversations` may add ids, which count even without turns.

    Turns are compared by 128 bits of the SHA-256 of their role and text; null is treated as empty. They are sorted by
    `order_column`, nulls first, with ties broken by digest. A duplicate row counts as another turn, and rows with a
    null id are ignored. If there are no conversations, the trie has no nodes, not even the root.

    A task needs about a kilobyte of memory per turn of its longest conversation. A container bursts if it holds more
    than 1 / `containers` of the distinct conversations, by default half of an average shuffle partition. This does not
    affect the result, and it limits the number of heads to `containers` per depth regardless of table size.
    """
    if containers is not None and containers < 1:
        raise ValueError("There must be at least one container")
    encoded_turns = _encode_turns(
        turns, id_column, order_column, role_column, text_column
    )
    if conversations is not None:
        conv_ids = conversations.select(column(id_column).cast("long").alias("conv_id"))
        encoded_turns = encoded_turns.unionByName(conv_ids, allowMissingColumns=True)
    sorted_steps = expr("sort_array(collect_list(step)) AS steps")
    grouped = (
        encoded_turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(sorted_steps)
    )
    paths = grouped.selectExpr(
        "conv_id",
        "unhex(array_join(steps.turn_id, '')) AS path",
        "steps.n_words AS words",
    )
    paths = materialize(
        paths.withColumn("node_id", _node_id(col("path"))), "conversation-paths"
    )

    initial_counts = {
        name: lit(int(name in ("n_convs", "n_ends"))) for name in _AGGREGATE_COLUMNS
    }
    distinct_paths = materialize(
        _aggregate_by_path(paths.withColumns(initial_counts)), "distinct-paths"
    )
    containers = containers or 2 * int(
        turns.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    assigned_paths = _burst_containers(
        distinct_paths, max(distinct_paths.count() // containers, MIN_CONTAINER_PATHS)
    )
    return PrefixTrie(_build_nodes(assigned_paths), paths.select("conv_id", "node_id"))


def turn_id(role_column: str = "role", text_column: str = "text") -> Column:
    """Return a turn's digest. With `conv_id`, it is the join key from a node to its text; see `with_last_turns`."""
    role, text = (
        coalesce(column(name).cast("string"), lit(""))
        for name in (role_column, text_column)
    )
    return _node_id(concat(octet_length(role).cast("string"), lit(":"), role, text))


def with_last_turns(
    nodes: DataFrame,
    turns: DataFrame,
    id_column: str = "conv_id",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Add the `role` and `text` of each node's last turn, giving the conversations with shared prefixes deduplicated.

    Following `parent_id` from a conversation's last node reconstructs its turns. Null roles and texts become empty
    strings, so only the root has nulls. The join key includes the node's minimum conv_id, so a turn that is common to
    many conversations does not become a hot key.
    """
    role, text = (
        coalesce(column(name).cast("string"), lit(""))
        for name in (role_column, text_column)
    )
    join_keys = ["conv_id", "turn_id"]
    turn_texts = turns.select(
        column(id_column).cast("long"), turn_id(role_column, text_column), role, text
    )
    turn_texts = turn_texts.toDF(*join_keys, "role", "text").dropDuplicates(join_keys)
    return nodes.drop("role", "text").join(turn_texts, join_keys, "left")


def with_end_digests(trie: PrefixTrie) -> DataFrame:
    """Add `ends_sha256`, the hash of the ascending, comma-joined ids of the conversations that end at each node.

    This allows two builds to be compared without listing their conversations. Id ranges are sorted and serialized in
    parallel. Only the hashing streams through one task per node, because SHA-256 cannot be parallelized.
    """
    id_ranges = trie.ends.groupBy(
        "node_id", shiftright("conv_id", _IDS_PER_PIECE_BITS).alias("range")
    )
    id_chunks = id_ranges.agg(
        expr(
            "array_join(cast(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
    )
    combined = trie.nodes.unionByName(id_chunks, allowMissingColumns=True)
    sorted_rows = combined.repartition("node_id").sortWithinPartitions(
        "node_id", "range"
    )
    return sorted_rows.mapInArrow(
        _compute_end_digests, from_arrow_schema(_DIGEST_SCHEMA)
    )


def _encode_turns(
    turns: DataFrame,
    id_column: str,
    order_column: str,
    role_column: str,
    text_column: str,
) -> DataFrame:
    n_words = coalesce(
        regexp_count(column(text_column).cast("string"), lit(_WORD_PATTERN)), lit(0)
    )
    step = struct(
        column(order_column).alias("turn"),
        F.hex(turn_id(role_column, text_column)).alias("turn_id"),
        n_words.cast("long").alias("n_words"),
    )
    return turns.select(
        column(id_column).cast("long").alias("conv_id"), step.alias("step")
    )


def _node_id(content: Column) -> Column:
    return unhex(substring(sha2(content, 256), 1, 2 * _ID_BYTES))


def _prefix_id(depth: Column) -> Column:
    return _node_id(substring("path", 1, depth * _ID_BYTES))


def _aggregate_by_path(paths: DataFrame) -> DataFrame:
    """Return one row per distinct path, with totals for everything that ends at or below it."""
    totals = (F.sum(name).alias(name) for name in _AGGREGATE_COLUMNS)
    return paths.groupBy("path", "words").agg(
        F.min("conv_id").alias("conv_id"), *totals
    )


def _burst_containers(paths: DataFrame, capacity: int) -> DataFrame:
    """Add `head_depth`, the depth of the deepest head on each path. The root is always a head.

    Each pass processes only the paths in oversized containers and looks four times as many turns ahead as the previous
    one, so a frequent prefix of n turns takes log n passes. Paths are not shuffled: the head ids are collected to the
    driver, and each path's prefixes are checked against them.
    """
    assigned_paths = paths.withColumn("head_depth", lit(0))
    depth = 0
    while True:
        max_depth = 4 * depth + 4
        is_bursting = expr(f"head_depth = {depth} AND size(words) > {depth}")
        lookahead_depths = sequence(
            lit(depth + 1), least(lit(max_depth), size("words"))
        )
        prefixes = assigned_paths.where(is_bursting).select(
            "path", explode(lookahead_depths).alias("depth")
        )
        prefix_counts = prefixes.groupBy(
            "depth", F.hex(_prefix_id(col("depth"))).alias("head")
        ).count()
        heads = prefix_counts.where(col("count") > capacity).collect()
        head_ids = [row.head for row in heads]
        n_heads = size(
            F.filter(lookahead_depths, lambda d: F.hex(_prefix_id(d)).isin(head_ids))
        )
        assigned_paths = assigned_paths.withColumn(
            "head_depth", col("head_depth") + when(is_bursting, n_heads).otherwise(0)
        )
        if all(row.depth < max_depth for row in heads):
            return assigned_paths
        depth = max_depth


def _build_nodes(assigned_paths: DataFrame) -> DataFrame:
    """Build the container nodes, then the head nodes, and set each container root's `parent_conv_id` from its head."""
    container_nodes = _swept(
        assigned_paths.where("size(words) > head_depth").repartition(
            _prefix_id(col("head_depth") + 1)
        )
    )
    container_roots = container_nodes.where("head_path IS NOT NULL")
    container_totals = container_roots.withColumns(
        {"n_ends": lit(0), "n_children": lit(1)}
    )
    container_totals = container_totals.selectExpr(
        "head_path AS path", "head_words AS words", "conv_id", *_AGGREGATE_COLUMNS
    )
    head_paths = assigned_paths.where("size(words) = head_depth").select(
        container_totals.columns
    )
    heads = _swept(
        _aggregate_by_path(container_totals.union(head_paths))
        .withColumn("head_depth", lit(-1))
        .coalesce(1)
    )
    parent_conv_ids = heads.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    )
    container_roots = join_lookup(
        container_roots.drop("parent_conv_id"), parent_conv_ids, ["parent_id"]
    )
    return (
        heads.union(container_nodes.where("head_path IS NULL"))
        .unionByName(container_roots)
        .select(_NODE_SCHEMA.names)
    )


def _swept(shards: DataFrame) -> DataFrame:
    """Return the nodes of all containers. Each container root has its head's path but no `parent_conv_id` yet."""
    return materialize(
        shards.sortWithinPartitions("path").mapInArrow(
            _sweep_shard, from_arrow_schema(_SWEEP_SCHEMA)
        ),
        "trie-nodes",
    )


@dataclass(slots=True)
class _Node:
    node_id: bytes
    parent_id: bytes | None
    turn_id: bytes | None
    depth: int
    n_words: int
    conv_id: int
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    head_path: bytes | None = None
    head_words: list[int] | None = None
    children: list["_Node"] = field(default_factory=list)


def _sweep_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    paths = (
        path for chunk in iter_chunks(batches, "path") for path in chunk.to_pylist()
    )
    containers = groupby(
        paths, lambda path: path["path"][: _ID_BYTES * (path["head_depth"] + 1)]
    )
    nodes = (
        node for _, container in containers for node in _sweep_container(container)
    )
    for rows in batched(map(attrgetter(*_SWEEP_SCHEMA.names), nodes), 4096):
        yield pa.record_batch(list(zip(*rows)), schema=_SWEEP_SCHEMA)


def _sweep_container(container: Iterable[dict]) -> Iterator[_Node]:
    """Yield the nodes of a sorted container. The current path's nodes stay on a stack until a later path diverges."""
    stack = []
    for path in container:
        nodes = _create_path_nodes(path)
        common_prefix_len = sum(
            old.node_id == new.node_id for old, new in zip(stack, nodes)
        )
        while len(stack) > common_prefix_len:
            yield from _close_deepest_node(stack)
        stack += nodes[common_prefix_len:]
        stack[-1].conv_id = path["conv_id"]
        for name in _AGGREGATE_COLUMNS:
            setattr(stack[-1], name, path[name])
    root, head_depth = stack[0], path["head_depth"]
    while stack:
        yield from _close_deepest_node(stack)
    if head_depth >= 0:
        root.head_path, root.head_words = (
            path["path"][: _ID_BYTES * head_depth],
            path["words"][:head_depth],
        )
    yield root


def _create_path_nodes(path: dict) -> list[_Node]:
    """Create a node for each prefix of the path that is deeper than its head."""
    digest = hashlib.sha256()
    nodes = [_Node(digest.digest()[:_ID_BYTES], None, None, 0, 0, path["conv_id"])]
    for i, n_words in enumerate(path["words"]):
        digest.update(turn := path["path"][_ID_BYTES * i : _ID_BYTES * (i + 1)])
        nodes.append(
            _Node(
                digest.digest()[:_ID_BYTES],
                nodes[-1].node_id,
                turn,
                i + 1,
                n_words,
                path["conv_id"],
            )
        )
    return nodes[path["head_depth"] + 1 :]


def _close_deepest_node(stack: list[_Node]) -> list[_Node]:
    """Pop the deepest node, add its totals to its parent, and return its finalized children.

    The children's `parent_conv_id` can only be set here, once the node's minimum conv_id is known.
    """
    node = stack.pop()
    node.n_leaves = node.n_leaves or 1
    node.saved_tokens += (node.n_convs - 1) * node.n_words
    if stack:
        parent = stack[-1]
        parent.conv_id = min(parent.conv_id, node.conv_id)
        parent.n_convs += node.n_convs
        parent.n_children += 1
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        parent.children.append(node)
    children, node.children = node.children, []
    for child in children:
        child.parent_conv_id = node.conv_id
    return children


def _compute_end_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute `ends_sha256` for each node. Each node's row must immediately precede its sorted id chunks."""

    def append_digest(rows: Iterator[dict]) -> tuple:
        node, digest = next(rows), hashlib.sha256()
        for i, id_chunk in enumerate(rows):
            digest.update(("," * (i > 0) + id_chunk["ids"]).encode())
        return *get_node_values(node), digest.hexdigest()

    get_node_values = itemgetter(*_NODE_SCHEMA.names)
    by_node = groupby(
        (row for chunk in iter_chunks(batches, "ids") for row in chunk.to_pylist()),
        itemgetter("node_id"),
    )
    for nodes in batched((append_digest(rows) for _, rows in by_node), 4096):
        yield pa.record_batch(list(zip(*nodes)), schema=_DIGEST_SCHEMA)
