"""An exact n-gram Jaccard self-join with set-relation skipping (Wang, Qin, Lin, Zhang and Chang, 2017).

1. Shingles are ordered by corpus frequency. Sets that differ only in shingles unique to one document, such as copies
   of a template with a serial number, are collapsed into an equivalence class and share its results.
2. Sets that are likely to be very similar are packed into tiles of bounded size. Two tiles are compared only if they
   pass the prefix and positional filters.
3. Within a task, posting lists are split into blocks by set size and sorted by position. A probe reads only the
   blocks that pass the length filter, and each only up to the last position that can still reach the threshold.
4. Overlaps are computed in full for one base set per tile. The other sets derive theirs incrementally, looking up
   only the shingles in which they differ from the base set.
5. A task returns each set's link count and one edge that preserves connectivity, rather than all matching pairs.

A group of m distinct but mutually linked sets has m^2/2 links to count, spread over (m / tile_sets)^2/2 tile pairs. If
only the components are needed, a spanning tree of m / tile_sets tile pairs first merges the group into a cluster. Sets
in the same cluster are not compared again, so the work is linear in m.
"""

from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    lit,
)

from tripflow.llm.components import connected_components
from tripflow.llm.frames import select_unique_documents, join_lookup, materialize
from tripflow.llm.jaccard_tiles import tile_links
from tripflow.llm.shingle_sets import SHARD_BYTES, build_ordered_shingle_sets
from tripflow.operators.skew import SALT_COLUMN, Salting

_TILE_SHINGLES = 1 << 17
_FAN_OUT = 8


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_sets: int = 256,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return one row per document with doc_id, n_shingles, component_id and, if `count_links` is set, n_links.

    A document's shingle set holds its distinct n-grams of `shingle_words` words, with ASCII letters lowercased; a
    shorter text is a single shingle. Two documents are linked if their Jaccard similarity is at least `threshold`.
    `component_id` is the smallest id in the connected component. Null or blank text has an empty set and no links.
    Rows with a null id are dropped, and rows with the same id are deduplicated by keeping the maximum text value.

    Shingles are compared by 64-bit hash. `tile_sets` and `shard_bytes` control task size and do not affect the result.
    Disabling `count_links` yields the same components and is much cheaper for very large ones.
    """
    if not 0 < threshold <= 1 or min(shingle_words, tile_sets) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, a shingle needs a word, and a tile a set"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    unique_docs = select_unique_documents(docs, id_column, text_column)
    shingle_sets = materialize(
        build_ordered_shingle_sets(
            unique_docs, shingle_words, threshold_ratio, shard_bytes
        ),
        "shingle-sets",
    )
    candidate_sets = shingle_sets.filter("digest IS NOT NULL")
    classes = _build_equivalence_classes(candidate_sets, threshold_ratio)
    partitioned_classes = _partition_families(
        classes.withColumn("cluster", lit(None).cast("long")), tile_sets
    )
    large_families = partitioned_classes.filter(col("parts") > _FAN_OUT)
    if count_links or large_families.isEmpty():
        tiles = _build_tiles(partitioned_classes, candidate_sets)
        links = _compared(
            tiles, _find_candidate_tile_pairs(tiles, threshold_ratio), threshold_ratio
        )
    else:
        clusters = _find_clusters(
            _build_tiles(large_families, candidate_sets), tile_sets, threshold_ratio
        )
        links = _find_links_with_clusters(
            clusters, classes, candidate_sets, tile_sets, threshold_ratio
        )
    members = join_lookup(
        candidate_sets, _summarize_class_links(classes, links), ["digest"]
    )
    members = members.select("doc_id", "size", coalesce("root", "doc_id"), "n_links")
    singletons = shingle_sets.filter("digest IS NULL").select(
        "doc_id", "size", "doc_id", lit(0)
    )
    result = members.union(singletons).toDF(
        "doc_id", "n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def _build_equivalence_classes(
    shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per digest. Any two sets with the same digest intersect in exactly their shared shingles."""
    linked_within_expr = f"n_shared * {threshold.denominator} >= (2 * size - n_shared) * {threshold.numerator}"
    classes = shingle_sets.groupBy("digest").agg(
        F.min("doc_id").alias("set_id"),
        count("*").alias("copies"),
        F.min("family").alias("family"),
        F.min("size").alias("size"),
        bool_and(expr(linked_within_expr)).alias("linked_within"),
    )
    return materialize(classes, "set-classes")


def _summarize_class_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return (digest, root, n_links) per class. `root` is null if the class has no internal or external links."""
    return (
        classes.join(
            links.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
            "set_id",
            "left",
        )
        .join(
            connected_components(links.select("set_id", "label")).toDF(
                "set_id", "root"
            ),
            "set_id",
            "left",
        )
        .selectExpr(
            "digest",
            "if(linked_within OR n_links IS NOT NULL, coalesce(root, set_id), NULL) AS root",
            "coalesce(n_links, 0) + if(linked_within, copies - 1, 0) AS n_links",
        )
    )


def _partition_families(classes: DataFrame, tile_sets: int) -> DataFrame:
    """Hash-partition each family based on its set and shingle counts. A null `parts` means a single partition."""
    num_parts = ceil(greatest(count("*") / tile_sets, F.sum("size") / _TILE_SHINGLES))
    multipart_families = (
        classes.groupBy("family").agg(num_parts.alias("parts")).filter("parts > 1")
    )
    part_id = expr("pmod(xxhash64(set_id), coalesce(parts, 1))")
    return join_lookup(classes, multipart_families, ["family"], "left").withColumn(
        "part", part_id
    )


def _build_tiles(partitioned_classes: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Return (cluster, family, part, tile, sets) with one row per part. The tile id is its smallest set id."""
    tiles = (
        partitioned_classes.join(
            shingle_sets.select(col("doc_id").alias("set_id"), "shared"), "set_id"
        )
        .groupBy("cluster", "family", "part")
        .agg(
            expr("min(set_id) AS tile"),
            expr("collect_list(struct(set_id, size, copies, shared)) AS sets"),
        )
    )
    return materialize(tiles, "tiles")


def _compared(tiles: DataFrame, pairs: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare the given tile pairs and return (set_id, label, n_links) for each set that has a link."""
    probe_tiles, index_tiles = (
        tiles.select("tile", "sets").toDF(f"{side}_tile", side)
        for side in ("probing", "indexed")
    )
    joined_pairs = pairs.join(probe_tiles, "probing_tile").join(
        index_tiles, "indexed_tile"
    )
    links = joined_pairs.mapInArrow(
        partial(tile_links, threshold), "set_id long, label long, n_links long"
    )
    return materialize(links, "set-links")


def _find_clusters(tiles: DataFrame, tile_sets: int, threshold: Fraction) -> DataFrame:
    """Return (set_id, cluster) for sets known to be in connected groups larger than a tile.

    A family's tiles form a tree in which each tile is compared only with its parent, so no tile is needed by many
    tasks. Root tiles are compared with each other. Links missed here are found later, since only intra-cluster
    comparisons are skipped.
    """
    children = tiles.filter("part > 0").selectExpr(
        "family", f"part div {_FAN_OUT} AS part", "tile AS probing_tile"
    )
    parents = tiles.selectExpr("family", "part", "tile AS indexed_tile")
    tree_edges = children.join(parents, ["family", "part"]).select(
        "probing_tile", "indexed_tile"
    )
    links = _compared(
        tiles,
        tree_edges.union(
            _find_candidate_tile_pairs(tiles.filter("part = 0"), threshold)
        ),
        threshold,
    )
    members = connected_components(links.select("set_id", "label")).toDF(
        "set_id", "cluster"
    )
    large_clusters = materialize(
        members.groupBy("cluster").count().filter(col("count") >= tile_sets),
        "large-clusters",
    )
    members = members.join(large_clusters, "cluster", "left_semi").select(
        "set_id", "cluster"
    )
    return materialize(
        members.union(large_clusters.select("cluster", "cluster")), "clusters"
    )


def _find_links_with_clusters(
    clusters: DataFrame,
    classes: DataFrame,
    shingle_sets: DataFrame,
    tile_sets: int,
    threshold: Fraction,
) -> DataFrame:
    """Return all links except intra-cluster ones, plus an edge from each cluster member to its root."""
    regrouped_classes = classes.join(clusters, "set_id", "left").withColumn(
        "family", coalesce("cluster", "family")
    )
    tiles = _build_tiles(
        _partition_families(regrouped_classes, tile_sets), shingle_sets
    )
    pairs = _find_candidate_tile_pairs(
        tiles.filter("cluster IS NULL"), threshold
    ).union(_find_cross_cluster_pairs(tiles, threshold))
    return _compared(tiles, pairs, threshold).union(
        clusters.withColumn("n_links", lit(0))
    )


def _find_candidate_tile_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tile pairs that may contain a link. Shingles found in many tile prefixes are salted to avoid skew."""
    probes = materialize(
        _build_prefix_index(tiles, threshold, "probing"), "prefix-index"
    )
    index_entries = probes.toDF(
        *(name.replace("probing", "indexed") for name in probes.columns)
    )
    join_keys = ["shingle"]
    salting = Salting.measure(probes.select(join_keys), index_entries.select(join_keys))
    matches = salting.left(probes, join_keys).join(
        salting.right(index_entries, join_keys).hint("merge"), [*join_keys, SALT_COLUMN]
    )
    cross_tile_pairs = _apply_positional_filter(
        matches.filter("probing_tile < indexed_tile")
    )
    return cross_tile_pairs.union(tiles.filter("size(sets) > 1").select("tile", "tile"))


def _find_cross_cluster_pairs(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the tile pairs that may link a cluster to a set outside it.

    Probes are first matched to the other clusters containing their shingle, so intra-cluster pairs are never generated.
    """
    probes = _build_prefix_index(tiles, threshold, "probing")
    index_entries = _build_prefix_index(
        tiles.filter("cluster IS NOT NULL"), threshold, "indexed"
    )
    probes = probes.join(
        index_entries.select("shingle", "indexed_cluster").distinct(), "shingle"
    )
    cross_cluster_probes = probes.filter(
        "probing_cluster IS NULL OR probing_cluster < indexed_cluster"
    )
    return _apply_positional_filter(
        cross_cluster_probes.join(index_entries, ["shingle", "indexed_cluster"])
    )


def _build_prefix_index(tiles: DataFrame, threshold: Fraction, side: str) -> DataFrame:
    """Return the minimum set size and maximum `reach` for each prefix shingle of each tile.

    If a shingle is the first one two sets share, the length of the suffix starting there bounds their overlap. That
    gives `reach`, the maximum size of a matching set.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    prefix_expr = f"slice(shared, 1, int(size(shared) - (size * {numerator} + {denominator - 1}) div {denominator} + 1))"
    return (
        tiles.select("cluster", "tile", inline("sets"))
        .selectExpr(
            "*",
            "size(shared) AS n_shared",
            f"posexplode({prefix_expr}) AS (position, shingle)",
        )
        .groupBy("shingle", "cluster", "tile")
        .agg(
            F.min("size"),
            expr(
                f"max(bigint(n_shared - position) * {numerator + denominator} div {numerator} - size)"
            ),
        )
        .toDF(
            "shingle",
            *(f"{side}_{name}" for name in ("cluster", "tile", "size", "reach")),
        )
    )


def _apply_positional_filter(matches: DataFrame) -> DataFrame:
    candidates = matches.filter(
        "probing_size <= indexed_reach AND indexed_size <= probing_reach"
    )
    return candidates.select("probing_tile", "indexed_tile").distinct()
