"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, greatest, least

from tripflow.llm.frames import join_lookup, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) pairs for a two-column edge list, where root is the smallest id in the node's component.

    Roots do not appear in `node`. No task collects an adjacency list, and a chain of n nodes takes about log n iterations.
    """
    links_df = materialize(_canonicalize_edges(edges_df), "links")
    while not _is_star_forest(links_df):
        links_df = materialize(_small_star(_large_star(links_df)), "links")
    return links_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("a", "b").filter("a != b")
    return pairs_df.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    ).distinct()


def _get_min_neighbors(links_df: DataFrame) -> DataFrame:
    return links_df.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links_df: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum neighbour of its smaller endpoint, which may be a heavily skewed join key."""
    joined_df = join_lookup(
        links_df,
        _get_min_neighbors(links_df).withColumnRenamed("node", "root"),
        ["root"],
        "left",
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(links_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to its minimum neighbour."""
    return _canonicalize_edges(
        links_df.join(_get_min_neighbors(links_df), "node").select(
            explode(array("node", "root")), "lowest"
        )
    )


def _is_star_forest(links_df: DataFrame) -> bool:
    endpoints_df = links_df.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.sum("is_node").alias("as_node"), count("*").alias("in_all")
    )
    return degrees_df.filter("as_node > 0 AND in_all > 1").isEmpty()
