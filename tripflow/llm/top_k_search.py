"""Exact top-k inner product search with dual cover trees.

The top level of the data tree is distributed across the cluster. Its nodes, the cells, form an epsilon-net over a
bounded sample; each vector is assigned to the nearest cell, and Spark computes each cell's covering radius. Searching
the sample first gives a lower bound on each query's kth best score. A query is then routed only to the cells whose
upper bound reaches that score, and cells that receive no queries are pruned before the shuffle.

Each cell's queries and data are hash-partitioned into blocks of bounded size. A task indexes one block from each side
and runs a dual-tree search. It emits at most k rows per query, which a final ranking merges.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    row_number,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from tripflow.llm.arrays import (
    iter_chunks,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
)
from tripflow.llm.cover_tree import (
    CoverTree,
    DualTreeSearch,
    build_epsilon_net,
    score_upper_bounds,
)
from tripflow.llm.frames import (
    column,
    deduplicate_by_id,
    materialize,
    with_computed_columns,
)
from tripflow.sources.columnar import create_local_df

_CELLS_PER_BLOCK, _MAX_CELLS = 2, 1024
_BLOCK_PAIR_KEY = ["cell", "query_block", "data_block"]


def top_k_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_rows: int = 8192,
    leaf_size: int = 128,
    sample_rows: int = 4096,
) -> DataFrame:
    """Return up to k highest-scoring matches per query as query_id, rank (1-based), vec_id and score.

    Ties are broken by the smaller id, and `skip_own_id` excludes the row with the query's own id. If both sides hold
    integers, the score is an exact long, or null on overflow; otherwise it is a double. Shorter vectors are
    zero-padded. Rows with a null id, a null vector, or a null or non-finite element are dropped. Rows are deduplicated
    by id, keeping the greatest vector. The last three parameters only affect performance.
    """
    if min(k, block_rows, leaf_size, sample_rows) < 1:
        raise ValueError("k, block_rows, leaf_size and sample_rows must be at least 1")
    element_types = (
        df.select(column(vector_column)).schema[0].dataType.elementType
        for df in (queries, data)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    queries, data = (
        _prepare_vectors(df, id_column, vector_column, numeric_type)
        for df in (queries, data)
    )
    search = _DualTreeSearchTask(k, skip_own_id, leaf_size)

    sample = data.orderBy(xxhash64("id")).limit(sample_rows).toArrow()
    if not sample.num_rows:
        return data.sparkSession.createDataFrame(
            [], f"query_id long, rank int, vec_id long, score {numeric_type}"
        )
    members, cells = _partition_into_cells(
        data, sample, min(_CELLS_PER_BLOCK * data.count() // block_rows, _MAX_CELLS)
    )
    routed = queries.mapInArrow(
        partial(search.route, sample, cells),
        f"{queries.schema.toDDL()}, cells array<long>",
    )
    routed = materialize(routed, "routed-queries").withColumn("cell", explode("cells"))
    block_counts = _count_blocks_per_cell(routed, cells, block_rows)

    query_side = _replicate_to_block_pairs(routed, block_counts, "query", "data")
    data_side = _replicate_to_block_pairs(members, block_counts, "data", "query")
    block_pairs = query_side.groupBy(_BLOCK_PAIR_KEY).cogroup(
        data_side.groupBy(_BLOCK_PAIR_KEY)
    )
    schema = f"query_id long, vec_id long, score {numeric_type}, rounded double"
    candidates = block_pairs.applyInArrow(
        lambda query_rows, data_rows: search.best(query_rows, data_rows), schema
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("rounded"), desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class _DualTreeSearchTask:
    """Executor-side dual-tree search, used for query routing and for per-block top-k."""

    k: int
    skip_own_id: bool
    leaf_size: int

    def route(
        self, sample: pa.Table, cells: pa.Table, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Add a `cells` column listing the cells whose upper bound reaches the query's kth best score in the sample."""
        for chunk in iter_chunks(batches, "vector"):
            query_tree, result = self._run(pa.table(chunk), sample)
            rows = pa.table(chunk).take(pc.index_in(query_tree.ids, chunk["id"]))
            points, centres = (
                matrix * 1.0 for matrix in _to_matrices(rows["vector"], cells["centre"])
            )
            bounds = score_upper_bounds(
                points, np.zeros(len(points)), centres, cells["radius"].to_numpy()
            )
            is_candidate = ~(bounds < result.scores[:, -1:].astype(float))
            cell_ids = cells["cell"].to_numpy()[np.nonzero(is_candidate)[1]]
            yield from rows.append_column(
                "cells",
                list_array(cell_ids, lengths_to_offsets(is_candidate.sum(axis=1))),
            ).to_batches()

    def best(self, query_rows: pa.Table, data_rows: pa.Table) -> pa.Table:
        """Return each query's top k in a block. `rounded` is the score as a double, so overflowed scores still rank."""
        query_tree, result = self._run(query_rows, data_rows)
        query_idx, rank_idx = np.nonzero(result.scores > -np.inf)
        scores = result.scores[query_idx, rank_idx]
        in_range = (-(2**63) <= scores) & (scores < 2**63) | (
            query_tree.points.dtype.kind == "f"
        )
        typed_scores = pa.array(
            np.where(in_range, scores, 0).astype(query_tree.points.dtype),
            mask=~in_range,
        )
        columns = [
            query_tree.ids[query_idx],
            result.ids[query_idx, rank_idx],
            typed_scores,
            scores.astype(float),
        ]
        return pa.table(columns, names=["query_id", "vec_id", "score", "rounded"])

    def _run(
        self, query_rows: pa.Table, data_rows: pa.Table
    ) -> tuple[CoverTree, DualTreeSearch]:
        sides = zip(
            (query_rows, data_rows),
            _to_matrices(query_rows["vector"], data_rows["vector"]),
        )
        query_tree, data_tree = (
            CoverTree(rows["id"].to_numpy(), points, self.leaf_size)
            for rows, points in sides
        )
        return query_tree, DualTreeSearch(
            query_tree, data_tree, self.k, self.skip_own_id
        )


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, numeric_type: str
) -> DataFrame:
    vectors = df.select(
        column(id_column).cast("long"),
        column(vector_column).cast(f"array<{numeric_type}>"),
    )
    is_finite = "forall(vector, x -> abs(double(x)) < double('inf'))"
    return deduplicate_by_id(vectors.toDF("id", "vector").where(is_finite), "id")


def _partition_into_cells(
    data: DataFrame, sample: pa.Table, max_cells: int
) -> tuple[DataFrame, pa.Table]:
    """Return the vectors with their assigned `cell`, and a table of each cell's `size`, `radius` and `centre`."""
    (points,) = _to_matrices(sample["vector"])
    centres = sample["vector"].take(build_epsilon_net(points * 1.0, 0, max_cells)[1])
    members = with_computed_columns(
        data,
        col("vector"),
        partial(_find_nearest_centroids, centres),
        "cell long, distance double",
    )
    members = materialize(members, "cell-members")
    cells = (
        members.groupBy("cell")
        .agg(count("*").alias("size"), F.max("distance").alias("radius"))
        .toArrow()
    )
    return members, cells.append_column("centre", centres.take(cells["cell"]))


def _count_blocks_per_cell(
    routed: DataFrame, cells: pa.Table, block_rows: int
) -> DataFrame:
    """Return (cell, query_blocks, data_blocks) for each cell that receives queries, at most `_MAX_CELLS` rows."""
    sizes = dict(zip(cells["cell"].to_pylist(), cells["size"].to_pylist()))
    query_counts = routed.groupBy("cell").count().collect()
    block_counts = [
        (cell, ceil(n_queries / block_rows), ceil(sizes[cell] / block_rows))
        for cell, n_queries in query_counts
    ]
    return broadcast(
        create_local_df(
            routed.sparkSession,
            block_counts,
            "cell long, query_blocks long, data_blocks long",
        )
    )


def _find_nearest_centroids(
    centres: pa.ChunkedArray, vectors: pa.Array
) -> list[np.ndarray]:
    """Return the index of each vector's nearest centre and the distance to it."""
    points, centres = (
        matrix * 1.0 for matrix in _to_matrices(pa.chunked_array(vectors), centres)
    )
    cell_ids = (2 * points @ centres.T - (centres**2).sum(axis=1)).argmax(axis=1)
    return [cell_ids, np.linalg.norm(points - centres[cell_ids], axis=1)]


def _replicate_to_block_pairs(
    df: DataFrame, block_counts: DataFrame, side: str, other_side: str
) -> DataFrame:
    """Hash each row to one of its cell's blocks on `side`, and replicate it for every block on `other_side`."""
    return df.join(block_counts, "cell").selectExpr(
        "cell",
        "id",
        "vector",
        f"pmod(xxhash64(id), {side}_blocks) AS {side}_block",
        f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [flatten_lists(vectors.combine_chunks()) for vectors in columns]
    width = max(np.diff(offsets).max() for _, offsets in flattened)
    matrices = []
    for values, offsets in flattened:
        matrices.append(
            np.zeros((len(offsets) - 1, width), values.type.to_pandas_dtype())
        )
        matrices[-1][
            offsets_to_segment_ids(offsets), ranges(0, np.diff(offsets))
        ] = values.to_numpy()
    return matrices
