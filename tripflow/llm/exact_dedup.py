"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks. Sorting groups identical blocks, and each group is assigned an integer id (the
`name` column). Adjacent pairs of ids are then assigned ids in the same way, halving each document until one id remains.
Ids come from byte comparisons rather than digests, so two texts get the same id only if they are identical.

The text is shuffled once. Later levels contain only integers, and there are log2(longest text / block size) of them.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    when,
    xxhash64,
)

from tripflow.llm.arrays import binary_array, to_byte_buffer, iter_chunks, ranges
from tripflow.llm.frames import select_unique_documents, join_lookup, materialize

_BLOCK_POSITION_SCHEMA = "doc_id long, position long, width long"
_BLOCK_POSITION_COLUMNS = ["doc_id", "position", "width"]
_ID_BITS_PER_PARTITION = 40


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2048,
) -> DataFrame:
    """Group identical texts and return one row per document: doc_id, keep_id, group_size and kept.

    Texts are compared byte for byte; null is treated as empty. Each group keeps the document with the largest id, given
    in `keep_id`. Rows with a null id are ignored, and rows that share an id are deduplicated to the greatest text.
    """
    text_ids = assign_text_ids(docs, id_column, text_column, block_bytes)
    groups = text_ids.groupBy("level", "name").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    keep_id = coalesce("keep_id", "doc_id")
    return join_lookup(
        text_ids, groups.filter("group_size > 1"), ["level", "name"], "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
    )


def assign_text_ids(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2048,
) -> DataFrame:
    """Return (doc_id, level, name), where (level, name) uniquely identifies each distinct text within this table."""
    if block_bytes < 1:
        raise ValueError("A block needs at least one byte")
    texts = select_unique_documents(docs, id_column, text_column)
    levels = [
        _assign_block_ids(
            texts.mapInArrow(
                partial(_split_into_blocks, block_bytes),
                f"{_BLOCK_POSITION_SCHEMA}, content binary",
            )
        )
    ]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_block_ids(_pair_adjacent_blocks(levels[-1].filter("width > 1")))
        )
    text_ids_by_level = (
        block_ids.filter("width = 1").select(
            "doc_id", lit(level).alias("level"), "name"
        )
        for level, block_ids in enumerate(levels)
    )
    return reduce(DataFrame.union, text_ids_by_level)


def _split_into_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into blocks. `width` is the document's block count; an empty text yields one empty block."""
    for chunk in iter_chunks(batches, "text"):
        data, offsets = to_byte_buffer(chunk["text"])
        widths = np.maximum(1, -(-np.diff(offsets) // block_bytes))
        positions = ranges(0, widths)
        content = binary_array(
            data,
            np.append(
                np.repeat(offsets[:-1], widths) + positions * block_bytes, len(data)
            ),
        )
        position_arrays = [
            np.repeat(chunk["doc_id"].to_numpy(), widths),
            positions,
            np.repeat(widths, widths),
        ]
        yield pa.record_batch(
            [*position_arrays, content], names=[*_BLOCK_POSITION_COLUMNS, "content"]
        )


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Build the next level by pairing positions 0 and 1, 2 and 3, etc. An unpaired last id forms its own block."""
    pair_ids = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return block_ids.groupBy(
        "doc_id",
        expr("position div 2").alias("position"),
        expr("(width + 1) div 2").alias("width"),
    ).agg(concat_ws(",", *pair_ids).cast("binary").alias("content"))


def _assign_block_ids(blocks: DataFrame) -> DataFrame:
    """Replace each block's content with an integer id shared by all identical blocks.

    The sort key starts with a hash only to keep the range partitioner's keys short. Partitioning also uses doc_id and
    position to avoid skew, so a block shared by a third of all documents is spread over many tasks. Each task emits the
    contents at its partition boundaries, and content given ids by several tasks is remapped to the smallest one.
    """
    sorted_blocks = (
        blocks.withColumn("route", xxhash64("content"))
        .repartitionByRange("route", "doc_id", "position")
        .sortWithinPartitions("route", "content")
    )
    local_ids = materialize(
        sorted_blocks.mapInArrow(
            _assign_run_ids, f"{_BLOCK_POSITION_SCHEMA}, name long, content binary"
        ),
        "block-names",
    )
    canonical_id = F.min("name").over(Window.partitionBy("content"))
    boundary_ids = local_ids.filter("doc_id IS NULL").select(
        "name", canonical_id.alias("agreed")
    )
    id_mapping = boundary_ids.filter(
        "name != agreed"
    ).toArrow()  # At most about one row per partition
    block_ids = local_ids.filter("doc_id IS NOT NULL").drop("content")
    if not id_mapping.num_rows:
        return block_ids
    block_ids = block_ids.join(
        broadcast(blocks.sparkSession.createDataFrame(id_mapping)), "name", "left"
    )
    return block_ids.select(
        *_BLOCK_POSITION_COLUMNS, coalesce("agreed", "name").alias("name")
    )


def _assign_run_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Assign an id to each run of identical content in a sorted partition.

    Runs with the partition's first or last hash also emit a boundary row with their content and null position columns.
    """
    columns = [*_BLOCK_POSITION_COLUMNS, "name", "content"]
    last_id = TaskContext.get().partitionId() << _ID_BITS_PER_PARTITION
    last_content = None
    first_hash = None
    last_hash = None
    head_runs = {}
    tail_runs = {}
    for batch in filter(len, batches):
        content, hashes = batch["content"], batch["route"].to_numpy()
        content_changed = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        is_run_start = np.append(content[0].as_py() != last_content, content_changed)
        run_ids = last_id + np.cumsum(is_run_start)
        first_hash = hashes[0] if first_hash is None else first_hash
        tail_runs = tail_runs if hashes[-1] == last_hash else {}
        last_id = run_ids[-1]
        last_content = content[-1].as_py()
        last_hash = hashes[-1]
        for runs, boundary_hash in ((head_runs, first_hash), (tail_runs, last_hash)):
            runs.update(
                (run_ids[row], content[row].as_py())
                for row in np.flatnonzero(is_run_start & (hashes == boundary_hash))
            )
        yield pa.record_batch(
            [
                *batch.select(_BLOCK_POSITION_COLUMNS).columns,
                run_ids,
                pa.nulls(len(batch), pa.binary()),
            ],
            columns,
        )
    if boundary_runs := head_runs | tail_runs:
        null_positions = [pa.nulls(len(boundary_runs), pa.int64())] * len(
            _BLOCK_POSITION_COLUMNS
        )
        yield pa.record_batch(
            [
                *null_positions,
                pa.array(list(boundary_runs), pa.int64()),
                pa.array(list(boundary_runs.values())),
            ],
            columns,
        )
