"""Deduplicate repeated passages by compacting a word-level de Bruijn graph.

Every window of k words is an edge from the node of its first k - 1 words to the node of its last k - 1. A document is
a walk along these edges, and a repeated passage is a non-branching path shared by two documents.

1. As in genome assembly (Chikhi, Limasset and Medvedev, 2016), each walk is first split into segments of edges with
   the same minimizer, here called the anchor. Identical edges have identical anchors, so a segment whose anchor occurs
   in no other document cannot be a duplicate. This filters out most of a corpus using one row per twenty edges.
2. Segments with the same content hash (`spelling`) are joined to the position of their first occurrence. The graph
   branches where different segments share an anchor; those segments are exploded into edges, and each edge is joined
   to its own first occurrence.
3. A self-join links each segment or edge to the one that ends at its first node, in both its own document and the
   source document. The resulting chains are the maximal non-branching paths.
4. The words at both positions of each path are re-read and compared, so a hash collision cannot remove text.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, floor, isnull, struct

from tripflow.llm.arrays import (
    to_byte_buffer,
    iter_chunks,
    flatten_lists,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    segment_sums,
)
from tripflow.llm.frames import select_unique_documents, join_lookup, materialize
from tripflow.llm.words import GOLDEN, Words, mix64, rolling_hashes, rolling_min

_SEGMENT_SCHEMA = "doc_id long, start int, length int, anchor long, spelling long"
_SPANS_PER_ROW = 4096


def remove_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 50,
) -> DataFrame:
    """Remove repeated passages and return one (doc_id, text, n_words, n_removed) row per document.

    A word is removed if it falls in a window of `window_words` words that also occurs in a document with a smaller id.
    Windows are matched against the original input, and repeats within a single document are kept. `text` is the
    remaining words joined by single spaces; null text has no words. Rows with a null id are dropped, and rows with the
    same id are deduplicated by keeping the maximum text.
    """
    texts = select_unique_documents(docs, id_column, text_column)
    spans = (
        _find_repeated_spans(texts, window_words)
        .groupBy("doc_id")
        .agg(_collect_spans())
    )
    with_spans = texts.join(materialize(spans, "spans"), "doc_id", "left")
    return with_spans.mapInArrow(
        _remove_spans, "doc_id long, text string, n_words long, n_removed long"
    )


def find_repeated_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = 50,
) -> DataFrame:
    """Return (doc_id, start, length, source_id, source_start) for each span that `remove_repeated_spans` removes.

    Offsets are zero-based, and offsets and lengths are measured in words. The source document has a smaller id and
    contains the same words at `source_start`. Spans within a document may overlap.
    """
    return _find_repeated_spans(
        select_unique_documents(docs, id_column, text_column), window_words
    )


def _find_repeated_spans(texts: DataFrame, k: int) -> DataFrame:
    if k < 1:
        raise ValueError("A window needs at least one word")
    segments = materialize(
        texts.mapInArrow(partial(_emit_anchor_segments, k), _SEGMENT_SCHEMA),
        "stretches",
    )
    candidates = materialize(_filter_shared_anchors(segments), "shared-stretches")
    candidate_texts = materialize(
        texts.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi"),
        "involved-texts",
    )
    with_sources = materialize(_with_first_occurrence(candidates), "sourced-stretches")
    branching_segments = _filter_shared_anchors(
        with_sources.filter("source_id = doc_id")
    )
    branching_texts = candidate_texts.join(
        branching_segments.groupBy("doc_id").agg(_collect_spans()), "doc_id"
    )
    edges = branching_texts.mapInArrow(partial(_emit_edges, k), _SEGMENT_SCHEMA)
    duplicates = with_sources.unionByName(
        _with_first_occurrence(materialize(edges, "edges"))
    ).filter("source_id < doc_id")
    paths = _merge_into_paths(
        materialize(duplicates.drop("anchor", "spelling"), "pieces")
    )
    return _verify_spans(
        materialize(paths.withColumn("length", col("length") + (k - 1)), "paths"),
        candidate_texts,
    )


def _collect_spans():
    return collect_list(struct("start", "length")).alias("spans")


def _filter_shared_anchors(segments: DataFrame) -> DataFrame:
    anchor_flags = segments.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    return join_lookup(
        segments,
        anchor_flags.filter("several").select("anchor"),
        ["anchor"],
        "left_semi",
    )


def _with_first_occurrence(segments: DataFrame) -> DataFrame:
    """Add `source_id` and `source_start`, the position of the earliest segment with the same content."""
    earliest = F.min(
        struct(col("doc_id").alias("source_id"), col("start").alias("source_start"))
    )
    sources = (
        segments.groupBy("anchor", "spelling")
        .agg(earliest.alias("first"))
        .select("anchor", "spelling", "first.*")
    )
    return join_lookup(segments, sources, ["anchor", "spelling"])


def _merge_into_paths(segments: DataFrame) -> DataFrame:
    """Merge contiguous segments into paths. A node is keyed by its position in both the document and the source."""
    ends = segments.selectExpr(
        "doc_id",
        "start + length AS start",
        "source_id",
        "source_start + length AS source_start",
        "true AS continues",
    )
    linked = segments.join(
        ends, ["doc_id", "start", "source_id", "source_start"], "left"
    )
    path_id = count_if(isnull("continues")).over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    return (
        linked.withColumn("path", path_id)
        .groupBy("doc_id", "path", "source_id")
        .agg(
            F.min("start").alias("start"),
            F.sum("length").alias("length"),
            F.min("source_start").alias("first"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "int(length) AS length",
            "source_id",
            "first AS source_start",
        )
    )


def _verify_spans(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Keep the spans whose words have the same SHA-256 in the document and the source.

    Each distinct source passage is read only once.
    """
    all_spans = spans.select("doc_id", "start", "length").union(
        spans.select("source_id", "source_start", "length")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("start", "length")
    )
    span_groups = (
        all_spans.distinct()
        .withColumn("part", floor(row_number / _SPANS_PER_ROW))
        .groupBy("doc_id", "part")
    )
    with_spans = texts.join(span_groups.agg(_collect_spans()), "doc_id")
    digests = materialize(
        with_spans.mapInArrow(
            _compute_span_digests, "doc_id long, start int, length int, digest binary"
        ),
        "span-digests",
    )
    source_digests = digests.toDF(
        "source_id", "source_start", "length", "source_digest"
    )
    return (
        join_lookup(spans, source_digests, ["source_id", "source_start", "length"])
        .join(digests, ["doc_id", "start", "length"])
        .filter("digest = source_digest")
        .select(*spans.columns)
    )


def _compute_edge_labels(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor and hash of the window starting at each word.

    Values are invalid for windows that extend past the end of their text.
    """
    hashes = words.hashes()
    anchor_width = (k + 3) // 4
    return rolling_min(
        rolling_hashes(hashes, anchor_width), k - anchor_width + 1
    ), rolling_hashes(hashes, k)


def _pieces(doc_ids, starts, lengths, anchors, hashes) -> pa.RecordBatch:
    columns = [
        doc_ids,
        starts.astype(np.int32),
        lengths.astype(np.int32),
        anchors.view(np.int64),
        hashes.view(np.int64),
    ]
    return pa.record_batch(
        columns, names=["doc_id", "start", "length", "anchor", "spelling"]
    )


def _emit_anchor_segments(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        n_edges = np.maximum(words.counts - k + 1, 0)
        positions, rows = ranges(words.offsets[:-1], n_edges), offsets_to_segment_ids(
            lengths_to_offsets(n_edges)
        )
        anchors, edge_hashes = (
            labels[positions] for labels in _compute_edge_labels(words, k)
        )
        run_starts = find_run_starts(anchors, rows)
        lengths = np.diff(run_starts, append=len(positions))
        segment_hashes = np.add.reduceat(
            mix64(edge_hashes + ranges(0, lengths).astype(np.uint64) * GOLDEN),
            run_starts,
        )
        starts = positions[run_starts] - words.offsets[rows[run_starts]]
        yield _pieces(
            chunk["doc_id"].to_numpy()[rows[run_starts]],
            starts,
            lengths,
            anchors[run_starts],
            segment_hashes,
        )


def _flatten_spans(chunk: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and length of every span in the chunk's `spans` column."""
    spans, offsets = flatten_lists(chunk["spans"])
    return (
        offsets_to_segment_ids(offsets),
        spans.field("start").to_numpy(),
        spans.field("length").to_numpy(),
    )


def _emit_edges(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        rows, starts, lengths = _flatten_spans(chunk)
        rows, starts = np.repeat(rows, lengths), ranges(starts, lengths)
        anchors, edge_hashes = (
            labels[words.offsets[rows] + starts]
            for labels in _compute_edge_labels(words, k)
        )
        yield _pieces(
            chunk["doc_id"].to_numpy()[rows],
            starts,
            np.ones_like(starts),
            anchors,
            edge_hashes,
        )


def _compute_span_digests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        rows, starts, lengths = _flatten_spans(chunk)
        data, text_offsets = to_byte_buffer(words.joined())
        byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)
        first_word = words.offsets[rows] + starts
        shift = text_offsets[rows] - byte_offsets[words.offsets[rows]]
        bounds = zip(
            (byte_offsets[first_word] + shift).tolist(),
            (byte_offsets[first_word + lengths] + shift - 1).tolist(),
        )
        digests = pa.array(
            [hashlib.sha256(data[start:stop]).digest() for start, stop in bounds],
            pa.binary(),
        )
        columns = [chunk["doc_id"].to_numpy()[rows], starts, lengths, digests]
        yield pa.record_batch(columns, names=["doc_id", "start", "length", "digest"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, "text"):
        words = Words(chunk["text"])
        rows, starts, lengths = _flatten_spans(chunk)
        first_word, n_positions = words.offsets[rows] + starts, len(words.starts) + 1
        n_starts, n_ends = (
            np.bincount(indices, minlength=n_positions)
            for indices in (first_word, first_word + lengths)
        )
        is_removed = np.cumsum(n_starts - n_ends)[:-1] > 0
        deduplicated_text = words.joined(~is_removed).view(pa.string())
        columns = [
            chunk["doc_id"],
            deduplicated_text,
            words.counts,
            segment_sums(is_removed, words.offsets),
        ]
        yield pa.record_batch(columns, names=["doc_id", "text", "n_words", "n_removed"])
