"""Per-task logic of the Jaccard join: compute the links between two tiles of shingle sets."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import (
    flatten_lists,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)

_NO_LABEL = np.iinfo(np.int64).max


class Tile:
    """A batch of sets, each storing its shared shingles rarest first. Unshared shingles implicitly precede them."""

    def __init__(self, sets: pa.StructArray):
        self.ids, self.sizes, self.copies = (
            sets.field(name).to_numpy() for name in ("set_id", "size", "copies")
        )
        shingles, self.offsets = flatten_lists(sets.field("shared"))
        self.shingles, self.owner = shingles.to_numpy(), offsets_to_segment_ids(
            self.offsets
        )


class BlockIndex:
    """Inverted index over a tile's set prefixes, with postings blocked by (shingle, set size) and sorted by position."""

    def __init__(self, tile: Tile, shingle_ids: np.ndarray, threshold: Fraction):
        set_sizes = tile.sizes[tile.owner]
        suffix_lengths = tile.offsets[tile.owner + 1] - np.arange(len(shingle_ids))
        prefix_indices = np.flatnonzero(
            suffix_lengths * threshold.denominator >= set_sizes * threshold.numerator
        )
        keys = (shingle_ids[prefix_indices] << 32) + set_sizes[prefix_indices]
        positions = (set_sizes - suffix_lengths)[prefix_indices]
        order = np.lexsort((positions, keys))
        self.owner = tile.owner[prefix_indices[order]]
        self.threshold = threshold
        self.starts = find_run_starts(keys[order])
        self.keys, self.first_positions = (
            keys[order][self.starts],
            positions[order][self.starts],
        )
        self.entries = (
            offsets_to_segment_ids(np.append(self.starts, len(order))) << 32
        ) + positions[order]

    def candidates(self, probe_index: "BlockIndex") -> np.ndarray:
        """Return the rows of sets that may link with the probe tile. Only each probe block's first entry is needed."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        probe_sizes = probe_index.keys & 0xFFFFFFFF
        min_sizes = -(-probe_sizes * numerator // denominator)
        max_sizes = np.minimum(
            (probe_sizes - probe_index.first_positions)
            * (numerator + denominator)
            // numerator
            - probe_sizes,
            0xFFFFFFFF,
        )
        first_blocks = np.searchsorted(
            self.keys, probe_index.keys - probe_sizes + min_sizes
        )
        n_blocks = np.maximum(
            np.searchsorted(
                self.keys, probe_index.keys - probe_sizes + max_sizes, "right"
            )
            - first_blocks,
            0,
        )
        block_ids = ranges(first_blocks, n_blocks)
        indexed_sizes = self.keys[block_ids] & 0xFFFFFFFF
        min_overlaps = -(
            -(np.repeat(probe_sizes, n_blocks) + indexed_sizes)
            * numerator
            // (numerator + denominator)
        )
        stops = self.starts.copy()
        np.maximum.at(
            stops,
            block_ids,
            np.searchsorted(
                self.entries, (block_ids << 32) + indexed_sizes - min_overlaps, "right"
            ),
        )
        return np.unique(self.owner[ranges(self.starts, stops - self.starts)])


def compute_link_matrix(
    probe_tile: Tile, index_tile: Tile, threshold: Fraction
) -> np.ndarray:
    """Return the boolean adjacency matrix between two tiles' sets, excluding self-links. The tiles may be the same."""
    vocabulary, shingle_ids = np.unique(
        np.concatenate([probe_tile.shingles, index_tile.shingles]), return_inverse=True
    )
    probe_shingle_ids, index_shingle_ids = np.split(
        shingle_ids, [len(probe_tile.shingles)]
    )
    candidates = BlockIndex(index_tile, index_shingle_ids, threshold).candidates(
        BlockIndex(probe_tile, probe_shingle_ids, threshold)
    )
    link_matrix = np.zeros((len(probe_tile.ids), len(index_tile.ids)), bool)
    if len(candidates):
        membership = np.zeros((len(vocabulary), len(candidates)), bool)
        for candidate_idx, row in enumerate(candidates):
            membership[
                index_shingle_ids[
                    index_tile.offsets[row] : index_tile.offsets[row + 1]
                ],
                candidate_idx,
            ] = True
        overlap = _compute_overlaps(
            np.split(probe_shingle_ids, probe_tile.offsets[1:-1]), membership
        )
        union = probe_tile.sizes[:, None] + index_tile.sizes[candidates] - overlap
        link_matrix[:, candidates] = (
            overlap * threshold.denominator >= union * threshold.numerator
        )
    return link_matrix & (probe_tile.ids[:, None] != index_tile.ids)


def _compute_overlaps(sets: list[np.ndarray], membership: np.ndarray) -> np.ndarray:
    """Compute each set's overlap with each candidate, incrementally from the most representative set when cheaper."""
    frequency = np.bincount(np.concatenate(sets))
    base_set = max(
        sets, key=lambda shingles: (2 * frequency[shingles] - len(sets)).sum()
    )
    base_overlap = membership[base_set].sum(axis=0)
    in_base = np.zeros(len(membership), bool)
    in_base[base_set] = True
    overlaps = np.empty((len(sets), membership.shape[1]), np.int64)
    for row, shingles in enumerate(sets):
        added = shingles[~in_base[shingles]]
        if 2 * (len(shingles) - len(added)) > len(base_set):
            removed = np.setdiff1d(base_set, shingles, assume_unique=True)
            overlaps[row] = (
                base_overlap
                + membership[added].sum(axis=0)
                - membership[removed].sum(axis=0)
            )
        else:
            overlaps[row] = membership[shingles].sum(axis=0)
    return overlaps


def tile_links(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each linked set in a tile pair, yield the smallest id reachable in that pair and its linked document count."""
    for batch in filter(len, batches):
        results = []
        for left, right in zip(batch["probing"], batch["indexed"]):
            probe_tile = Tile(left.values)
            index_tile = Tile(right.values)
            link_matrix = compute_link_matrix(probe_tile, index_tile, threshold)
            probe_labels, index_labels = _propagate_min_labels(
                link_matrix, probe_tile.ids, index_tile.ids
            )
            is_self_pair = probe_tile.ids[0] in index_tile.ids
            index_link_counts = (
                np.zeros_like(index_tile.ids)
                if is_self_pair
                else probe_tile.copies @ link_matrix
            )
            results.append(
                np.stack(
                    [probe_tile.ids, probe_labels, link_matrix @ index_tile.copies]
                )[:, link_matrix.any(axis=1)]
            )
            results.append(
                np.stack([index_tile.ids, index_labels, index_link_counts])[
                    :, link_matrix.any(axis=0)
                ]
            )
        yield pa.record_batch(
            list(np.concatenate(results, axis=1)), names=["set_id", "label", "n_links"]
        )


def _propagate_min_labels(
    link_matrix: np.ndarray, row_labels: np.ndarray, col_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Propagate the minimum label across the bipartite link graph until convergence."""
    while True:
        col_labels = np.minimum(
            col_labels,
            np.where(link_matrix, row_labels[:, None], _NO_LABEL).min(axis=0),
        )
        new_row_labels = np.minimum(
            row_labels, np.where(link_matrix, col_labels, _NO_LABEL).min(axis=1)
        )
        if np.array_equal(new_row_labels, row_labels):
            return row_labels, col_labels
        row_labels = new_row_labels
