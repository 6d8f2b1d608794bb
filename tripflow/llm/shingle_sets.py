"""Build each document's set of word shingles, ordered by ascending document frequency.

Every shingle of every document is counted. To keep that cheap, documents are hash-partitioned into shards of a few
megabytes. Each shard pre-aggregates its shingle counts and sends one packed row to each counting bucket, so even a
shingle that occurs in every document adds only one entry per shard to its bucket. For each row, the bucket returns a
one-byte frequency bin per shingle.
"""

import hashlib
from fractions import Fraction
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from tripflow.llm.arrays import (
    binary_array,
    to_byte_buffer,
    iter_chunks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
    segment_sums,
)
from tripflow.llm.words import Words, rolling_hashes

SHARD_BYTES = 4 << 20
_SHARDS_PER_BUCKET = 2
_FREQUENCY_BINS_PER_DOUBLING = 6


def build_ordered_shingle_sets(
    texts: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Transform (doc_id, text) rows into (doc_id, size, n_shared, digest, family, shared).

    `size` is the number of distinct shingles. `shared` holds the hashes of the `n_shared` shingles that may also occur
    in another document, rarest first; the rest cannot contribute to any overlap. `digest` is equal for sets with the
    same size and shared shingles, which therefore have the same similarity to any third set. Highly similar sets are
    likely to have the same `family` key. The last three columns are null if too few shingles are shared to reach the
    threshold with any other set.
    """
    n_shards = (
        texts.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // shard_bytes + 1
    n_buckets = n_shards // _SHARDS_PER_BUCKET + 1
    by_shard = texts.withColumn(
        "shard", pmod(xxhash64("doc_id"), lit(n_shards))
    ).groupBy("shard")

    def count_shingles(shard):
        return _count_shingles_by_bucket(shard, shingle_words, n_buckets)

    def order_shingles(shard, shard_bins):
        return _order_shingles_by_frequency(shard, shard_bins, shingle_words, threshold)

    counts = by_shard.applyInArrow(
        count_shingles, "origin long, bucket long, keys binary, counts binary"
    )
    bins = counts.groupBy("bucket").applyInArrow(
        _assign_frequency_bins, "origin long, bucket long, grades binary"
    )
    schema = "doc_id long, size long, n_shared long, digest binary, family long, shared array<long>"
    return by_shard.cogroup(bins.groupBy("origin")).applyInArrow(order_shingles, schema)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes concatenated into one array, and the count per text.

    ASCII letters are lowercased. A text with fewer than `width` words yields one shingle, or none if it has no words.
    """
    words = Words(pc.ascii_lower(texts))
    padded_offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    hashes = rolling_hashes(padded, width)[ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    distinct_indices = find_run_starts(hashes, offsets_to_segment_ids(offsets))
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def _hash_shard_shingles(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    results = map(
        partial(shingles, width=width),
        (chunk["text"] for chunk in iter_chunks(shard.to_batches(), "text")),
    )
    hashes, sizes = zip(*results)
    return np.concatenate(hashes), np.concatenate(sizes)


def _count_shingles_by_bucket(shard: pa.Table, width: int, n_buckets: int) -> pa.Table:
    """Count a shard's shingles and pack the counts into one row per bucket.

    The high 32 bits of a hash select its bucket, and the low 32 bits are its key within that bucket. Shingles with
    colliding keys are counted together, which can overestimate a frequency but never underestimate it.
    """
    hashes, counts = np.unique(
        _hash_shard_shingles(shard, width)[0], return_counts=True
    )
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int64
    )
    starts = find_run_starts(bucket)
    offsets = np.append(starts, len(hashes))
    return pa.table(
        {
            "origin": np.full(len(starts), shard["shard"][0].as_py()),
            "bucket": bucket[starts],
            "keys": binary_array(hashes.astype("<u4"), 4 * offsets),
            "counts": binary_array(np.minimum(counts, 255).astype(np.uint8), offsets),
        }
    )


def _assign_frequency_bins(bucket: pa.Table) -> pa.Table:
    """Assign each key a log-scale frequency bin in `grades`. Bin 0 means the key occurs in only one document."""
    keys, _ = to_byte_buffer(bucket["keys"].combine_chunks())
    counts, offsets = to_byte_buffer(bucket["counts"].combine_chunks())
    _, key_indices = np.unique(keys.view("<u4"), return_inverse=True)
    bins = np.minimum(
        _FREQUENCY_BINS_PER_DOUBLING * np.log2(np.bincount(key_indices, counts)), 255
    ).astype(np.uint8)
    return bucket.select(["origin", "bucket"]).append_column(
        "grades", binary_array(bins[key_indices], offsets)
    )


def _order_shingles_by_frequency(
    shard: pa.Table, shard_bins: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    hashes, sizes = _hash_shard_shingles(shard, width)
    distinct_hashes, hash_indices = np.unique(hashes, return_inverse=True)
    bins, _ = to_byte_buffer(shard_bins.sort_by("bucket")["grades"].combine_chunks())
    if len(bins) != len(distinct_hashes):
        raise RuntimeError(
            "The documents changed between two reads; write them to a table first"
        )
    bins = bins[hash_indices]
    offsets = lengths_to_offsets(sizes)
    n_shared = segment_sums(bins > 0, offsets)
    digests, family_keys, shared = ([None] * len(sizes) for _ in range(3))
    for row in np.flatnonzero(
        (sizes > 0) & (n_shared * threshold.denominator >= sizes * threshold.numerator)
    ):
        indices = (
            offsets[row]
            + np.argsort(bins[offsets[row] : offsets[row + 1]], kind="stable")[
                -n_shared[row] :
            ]
        )
        shared[row] = hashes[indices].view(np.int64)
        digests[row] = hashlib.sha256(np.append(shared[row], sizes[row])).digest()
        family_keys[row] = _compute_family_key(
            shared[row], bins[indices], ceil(int(sizes[row]) * threshold)
        )
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "size": sizes,
            "n_shared": n_shared,
            "digest": pa.array(digests, pa.binary()),
            "family": pa.array(family_keys, pa.int64()),
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )


def _compute_family_key(shared: np.ndarray, bins: np.ndarray, min_overlap: int) -> int:
    """Return the minimum hash among the shingles about as frequent as the last shingle of the set's prefix.

    Much rarer shingles come from document-specific edits, and much more frequent ones from boilerplate shared by
    unrelated texts.
    """
    return shared[
        np.abs(bins.astype(np.int64) - int(bins[-min_overlap]))
        <= _FREQUENCY_BINS_PER_DOUBLING
    ].min()
