"""Group the spelling variants in a vocabulary using FM-index search schemes (Lam et al., 2009).

If two words are at edit distance 1, one half of the longer word is unaffected by the edit. Each word is therefore
assigned to candidate groups keyed by its halves, and whole groups are packed into shards. Each task indexes its shard
and runs the scheme's two searches: match the left half exactly and extend rightwards with one error, and vice versa.
An insertion is detected as a deletion from the longer word.

Skewed groups are split recursively by the same argument: the edit falls in one half of the remaining span, so the
other half is added to the group key. No group exceeds the shard size, and the vocabulary is never broadcast. Tasks
return only each word's neighbor count and most frequent neighbor, never the individual pairs.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    when,
)

from tripflow.functions.fields import ascii_lower
from tripflow.llm.arrays import iter_chunks, find_run_starts
from tripflow.llm.fm_index import VocabularyIndex
from tripflow.llm.frames import column, join_lookup, materialize, to_valid_utf8

LATIN_WORD_PATTERN = "[A-Za-zÀ-ÿ]+"
_NEIGHBOR_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n_near": pa.int64(),
        "best": pa.string(),
        "best_n": pa.int64(),
    }
)
_SEARCH_BATCH_SIZE = 4096


def extract_words(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    pattern: str = LATIN_WORD_PATTERN,
) -> DataFrame:
    """Return a (doc_id, word) row per match of `pattern`, with ASCII letters lowercased. Null text yields no rows."""
    texts = docs.select(
        column(id_column).alias("doc_id"),
        column(text_column).cast("string").alias("text"),
    )
    matches = regexp_extract_all(expr(ascii_lower("text")), lit(pattern), 0)
    return texts.select("doc_id", explode(matches).alias("word"))


def group_spelling_variants(
    occurrences: DataFrame,
    word_column: str = "word",
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
    shard_bytes: int = 1 << 19,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each distinct word that meets `min_length` and `min_count`.

    Each input row is one occurrence, so duplicate rows are counted; null and empty words are ignored. Two words are
    neighbors if they differ by one inserted, deleted or substituted code point, and `n_near` is a word's neighbor
    count. `form` is its most frequent neighbor, with ties broken by code-point order, provided that neighbor occurs at
    least `min_ratio` times as often. Otherwise `form` and `form_n` are null. `root` is the word reached by following
    `form` transitively, which may be the word itself.

    Words are compared in full, regardless of length. `shard_bytes` controls index size and does not affect the result.
    """
    if min_ratio <= 1 or min(min_length, shard_bytes) < 1:
        raise ValueError(
            "min_ratio must be above 1, and min_length and shard_bytes at least 1"
        )
    words = occurrences.select(to_valid_utf8(word_column).alias("word")).filter(
        length("word") >= min_length
    )
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    vocabulary = materialize(word_counts.filter(col("n") >= min_count), "vocabulary")
    has_form = col("best_n") >= col("n") * min_ratio
    with_forms = vocabulary.join(
        _find_similar_words(vocabulary, shard_bytes), "word", "left"
    ).select(
        "word",
        when(has_form, col("best")).alias("form"),
        "n",
        coalesce("n_near", lit(0)).alias("n_near"),
        when(has_form, col("best_n")).alias("form_n"),
    )
    return _resolve_roots(materialize(with_forms, "forms")).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _find_similar_words(vocabulary: DataFrame, shard_bytes: int) -> DataFrame:
    """Return (word, n_near, best, best_n) for each word that has at least one neighbor."""
    candidates = (
        _build_candidate_groups(vocabulary, shard_bytes)
        .repartition("group")
        .sortWithinPartitions("group")
    )
    schema = "word string, n_near long, best string, best_n long"
    shard_results = candidates.mapInArrow(partial(_search_shards, shard_bytes), schema)
    most_frequent = expr("min(struct(-best_n AS n, best)) AS top")
    totals = shard_results.groupBy("word").agg(
        expr("sum(n_near) AS n_near"), most_frequent
    )
    return totals.selectExpr("word", "n_near", "top.best", "-top.n AS best_n")


def _build_candidate_groups(vocabulary: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign words to candidate groups, returning (word, n, length, first, stop, group).

    Outside the span `first:stop`, all words in a group match the same word of length `length`. Each word is emitted at
    its own length, as both a query and a candidate, and at its length plus one, as a candidate only.
    """
    with_lengths = vocabulary.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS length"
    )
    pending = _bisect_spans(
        with_lengths.selectExpr("*", "0 AS first", "length AS stop")
    )
    completed = []
    while True:
        sizes = pending.filter("stop - first > 1").groupBy("group")
        sizes = sizes.agg(
            expr(
                "sum(octet_length(word)) - max(octet_length(word)) AS bytes_beside_longest"
            )
        )
        skewed = materialize(
            sizes.filter(col("bytes_beside_longest") > shard_bytes).select("group"),
            "crowded-groups",
        )
        if skewed.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        flagged = materialize(
            join_lookup(
                pending, skewed.withColumn("crowded", lit(True)), ["group"], "left"
            ),
            "groups",
        )
        completed.append(flagged.filter("crowded IS NULL").drop("crowded"))
        pending = _bisect_spans(flagged.filter("crowded"))


def _bisect_spans(spans: DataFrame) -> DataFrame:
    midpoint = "int((first + stop) div 2)"
    halves = f"stack(2, first, {midpoint}, {midpoint}, stop) AS (first, stop)"
    group_key = "xxhash64(length, first, stop, left(word, first), right(word, length - stop)) AS group"
    return (
        spans.selectExpr("word", "n", "length", halves)
        .filter("first < stop")
        .selectExpr("*", group_key)
    )


def _search_shards(
    shard_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split the sorted rows at group boundaries into shards of about `shard_bytes`, and search each shard."""
    buffer, buffered_bytes = [], 0
    for chunk in iter_chunks(batches, "word", shard_bytes):
        buffer.append(chunk)
        buffered_bytes += pc.sum(pc.binary_length(chunk["word"])).as_py()
        if buffered_bytes >= shard_bytes:
            rows = pa.Table.from_batches(buffer)
            last_group_start = find_run_starts(rows["group"].to_numpy())[-1]
            yield from _search_shard(rows.slice(0, last_group_start))
            buffer = rows.slice(last_group_start).to_batches()
            buffered_bytes = 0
    if buffer:
        yield from _search_shard(pa.Table.from_batches(buffer))


def _search_shard(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    group_sizes = np.diff(
        find_run_starts(rows["group"].to_numpy()), append=rows.num_rows
    )
    rows = rows.filter(np.repeat(group_sizes > 1, group_sizes))
    if not rows.num_rows:
        return
    # Sort by descending frequency so that the best neighbor is the one with the smallest word id.
    words = rows.group_by(["word", "n"], use_threads=False).aggregate([])
    words = words.sort_by([("n", "descending"), ("word", "ascending")])
    spellings = words["word"].combine_chunks()
    counts = words["n"].to_numpy()
    index = VocabularyIndex(spellings)
    word_ids = pc.index_in(rows["word"], spellings).to_numpy()
    starts = rows["first"].to_numpy()
    stops = rows["stop"].to_numpy()
    query_rows = np.flatnonzero(rows["length"].to_numpy() == index.lengths[word_ids])

    n_near = np.zeros(len(counts), np.int64)
    best = np.full(len(counts), len(counts))
    for batch_rows in np.array_split(
        query_rows, len(query_rows) // _SEARCH_BATCH_SIZE + 1
    ):
        query_ids, match_ids = index.neighbours(
            word_ids[batch_rows], starts[batch_rows], stops[batch_rows]
        )
        is_shorter = index.lengths[match_ids] < index.lengths[query_ids]
        sources = np.append(query_ids, match_ids[is_shorter])
        neighbors = np.append(match_ids, query_ids[is_shorter])
        np.add.at(n_near, sources, 1)
        np.minimum.at(best, sources, neighbors)
    matched = np.flatnonzero(n_near)
    columns = [
        spellings.take(matched),
        n_near[matched],
        spellings.take(best[matched]),
        counts[best[matched]],
    ]
    yield pa.record_batch(columns, schema=_NEIGHBOR_SCHEMA)


def _resolve_roots(words: DataFrame) -> DataFrame:
    """Add the `root` column by pointer doubling over the forms that have a form themselves.

    Chains are short because the word count increases with each link.
    """
    variants = words.filter("form IS NOT NULL")
    links = variants.join(
        variants.selectExpr("form AS word").distinct(), "word", "left_semi"
    )
    links = materialize(links.selectExpr("word", "form AS root"), "form-links")
    while True:
        with_next_hop = join_lookup(
            links, links.toDF("root", "onward"), ["root"], "left"
        )
        if with_next_hop.filter("onward IS NOT NULL").isEmpty():
            break
        links = materialize(
            with_next_hop.selectExpr("word", "coalesce(onward, root) AS root"),
            "form-links",
        )
    with_root = words.withColumn("root", coalesce("form", "word"))
    with_next_hop = join_lookup(
        with_root, links.toDF("root", "onward"), ["root"], "left"
    )
    return with_next_hop.withColumn("root", coalesce("onward", "root"))
