"""Mix sources to target weights using proportionate-fair (Pfair) scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source is randomly ordered and split into blocks. For weight w, block j (0-based) is released at slot floor(j / w)
and due before slot ceil((j + 1) / w). Each slot takes the released block with the earliest deadline. This never misses
a deadline, so after any number of slots each source is within less than one block of its exact share.

The schedule is computed in parallel segments. The backlog at a slot (blocks released before it but not yet scheduled)
depends only on the weights. Its suffix minima determine which blocks are pending at the start of a segment, so the
result is identical to a sequential pass. Rows are then joined to their slots by their rank within the source.
"""

import heapq
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Mapping
from fractions import Fraction
from functools import partial
from itertools import accumulate
from math import ceil, gcd, isfinite, lcm
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from tripflow.llm.frames import column, deduplicate_by_id, materialize

BLOCK_ROWS = 8
MAX_SOURCES = 1 << 16
WINDOW_SLOTS = 1 << 16
_MAX_STRETCHES = 1 << 10
_RANK_BUCKET_SHIFT = 12
_SCHEDULE_SCHEMA = pa.schema(
    (name, pa.int64()) for name in ["number", "block", "release", "deadline", "slot"]
)

Weights = Mapping[str | None, float]
BacklogMinima = list[tuple[int, int]]


def count_rows_by_source(
    docs: DataFrame, source_column: str = "source", max_sources: int = MAX_SOURCES
) -> dict[str | None, int]:
    """Return the row count per source, including null. Raises ValueError for more than `max_sources` sources."""
    counts_df = docs.groupBy(
        column(source_column).cast("string").alias("source")
    ).count()
    row_counts = dict(counts_df.limit(max_sources + 1).collect())
    if len(row_counts) > max_sources:
        raise ValueError(
            f"The column {source_column} has more than {max_sources} sources; raise max_sources"
        )
    return row_counts


def compute_temperature_weights(
    row_counts: Weights, exponent: float = 0.5
) -> dict[str | None, float]:
    """Return temperature sampling weights: exponent 1 preserves the source proportions, and 0 makes them uniform."""
    return {source: count**exponent for source, count in row_counts.items()}


def count_blocks_by_source(
    row_counts: Mapping[str | None, int], block_rows: int = BLOCK_ROWS
) -> dict[str | None, int]:
    """Return the block count per source. As weights, with their sum as `total_blocks`, they use every document once."""
    return {source: -(-count // block_rows) for source, count in row_counts.items()}


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    total_blocks: int | None = None,
    id_column: str = "doc_id",
    source_column: str = "source",
    block_rows: int = BLOCK_ROWS,
    max_epochs: int | None = 1,
    seed: int = 0,
    window_slots: int = WINDOW_SLOTS,
) -> DataFrame:
    """Schedule documents and return doc_id, source, selected, epoch, block, release, deadline, slot and position.

    Order the selected rows by `position` to read the mixture. There is one row per occurrence of a document; an unused
    document has a single row with `selected` false and null schedule columns. Each source is read up to `max_epochs`
    times, and by default the mixture ends when the first source is exhausted. If `total_blocks` is set, the mixture has
    that many slots: `max_epochs=None` then repeats each source as often as its weight requires, while a finite limit
    leaves the remaining slots of an exhausted source empty.

    Null is a valid source. Sources without a weight are never selected, and weights without rows are ignored. Weights
    are treated as exact fractions. Deadline ties are broken by ascending source name. Rows with a null id are dropped,
    and the rest are deduplicated by id, keeping the greatest source. `window_slots` is the number of slots a task
    computes at a time and does not affect the result.
    """
    has_valid_weights = all(
        isfinite(weight) and weight >= 0 for weight in weights.values()
    )
    if (
        not has_valid_weights
        or min(block_rows, window_slots, 1 if max_epochs is None else max_epochs) < 1
    ):
        raise ValueError(
            "Weights must be finite and not negative; block_rows, max_epochs and window_slots at least 1"
        )
    spark = docs.sparkSession
    doc_sources_df = docs.select(
        column(id_column).cast("long").alias("doc_id"),
        column(source_column).cast("string").alias("source"),
    )
    doc_sources_df = deduplicate_by_id(doc_sources_df, "doc_id")
    weighted_sources_df = broadcast(
        spark.createDataFrame(
            pa.table({"weighted_source": pa.array(list(weights), pa.string())})
        )
    )
    row_counts = count_rows_by_source(
        doc_sources_df.join(
            weighted_sources_df, expr("source <=> weighted_source"), "left_semi"
        ),
        "source",
        len(weights),
    )
    sources = sorted(
        (source for source in row_counts if weights[source]),
        key=lambda name: (name is None, name),
    )
    quotas = compute_integer_quotas([weights[source] for source in sources])
    period, epochs = sum(quotas), [max_epochs or 1] * len(sources)
    if total_blocks is not None:
        required_rows = (
            -(-total_blocks * quota // period) * block_rows for quota in quotas
        )
        epochs = [
            min(-(-count // row_counts[source]), max_epochs or count)
            for source, count in zip(sources, required_rows)
        ]
    available_rows = [
        row_counts[source] * num_epochs for source, num_epochs in zip(sources, epochs)
    ]
    source_metadata = {
        "weighted_source": pa.array(sources, pa.string()),
        "epochs": pa.array(epochs, pa.int32()),
        "number": pa.array(range(len(sources)), pa.int64()),
        "size": pa.array([row_counts[source] for source in sources], pa.int64()),
    }
    source_metadata = broadcast(spark.createDataFrame(pa.table(source_metadata)))
    if total_blocks is None:
        exhaustion_deadlines = (
            _block_deadline(count // block_rows, quota, period)
            for count, quota in zip(available_rows, quotas)
        )
        schedule_df = _build_schedule(
            spark, quotas, min(exhaustion_deadlines, default=0), window_slots
        )
        incomplete_blocks_df = schedule_df.join(source_metadata, "number").filter(
            f"(block + 1) * {block_rows} > size * epochs"
        )
        total_blocks = incomplete_blocks_df.agg(F.min("slot")).first()[0] or 0
    else:
        last_block_deadlines = (
            _block_deadline((count - 1) // block_rows, quota, period)
            for count, quota in zip(available_rows, quotas)
        )
        schedule_df = _build_schedule(
            spark,
            quotas,
            min(total_blocks, max(last_block_deadlines, default=0)),
            window_slots,
        )

    # Assign block numbers to unweighted rows too, to avoid join key skew sending them all to one task.
    mixture_df = (
        _ranked(doc_sources_df, seed)
        .join(source_metadata, expr("source <=> weighted_source"), "left")
        .withColumn("epoch", expr("explode(sequence(0, greatest(epochs, 1) - 1))"))
        .withColumn("draw", expr("epoch * coalesce(size, 0) + rank"))
        .withColumn("block", expr(f"draw div {block_rows}"))
        .join(schedule_df.hint("merge"), ["number", "block"], "left")
        .withColumn("selected", expr(f"coalesce(slot < {total_blocks}, false)"))
        .filter("selected OR epoch = 0")
        .withColumn("position", expr(f"slot * {block_rows} + draw % {block_rows}"))
    )
    schedule_columns = ["epoch", "block", "release", "deadline", "slot", "position"]
    return mixture_df.selectExpr(
        "doc_id",
        "source",
        "selected",
        *(f"if(selected, {name}, NULL) AS {name}" for name in schedule_columns),
    )


def compute_integer_quotas(
    weights: list[float], resolution: int | None = None
) -> list[int]:
    """Return each weight's slot count per period: the smallest integers with exactly the same ratios.

    Pass `resolution` for a shorter period; the normalized weights are then rounded up to multiples of 1 / `resolution`.
    """
    exact_weights = list(map(Fraction, weights))
    scale = (
        lcm(*(weight.denominator for weight in exact_weights))
        if resolution is None
        else resolution / sum(exact_weights)
    )
    quotas = [int(ceil(weight * scale)) for weight in exact_weights]
    divisor = gcd(*quotas)
    return [quota // divisor for quota in quotas]


def compute_pfair_slots(
    quotas: list[int],
    scheduled_counts: list[int] | None = None,
    stop: int | None = None,
) -> list[list[int]]:
    """Return each source's slots under earliest-deadline-first scheduling, for one period by default.

    Resumes from `scheduled_counts` (blocks already scheduled per source) if given, and ends before slot `stop`.
    """
    period, slots = sum(quotas), [[] for _ in quotas]
    next_block = list(scheduled_counts or [0] * len(quotas))
    unreleased = sorted(
        (next_block[source] * period // quota, source)
        for source, quota in enumerate(quotas)
    )
    released = []
    for slot in range(sum(next_block), period if stop is None else stop):
        while unreleased and unreleased[0][0] <= slot:
            _, source = heapq.heappop(unreleased)
            heapq.heappush(
                released,
                (_block_deadline(next_block[source], quotas[source], period), source),
            )
        _, source = heapq.heappop(released)
        slots[source].append(slot)
        next_block[source] += 1
        heapq.heappush(
            unreleased, (next_block[source] * period // quotas[source], source)
        )
    return slots


def find_backlog_minima(quotas: list[int], start: int, stop: int) -> BacklogMinima:
    """Return (slot, backlog) for each slot in (`start`, `stop`] with a smaller backlog than every later slot in it."""
    period = sum(quotas)
    backlog = -start
    deltas = [-1] * (stop - start)
    for quota in quotas:
        first_block = -(-start * quota // period)
        end_block = -(-stop * quota // period)
        backlog += first_block
        for block in range(first_block, end_block):
            deltas[block * period // quota - start] += 1
    deltas[0] += backlog
    return _suffix_minima(enumerate(accumulate(deltas), start + 1))


def count_scheduled_blocks(
    quotas: list[int], slot: int, lows: BacklogMinima
) -> list[int]:
    """Count each source's blocks scheduled before `slot`, given the backlog minima `lows` from slot 0 up to `slot`.

    Every block due by then is scheduled, leaving at most one undetermined block per source. Among those released up to
    a given slot, the number pending cannot exceed the minimum backlog since, and they have the latest deadlines.
    """
    period, pending = sum(quotas), []
    scheduled_counts = [slot * quota // period for quota in quotas]
    candidates = sorted(
        (scheduled_counts[source] * period // quota, source)
        for source, quota in enumerate(quotas)
    )
    for release, source in candidates:
        if slot * quotas[source] % period:
            heapq.heappush(
                pending,
                (
                    _block_deadline(scheduled_counts[source], quotas[source], period),
                    source,
                ),
            )
            _, min_backlog = lows[bisect_right(lows, release, key=itemgetter(0))]
            if len(pending) > min_backlog:
                scheduled_counts[heapq.heappop(pending)[1]] += 1
    return scheduled_counts


def _block_deadline(block: int, quota: int, period: int) -> int:
    return -(-(block + 1) * period // quota)


def _suffix_minima(backlogs: Iterable[tuple[int, int]]) -> BacklogMinima:
    minima = []
    for slot, backlog in backlogs:
        del minima[bisect_left(minima, backlog, key=itemgetter(1)) :]
        minima.append((slot, backlog))
    return minima


def _build_schedule(
    spark: SparkSession, quotas: list[int], total_slots: int, window_slots: int
) -> DataFrame:
    """Return (number, block, release, deadline, slot) for the first `total_slots` slots.

    The segment count is capped to limit the backlog minima collected to the driver. Longer mixtures use longer
    segments, which each task processes one window at a time.
    """
    span = window_slots * max(-(-total_slots // (window_slots * _MAX_STRETCHES)), 1)
    segment_starts = range(0, total_slots, span)
    minima = [[]]
    if len(segment_starts) > 1:
        minima_fn = partial(_compute_segment_minima, quotas, span, window_slots)
        minima_df = spark.range(0, segment_starts[-1], span).mapInArrow(
            minima_fn, "start long, lows array<array<long>>"
        )
        for _, segment_minima in sorted(minima_df.collect()):
            minima.append(_suffix_minima([*minima[-1], *segment_minima]))
    schedule_fn = partial(
        _schedule_segments, quotas, span, window_slots, total_slots, minima
    )
    return spark.range(len(segment_starts)).mapInArrow(
        schedule_fn, ", ".join(f"{name} long" for name in _SCHEDULE_SCHEMA.names)
    )


def _compute_segment_minima(
    quotas: list[int], span: int, window_slots: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_minima(segment_start: int) -> BacklogMinima:
        window_starts = range(segment_start, segment_start + span, window_slots)
        return _suffix_minima(
            minimum
            for start in window_starts
            for minimum in find_backlog_minima(quotas, start, start + window_slots)
        )

    for batch in batches:
        minima = list(map(compute_minima, batch["id"].to_pylist()))
        yield pa.record_batch(
            {
                "start": batch["id"],
                "lows": pa.array(minima, pa.list_(pa.list_(pa.int64()))),
            }
        )


def _schedule_segments(
    quotas: list[int],
    span: int,
    window_slots: int,
    stop: int,
    lows: list[BacklogMinima],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    period = sum(quotas)
    for segment in (
        segment for batch in batches for segment in batch["id"].to_pylist()
    ):
        scheduled_counts = count_scheduled_blocks(quotas, segment * span, lows[segment])
        for start in range(
            segment * span, min((segment + 1) * span, stop), window_slots
        ):
            slots = compute_pfair_slots(
                quotas, scheduled_counts, min(start + window_slots, stop)
            )
            schedule_rows = [
                (
                    source_idx,
                    block,
                    block * period // quota,
                    _block_deadline(block, quota, period),
                    slot,
                )
                for source_idx, quota in enumerate(quotas)
                for block, slot in enumerate(
                    slots[source_idx], scheduled_counts[source_idx]
                )
            ]
            yield pa.record_batch(list(zip(*schedule_rows)), schema=_SCHEDULE_SCHEMA)
            scheduled_counts = [
                count + len(source_slots)
                for count, source_slots in zip(scheduled_counts, slots)
            ]


def _ranked(df: DataFrame, seed: int) -> DataFrame:
    """Assign a 0-based pseudo-random rank within each source, using hash buckets so no task sorts an entire source.

    The window and the join share a key, so the bucket offsets are merge-joined without a broadcast or extra shuffle.
    """
    hashed_df = df.withColumn("lot", xxhash64("doc_id", lit(seed)))
    bucket = struct(
        "source", shiftright("lot", 64 - _RANK_BUCKET_SHIFT).alias("number")
    )
    hashed_df = hashed_df.select("doc_id", "lot", bucket.alias("bucket"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("bucket.source").orderBy("bucket.number")
    )
    offsets_df = (
        hashed_df.groupBy("bucket")
        .count()
        .select("bucket", (cumulative_count - col("count")).alias("start"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("bucket").orderBy("lot", "doc_id")
    )
    return (
        hashed_df.withColumn("within", rank_in_bucket)
        .join(materialize(offsets_df, "bucket-starts").hint("merge"), "bucket")
        .selectExpr("doc_id", "bucket.source", "start + within - 1 AS rank")
    )
