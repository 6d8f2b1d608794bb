"""Run a user-defined analysis on newly joined rows, on an hourly or coarser schedule."""

from collections import deque
from collections.abc import Callable, Iterator, Mapping
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from tripflow.functions import clock
from tripflow.jobs.joined_table import grow_joined
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.slicing import split_into_passes
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import UNBOUNDED_PERIOD, SLICE_COLUMN, Period
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_table
from tripflow.sources.manifest import Manifest

SlicedAnalysis = Callable[..., DataFrame]

_RUN_LOG_SCHEMA = f"{SLICE_COLUMN} timestamp_ntz, input_rows bigint, run bigint"
_MAX_WAIT_INTERVAL = (
    "INTERVAL '2' DAY"  # Saturday's rows belong to Monday's business-day slice
)


def analyse_on_schedule(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    joined_path: str,
    output: str,
    analysis: SlicedAnalysis,
    schedule: str = "day",
    arguments: Mapping[str, object] | None = None,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    now: datetime | None = None,
    rerun: bool = False,
    slices_per_pass: int | None = None,
) -> DataFrame:
    """Update the joined table, analyse each pending time slice that has ended, and return all stored results.

    A joined pair is assigned to the hour, day, business day or month in which its later row arrived. Slices are batched
    so that a year of hourly slices runs as one Spark job: `analysis(rows, **arguments)` receives many slices at once,
    identified by `slice_start`, and must preserve that column. A failed pass is bisected to isolate the failing slices,
    which stay pending; their errors are raised at the end. A slice becomes pending again when it receives more rows,
    and `rerun` reprocesses every slice in the period. New results supersede only the same slice's earlier results.
    Row counts come from a manifest of the joined table, so a run reads only new files and files with pending slices.
    """
    storage.require_paths(output=output)
    storage.require_disjoint_paths(spark, output, left_path, right_path, joined_path)
    grow_joined(spark, left_path, right_path, joined_path, recipe=recipe)
    start_expr = clock.scheduled_slice_bounds(ARRIVED_AT, schedule)[0]
    end_expr = clock.scheduled_slice_bounds(SLICE_COLUMN, schedule)[1]
    manifest = Manifest(spark, joined_path, recipe.joined, output, start_expr)
    is_ready = f"{end_expr} <= {clock.timestamp_literal(now or clock.utc_now())} AND {period.overlaps(SLICE_COLUMN, end_expr)}"
    counts_df = (
        manifest.entries.filter(is_ready)
        .groupBy(SLICE_COLUMN)
        .agg(F.sum("rows").alias("input_rows"))
    )
    results_path, log_path = (
        storage.join_path(output, schedule, name) for name in ("results", "finished")
    )
    pending_df = (
        counts_df
        if rerun
        else counts_df.join(
            _read_completed_slices(spark, log_path),
            [SLICE_COLUMN, "input_rows"],
            "left_anti",
        )
    )
    run_ids = count(
        1 + max(map(int, storage.list_folder(spark, results_path)), default=0)
    )

    def read_joined_rows(files: set[str]) -> DataFrame:
        return manifest.read(files).withColumn(SLICE_COLUMN, expr(start_expr))

    def run_pass(slices: list[tuple[datetime, int]]) -> None:
        run_id = next(run_ids)
        run_log_df = create_local_df(
            spark, [(*entry, run_id) for entry in slices], _RUN_LOG_SCHEMA
        )
        first_start, last_start = (
            clock.timestamp_literal(slices[index][0]) for index in (0, -1)
        )
        arrival_filter = f"{ARRIVED_AT} BETWEEN {first_start} - {_MAX_WAIT_INTERVAL} AND {clock.scheduled_slice_bounds(last_start, schedule)[1]}"
        joined_df = read_joined_rows(
            manifest.files(f"{SLICE_COLUMN} BETWEEN {first_start} AND {last_start}")
        )
        input_df = joined_df.filter(arrival_filter).join(
            broadcast_if_small(run_log_df.select(SLICE_COLUMN)),
            SLICE_COLUMN,
            "left_semi",
        )
        result_df = analysis(input_df, **(arguments or {}))
        overwrite_table(
            result_df.withColumn("_run", lit(run_id).cast("long")),
            storage.join_path(results_path, str(run_id)),
        )
        run_log_df.coalesce(1).write.parquet(storage.unique_subfolder(log_path))

    errors = []
    for (failed_slice, _), error in bisect_failures(
        run_pass,
        split_into_passes(sorted(map(tuple, pending_df.collect())), slices_per_pass),
    ):
        error.add_note(f"while analysing the slice of {failed_slice}")
        errors.append(error)
    if errors:
        raise ExceptionGroup(
            "The analysis failed on some slices, which stay due", errors
        )

    completed_df = _read_completed_slices(spark, log_path).selectExpr(
        SLICE_COLUMN, "run AS _run"
    )
    run_paths = [
        storage.join_path(results_path, str(run_id))
        for (run_id,) in completed_df.select("_run").distinct().collect()
    ]
    if not run_paths:
        return analysis(read_joined_rows(set()), **(arguments or {})).limit(0)
    stored_df = spark.read.parquet(
        *map(storage.literal_pattern, run_paths), mergeSchema=True
    )
    return stored_df.join(
        broadcast_if_small(completed_df), [SLICE_COLUMN, "_run"], "left_semi"
    ).drop("_run")


def bisect_failures[Slice](
    run_pass: Callable[[list[Slice]], None], passes: list[list[Slice]]
) -> Iterator[tuple[Slice, Exception]]:
    """Run each pass, retrying failed ones in halves, and yield (slice, error) for each slice that fails on its own."""
    queue = deque(passes)
    while queue:
        slices = queue.popleft()
        try:
            run_pass(slices)
        except Exception as error:
            if len(slices) == 1:
                yield slices[0], error
            else:
                queue.extend(split_into_passes(slices, (len(slices) + 1) // 2))


def _read_completed_slices(spark: SparkSession, log_path: str) -> DataFrame:
    """Return the latest run log record for each slice."""
    run_log_df = read_table(
        spark, log_path, _RUN_LOG_SCHEMA, missing_ok=True, recursive=True
    )
    return run_log_df.groupBy(SLICE_COLUMN).agg(
        max_by("input_rows", "run").alias("input_rows"), F.max("run").alias("run")
    )
