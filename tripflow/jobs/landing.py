"""Ingest raw text files into the landing zone, preserving each file's relative path."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, substr

from tripflow.functions import clock, paths
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.slicing import case_by_month, split_into_passes
from tripflow.plans import Recipe
from tripflow.plans.period import SLICE_COLUMN, is_in_months
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import read_table
from tripflow.sources.line_tree import TextFiles, land_files, read_landed, read_lines
from tripflow.sources.manifest import (
    FILE_IDENTITY_COLUMNS,
    FILE_IDENTITY_SCHEMA,
    list_files,
)
from tripflow.sources.run_log import CompletedSlice, RunLog
from tripflow.sources.text_intake import TextIntake

_COPIED_SCHEMA = f"{FILE_IDENTITY_SCHEMA}, line_count bigint"


def copy_tree(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Copy every line of every file under `source` unchanged, and return the landed table.

    Marker files and incomplete uploads, whose paths have a segment starting with `_` or a dot, are skipped. Data is
    read and written once: lines are stored with their position in their block, and line numbers are derived on read.
    """
    storage.require_paths(source=source, target=target)
    storage.require_disjoint_paths(spark, target, source)
    land_files(TextFiles(spark, source).block_lines(), target)
    return read_landed(spark, target)


def backfill_copy(
    lines: DataFrame,
    target: str,
    scheduler_runs: str | None = None,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Copy unprocessed files, newest month first, and return them with their run order and line count.

    Files are assigned to months by arrival time. A file counts as processed if it is covered by this job's run log,
    or by a successful `copy` run in the table `scheduler_runs` that started at or after its arrival.
    """
    storage.require_paths(target=target)
    run_log = RunLog(lines.sparkSession, target, "copy")
    visible_df = lines.filter(f"NOT {paths.is_hidden('file_path')}")
    files_df = visible_df.groupBy("file_path").agg(
        expr("max(arrived_at) AS landed_at"), expr("count(*) AS line_count")
    )
    watermark = case_by_month(
        {
            month: clock.timestamp_literal(time)
            for month, time in run_log.coverage(scheduler_runs).items()
        }
    )
    files_df = files_df.withColumn(SLICE_COLUMN, expr(clock.month_of("landed_at")))
    pending_df = storage.materialize(
        files_df.filter(f"coalesce(landed_at > {watermark}, true)")
    )

    totals = (
        pending_df.groupBy(SLICE_COLUMN)
        .agg(F.max("landed_at"), count("*"), F.sum("line_count"))
        .collect()
    )
    runs = {
        month: CompletedSlice(last_arrival, {"files": file_count, "lines": line_count})
        for month, last_arrival, file_count, line_count in totals
    }
    pending_months = sorted(runs, reverse=True)
    for months in split_into_passes(pending_months, months_per_pass):
        batch_df = broadcast_if_small(
            pending_df.filter(is_in_months(months)).select("file_path")
        )
        land_files(visible_df.join(batch_df, "file_path", "left_semi"), target)
        run_log.record({month: runs[month] for month in months})
    run_order = case_by_month(
        {month: str(order) for order, month in enumerate(pending_months, start=1)}
    )
    return pending_df.selectExpr(
        "file_path", SLICE_COLUMN, f"int({run_order}) AS run_order", "line_count"
    )


def backfill_tree(
    spark: SparkSession,
    source: str,
    target: str,
    scheduler_runs: str | None = None,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Copy the unprocessed files under `source`, newest month first, without reading any others.

    Files are assigned to months by modification time. A file counts as processed if a successful `copy` run in the
    table `scheduler_runs` started at or after that time, or if this job has copied it with the same size and
    modification time. A late-arriving file with an old timestamp is therefore still copied, and a modified file
    overwrites its copy. Files are recorded after their lines are written, so a failure in between repeats one batch.
    Returns the copied files with their run order and line count.
    """
    storage.require_paths(source=source, target=target)
    storage.require_disjoint_paths(spark, target, source)
    source_files = TextFiles(spark, source)
    run_log = RunLog(spark, target, "copy")
    copy_log_path = storage.join_path(target, "_copied")

    def read_copy_log() -> DataFrame:
        return read_table(
            spark, copy_log_path, _COPIED_SCHEMA, missing_ok=True, recursive=True
        )

    relative_path = substr("file", lit(len(source_files.root()) + 2))
    listing_df = list_files(spark, source).withColumns(
        {"file_path": relative_path, SLICE_COLUMN: expr(clock.month_of("modified"))}
    )
    watermark = case_by_month(
        {
            month: clock.timestamp_literal(time)
            for month, time in run_log.scheduled(scheduler_runs).items()
        }
    )
    listing_df = listing_df.filter(
        f"NOT {paths.is_hidden('file_path')} AND coalesce(modified > {watermark}, true)"
    )
    pending_df = storage.materialize(
        listing_df.join(read_copy_log(), FILE_IDENTITY_COLUMNS, "left_anti")
    )

    pending_months = sorted(
        (month for (month,) in pending_df.select(SLICE_COLUMN).distinct().collect()),
        reverse=True,
    )
    for months in split_into_passes(pending_months, months_per_pass):
        batch_df = pending_df.filter(is_in_months(months))
        with storage.scratch_scope(spark):
            file_paths = [path for (path,) in batch_df.select("file_path").collect()]
            lines_df = read_lines(
                source_files.named(file_paths), keep_carriage_returns=False
            )
            land_files(lines_df, target)
            line_counts_df = lines_df.groupBy("file_path").agg(
                count("*").alias("line_count")
            )
            batch_df = storage.materialize(
                batch_df.join(line_counts_df, "file_path", "left").fillna(
                    {"line_count": 0}
                )
            )
        totals = (
            batch_df.groupBy(SLICE_COLUMN)
            .agg(F.max("modified"), count("*"), F.sum("line_count"))
            .collect()
        )
        run_log.record(
            {
                month: CompletedSlice(
                    last_modified, {"files": file_count, "lines": line_count}
                )
                for month, last_modified, file_count, line_count in totals
            }
        )
        batch_df.select(*FILE_IDENTITY_COLUMNS, "line_count").write.parquet(
            storage.unique_subfolder(copy_log_path)
        )
    run_order = case_by_month(
        {month: str(order) for order, month in enumerate(pending_months, start=1)}
    )
    copied_df = pending_df.join(read_copy_log(), FILE_IDENTITY_COLUMNS)
    return copied_df.selectExpr(
        "file_path", SLICE_COLUMN, f"int({run_order}) AS run_order", "line_count"
    )


def import_new_files(
    spark: SparkSession,
    source: str,
    target: str,
    feed_name: str = "joined",
    recipe: Recipe = TAXI_RECIPE,
) -> int:
    """Append the new CSV files under `source` to the table `target/rows`, and return the number of files ingested.

    Any recurring job or stream can read that table. `feed_name` is either one of the recipe's two feeds, whose columns
    are mapped by position, or `joined`, whose columns are mapped by header. `target/account` and `target/quarantine`
    are appended to as well.
    """
    storage.require_paths(source=source, target=target)
    storage.require_disjoint_paths(spark, target, source)
    feeds = {feed.name: feed for feed in (recipe.left, recipe.right, recipe.imported)}
    if feed_name not in feeds:
        raise ValueError(
            f"Unknown feed {feed_name!r}; expected one of {', '.join(feeds)}"
        )
    return TextIntake(spark, target).catch_up(
        source, feeds[feed_name], by_header=feed_name == recipe.imported.name
    )
