"""Maintain a stored joined table without a full rebuild, by partition backfill or incremental join."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions import clock
from tripflow.functions.values import any_of, quoted
from tripflow.operators.joining import join_feeds
from tripflow.operators.slicing import (
    arrived_by_end_of,
    find_pending_months,
    split_into_passes,
    accumulate_arrivals,
    with_month_start,
)
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import UNBOUNDED_PERIOD, SLICE_COLUMN, Period, is_in_months
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import (
    PART,
    ROWS,
    create_local_df,
    read_table,
    overwrite_slices,
    overwrite_table,
    get_slice_path,
)
from tripflow.sources.key_index import SIDES, KeyIndex
from tripflow.sources.manifest import Manifest, get_monthly_arrivals
from tripflow.sources.run_log import CompletedSlice, RunLog

Generations = tuple[int, int]

_EMPTY_GENERATIONS = (0, 0)
_GENERATION_COLUMNS = ("left_generation", "right_generation")


def backfill_joined(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    scheduler_runs: str | None = None,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Rebuild, newest first, the event-time months that never completed or are stale due to late-arriving rows.

    Other partitions are not touched. A month is complete if it has an entry in this job's run log or a successful
    `prepare` run in the table `scheduler_runs`. Returns the rebuilt months with their `reason`, order and row count.
    Pending months are derived from a manifest, so only new files and those with rows in a pending month are read.
    """
    _validate_paths(spark, left_path, right_path, output)
    if not recipe.time_is_text_key:
        raise ValueError(
            f"Rebuilding by month needs {recipe.time_column} as a text key of both feeds"
        )
    event_month = clock.slice_start(
        clock.parse_timestamp(quoted(recipe.time_column)), "month"
    )
    sources = (left_path, recipe.left), (right_path, recipe.right)
    manifests = [
        Manifest(spark, path, feed, output, event_month) for path, feed in sources
    ]
    run_log = RunLog(spark, output, "prepare")
    arrivals = get_monthly_arrivals(*manifests)
    coverage = run_log.coverage(scheduler_runs, arrivals)
    report = []
    for months in split_into_passes(
        find_pending_months(arrivals, coverage, period)[::-1], months_per_pass
    ):
        # A string prefix filter is pushed down to the scan; a filter on the parsed timestamp would not be.
        month_filter = any_of(
            f"startswith({quoted(recipe.time_column)}, '{month.isoformat()[:7]}')"
            for month in months
        )
        left_df, right_df = (
            manifest.read_months(months).filter(month_filter) for manifest in manifests
        )
        joined_df = with_month_start(
            join_feeds(left_df, right_df, recipe), recipe.time_column
        )
        counts = overwrite_slices(joined_df, output, months)
        run_log.record_months(months, arrivals, counts)
        for month in months:
            report.append(
                (
                    month,
                    "stale" if month in coverage else "missing",
                    len(report) + 1,
                    counts[month][ROWS],
                )
            )
    return create_local_df(
        spark,
        report,
        f"{SLICE_COLUMN} date, reason string, run_order int, joined_rows bigint",
    )


def grow_joined(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Join the feeds incrementally, writing one partition per arrival month with the pairs matched in that month.

    A pair's `arrived_at` is that of its later row, so it is written exactly once and a new month never changes an
    earlier partition. Returns one row per completed month, including those from previous runs.

    The cost of a run scales with the new data. New files are joined with each other and with the earlier files in
    which the key index finds matching join keys, and the pairs are appended to their month as a new part. The part is
    named after the file generations already processed for that month, so a retry overwrites it. A month is rebuilt
    only if a processed file has been deleted or modified.
    """
    _validate_paths(spark, left_path, right_path, output)
    run_log = RunLog(spark, output, "grow")
    key_index = KeyIndex(spark, output, recipe)
    sources = zip(SIDES, (left_path, right_path), (recipe.left, recipe.right))
    manifests = [
        Manifest(spark, path, feed, output, on_new=partial(key_index.add, side))
        for side, path, feed in sources
    ]
    arrivals = get_monthly_arrivals(*manifests)
    completed = run_log.finished()
    cumulative_rows = {
        month: sum(stats.rows) for month, stats in accumulate_arrivals(arrivals).items()
    }
    latest_generations = [
        max((stats.generation for stats in manifest.tallies), default=0)
        for manifest in manifests
    ]

    pending_by_generations = defaultdict(list)
    for month in filter(period.overlaps_month, cumulative_rows):
        processed_generations = _get_processed_generations(
            completed.get(month), manifests, month
        )
        if (
            processed_generations == _EMPTY_GENERATIONS
            or completed[month].input_rows != cumulative_rows[month]
        ):
            pending_by_generations[processed_generations].append(month)
    for month in set(pending_by_generations[_EMPTY_GENERATIONS]) & set(completed):
        run_log.record({month: CompletedSlice(datetime.min)})
        empty_df = create_local_df(
            spark, [], f"{recipe.joined.delivered_schema}, {PART} string"
        )
        overwrite_table(empty_df, get_slice_path(output, month), [PART])

    for processed_generations, pending_months in pending_by_generations.items():
        for months in split_into_passes(pending_months, months_per_pass):
            counts = overwrite_slices(
                _join_new_pairs(manifests, key_index, months, processed_generations),
                output,
                months,
                [*recipe.joined_columns, ARRIVED_AT],
                tallies={"waited": "waited"},
                part="after-{}-{}".format(*processed_generations),
            )
            for month in months:
                previous_counts = (
                    completed[month].counts
                    if processed_generations != _EMPTY_GENERATIONS
                    else {}
                )
                totals = {
                    name: count + previous_counts.get(name, 0)
                    for name, count in counts[month].items()
                }
                totals |= zip(
                    ("left", "right", *_GENERATION_COLUMNS),
                    (*arrivals[month].rows, *latest_generations),
                )
                completed[month] = CompletedSlice(
                    arrivals[month].latest, totals, cumulative_rows[month]
                )
            run_log.record({month: completed[month] for month in months})
    return _build_incremental_report(
        spark, {month: run for month, run in completed.items() if run.counts}, recipe
    )


def read_incremental_join(
    spark: SparkSession, output: str, recipe: Recipe = TAXI_RECIPE
) -> DataFrame:
    """Read the table written by `grow_joined`, including each pair's `arrived_at`."""
    return read_table(
        spark, output, recipe.joined.delivered_schema, missing_ok=True
    ).drop(SLICE_COLUMN, PART)


def _get_processed_generations(
    run: CompletedSlice | None, manifests: Sequence[Manifest], month: date
) -> Generations:
    """Return each feed's last file generation joined for the month, or zeros if any of those files has changed."""
    if run is None:
        return _EMPTY_GENERATIONS
    generations = tuple(run.counts.get(name, 0) for name in _GENERATION_COLUMNS)
    processed_stats = (
        stats
        for manifest, generation in zip(manifests, generations)
        for stats in manifest.tallies
        if stats.generation <= generation
    )
    return (
        generations
        if sum(stats.rows for stats in processed_stats if stats.month <= month)
        == run.input_rows
        else _EMPTY_GENERATIONS
    )


def _join_new_pairs(
    manifests: Sequence[Manifest],
    key_index: KeyIndex,
    months: Sequence[date],
    processed_generations: Generations,
) -> DataFrame:
    """Return the pairs missing from these months, with their `slice_start`. May include pairs from other months."""
    through_last_month = f"{clock.to_date(SLICE_COLUMN)} <= DATE '{months[-1]}'"
    new_file_filters = [
        f"generation > {generation} AND {through_last_month}"
        for generation in processed_generations
    ]
    if processed_generations == _EMPTY_GENERATIONS:
        new_file_filters = [is_in_months(months, clock.to_date(SLICE_COLUMN))] * len(
            manifests
        )
    earlier_months = {
        stats.month
        for manifest in manifests
        for stats in manifest.tallies
        if stats.month < months[-1]
    } - set(months)

    def read_files(side: int, files: set[str]) -> DataFrame:
        return manifests[side].read(files).filter(arrived_by_end_of(months[-1]))

    def filter_existing_files(side: int, files_df: DataFrame) -> DataFrame:
        return files_df.join(
            manifests[side].entries.filter(through_last_month), "file", "left_semi"
        )

    left_month, right_month = (clock.month_of(f"{side}.{ARRIVED_AT}") for side in "lr")
    extra_columns = [
        f"greatest({left_month}, {right_month}) AS {SLICE_COLUMN}",
        f"{left_month} != {right_month} AS waited",
    ]
    extra_columns.append(f"greatest(l.{ARRIVED_AT}, r.{ARRIVED_AT}) AS {ARRIVED_AT}")
    new_files = [
        manifest.files(condition)
        for manifest, condition in zip(manifests, new_file_filters)
    ]
    return key_index.new_pairs(
        read_files,
        new_files,
        (
            filter_existing_files
            if earlier_months or processed_generations != _EMPTY_GENERATIONS
            else None
        ),
        extra=extra_columns,
    )


def _build_incremental_report(
    spark: SparkSession, runs: Mapping[date, CompletedSlice], recipe: Recipe
) -> DataFrame:
    report, table_rows = [], 0
    for month in sorted(runs):
        counts = runs[month].counts
        table_rows += counts[ROWS]
        report.append(
            (
                month,
                counts["left"],
                counts["right"],
                counts[ROWS],
                counts["waited"],
                table_rows,
            )
        )
    schema = f"""{SLICE_COLUMN} date, new_{recipe.left.name} bigint, new_{recipe.right.name} bigint, pairs_added bigint,
                 pairs_with_older_row bigint, table_rows bigint"""
    return create_local_df(spark, report, schema)


def _validate_paths(
    spark: SparkSession, left_path: str, right_path: str, output: str
) -> None:
    storage.require_paths(left_path=left_path, right_path=right_path, output=output)
    storage.require_disjoint_paths(spark, output, left_path, right_path)
