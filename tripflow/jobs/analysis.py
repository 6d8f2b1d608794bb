"""Run a user-defined analysis, instead of training or scoring, on each monthly slice whose input is ready."""

import pkgutil
import runpy
from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import date, datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tripflow.functions import clock
from tripflow.operators.slicing import arrived_in, find_pending_months
from tripflow.plans import Feed
from tripflow.plans.period import UNBOUNDED_PERIOD, SLICE_COLUMN, Period, month_end
from tripflow.plans.taxi import RIDES_FEED
from tripflow.sources import storage
from tripflow.sources.columnar import overwrite_table, get_slice_path
from tripflow.sources.manifest import Manifest, get_monthly_arrivals
from tripflow.sources.run_log import RunLog

Analysis = Callable[[DataFrame, date], DataFrame]


def load_analysis(name: str) -> Analysis:
    """Load the `analyse` function from a Python script path, or resolve a `package.module:function` reference."""
    return (
        runpy.run_path(name)["analyse"]
        if name.endswith(".py")
        else pkgutil.resolve_name(name)
    )


def run_analysis(
    spark: SparkSession,
    data_path: str,
    output: str,
    analysis: Analysis,
    period: Period = UNBOUNDED_PERIOD,
    feed: Feed = RIDES_FEED,
    now: datetime | None = None,
    concurrency: int = 4,
) -> DataFrame:
    """Call `analysis(df, month)` on the rows that arrived in each pending month and overwrite that month's partition.

    A month is ready once it has ended as of `now` (default: the current UTC time). Each month is recorded in the run
    log when it succeeds. A failed month stays pending and does not block the others; errors are raised together at
    the end. Returns all stored results.
    """
    storage.require_paths(data_path=data_path, output=output)
    storage.require_disjoint_paths(spark, output, data_path)
    manifest = Manifest(spark, data_path, feed, output)
    run_log = RunLog(spark, output, "analyse")
    arrivals = get_monthly_arrivals(manifest)
    now = now or clock.utc_now()
    pending_months = find_pending_months(
        arrivals, run_log.coverage(arrivals=arrivals), period
    )
    ready_months = [month for month in pending_months if month_end(month) <= now]

    def analyse_month(month: date) -> None:
        month_df = manifest.read_months([month]).filter(arrived_in([month]))
        overwrite_table(
            analysis(month_df, month).drop(SLICE_COLUMN), get_slice_path(output, month)
        )

    failures = []
    with ThreadPoolExecutor(concurrency) as pool:
        future_to_month = {
            pool.submit(inheritable_thread_target(spark)(analyse_month), month): month
            for month in ready_months
        }
        while future_to_month:
            completed = wait(future_to_month, return_when=FIRST_COMPLETED).done
            errors = {
                future_to_month.pop(future): future.exception() for future in completed
            }
            run_log.record_months(
                [month for month in errors if not errors[month]], arrivals
            )
            for month in filter(errors.get, errors):
                errors[month].add_note(f"while analysing the slice of {month}")
                failures.append(errors[month])
    if failures:
        raise ExceptionGroup(
            f"The analysis failed on {len(failures)} of {len(ready_months)} slices",
            failures,
        )

    if not any(
        name.startswith(SLICE_COLUMN) for name in storage.list_folder(spark, output)
    ):
        return (
            analysis(manifest.read([]), now.date().replace(day=1))
            .limit(0)
            .selectExpr(f"date(NULL) AS {SLICE_COLUMN}", "*")
        )
    results_df = spark.read.parquet(output)
    return results_df.select(SLICE_COLUMN, *results_df.drop(SLICE_COLUMN).columns)
