"""Time slicing of tables and detection of the monthly slices still pending for a recurring job."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import accumulate
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import clock
from tripflow.functions.values import all_of, any_of
from tripflow.operators.joining import timestamp_sql
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import (
    UNBOUNDED_PERIOD,
    SLICE_COLUMN,
    ArrivalStats,
    Period,
    month_end,
    month_start,
)


def with_month_start(df: DataFrame, time_column: str) -> DataFrame:
    """Add `slice_start`, which is `time_column` truncated to the month, or null for an invalid timestamp."""
    return df.withColumn(
        SLICE_COLUMN, F.expr(clock.month_of(timestamp_sql(df, time_column)))
    )


def count_by_slice(
    df: DataFrame,
    time_column: str,
    grains: Sequence[str] = clock.GRAINS,
    period: Period = UNBOUNDED_PERIOD,
) -> DataFrame:
    """Count rows per hour, day or month, flagging slices that overlap the period as `active`.

    Rows with an invalid timestamp form one inactive slice per grain, with null bounds. The input is scanned once to
    compute hourly counts, which are then rolled up to coarser grains.
    """
    parsed_df = df.selectExpr(f"{timestamp_sql(df, time_column)} AS time")
    hourly_df = parsed_df.groupBy(
        F.expr(f"{clock.slice_start('time', 'hour')} AS hour")
    ).count()
    start_exprs = {grain: clock.slice_start("hour", grain) for grain in grains}
    slices_sql = ", ".join(
        f"struct('{grain}', {start}, {clock.slice_end(start, grain)})"
        for grain, start in start_exprs.items()
    )
    group_columns = ["grain", "slice_start", "slice_end"]
    counts_df = hourly_df.selectExpr(
        f"inline(array({slices_sql})) AS ({', '.join(group_columns)})", "`count`"
    )
    is_active = all_of(
        ["slice_start IS NOT NULL", period.overlaps("slice_start", "slice_end")]
    )
    return (
        counts_df.groupBy(*group_columns)
        .agg(F.sum("count").alias("rows"))
        .withColumn("active", F.expr(is_active))
    )


def accumulate_arrivals(
    arrivals: Mapping[date, ArrivalStats],
) -> dict[date, ArrivalStats]:
    """Return cumulative row counts per month, for jobs whose slices also depend on all earlier months."""
    months = sorted(arrivals)
    running_totals = accumulate(
        (arrivals[month].rows for month in months),
        lambda acc, counts: tuple(map(add, acc, counts)),
    )
    return {
        month: ArrivalStats(arrivals[month].latest, counts)
        for month, counts in zip(months, running_totals)
    }


def find_pending_months(
    arrivals: Mapping[date, ArrivalStats],
    watermarks: Mapping[date, datetime],
    period: Period = UNBOUNDED_PERIOD,
) -> list[date]:
    """Return the period's months that have no completed run or have new rows since their last run, oldest first."""
    return sorted(
        month
        for month, stats in arrivals.items()
        if period.overlaps_month(month)
        and (month not in watermarks or stats.latest > watermarks[month])
    )


def split_into_passes[Slice](
    slices: Sequence[Slice], slices_per_pass: int | None
) -> list[list[Slice]]:
    """Batch slices into passes. A single pass scans the input once; multiple passes lose less work if interrupted."""
    batch_size = slices_per_pass or max(len(slices), 1)
    return [
        list(slices[start : start + batch_size])
        for start in range(0, len(slices), batch_size)
    ]


def arrived_in(months: Sequence[date]) -> str:
    """Return a SQL predicate for rows that arrived in these months. Plain comparisons allow row group pruning."""
    return any_of(
        f"({ARRIVED_AT} >= {clock.timestamp_literal(month_start(month))} AND {arrived_by_end_of(month)})"
        for month in months
    )


def arrived_by_end_of(month: date) -> str:
    return f"{ARRIVED_AT} < {clock.timestamp_literal(month_end(month))}"


def case_by_month(exprs_by_month: Mapping[date, str]) -> str:
    """Return SQL that looks up the expression for the row's `slice_start`, or null if the month is not listed."""
    map_entries = ", ".join(
        f"DATE '{month}', {expr}" for month, expr in exprs_by_month.items()
    )
    return (
        f"try_element_at(map({map_entries}), {SLICE_COLUMN})" if map_entries else "NULL"
    )
