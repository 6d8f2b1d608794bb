"""Data quality checks for the recurring jobs' assumptions about arrival delays and values computed upstream."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripflow.functions import clock
from tripflow.functions.values import (
    all_of,
    prevent_filter_pushdown,
    double,
    fails,
    is_finite,
    quoted,
)
from tripflow.operators.joining import timestamp_sql
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT


def compute_arrival_delays(
    feeds: Mapping[str, DataFrame], time_column: str
) -> DataFrame:
    """Count each feed's rows by calendar days from event time to arrival, with the cumulative share arrived.

    Use this to decide how long a slice should stay open and how long a streaming join should wait. Rows with an invalid
    timestamp are excluded. The window runs over daily counts, so its size is bounded by the date range.
    """

    def compute_feed_delays(name: str, df: DataFrame) -> DataFrame:
        days = f"datediff({clock.to_date(ARRIVED_AT)}, {clock.to_date(timestamp_sql(df, time_column))})"
        return df.select(
            lit(name).alias("feed"),
            expr(f"{prevent_filter_pushdown(days)} AS delay_days"),
        )

    delays_df = reduce(
        DataFrame.union, (compute_feed_delays(*feed) for feed in feeds.items())
    ).filter("delay_days IS NOT NULL")
    counts = delays_df.groupBy("feed", "delay_days").agg(expr("count(*) AS rows"))
    window = Window.partitionBy("feed")
    return counts.withColumn(
        "share_arrived",
        F.sum("rows").over(window.orderBy("delay_days")) / F.sum("rows").over(window),
    )


def count_calendar_mismatches(
    df: DataFrame, recipe: Recipe, by: Sequence[str]
) -> DataFrame:
    """Count the rows per group whose supplied hour, week or weekday does not match their event time.

    Models use these columns as is, so a source with a different time zone or first day of the week would silently
    skew them. The expected value for an invalid timestamp is null.
    """
    timestamped_df = df.selectExpr(
        "*", f"{timestamp_sql(df, recipe.time_column)} AS _time"
    )
    mismatch_counts = [
        expr(f"count_if(NOT {quoted(column)} <=> {expected}) AS wrong_{part}")
        for column, (part, expected) in zip(
            recipe.calendar_columns, clock.calendar_parts("_time").items()
        )
    ]
    counts = map(expr, ["count(*) AS rows", "count_if(_time IS NULL) AS invalid_time"])
    return timestamped_df.groupBy(*by).agg(*counts, *mismatch_counts)


def count_total_mismatches(
    df: DataFrame,
    total_column: str,
    component_columns: Sequence[str],
    by: Sequence[str],
    tolerance: float = 0.005,
) -> DataFrame:
    """Reconcile totals with their components per group, reporting incomplete rows, mismatches and net difference."""
    all_finite = all_of(
        is_finite(quoted(name)) for name in (total_column, *component_columns)
    )
    difference = f"if({all_finite}, {quoted(total_column)} - ({' + '.join(map(quoted, component_columns))}), NULL)"
    is_mismatch = f"abs({difference}) > {double(tolerance)}"
    return df.groupBy(*by).agg(
        expr("count(*) AS rows"),
        expr(f"count_if({fails(all_finite)}) AS incomplete"),
        expr(f"count_if({is_mismatch}) AS wrong_total"),
        expr(f"sum(if({is_mismatch}, {difference}, 0)) AS unexplained_amount"),
    )
