"""Fit many models in a single pass over the data: per group, per time slice, or over a rolling or expanding window.

Each public function returns one row per fit: its key columns, then `rows_used`, `rmse` and `terms`. Each fit has its
own levels and baselines, exactly as if it had been run independently.
"""

import sys
from collections.abc import Sequence
from datetime import date, datetime

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tripflow.functions import clock
from tripflow.functions.values import prevent_filter_pushdown, quoted
from tripflow.models import crossed_factors, least_squares, solvers, wide_factor
from tripflow.models.cells import compute_cell_moments, merge_cells, to_pairwise_cells
from tripflow.models.least_squares import (
    CELL_ROWS,
    FIT_SCHEMA,
    level_columns,
    mean_columns,
    moment_columns,
    product_columns,
)
from tripflow.operators.cleaning import is_complete, filter_usable_rows
from tripflow.operators.joining import timestamp_sql
from tripflow.plans import Formula, Recipe
from tripflow.plans.period import SLICE_COLUMN, is_in_months, month_start
from tripflow.sources.storage import materialize

# Pickle the solver modules by value so that executors do not need the library installed.
for module in (
    crossed_factors,
    least_squares,
    solvers,
    wide_factor,
    sys.modules[Formula.__module__],
):
    cloudpickle.register_pickle_by_value(module)


def fit_per_group(
    table: DataFrame, recipe: Recipe, key_columns: Sequence[str]
) -> DataFrame:
    """Fit one model per grouping key, excluding rows with a missing key.

    Only pre-aggregated cells are shuffled by key, so a group holding a large share of the rows does not cause skew.
    """
    usable_df = filter_usable_rows(table, recipe).filter(
        is_complete(table, key_columns)
    )
    cells_df = to_pairwise_cells(
        compute_cell_moments(usable_df, recipe.formula, key_columns),
        recipe.formula,
        key_columns,
    )
    return _solve_groups(
        cells_df.repartition(*key_columns), recipe.formula, key_columns
    )


def fit_per_slice(
    table: DataFrame, recipe: Recipe, grain: str, window: int = 1
) -> DataFrame:
    """Fit one model per non-empty hour, day or month, on that slice and the preceding `window - 1` calendar slices."""
    if window < 1:
        raise ValueError(f"The window must cover at least one slice, not {window}")
    formula = recipe.formula
    cells_df = _compute_cells_by_slice(table, recipe, grain)
    if window == 1:
        return _solve_groups(
            cells_df.repartition(SLICE_COLUMN), formula, [SLICE_COLUMN]
        )

    target_slice_sql = (
        f"{SLICE_COLUMN} + age * INTERVAL '1' {grain.upper()} AS {SLICE_COLUMN}"
    )
    exploded_df = cells_df.selectExpr("*", f"explode(sequence(0, {window - 1})) AS age")
    exploded_df = exploded_df.selectExpr(
        target_slice_sql, "age", *level_columns(formula), *moment_columns(formula)
    )
    slice_has_rows = F.min("age").over(Window.partitionBy(SLICE_COLUMN)) == 0
    return _solve_groups(
        exploded_df.withColumn("age", slice_has_rows).filter("age").drop("age"),
        formula,
        [SLICE_COLUMN],
    )


def fit_expanding_window(table: DataFrame, recipe: Recipe, grain: str) -> DataFrame:
    """Fit one model per non-empty hour, day or month, on all rows up to the end of that slice."""
    return solve_expanding_window_cells(
        _compute_cells_by_slice(table, recipe, grain), recipe.formula, grain
    )


def solve_expanding_window_cells(
    cells_df: DataFrame, formula: Formula, grain: str
) -> DataFrame:
    """Solve expanding-window fits from per-slice pairwise cells.

    Months are solved in parallel. Each receives its own cells plus a cumulative total of all earlier months, so neither
    the total work nor any single task grows quadratically with the number of slices.
    """
    cells_df = materialize(
        cells_df.withColumn("month", F.expr(clock.slice_start(SLICE_COLUMN, "month")))
    )
    last_month, max_monthly_cells = (
        cells_df.groupBy("month").count().agg(F.max("month"), F.max("count")).first()
    )
    if max_monthly_cells and max_monthly_cells > formula.max_cells:
        raise ValueError(
            f"{formula} has more cells in one month than max_cells; use a coarser grain"
        )
    if last_month:
        monthly_df = merge_cells(
            cells_df.filter(f"{CELL_ROWS} > 0"), formula, ["month"]
        )
        totals_df = _accumulate_prior_months(monthly_df, formula, last_month).join(
            cells_df.select("month").distinct(), "month", "semi"
        )
        # Timestamp each total just before its month so that it is included in the month's first slice.
        cells_df = cells_df.unionByName(
            totals_df.withColumn(SLICE_COLUMN, F.expr("month - INTERVAL '1' SECOND"))
        )
    fits_df = cells_df.groupBy("month").applyInArrow(
        lambda month_cells: solvers.solve_expanding_window(
            month_cells, SLICE_COLUMN, formula
        ),
        f"{SLICE_COLUMN} timestamp_ntz, {FIT_SCHEMA}",
    )
    return fits_df.filter(f"{SLICE_COLUMN} = {clock.slice_start(SLICE_COLUMN, grain)}")


def fit_on_other_months(
    cells_df: DataFrame, formula: Formula, later_too: bool = False
) -> DataFrame:
    """Fit one model per month on all earlier months, or on all other months if `later_too` is set.

    A prefix scan over each cell's months gives its total before each month, and the same scan on a reversed calendar
    gives its total after. No totals are subtracted, so a dominant month causes no loss of precision, and no task sees
    more than one fit's cells. Months with no training data are omitted.

    `cells_df` must be keyed by the date column `slice_start`. It is read several times, so it should be materialized.
    """
    months = sorted(
        month for (month,) in cells_df.select(SLICE_COLUMN).distinct().collect()
    ) or [date.min]
    cells_df = to_pairwise_cells(cells_df, formula, [SLICE_COLUMN]).withColumn(
        "month", col(SLICE_COLUMN).cast("timestamp_ntz")
    )
    totals_df = _accumulate_prior_months(cells_df, formula, month_start(months[-1]))
    if later_too:
        reversed_month = F.expr(
            "make_timestamp_ntz(10000 - year(month), 13 - month(month), 1, 0, 0, 0)"
        )
        reversed_first_month = datetime(10000 - months[0].year, 13 - months[0].month, 1)
        later_totals_df = _accumulate_prior_months(
            cells_df.withColumn("month", reversed_month), formula, reversed_first_month
        )
        totals_df = totals_df.union(later_totals_df.withColumn("month", reversed_month))
    totals_df = totals_df.withColumn(
        SLICE_COLUMN, F.expr(clock.to_date("month"))
    ).filter(is_in_months(months))
    return _solve_groups(
        totals_df.drop("month").repartition(SLICE_COLUMN), formula, [SLICE_COLUMN]
    )


def _accumulate_prior_months(
    monthly_df: DataFrame, formula: Formula, last_month: datetime
) -> DataFrame:
    """Return each cell's cumulative moments over all earlier months, for every month through `last_month`.

    The input must have one row per `month` and cell.
    """
    levels = level_columns(formula)
    means = mean_columns(formula)
    window_spec = (
        f"{'PARTITION BY ' + ', '.join(levels) if levels else ''} ORDER BY month"
    )

    def running_sum(expr: str) -> str:
        return f"sum({expr}) OVER ({window_spec})"

    monthly_df = monthly_df.selectExpr(
        "*", *(f"first({mean}) OVER ({window_spec}) AS first_{mean}" for mean in means)
    )
    shifts = {
        mean: running_sum(f"{CELL_ROWS} * ({mean} - first_{mean})") for mean in means
    }
    running_means = (
        f"first_{mean} + {shift} / {running_sum(CELL_ROWS)} AS running_{mean}"
        for mean, shift in shifts.items()
    )
    monthly_df = monthly_df.selectExpr(
        "*", f"{running_sum(CELL_ROWS)} AS running_rows", *running_means
    )
    deltas = (
        f"coalesce({mean} - lag(running_{mean}) OVER ({window_spec}), 0) AS gap_{i}"
        for i, mean in enumerate(means)
    )
    weight_sql = f"{CELL_ROWS} * (running_rows - {CELL_ROWS}) / running_rows"
    totals_df = monthly_df.selectExpr(
        "*", f"{weight_sql} AS weight", *deltas
    ).selectExpr(
        *levels,
        f"running_rows AS {CELL_ROWS}",
        *(f"running_{mean} AS {mean}" for mean in means),
        *(
            f"{running_sum(f'{name} + weight * gap_{i} * gap_{j}')} AS {name}"
            for name, (i, j) in product_columns(formula).items()
        ),
        f"{clock.slice_end('month', 'month')} AS first_use",
        f"lead(month, 1, {clock.timestamp_literal(last_month)}) OVER ({window_spec}) AS last_use",
    )
    effective_df = totals_df.filter("first_use <= last_use")
    effective_df = effective_df.withColumn(
        "month", F.expr("explode(sequence(first_use, last_use, INTERVAL '1' MONTH))")
    )
    return effective_df.drop("first_use", "last_use")


def _compute_cells_by_slice(table: DataFrame, recipe: Recipe, grain: str) -> DataFrame:
    """Compute pairwise cells per slice of the recipe's time column, excluding rows without a valid timestamp."""
    time_sql = (
        f"{prevent_filter_pushdown(timestamp_sql(table, recipe.time_column))} AS _time"
    )
    timestamped_df = filter_usable_rows(table, recipe).selectExpr(
        *map(quoted, recipe.formula.columns), time_sql
    )
    sliced_df = timestamped_df.filter("_time IS NOT NULL").withColumn(
        SLICE_COLUMN, F.expr(clock.slice_start("_time", grain))
    )
    cells_df = compute_cell_moments(sliced_df, recipe.formula, [SLICE_COLUMN])
    return to_pairwise_cells(cells_df, recipe.formula, [SLICE_COLUMN])


def _solve_groups(
    cells_df: DataFrame, formula: Formula, key_columns: Sequence[str]
) -> DataFrame:
    """Solve one fit per group, thousands per Arrow batch. The cells must already be partitioned by `key_columns`."""
    key_columns = list(key_columns)
    schema = f"{cells_df.select(*key_columns).schema.toDDL()}, {FIT_SCHEMA}"
    return cells_df.sortWithinPartitions(*key_columns).mapInArrow(
        lambda batches: solvers.solve_groups(batches, key_columns, formula), schema
    )
