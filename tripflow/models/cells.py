"""Single-pass aggregation of the sufficient statistics used by every linear fit.

A cell is a combination of categorical values. For each cell, Spark computes the row count, the means of the numeric
predictors and the label, and their centered cross products. This is a regular hash aggregation with partial
aggregation before the shuffle, so a skewed cell or group adds no cost, and the categorical values need not be known
in advance.
"""

from collections.abc import Sequence
from itertools import combinations
from math import comb

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripflow.functions.values import double, quoted
from tripflow.models.least_squares import (
    CELL_ROWS,
    FitBatch,
    Moments,
    level_columns,
    mean_columns,
    moment_columns,
    product_columns,
)
from tripflow.models.solvers import solve_cells
from tripflow.plans import Formula
from tripflow.plans.feed import is_numeric


def compute_cell_moments(
    df: DataFrame, formula: Formula, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-cell moments for each group. Every row must have a label and all predictors."""
    values = _numbers(formula)
    products = [
        f"count(*) * {f'var_pop({values[i]})' if i == j else f'covar_pop({values[i]}, {values[j]})'}"
        for i, j in product_columns(formula).values()
    ]
    return _aggregate_by_cell(
        df,
        formula,
        group_cols,
        ["double(count(*))", *map(_precise_mean_sql, values), *products],
    )


def compute_weighted_cell_moments(
    df: DataFrame,
    formula: Formula,
    group_cols: Sequence[str],
    weight_col: str,
    origin: Sequence[float],
) -> DataFrame:
    """Compute per-cell moments with positive weights. `origin` must be close to the means of the numeric columns."""
    offsets = [
        f"({value} - {double(center)})"
        for value, center in zip(_numbers(formula), origin, strict=True)
    ]
    total_weight = f"sum({quoted(weight_col)})"
    sums = [f"sum({quoted(weight_col)} * {offset})" for offset in offsets]
    means = [
        f"{double(center)} + {offset_sum} / {total_weight}"
        for center, offset_sum in zip(origin, sums)
    ]
    products = [
        f"sum({quoted(weight_col)} * {offsets[i]} * {offsets[j]}) - {sums[i]} * {sums[j]} / {total_weight}"
        for i, j in product_columns(formula).values()
    ]
    return _aggregate_by_cell(
        df, formula, group_cols, [total_weight, *means, *products]
    )


def level_value_sql(df: DataFrame, factor: str) -> str:
    """Return SQL that casts a categorical column to double if numeric, so it sorts by value, or else to string."""
    return f"{level_sql_type(df, factor)}({quoted(factor)})"


def level_sql_type(df: DataFrame, factor: str) -> str:
    return "double" if is_numeric(dict(df.dtypes)[factor]) else "string"


def merge_cells(
    cells: DataFrame, formula: Formula, group_cols: Sequence[str]
) -> DataFrame:
    """Merge cells with the same group and levels, as if their rows had been aggregated together."""
    keys = [*map(quoted, group_cols), *level_columns(formula)]
    means = mean_columns(formula)
    window = f"OVER (PARTITION BY {', '.join(keys)})"
    centers = [
        f"sum({CELL_ROWS} * {mean}) {window} / sum({CELL_ROWS}) {window} AS centre_{mean}"
        for mean in means
    ]
    offsets = [f"({mean} - centre_{mean})" for mean in means]
    count = CELL_ROWS
    aggregates = [
        f"sum({count})",
        *(
            f"max(centre_{mean}) + sum({count} * {offset}) / sum({count})"
            for mean, offset in zip(means, offsets)
        ),
        *(
            f"sum({name} + {count} * {offsets[i]} * {offsets[j]})"
            for name, (i, j) in product_columns(formula).items()
        ),
    ]
    return (
        cells.selectExpr("*", *centers)
        .groupBy(*keys)
        .agg(*_alias_moment_columns(aggregates, formula))
    )


def to_pairwise_cells(
    cells: DataFrame, formula: Formula, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Roll cells up to the solver input format: one table of cells per pair of categorical predictors.

    Five predictors can have as many combinations as there are rows. A linear model only needs products of two terms,
    so the pairwise tables are sufficient, and their size is bounded by the square of the number of terms.
    """
    levels = level_columns(formula)
    if len(levels) <= 2:
        return cells
    pairs = ", ".join(
        f"struct({', '.join(f'if({level in pair}, {level}, NULL) AS {level}' for level in levels)})"
        for pair in combinations(levels, 2)
    )
    exploded_df = cells.selectExpr(
        *map(quoted, group_cols), f"inline(array({pairs}))", *moment_columns(formula)
    )
    return merge_cells(exploded_df, formula, group_cols)


def collect_cells(
    cells: DataFrame, formula: Formula, group_cols: Sequence[str] = ()
) -> pa.Table:
    """Collect pairwise cells to the driver for the solvers. Intended for a small number of groups.

    The formula's `max_cells` applies per group. Per-group counts are computed only if the total exceeds it.
    """
    cells = to_pairwise_cells(cells, formula, group_cols)
    table = cells.limit(formula.max_cells + 1).toArrow()
    if table.num_rows <= formula.max_cells:
        return table
    if (
        cells.groupBy(*group_cols).count().agg(F.max("count")).first()[0]
        > formula.max_cells
    ):
        raise ValueError(
            f"{formula} has more combinations of categorical values than max_cells"
        )
    return cells.toArrow()


def collect_fit(cells: DataFrame, formula: Formula) -> FitBatch:
    """Fit one model to all cells. Unlike `collect_moments`, this supports a high-cardinality predictor."""
    return solve_cells(collect_cells(cells, formula), formula)


def collect_moments(cells: DataFrame, formula: Formula) -> Moments:
    """Collect all cells and pool them into one set of moments."""
    return Moments.pooled(collect_cells(cells, formula), formula)


def collect_counts_and_cells(
    df: DataFrame, formula: Formula, fit_condition: str, count_conditions: Sequence[str]
) -> tuple[list[int], pa.Table]:
    """Return row counts for `count_conditions` and the cells of the rows matching `fit_condition`, in one pass.

    Conditions are SQL strings. Each row is assigned to the first one it matches, starting with `fit_condition`.
    """
    conditions = [fit_condition, *count_conditions]
    stage = f"CASE {' '.join(f'WHEN {condition} THEN {index}' for index, condition in enumerate(conditions))} END"
    staged = df.selectExpr(*map(quoted, formula.columns), f"{stage} AS _stage").filter(
        "_stage IS NOT NULL"
    )
    # Null out rows that are only counted so their values do not become model terms.
    masked = staged.withColumns(
        {
            name: expr(f"if(_stage = 0, {quoted(name)}, NULL)")
            for name in formula.columns
        }
    )
    cells = collect_cells(
        compute_cell_moments(masked, formula, ["_stage"]), formula, ["_stage"]
    )
    fit_cells, *count_groups = (
        cells.filter(pc.field("_stage") == index) for index in range(len(conditions))
    )
    num_tables = max(comb(len(formula.factors), 2), 1)
    return [
        round(pc.sum(group[CELL_ROWS], min_count=0).as_py() / num_tables)
        for group in count_groups
    ], fit_cells


def _numbers(formula: Formula) -> list[str]:
    return [f"double({quoted(name)})" for name in (*formula.numeric, formula.label)]


def _precise_mean_sql(value: str) -> str:
    """Return SQL for a mean that splits each value into its leading 24 bits, which sum exactly, and a remainder."""
    high_bits = f"({value} * {2**29 + 1}D - ({value} * {2**29 + 1}D - {value}))"
    return f"try_divide(sum({high_bits}) + sum({value} - {high_bits}), count(*))"


def _aggregate_by_cell(
    df: DataFrame, formula: Formula, group_cols: Sequence[str], aggregates: list[str]
) -> DataFrame:
    levels = [
        f"{level_value_sql(df, name)} AS {level}"
        for name, level in zip(formula.factors, level_columns(formula))
    ]
    return df.groupBy(*group_cols, *map(expr, levels)).agg(
        *_alias_moment_columns(aggregates, formula)
    )


def _alias_moment_columns(aggregates: list[str], formula: Formula) -> list[Column]:
    return [
        expr(f"{sql} AS {name}")
        for sql, name in zip(aggregates, moment_columns(formula), strict=True)
    ]
