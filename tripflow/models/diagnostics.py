"""In-sample goodness of fit and term significance for least squares. Each diagnostic scans the table once."""

from itertools import combinations
from math import sqrt

import numpy as np
from pyspark.sql import DataFrame

from tripflow.models.cells import (
    compute_cell_moments,
    collect_cells,
    collect_fit,
    collect_moments,
    collect_counts_and_cells,
)
from tripflow.models.least_squares import Moments, restrict_to_predictors
from tripflow.models.linear import term_name
from tripflow.models.solvers import solve_cells, compute_subset_rmse
from tripflow.operators.cleaning import is_clean, is_usable, filter_usable_rows
from tripflow.plans import Formula, Recipe
from tripflow.sources.columnar import create_local_df

_TIE_TOLERANCE = 1e-12


def fit_summary(table: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row with the read, clean and used row counts and the standard goodness-of-fit metrics.

    A metric is null if its denominator is zero.
    """
    formula = recipe.formula
    conditions = [is_clean(recipe.ranges), "true"]
    (n_incomplete, n_rejected), cells = collect_counts_and_cells(
        table, formula, is_usable(table, recipe), conditions
    )
    fit = solve_cells(cells, formula)
    moments = Moments.pooled(restrict_to_predictors(cells, formula, ()), formula)
    n_used = round(fit.rows[0])
    rank = int(fit.independent.sum())
    residual_ss = float(fit.squared_error[0])
    total_ss = float(moments.denoised_scatter()[0, -1, -1])
    error_variance = _safe_divide(residual_ss, n_used - rank)
    metrics = (
        *(n_used + n_incomplete + n_rejected, n_used + n_incomplete, n_used, rank),
        _safe_sqrt(_safe_divide(residual_ss, n_used)),
        _safe_sqrt(error_variance),
        _one_minus(_safe_divide(residual_ss, total_ss)),
        _one_minus(_safe_divide(error_variance, _safe_divide(total_ss, n_used - 1))),
        _safe_divide(_safe_divide(total_ss - residual_ss, rank - 1), error_variance),
    )
    schema = """rows_read bigint, rows_clean bigint, rows_used bigint, model_rank int, rmse double,
                residual_std_error double, r_squared double, adjusted_r_squared double, f_statistic double"""
    return create_local_df(table.sparkSession, [metrics], schema)


def coefficient_errors(table: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each coefficient with its OLS standard error and t value, both null for a linearly dependent term.

    Standard errors need a dense inverse, so the term count excluding the highest-cardinality predictor must be within
    `max_terms`.
    """
    fit = collect_fit(
        compute_cell_moments(filter_usable_rows(table, recipe), recipe.formula),
        recipe.formula,
    )
    if np.isnan(fit.unit_variance).all():
        raise ValueError(
            f"Standard errors of {recipe.formula} need a larger max_terms, as two predictors are wide"
        )
    error_variance = _safe_divide(
        fit.squared_error[0], fit.rows[0] - fit.independent.sum()
    )
    rows = []
    for k in np.flatnonzero(~fit.baseline[0] & (fit.rows[0] > 0)):
        estimable = fit.independent[0, k] and error_variance is not None
        stderr = sqrt(error_variance * fit.unit_variance[0, k]) if estimable else None
        rows.append(
            (
                term_name(*fit.terms[k]),
                fit.estimate[0, k],
                stderr,
                _safe_divide(fit.estimate[0, k], stderr),
            )
        )
    return create_local_df(
        table.sparkSession,
        rows,
        "term string, estimate double, std_error double, t_value double",
    )


def compute_correlations(table: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute pairwise sample covariance and Pearson correlation across the label and the numeric predictors."""
    formula = Formula(recipe.formula.label, recipe.formula.numeric)
    moments = collect_moments(
        compute_cell_moments(filter_usable_rows(table, recipe), formula), formula
    )
    n_used = round(moments.rows[0])
    scatter = moments.denoised_scatter()[0]
    column_index = {name: index for index, name in enumerate(formula.columns, start=1)}
    rows = []
    for a, b in combinations(sorted(column_index), 2):
        i, j = column_index[a], column_index[b]
        correlation = _safe_divide(scatter[i, j], sqrt(scatter[i, i] * scatter[j, j]))
        clipped = None if correlation is None else min(max(correlation, -1.0), 1.0)
        rows.append(
            (a, b, n_used, _safe_divide(scatter[i, j], max(n_used - 1, 0)), clipped)
        )
    schema = "column_a string, column_b string, rows_used bigint, covariance double, correlation double"
    return create_local_df(table.sparkSession, rows, schema)


def forward_selection(table: DataFrame, recipe: Recipe) -> DataFrame:
    """Greedily add the predictor that reduces RMSE most at each step, breaking ties by formula order.

    A categorical predictor is added with all its levels. All candidate fits reuse the same cells.
    """
    cells = collect_cells(
        compute_cell_moments(filter_usable_rows(table, recipe), recipe.formula),
        recipe.formula,
    )
    selected, steps, rmse = [], [], np.inf
    remaining = list(recipe.formula.predictors) if cells.num_rows else []
    while remaining:
        candidate_rmse = compute_subset_rmse(
            cells, recipe.formula, [(*selected, candidate) for candidate in remaining]
        )
        best_index = int(
            np.argmax(candidate_rmse <= candidate_rmse.min() * (1 + _TIE_TOLERANCE))
        )
        rmse = min(rmse, candidate_rmse[best_index])
        selected.append(remaining.pop(best_index))
        steps.append((len(steps) + 1, selected[-1], rmse))
    return create_local_df(
        table.sparkSession, steps, "step int, predictor string, rmse double"
    )


def _safe_divide(numerator: float | None, denominator: float | None) -> float | None:
    return (
        None if numerator is None or not denominator else float(numerator / denominator)
    )


def _safe_sqrt(value: float | None) -> float | None:
    return None if value is None else sqrt(value)


def _one_minus(ratio: float | None) -> float | None:
    return None if ratio is None else 1 - ratio
