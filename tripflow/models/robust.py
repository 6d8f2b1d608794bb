"""A linear fit under the Huber loss, which extreme labels cannot pull far."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripflow.functions.values import double, quoted
from tripflow.models.cells import (
    compute_cell_moments,
    collect_cells,
    compute_weighted_cell_moments,
)
from tripflow.models.least_squares import (
    CELL_ROWS,
    FitBatch,
    Moments,
    product_columns,
    restrict_to_predictors,
)
from tripflow.models.linear import LinearModel, fits_to_models
from tripflow.models.normal_equations import NormalEquations
from tripflow.models.scoring import ModelBank
from tripflow.models.solvers import solve_cells
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Formula, Recipe
from tripflow.sources.storage import spread

_MIN_DAMPING = 0.01


@dataclass(frozen=True)
class _HuberIterate:
    """Coefficients, their loss, and the weighted cells of the rows inside and `_outside` the threshold."""

    fit: FitBatch
    loss: float
    cells: pa.Table
    formula: Formula

    def step(self, damping: float) -> tuple[np.ndarray, float]:
        """A change of the coefficients and the gain it promises. Damping 0 is Newton's step; 1 always gains."""
        curvature = self._equations(damping)
        whole = self._equations(1.0)
        # The label's column holds residuals. Their products with the centred terms are the gradient.
        residual_sum = whole.rows * whole.mean[-1]
        gradient = whole.label_products() + residual_sum * (whole.mean - curvature.mean)
        slopes = curvature.solve(gradient, self.fit.independent[0])
        shift = residual_sum / curvature.rows
        change = np.append(shift - slopes @ curvature.mean, slopes[1:-1])
        return change, float(slopes @ gradient + residual_sum * shift) / 2

    def _equations(self, outside_weight: float) -> NormalEquations:
        weight = pc.if_else(self.cells["_outside"], outside_weight, 1.0)
        cells = self.cells
        for name in (CELL_ROWS, *product_columns(self.formula)):
            cells = cells.drop_columns(name).append_column(
                name, pc.multiply(cells[name], weight)
            )
        return NormalEquations(cells, self.formula)


def fit_huber(
    table: DataFrame,
    recipe: Recipe,
    threshold: float = 1.0,
    tolerance: float = 5e-6,
    max_passes: int = 200,
) -> tuple[LinearModel, float] | None:
    """The model that minimises the mean Huber loss, and that loss; None without usable rows.

    Residuals up to the threshold cost half their square and larger ones grow linearly. Starting from least squares,
    each pass over the rows is one aggregation that yields the loss, its gradient and its curvature. Damped Newton
    steps need a handful of passes, and stop when they promise less than `tolerance` of the loss. They are solved
    sparsely, so the formula may have as many levels as least squares can take.
    """
    formula = recipe.formula
    rows = spread(filter_usable_rows(table, recipe).select(*formula.columns)).persist()
    try:
        cells = collect_cells(compute_cell_moments(rows, formula), formula)
        if not cells.num_rows:
            return None
        start = solve_cells(cells, formula)
        origin = [
            *Moments.pooled(
                restrict_to_predictors(cells, formula, formula.numeric), formula
            ).mean[0, 1:-1],
            0.0,
        ]
        best, damping = (
            _evaluate_huber_loss(rows, formula, start, threshold, origin),
            0.5,
        )
        for _ in range(max_passes):
            if (
                not start.squared_error[0]
                or best.step(_MIN_DAMPING)[1] <= tolerance * best.loss
            ):
                return (
                    replace(fits_to_models(best.fit, formula)[0], rmse=None),
                    best.loss / start.rows[0],
                )
            change, promised = best.step(damping)
            trial = _evaluate_huber_loss(
                rows,
                formula,
                replace(start, estimate=best.fit.estimate + change),
                threshold,
                origin,
            )
            kept_promise = (best.loss - trial.loss) / promised
            if kept_promise > 0:
                best = trial
            if kept_promise > 0.75:
                damping = max(damping / 2, _MIN_DAMPING)
            elif kept_promise < 0.25:
                damping = min(damping * 4, 1.0)
        raise RuntimeError(
            f"The Huber fit of {formula} did not converge in {max_passes} passes"
        )
    finally:
        rows.unpersist()


def _evaluate_huber_loss(
    rows: DataFrame,
    formula: Formula,
    fit: FitBatch,
    threshold: float,
    origin: list[float],
) -> _HuberIterate:
    # A bank keeps the coefficients out of the generated code, so every pass reuses what the first one compiled.
    bank = ModelBank(fits_to_models(fit, formula))
    residual = expr(f"{quoted(formula.label)} - {bank.value()}")
    size = f"abs({quoted(formula.label)})"
    limit = double(threshold)
    weighted = (
        bank.each_row_per_model(rows)
        .withColumn(formula.label, residual)
        .selectExpr(
            "*",
            f"{size} > {limit} AS _outside",
            f"{limit} / greatest({size}, {limit}) AS _weight",
        )
    )
    cells = compute_weighted_cell_moments(
        weighted, formula, ["_outside"], "_weight", origin
    )
    cells = collect_cells(cells, formula, ["_outside"])
    moments = Moments.from_cells(
        restrict_to_predictors(cells, formula, ()),
        formula,
        cells["_outside"].to_numpy().astype(int),
        2,
    )
    inside, outside = (
        moments.scatter[:, -1, -1] + moments.rows * moments.mean[:, -1] ** 2
    )
    rows_outside = fit.rows[0] - moments.rows[0]
    return _HuberIterate(
        fit, inside / 2 + outside - rows_outside * threshold**2 / 2, cells, formula
    )
