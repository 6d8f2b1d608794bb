"""The normal equations as a sparse operator, for penalised and reweighted fits with any number of levels.

Levels of the same predictor never co-occur in a row, and levels of different predictors co-occur only if they share a
cell. The cost of multiplying the centred cross products by a vector therefore scales with the number of cells, and
conjugate gradients (Hestenes and Stiefel, 1952) can solve the system without forming the matrix. This requires a unique
solution, so there must be a penalty or the terms must be linearly independent.
"""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa

from tripflow.models.least_squares import (
    VARIANCE_TOLERANCE,
    FitBatch,
    Moments,
    cells_to_arrays,
    restrict_to_predictors,
    build_term_index,
)
from tripflow.plans.formula import Formula

_GRADIENT_TOLERANCE = 1e-14
_MAX_ITERATIONS_PER_TERM = 100


class NormalEquations:
    """Normal equations pooled over all cells of a table.

    Vectors have one entry per term (zero for the intercept), followed by one for the label.
    """

    def __init__(self, cells: pa.Table, formula: Formula):
        self.terms, term_ids_by_factor = build_term_index(cells, formula)
        numeric_moments = Moments.pooled(
            restrict_to_predictors(cells, formula, formula.numeric), formula
        )
        size = len(self.terms) + 1
        self.rows = numeric_moments.rows[0]
        self._numbers = np.flatnonzero(
            [*(level is None for _, level in self.terms), True]
        )[1:]
        self._number_scatter = numeric_moments.denoised_scatter()[0, 1:, 1:]

        counts, means, _ = cells_to_arrays(cells, formula)
        deviations = means - numeric_moments.mean[0, 1:]
        deviations = (deviations - np.average(deviations, 0, counts[:, 0])) * (
            self._number_scatter.diagonal() > 0
        )
        # Correct for overcounting: a factor appears in one cell table per other factor, and each covers every row.
        adjusted_counts = counts / max(len(formula.factors) - 1, 1)
        self._level_rows, self._level_sums = np.zeros(size), np.zeros(
            (size, len(self._numbers))
        )
        self.baseline = np.zeros(size, bool)
        for term_ids in term_ids_by_factor:
            has_level = term_ids >= 0
            np.add.at(
                self._level_rows, term_ids[has_level], adjusted_counts[has_level, 0]
            )
            np.add.at(
                self._level_sums,
                term_ids[has_level],
                (adjusted_counts * deviations)[has_level],
            )
            self.baseline[term_ids[has_level].min()] = True
        self._pairs = []
        for left_ids, right_ids in combinations(term_ids_by_factor, 2):
            has_both = (left_ids >= 0) & (right_ids >= 0)
            self._pairs += [
                (left_ids[has_both], right_ids[has_both], counts[has_both, 0]),
                (right_ids[has_both], left_ids[has_both], counts[has_both, 0]),
            ]

        self.mean = self._level_rows / self.rows
        self.diagonal = self.mean * np.maximum(self.rows - self._level_rows, 0)
        self.mean[self._numbers], self.diagonal[self._numbers] = (
            numeric_moments.mean[0, 1:],
            self._number_scatter.diagonal(),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the centred cross-product matrix by the vector `weights`."""
        products = self._level_rows * (
            weights - (self._level_rows * weights).sum() / self.rows
        )
        products += np.einsum("tn,n->t", self._level_sums, weights[self._numbers])
        for left_ids, right_ids, counts in self._pairs:
            products += np.bincount(left_ids, counts * weights[right_ids], len(weights))
        level_contribution = np.einsum("t,tn->n", weights, self._level_sums)
        products[self._numbers] = (
            self._number_scatter @ weights[self._numbers] + level_contribution
        )
        return products

    def label_products(self) -> np.ndarray:
        return self.times(np.append(np.zeros(len(self.terms)), 1.0))

    def solve(
        self, rhs: np.ndarray, term_mask: np.ndarray, penalty: float = 0.0
    ) -> np.ndarray:
        """Solve for the slopes of the terms in `term_mask`, with each variance scaled by `1 + penalty`."""
        scale = (
            np.where(
                np.append(term_mask, False) & (self.diagonal > 0), self.diagonal, np.inf
            )
            ** -0.5
        )
        slopes = np.zeros(len(scale))
        gradient = scale * rhs
        direction = gradient
        squared_norm = (gradient**2).sum()
        convergence_threshold = _GRADIENT_TOLERANCE**2 * squared_norm
        for _ in range(_MAX_ITERATIONS_PER_TERM * len(scale)):
            if squared_norm <= convergence_threshold:
                return scale * slopes
            gradient_change = (
                scale * self.times(scale * direction) + penalty * direction
            )
            step_size = squared_norm / (direction * gradient_change).sum()
            prev_squared_norm = squared_norm
            slopes = slopes + step_size * direction
            gradient = gradient - step_size * gradient_change
            squared_norm = (gradient**2).sum()
            direction = gradient + squared_norm / prev_squared_norm * direction
        raise ArithmeticError("The normal equations did not converge")

    def squared_error(self, slopes: np.ndarray) -> float:
        """Return the residual sum of squares for `slopes` with the optimal intercept; zero if within rounding error."""
        weights = np.append(slopes[:-1], -1.0)
        error = weights @ self.times(weights)
        deviation_scale = np.abs(weights) @ np.sqrt(self.diagonal)
        return error if error > VARIANCE_TOLERANCE * deviation_scale**2 else 0.0


def solve_ridge(
    cells: pa.Table, formula: Formula, penalties: Sequence[float]
) -> FitBatch:
    """Fit one ridge regression per L2 penalty on the standardised coefficients. `cells` must not be empty."""
    equations = NormalEquations(cells, formula)
    baseline = equations.baseline[:-1]
    rhs = equations.label_products()
    slopes = np.array(
        [equations.solve(rhs, ~baseline, penalty) for penalty in penalties]
    )
    squared_errors = np.array(list(map(equations.squared_error, slopes)))
    estimate = np.column_stack(
        [equations.mean[-1] - slopes @ equations.mean, slopes[:, 1:-1]]
    )
    is_fitted = ~baseline & np.append(True, equations.diagonal[1:-1] > 0)
    term_arrays = (
        np.full(estimate.shape, values)
        for values in (np.nan, True, baseline, is_fitted)
    )
    return FitBatch(
        equations.terms,
        np.full(len(penalties), equations.rows),
        squared_errors,
        estimate,
        *term_arrays
    )
