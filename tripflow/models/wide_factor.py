"""Least squares with one high-cardinality (wide) categorical predictor, solved by block elimination.

Each row has only one level, so that predictor's block of the normal equations is diagonal. Eliminating it leaves the
other terms' cross products centred on the per-level means (Frisch and Waugh, 1933), and each level's effect is then its
mean residual. Time and memory are linear in the number of levels rather than cubic and quadratic.

Linear dependencies are still resolved in formula order. A level is dependent if a linear combination of the terms
preceding the predictor is constant within every level, and this is the last level where it differs from the baseline.
Such a level gets a zero coefficient, which is equivalent to pooling its rows with the baseline's.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa

from tripflow.models.least_squares import (
    FitBatch,
    Moments,
    cells_to_arrays,
    level_columns,
    build_term_index,
)
from tripflow.plans.formula import Formula


class _WideFactorElimination:
    """Splits the cells of one fit into levels of the widest predictor and moments of the other terms and the label."""

    def __init__(self, cells: pa.Table, formula: Formula):
        self.terms, cell_term_indices = build_term_index(cells, formula)
        wide_index = int(
            np.argmax([len(np.unique(indices)) for indices in cell_term_indices])
        )
        self.is_wide = np.array(
            [predictor == formula.factors[wide_index] for predictor, _ in self.terms]
        )
        self.first, self.levels = int(self.is_wide.argmax()), int(self.is_wide.sum())
        if self.levels * (len(self.terms) - self.levels) > formula.max_terms**2:
            raise ValueError(
                f"{formula} has too many terms beside its widest predictor for max_terms"
            )

        column = level_columns(formula)[wide_index]
        narrow_cells = cells.drop_columns(column).append_column(
            column, pa.nulls(len(cells), cells[column].type)
        )
        self.moments = Moments.from_cells(
            narrow_cells, formula, np.zeros(len(cells), int), 1
        )
        self._indicators = np.flatnonzero(
            [level is not None for _, level in self.moments.terms]
        )
        self._numbers = np.setdiff1d(
            np.arange(1, len(self.moments.terms) + 1), self._indicators
        )

        counts, means, products = cells_to_arrays(cells, formula)
        narrow_indices = build_term_index(narrow_cells, formula)[1]
        has_wide = cell_term_indices[wide_index] >= 0
        self._together = np.zeros(self.moments.scatter[0].shape)
        for left, right in combinations(narrow_indices, 2):
            has_both = (left >= 0) & (right >= 0)
            np.add.at(
                self._together, (left[has_both], right[has_both]), counts[has_both, 0]
            )
        # The wide predictor appears in one cell table per other categorical predictor, and each table covers all rows.
        self._copies = max(len(formula.factors) - 1, 1)
        self._level = cell_term_indices[wide_index][has_wide] - self.first
        self._others = [indices[has_wide] for indices in narrow_indices]
        self._counts, self._offsets = (
            counts[has_wide],
            means[has_wide] - self.moments.mean[0, self._numbers],
        )
        self._products = products[has_wide].sum(axis=0)

    def within(
        self, level_to_group: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return row counts, means centred on the overall mean, and within-group scatter for groups of levels."""
        group_ids = level_to_group[self._level]
        numeric = self._numbers
        indicators = self._indicators
        counts = np.bincount(group_ids, self._counts[:, 0]) / self._copies
        sums = np.zeros((len(counts), len(self._together)))
        scatter = self._together.copy()
        np.add.at(
            sums,
            (group_ids[:, None], numeric),
            self._counts * self._offsets / self._copies,
        )
        deviations = self._offsets - (sums[:, numeric] / counts[:, None])[group_ids]
        i, j = np.triu_indices(len(numeric))
        scatter[numeric[i], numeric[j]] = (
            self._products + ((self._counts * deviations).T @ deviations)[i, j]
        )
        scatter[numeric[i], numeric[j]] /= self._copies
        for term_indices in self._others:
            has_level = term_indices >= 0
            np.add.at(
                sums,
                (group_ids[has_level], term_indices[has_level]),
                self._counts[has_level, 0],
            )
            np.add.at(
                scatter,
                (term_indices[has_level, None], numeric),
                (self._counts * deviations)[has_level],
            )
        scatter += scatter.T * ~np.eye(len(scatter), dtype=bool)
        means = sums / counts[:, None]
        scatter[indicators, indicators] = sums[:, indicators].sum(axis=0)
        scatter[np.ix_(indicators, indicators)] -= (
            sums[:, indicators].T @ means[:, indicators]
        )
        means[:, indicators] -= self.moments.mean[0, indicators]
        return counts, means, scatter[None]

    def dependent_levels(self, preceding_terms: np.ndarray) -> np.ndarray:
        """Return a mask of the levels that are collinear with the independent `preceding_terms` and earlier levels."""
        counts, means, scatter = self.within(np.arange(self.levels))
        (swept,), (pivoted,), _ = self.moments.sweep(preceding_terms, scatter)
        constant = np.flatnonzero(preceding_terms & ~pivoted[:-1])
        weights = np.eye(len(pivoted))[constant] - swept[constant] * pivoted
        dependent = np.zeros(self.levels, bool)
        effective_counts = counts * counts[0] / (counts + counts[0])
        while len(weights):
            # Each row of weights is a linear combination that is constant within levels. Eliminate last level first.
            contrasts = (means - means[0]) @ weights.T
            signal_to_noise = (
                contrasts**2 * effective_counts[:, None] / self.moments.noise(weights)
            )
            candidates = np.flatnonzero((signal_to_noise > 1).any(axis=1) & ~dependent)
            if not len(candidates):
                break
            level = candidates[-1]
            pivot = signal_to_noise[candidates[-1]].argmax()
            dependent[level] = True
            weights = np.delete(
                weights
                - np.outer(contrasts[level] / contrasts[level, pivot], weights[pivot]),
                pivot,
                axis=0,
            )
        return dependent

    def in_formula_order(self, narrow: np.ndarray, wide: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [narrow[: self.first], wide, narrow[self.first : len(self.moments.terms)]]
        )[None]


def solve_wide(cells: pa.Table, formula: Formula) -> FitBatch:
    """Fit a single model on all cells by block elimination. The result is equivalent to `Moments.solve`."""
    problem = _WideFactorElimination(cells, formula)
    moments = problem.moments
    precedes_wide = np.arange(len(problem.moments.terms)) < problem.first
    preceding_terms = moments.sweep(precedes_wide).taken[0, :-1]
    is_baseline = np.arange(problem.levels) == 0
    is_estimable = ~is_baseline & ~problem.dependent_levels(preceding_terms)
    level_to_group = np.cumsum(is_estimable) * is_estimable
    counts, means, scatter = problem.within(level_to_group)
    (swept,), (pivoted,), error = moments.sweep(
        preceding_terms | ~precedes_wide, scatter
    )

    estimate = np.where(pivoted, swept[:, -1], 0.0)
    unit_variance = np.where(pivoted, -swept.diagonal(), 0.0)
    baseline_means = moments.mean[0] + means[0]
    contrasts = means - means[0]
    effects = contrasts[:, -1] - contrasts @ estimate
    effect_variance = (
        1 / counts
        + 1 / counts[0]
        - ((contrasts * pivoted) @ swept * (contrasts * pivoted)).sum(axis=1)
    )
    unit_variance[0] = 1 / counts[0] - (baseline_means * pivoted) @ swept @ (
        baseline_means * pivoted
    )
    estimate[0], pivoted[0] = baseline_means[-1] - baseline_means @ estimate, True
    (present,), (baseline,) = moments.levels_in_use()
    return FitBatch(
        problem.terms,
        moments.rows,
        error,
        estimate=problem.in_formula_order(estimate, effects[level_to_group]),
        unit_variance=problem.in_formula_order(
            unit_variance, effect_variance[level_to_group] * is_estimable
        ),
        present=problem.in_formula_order(present, np.ones(problem.levels, bool)),
        baseline=problem.in_formula_order(baseline, is_baseline),
        independent=problem.in_formula_order(pivoted, is_estimable),
    )
