"""Least squares with two high-cardinality categorical predictors (two-way fixed effects), such as cabs and drivers.

The levels are the nodes of a bipartite graph whose edges are the observed pairs. Conjugate gradients on that graph
partial both predictors out of every other term and the label, which leaves a small dense problem (Abowd, Creecy and
Kramarz, 2002). Memory grows with the number of pairs instead of with the square of the number of levels.

The solution is not unique. Solutions differ by null vectors, which leave predictions unchanged: raising one
predictor's effects and lowering the other's across a connected component, or offsetting a term against the levels it
is collinear with. A term is linearly dependent on earlier terms if and only if it is the last nonzero entry of a null
vector, so each null vector is used to set that term's coefficient to zero.
"""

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

# Relative tolerances: for the gradient against a column's scale, and for rounding against a null vector's largest entry.
_GRADIENT_TOLERANCE = 1e-15
_SHIFT_TOLERANCE = 1e-7
_MAX_ITERATIONS_PER_LEVEL = 20


class _BipartiteLevelGraph:
    """Co-occurrence graph of two predictors' levels. The second predictor's levels are numbered after the first's."""

    def __init__(self, first: np.ndarray, second: np.ndarray, counts: np.ndarray):
        has_both = (first >= 0) & (second >= 0)
        self._ends = (first[has_both], second[has_both])
        self._counts = counts[has_both]
        self.baselines = [0, int(second[has_both].min())]
        self.in_first = np.arange(second.max() + 1) < self.baselines[1]
        self.rows = self._at_both_ends(self._counts)
        self.part = self._last_connected_levels()

    def sums_of(self, effects: np.ndarray) -> np.ndarray:
        """Sum the predictions of `effects` over each level's rows."""
        return self._at_both_ends(
            self._counts * sum(effects[nodes] for nodes in self._ends)
        )

    def effects_for(self, sums: np.ndarray, scatter: float) -> np.ndarray:
        """Solve for the effects that reproduce the per-level `sums`. `scatter` is the column's sum of squares."""
        effects = np.zeros(len(sums))
        direction = 0.0
        prev_sq_norm = 1.0
        sign = np.where(self.in_first, 1, -1)
        weights = sign * self.rows / np.bincount(self.part, self.rows)[self.part]
        for _ in range(_MAX_ITERATIONS_PER_LEVEL * len(sums)):
            # Both sides of a component cover the same rows, so any difference between their totals is rounding error.
            sums = sums - weights * np.bincount(self.part, sign * sums)[self.part]
            sq_norm = (sums**2 / self.rows).sum()
            if sq_norm <= _GRADIENT_TOLERANCE**2 * scatter:
                return effects
            direction = sums / self.rows + sq_norm / prev_sq_norm * direction
            prev_sq_norm = sq_norm
            direction_sums = self.sums_of(direction)
            step = sq_norm / (direction * direction_sums).sum()
            effects = effects + step * direction
            sums = sums - step * direction_sums
        raise ArithmeticError(
            "The effects of the two widest predictors did not converge"
        )

    def _at_both_ends(self, values: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(nodes, values, len(self.in_first)) for nodes in self._ends
        )

    def _last_connected_levels(self) -> np.ndarray:
        root, (first, second) = np.arange(len(self.rows)), self._ends
        while (root[first] != root[second]).any():
            np.maximum.at(
                root,
                np.minimum(root[first], root[second]),
                np.maximum(root[first], root[second]),
            )
            while (root != root[root]).any():
                root = root[root]
        return root


def solve_crossed(cells: pa.Table, formula: Formula) -> FitBatch:
    """Compute the same estimates as `Moments.solve` on the pooled cells, leaving their variances as NaN."""
    terms, term_indices = build_term_index(cells, formula)
    wide_factors = sorted(
        np.argsort([len(np.unique(term)) for term in term_indices])[-2:]
    )
    narrow_cells = cells
    for name in (level_columns(formula)[index] for index in wide_factors):
        narrow_cells = narrow_cells.drop_columns(name).append_column(
            name, pa.nulls(len(cells), cells[name].type)
        )
    is_wide = np.isin(
        [predictor or "" for predictor, _ in terms],
        [formula.factors[index] for index in wide_factors],
    )
    if is_wide.sum() * (~is_wide).sum() > formula.max_terms**2:
        raise ValueError(
            f"{formula} has too many terms beside its two widest predictors for max_terms"
        )
    moments = Moments.from_cells(narrow_cells, formula, np.zeros(len(cells), int), 1)
    levels = [
        np.append(is_wide.cumsum() - 1, -1)[term_indices[index]]
        for index in wide_factors
    ]
    graph = _BipartiteLevelGraph(*levels, cells_to_arrays(cells, formula)[0][:, 0])

    (scatter,), (candidates,) = moments.denoised_scatter(), moments.sweep().taken
    sums = _level_sums(narrow_cells, formula, moments, levels, graph.rows)
    effects = np.zeros_like(sums)
    residual_sums = sums.copy()
    for column in np.flatnonzero(scatter.diagonal() > 0):
        effects[column] = graph.effects_for(sums[column], scatter[column, column])
        residual_sums[column] -= graph.sums_of(effects[column])
    # The second product cancels first-order error in the effects, leaving only second-order error.
    within_scatter = scatter - sums @ effects.T - effects @ residual_sums.T
    (swept,), (pivoted,), squared_error = moments.sweep(
        candidates[:-1], within_scatter[None]
    )

    targets = [-1, *np.flatnonzero(candidates & ~pivoted)]
    residuals = np.eye(len(pivoted))[targets] - swept[targets] * pivoted
    vectors = np.zeros((len(targets) + 1, len(terms)))
    spread = np.ones(len(terms))
    vectors[:-1, ~is_wide], spread[~is_wide] = -residuals[:, :-1], np.sqrt(
        scatter.diagonal()[:-1] / moments.rows[0]
    )
    vectors[:, is_wide], anchors = _anchor_effects(
        np.vstack([residuals @ effects, graph.in_first]), graph
    )

    present, (baseline, zeroed) = np.ones(len(terms), bool), np.zeros(
        (2, len(terms)), bool
    )
    (present[~is_wide],), (baseline[~is_wide],) = moments.levels_in_use()
    baseline[np.flatnonzero(is_wide)[graph.baselines]] = zeroed[
        np.flatnonzero(is_wide)[anchors]
    ] = True
    zeroed[~is_wide] = ~candidates[:-1]
    estimate, aliased_terms = _zero_aliased_terms(
        vectors[0], vectors[1:], spread, np.argsort(baseline, kind="stable")
    )
    zeroed[aliased_terms] = True

    means = np.zeros(len(terms))
    means[~is_wide], means[is_wide], estimate[zeroed] = (
        moments.mean[0, :-1],
        graph.rows / moments.rows[0],
        0.0,
    )
    estimate[0], zeroed[0] = moments.mean[0, -1] - means @ estimate, False
    term_arrays = estimate, np.full(len(terms), np.nan), present, baseline, ~zeroed
    return FitBatch(
        terms, moments.rows, squared_error, *(values[None] for values in term_arrays)
    )


def _level_sums(
    narrow_cells: pa.Table,
    formula: Formula,
    moments: Moments,
    levels: list[np.ndarray],
    rows: np.ndarray,
) -> np.ndarray:
    """Sum each column of the moments over each level's rows, centered on the overall mean."""
    (counts, means, _), (mean,) = cells_to_arrays(narrow_cells, formula), moments.mean
    indicators = np.flatnonzero([level is not None for _, level in moments.terms])
    numeric = np.setdiff1d(np.arange(1, len(mean)), indicators)
    # Avoid overcounting: a factor appears in one pairwise table per other factor, and each table covers every row.
    offsets = counts * (means - mean[numeric]) / (len(formula.factors) - 1)
    sums = np.zeros((len(mean), len(rows)))
    for level in levels:
        np.add.at(sums, (numeric, level[level >= 0, None]), offsets[level >= 0])
        for term in build_term_index(narrow_cells, formula)[1]:
            has_both = (level >= 0) & (term >= 0)
            np.add.at(sums, (term[has_both], level[has_both]), counts[has_both, 0])
    sums[indicators] -= np.outer(mean[indicators], rows)
    return sums


def _anchor_effects(
    effects: np.ndarray, graph: _BipartiteLevelGraph
) -> tuple[np.ndarray, np.ndarray]:
    """Return effects shifted to zero at each component's anchor (its baseline, else last level), and the anchors."""
    anchor = graph.part.copy()
    for level in graph.baselines:
        anchor[graph.part == graph.part[level]] = level
    return effects - effects[:, anchor] * np.where(
        graph.in_first == graph.in_first[anchor], 1, -1
    ), np.unique(anchor)


def _zero_aliased_terms(
    estimate: np.ndarray,
    null_vectors: np.ndarray,
    spread: np.ndarray,
    order: np.ndarray,
) -> tuple[np.ndarray, list[int]]:
    """Zero one aliased term per null vector, choosing the last in `order`. Return the estimate and those terms."""
    aliased_terms = []
    while len(null_vectors):
        magnitude = np.abs(null_vectors * spread)
        magnitude /= magnitude.max(axis=1, keepdims=True)
        term = order[(magnitude > _SHIFT_TOLERANCE).any(axis=0)[order]][-1]
        pivot = magnitude[:, term].argmax()
        pivot_row = null_vectors[pivot] / null_vectors[pivot, term]
        estimate = estimate - estimate[term] * pivot_row
        null_vectors = np.delete(
            null_vectors - np.outer(null_vectors[:, term], pivot_row), pivot, axis=0
        )
        aliased_terms.append(term)
    return estimate, aliased_terms
