"""Least-squares algebra on the cells aggregated by Spark, vectorised over a batch of models.

This module is pickled by value for Spark tasks, so its only import from the library is the formula.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.plans.formula import Formula

CELL_ROWS = "cell_rows"
_PANEL_WIDTH = 32

# Rounding tolerances for a linearly dependent term: residual variance relative to the term's variance, and residual
# standard deviation relative to its mean.
VARIANCE_TOLERANCE = 2.0**-41
_MEAN_TOLERANCE = 1e-13

TERM_TYPE = "struct<predictor: string, factor_level: string, estimate: double, aliased: boolean, baseline: boolean>"
FIT_SCHEMA = f"rows_used bigint, rmse double, terms array<{TERM_TYPE}>"
_TERM_ARROW_TYPE = pa.struct(
    {
        "predictor": pa.string(),
        "factor_level": pa.string(),
        "estimate": pa.float64(),
        "aliased": pa.bool_(),
        "baseline": pa.bool_(),
    }
)


def level_columns(formula: Formula) -> list[str]:
    return [f"level_{index}" for index in range(len(formula.factors))]


def mean_columns(formula: Formula) -> list[str]:
    """Return the mean column names: one per numeric predictor, followed by one for the label."""
    return [f"mean_{index}" for index in range(len(formula.numeric) + 1)]


def product_columns(formula: Formula) -> dict[str, tuple[int, int]]:
    """Map each centred cross-product column name to its pair of indices into `mean_columns`."""
    return {
        f"product_{i}_{j}": (i, j)
        for i, j in zip(*np.triu_indices(len(formula.numeric) + 1))
    }


def moment_columns(formula: Formula) -> list[str]:
    return [CELL_ROWS, *mean_columns(formula), *product_columns(formula)]


@dataclass(frozen=True)
class FitBatch:
    """Fit results for a batch of groups. Arrays have one row per model and one column per term."""

    terms: list[tuple[str | None, str | None]]
    rows: np.ndarray
    squared_error: np.ndarray
    estimate: np.ndarray
    unit_variance: np.ndarray
    present: np.ndarray
    baseline: np.ndarray
    independent: np.ndarray

    @property
    def rmse(self) -> np.ndarray:
        return np.sqrt(self.squared_error / np.maximum(self.rows, 1))

    def to_arrow(self) -> pa.Table:
        """Return one row per model in `FIT_SCHEMA`, listing only the terms present in that model's data."""
        model_idx, term_idx = np.nonzero(self.present)
        predictors, levels = (
            pa.array(values, pa.string()).take(term_idx) for values in zip(*self.terms)
        )
        aliased = ~self.independent & ~self.baseline
        terms = pa.StructArray.from_arrays(
            [
                predictors,
                levels,
                self.estimate[model_idx, term_idx],
                aliased[model_idx, term_idx],
                self.baseline[model_idx, term_idx],
            ],
            fields=list(_TERM_ARROW_TYPE),
        )
        offsets = np.concatenate([[0], self.present.sum(axis=1).cumsum()]).astype(
            np.int32
        )
        row_counts = np.rint(self.rows).astype(np.int64)
        return pa.table(
            {
                "rows_used": row_counts,
                "rmse": self.rmse,
                "terms": pa.ListArray.from_arrays(offsets, terms),
            }
        )


class SweepResult(NamedTuple):
    """The swept matrices, the mask of swept terms (`taken`), and the residual sum of squares."""

    swept: np.ndarray
    taken: np.ndarray
    squared_error: np.ndarray


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics per group: the row count, and the means and centred cross products of terms and label.

    A term is a (predictor, level) pair: the intercept has neither and a numeric predictor has no level. Every level
    seen in any group gets a column; baselines are chosen per group when solving. Sums are always centred, so a
    predictor whose spread is tiny relative to its mean keeps its precision regardless of the row count.
    """

    terms: list[tuple[str | None, str | None]]
    rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def from_cells(
        cls, cells: pa.Table, formula: Formula, group_ids: np.ndarray, num_groups: int
    ) -> "Moments":
        terms, term_ids_by_factor = build_term_index(cells, formula)
        if len(terms) > formula.max_terms:
            raise ValueError(
                f"{formula} has {len(terms)} terms, over max_terms; is an identifier used as a category?"
            )
        level_idx = np.flatnonzero([level is not None for _, level in terms])
        numeric_idx = np.setdiff1d(np.arange(1, len(terms) + 1), level_idx)
        counts, means, products = cells_to_arrays(cells, formula)
        # With more than two factors there is one cell table per factor pair, so each row is counted multiple times.
        num_factors = max(len(formula.factors), 2)
        row_copies = num_factors * (num_factors - 1) // 2
        level_copies = num_factors - 1

        def sum_by_group(values: np.ndarray) -> np.ndarray:
            totals = np.zeros((num_groups, values.shape[1]))
            np.add.at(totals, group_ids, values)
            return totals

        row_counts = sum_by_group(counts) / row_copies
        cell_weights = _divide_or_zero(counts, row_copies * row_counts[group_ids])
        centre = 0.0
        deviations = means
        for _ in range(2):
            shift = sum_by_group(cell_weights * deviations)
            centre = centre + shift
            deviations = deviations - shift[group_ids]

        mean = np.zeros((num_groups, len(terms) + 1))
        scatter = np.zeros((num_groups, len(terms) + 1, len(terms) + 1))
        i, j = np.triu_indices(len(numeric_idx))
        centred_products = (
            sum_by_group(products + counts * deviations[:, i] * deviations[:, j])
            / row_copies
        )
        scatter[:, numeric_idx[i], numeric_idx[j]] = centred_products
        for term_ids in term_ids_by_factor:
            has_level = term_ids >= 0
            np.add.at(
                mean, (group_ids[has_level], term_ids[has_level]), counts[has_level, 0]
            )
            np.add.at(
                scatter,
                (group_ids[has_level, None], term_ids[has_level, None], numeric_idx),
                (counts * deviations)[has_level] / level_copies,
            )
        for left_ids, right_ids in combinations(term_ids_by_factor, 2):
            has_both = (left_ids >= 0) & (right_ids >= 0)
            np.add.at(
                scatter,
                (group_ids[has_both], left_ids[has_both], right_ids[has_both]),
                counts[has_both, 0],
            )
        scatter += scatter.swapaxes(1, 2) * ~np.eye(len(terms) + 1, dtype=bool)

        level_counts = mean[:, level_idx] / level_copies
        level_block = np.ix_(range(num_groups), level_idx, level_idx)
        scatter[:, level_idx, level_idx] = level_counts
        scatter[level_block] = _indicator_scatter(
            scatter[level_block], level_counts, row_counts
        )
        mean[:, :1], mean[:, level_idx], mean[:, numeric_idx] = (
            row_counts > 0,
            _divide_or_zero(level_counts, row_counts),
            centre,
        )
        return cls(terms, row_counts[:, 0], mean, scatter)

    @classmethod
    def pooled(cls, cells: pa.Table, formula: Formula) -> "Moments":
        """Compute the moments of all cells as a single group."""
        return cls.from_cells(cells, formula, np.zeros(len(cells), int), 1)

    def take(self, indices: Sequence[int] | slice) -> "Moments":
        return Moments(
            self.terms, self.rows[indices], self.mean[indices], self.scatter[indices]
        )

    def merged(self, other: "Moments") -> "Moments":
        """Merge each group with the corresponding group in `other` (Chan, Golub and LeVeque, 1983)."""
        row_counts = self.rows + other.rows
        delta = other.mean - self.mean
        other_weight = _divide_or_zero(other.rows, row_counts)
        between_scatter = (
            (self.rows * other_weight)[:, None, None]
            * delta[:, :, None]
            * delta[:, None, :]
        )
        return Moments(
            self.terms,
            row_counts,
            self.mean + other_weight[:, None] * delta,
            self.scatter + other.scatter + between_scatter,
        )

    def before_each(self) -> "Moments":
        """Return the cumulative moments of all preceding groups for each group (an exclusive prefix scan)."""
        row_counts, mean, scatter = (
            np.zeros_like(values) for values in (self.rows, self.mean, self.scatter)
        )
        for index in range(1, len(row_counts)):
            prev = slice(index - 1, index)
            total = Moments(
                self.terms, row_counts[prev], mean[prev], scatter[prev]
            ).merged(self.take(prev))
            row_counts[index], mean[index], scatter[index] = (
                total.rows[0],
                total.mean[0],
                total.scatter[0],
            )
        return Moments(self.terms, row_counts, mean, scatter)

    def running_total(self) -> "Moments":
        return self.before_each().merged(self)

    def denoised_scatter(self) -> np.ndarray:
        """Return `scatter` with the entries of numerically constant columns set to exactly zero."""
        has_variance = (
            _batch_diagonal(self.scatter)
            > self.rows[:, None] * (_MEAN_TOLERANCE * self.mean) ** 2
        )
        return self.scatter * (has_variance[:, :, None] & has_variance[:, None, :])

    def sweep(
        self, term_mask: np.ndarray | bool = True, scatter: np.ndarray | None = None
    ) -> SweepResult:
        """Apply the sweep operator (Goodnight, 1979) to the terms in `term_mask`, in order.

        Starts from the residual `scatter` matrices if given. A term is linearly dependent, and gets a zero
        coefficient, when its residual variance after the earlier terms is within rounding error. Centring has already
        swept the intercept. Updates are buffered per panel and applied as one matrix product.
        """
        present, baseline = self.levels_in_use()
        is_candidate = present & ~baseline & term_mask
        swept = (self.scatter if scatter is None else scatter).copy()
        is_swept = np.zeros(self.mean.shape, dtype=bool)

        def exceeds_rounding_error(column: np.ndarray, k: int) -> np.ndarray:
            weights = column * is_swept
            weights[:, k] = 1
            return column[:, k] > self.noise(weights)

        for panel_start in range(1, len(self.terms), _PANEL_WIDTH):
            panel = range(panel_start, min(panel_start + _PANEL_WIDTH, len(self.terms)))
            columns, scaled = np.zeros((2, *self.mean.shape, len(panel)))
            for offset, k in enumerate(panel):
                column = swept[:, :, k] - np.einsum("mip,mp->mi", columns, scaled[:, k])
                is_swept[:, k] = can_pivot = is_candidate[
                    :, k
                ] & exceeds_rounding_error(column, k)
                inverse_pivot = _divide_or_zero(1.0, column[:, k] * can_pivot)
                columns[:, :, offset], scaled[:, :, offset] = (
                    column,
                    column * inverse_pivot[:, None],
                )
                swept[can_pivot, :, k] = swept[can_pivot, k, :] = scaled[
                    can_pivot, :, offset
                ]
                swept[can_pivot, k, k] = -inverse_pivot[can_pivot]
                columns[can_pivot, k] = scaled[can_pivot, k] = 0
            swept -= columns @ scaled.swapaxes(1, 2)
        return SweepResult(
            swept,
            is_swept,
            np.where(
                exceeds_rounding_error(swept[:, :, -1], -1), swept[:, -1, -1], 0.0
            ),
        )

    def solve(self, term_mask: np.ndarray | bool = True) -> FitBatch:
        """Solve least squares using the terms in `term_mask`."""
        (swept, is_swept, squared_error), (present, baseline) = (
            self.sweep(term_mask),
            self.levels_in_use(),
        )
        estimate, unit_variance = np.where(is_swept, swept[:, :, -1], 0.0), np.where(
            is_swept, -_batch_diagonal(swept), 0.0
        )
        means = self.mean * is_swept
        estimate[:, 0] = self.mean[:, -1] - (means * estimate).sum(axis=1)
        unit_variance[:, 0] = _divide_or_zero(1.0, self.rows) - np.einsum(
            "mi,mij,mj->m", means, swept, means
        )
        is_swept[:, 0] = self.rows > 0
        estimate, unit_variance, independent = (
            values[:, :-1] for values in (estimate, unit_variance, is_swept)
        )
        return FitBatch(
            self.terms,
            self.rows,
            squared_error,
            estimate,
            unit_variance,
            present,
            baseline,
            independent,
        )

    def levels_in_use(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-group masks of the terms present and the baselines (each factor's first observed level)."""
        is_level = np.array([level is not None for _, level in self.terms])
        present = ~is_level | (self.mean[:, :-1] > 0)
        baseline = np.zeros_like(present)
        for factor in {
            predictor for predictor, level in self.terms if level is not None
        }:
            factor_mask = np.array([predictor == factor for predictor, _ in self.terms])
            baseline[:, factor_mask] = present[:, factor_mask] & (
                present[:, factor_mask].cumsum(axis=1) == 1
            )
        return present, baseline

    def noise(self, weights: np.ndarray) -> np.ndarray:
        """Estimate the rounding error in the sum of squares of a linear combination of columns.

        The error per row does not grow with the row count.
        """
        deviation_scale = (
            np.abs(weights) * np.sqrt(np.abs(_batch_diagonal(self.scatter)))
        ).sum(axis=1)
        mean_scale = np.abs(weights * self.mean).sum(axis=1)
        centring_error = (
            16 * np.finfo(float).eps * deviation_scale * mean_scale
            + self.rows * (_MEAN_TOLERANCE * mean_scale) ** 2
        )
        return VARIANCE_TOLERANCE * deviation_scale**2 + centring_error


def cells_to_arrays(cells: pa.Table, formula: Formula) -> list[np.ndarray]:
    """Return the row counts, means and cross products, each as a matrix with one row per cell."""
    column_groups = [CELL_ROWS], mean_columns(formula), product_columns(formula)
    return [
        np.column_stack([cells[name].fill_null(0.0).to_numpy() for name in names])
        for names in column_groups
    ]


def restrict_to_predictors(
    cells: pa.Table, formula: Formula, predictors: Collection[str]
) -> pa.Table:
    """Null out all other predictors, so excluded factors have no levels and excluded numeric ones read as zero."""
    excluded_idx = {
        index for index, name in enumerate(formula.numeric) if name not in predictors
    }
    null_columns = {
        level
        for level, name in zip(level_columns(formula), formula.factors)
        if name not in predictors
    }
    null_columns |= {
        mean
        for index, mean in enumerate(mean_columns(formula))
        if index in excluded_idx
    }
    null_columns |= {
        product
        for product, pair in product_columns(formula).items()
        if excluded_idx.intersection(pair)
    }
    columns = zip(cells.column_names, cells.columns)
    return pa.table(
        {
            name: pa.nulls(len(cells), col.type) if name in null_columns else col
            for name, col in columns
        }
    )


def build_term_index(
    cells: pa.Table, formula: Formula
) -> tuple[list, list[np.ndarray]]:
    """Return the terms in formula order and, per factor, each cell's term index (-1 if its level is null)."""
    terms, term_ids_by_factor = [(None, None)], []
    column_by_factor = dict(zip(formula.factors, level_columns(formula)))
    for predictor in formula.predictors:
        if predictor not in column_by_factor:
            terms.append((predictor, None))
            continue
        values = cells[column_by_factor[predictor]]
        levels = values.unique().drop_null().sort()
        term_ids_by_factor.append(
            pc.add(pc.index_in(values, levels), len(terms)).fill_null(-1).to_numpy()
        )
        terms += [(predictor, level_text(level)) for level in levels.to_pylist()]
    return terms, term_ids_by_factor


def level_text(level: str | float) -> str:
    """Format a categorical value for a term name, omitting the decimal point for whole numbers."""
    return (
        str(int(level))
        if isinstance(level, float) and level.is_integer()
        else str(level)
    )


def _indicator_scatter(
    both: np.ndarray, level_counts: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Compute the centred cross products of indicator columns from each level pair's 2x2 contingency table.

    This stays exact when one level accounts for nearly all rows.
    """
    only_first = level_counts[:, :, None] - both
    only_second = level_counts[:, None, :] - both
    neither = rows[:, :, None] - both - only_first - only_second
    return _divide_or_zero(both * neither - only_first * only_second, rows[:, :, None])


def _divide_or_zero(
    numerator: np.ndarray | float, denominator: np.ndarray
) -> np.ndarray:
    """Divide element-wise, returning zero where the denominator is zero."""
    return numerator / np.where(denominator == 0, np.inf, denominator)


def _batch_diagonal(matrices: np.ndarray) -> np.ndarray:
    return matrices.diagonal(axis1=1, axis2=2)
