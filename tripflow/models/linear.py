"""Linear model representation and ordinary least-squares fitting."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.values import quoted
from tripflow.models.cells import (
    compute_cell_moments,
    collect_fit,
    collect_counts_and_cells,
)
from tripflow.models.least_squares import FitBatch
from tripflow.models.solvers import solve_cells
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Formula, Recipe
from tripflow.sources.columnar import create_local_df

INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = "term string, estimate double, aliased boolean, rows_used bigint"


class Term(NamedTuple):
    """A model coefficient. The intercept has no predictor, and only categorical predictors have levels.

    A `baseline` term is its predictor's first level; it is kept so that scoring can distinguish it from an unseen
    level. An `aliased` term is linearly dependent on earlier terms. Both have an estimate of zero.
    """

    predictor: str | None
    factor_level: str | None
    estimate: float
    aliased: bool = False
    baseline: bool = False

    @property
    def name(self) -> str:
        return term_name(self.predictor, self.factor_level)


@dataclass(frozen=True)
class LinearModel:
    formula: Formula
    terms: tuple[Term, ...]
    rows_used: int | None = None
    rmse: float | None = None

    @property
    def intercept(self) -> float:
        return self.slope(None)

    def slope(self, predictor: str | None) -> float:
        """Return the coefficient of a numeric predictor, or zero if it is not in the model."""
        return sum(
            (term.estimate for term in self.terms if term.predictor == predictor), 0.0
        )

    def effects(self, factor: str) -> dict[str, float]:
        """Map each known level of `factor` to its coefficient."""
        factor_terms = (
            term
            for term in self.terms
            if term.predictor == factor and term.factor_level is not None
        )
        return {term.factor_level: term.estimate for term in factor_terms}

    def coefficients(self) -> list[Term]:
        return [term for term in self.terms if not term.baseline]


def term_name(predictor: str | None, level: str | None) -> str:
    if predictor is None:
        return INTERCEPT
    return predictor if level is None else f"{predictor}={level}"


def fits_to_models(fits: FitBatch, formula: Formula) -> list[LinearModel | None]:
    """Convert each fit to a model, or to None if it used no rows."""
    return [
        row_to_model(row, formula) if row["rows_used"] else None
        for row in fits.to_arrow().to_pylist()
    ]


def row_to_model(row: Mapping, formula: Formula) -> LinearModel:
    """Build a model from one row of a fit results table."""
    return LinearModel(
        formula,
        tuple(Term(**term) for term in row["terms"]),
        row["rows_used"],
        row["rmse"],
    )


def fit_linear(table: DataFrame, recipe: Recipe) -> LinearModel | None:
    """Fit least squares on the table's usable rows in a single pass. Return None if there are no usable rows."""
    return fit_cells(
        compute_cell_moments(filter_usable_rows(table, recipe), recipe.formula),
        recipe.formula,
    )


def fit_cells(cells_df: DataFrame, formula: Formula) -> LinearModel | None:
    return fits_to_models(collect_fit(cells_df, formula), formula)[0]


def fit_sample(
    table: DataFrame, recipe: Recipe, fraction: float, seed: int
) -> tuple[LinearModel | None, int]:
    """Fit on a Bernoulli sample of the usable rows. Return the model and the usable row count before sampling."""
    if not 0 < fraction <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}")
    flagged_df = filter_usable_rows(table, recipe).selectExpr(
        "*", f"rand({int(seed)}L) < {float(fraction)}D AS _drawn"
    )
    (unsampled_count,), cells = collect_counts_and_cells(
        flagged_df, recipe.formula, "_drawn", ["true"]
    )
    fit = solve_cells(cells, recipe.formula)
    return fits_to_models(fit, recipe.formula)[0], unsampled_count + round(fit.rows[0])


def build_coefficient_table(
    spark: SparkSession, model: LinearModel | None
) -> DataFrame:
    """Return one row per non-baseline term in `COEFFICIENT_SCHEMA`, or an empty DataFrame if `model` is None."""
    terms: Iterable[Term] = model.coefficients() if model else ()
    return create_local_df(
        spark,
        [(t.name, t.estimate, t.aliased, model.rows_used) for t in terms],
        COEFFICIENT_SCHEMA,
    )


def explode_coefficients(fits_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Explode each fit into one row per non-baseline term: the key columns followed by `COEFFICIENT_SCHEMA`."""
    key_columns = list(map(quoted, key_columns))
    terms_df = fits_df.selectExpr(*key_columns, "rows_used", "inline(terms)").filter(
        "NOT baseline"
    )
    term_name_sql = (
        f"if(predictor IS NULL, '{INTERCEPT}', concat_ws('=', predictor, factor_level))"
    )
    return terms_df.selectExpr(
        *key_columns, f"{term_name_sql} AS term", "estimate", "aliased", "rows_used"
    )
