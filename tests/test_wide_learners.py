"""Tests for ridge, Huber and sampled fits and diagnostics with high-cardinality factors. All rides are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tests.test_crossed_factors import make_collinear_rides
from tests.test_wide_factors import PREDICTORS, RECIPE, make_rides
from tripflow.models import diagnostics, solvers
from tripflow.models.cells import compute_cell_moments, collect_cells
from tripflow.models.linear import LinearModel, fits_to_models, fit_sample
from tripflow.models.normal_equations import solve_ridge
from tripflow.models.robust import fit_huber
from tripflow.models.validation import tune_ridge
from tripflow.plans import Formula

NUM_LEVELS = 4_500
THREE_FACTOR_FORMULA = replace(
    RECIPE.formula, categorical=(*RECIPE.formula.factors, "pickup_hour")
)


@pytest.fixture(scope="module")
def tangled(spark):
    """Return small ride datasets covering every kind of collinearity, each paired with its cell moments."""
    groups = [make_collinear_rides(seed) for seed in range(40)]
    cells = compute_cell_moments(
        spark.createDataFrame(pd.concat(groups)), THREE_FACTOR_FORMULA, ["medallion"]
    )
    cells = collect_cells(cells, THREE_FACTOR_FORMULA, ["medallion"])
    return [
        (group, cells.filter(cells["medallion"].to_numpy() == group.medallion[0]))
        for group in groups
    ]


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    rides_pdf = make_rides(NUM_LEVELS, rows=5 * NUM_LEVELS, seed=0)
    path = tmp_path_factory.mktemp("wide") / "rides.parquet"
    rides_pdf.loc[::97, "tip_amount"] += 30
    rides_pdf.to_parquet(path)
    return rides_pdf, spark.read.parquet(str(path))


def compute_residuals(rides_pdf: pd.DataFrame, model: LinearModel) -> pd.Series:
    numeric_effects = sum(
        model.slope(name) * rides_pdf[name] for name in model.formula.numeric
    )
    factor_effects = sum(
        rides_pdf[name].map(model.effects(name)).fillna(0)
        for name in model.formula.factors
    )
    return rides_pdf.tip_amount - model.intercept - numeric_effects - factor_effects


def test_ridge_matches_augmented_least_squares(tangled):
    penalties = [1e-6, 1e-3, 10.0]
    for rides_pdf, cells in tangled:
        reference = brute_force.fit(rides_pdf, THREE_FACTOR_FORMULA)
        fits = solve_ridge(cells, THREE_FACTOR_FORMULA, penalties)
        design = reference.design(rides_pdf)[:, 1:]
        scale = np.where(np.ptp(design, axis=0) > 0, design.std(axis=0), np.inf)
        targets = np.append(
            rides_pdf.tip_amount - rides_pdf.tip_amount.mean(), np.zeros(len(scale))
        )
        for penalty, model in zip(
            penalties, fits_to_models(fits, THREE_FACTOR_FORMULA)
        ):
            blocks = (design - design.mean(axis=0)) / scale, np.sqrt(
                len(rides_pdf) * penalty
            ) * np.eye(len(scale))
            slopes = np.linalg.lstsq(np.vstack(blocks), targets)[0] / scale
            reference.estimates = np.append(
                rides_pdf.tip_amount.mean() - design.mean(axis=0) @ slopes, slopes
            )
            assert np.allclose(
                [term.estimate for term in model.coefficients()],
                reference.estimates,
                1e-6,
                1e-7,
            )
            assert model.rmse == pytest.approx(reference.rmse(rides_pdf), abs=1e-5)


@pytest.mark.parametrize("crossed", [False, True])
def test_sparse_fits_match_dense_fits_on_predictor_subsets(
    tangled, monkeypatch, crossed
):
    monkeypatch.setattr(solvers, "_DENSE_TERMS", 1 + len(THREE_FACTOR_FORMULA.numeric))
    monkeypatch.setattr(
        solvers,
        "_is_crossed",
        lambda terms, levels, formula: crossed and levels[-2] > 0,
    )
    subsets = [PREDICTORS[start:stop] for stop in range(1, 7) for start in range(stop)]
    formulas = [
        Formula(
            "tip_amount", subset, tuple(set(subset) & set(THREE_FACTOR_FORMULA.factors))
        )
        for subset in subsets
    ]
    for rides_pdf, cells in tangled[:12]:
        expected = [
            brute_force.fit(rides_pdf, formula).rmse(rides_pdf) for formula in formulas
        ]
        assert np.allclose(
            solvers.compute_subset_rmse(cells, THREE_FACTOR_FORMULA, subsets),
            expected,
            1e-7,
            1e-7,
        )


def test_summary_forward_selection_and_full_sample_match_demeaned_regression(wide):
    rides_pdf, df = wide
    encoded = pd.get_dummies(
        rides_pdf.drop(columns=["medallion", "payment_type"]),
        drop_first=True,
        dtype=float,
    )
    demeaned = encoded - encoded.groupby(rides_pdf.payment_type).transform("mean")
    tips = demeaned.pop("tip_amount")
    rmse = np.sqrt(np.linalg.lstsq(demeaned, tips)[1][0] / len(rides_pdf))

    summary = diagnostics.fit_summary(df, RECIPE).first()
    assert (summary.rows_used, summary.model_rank) == (
        len(rides_pdf),
        NUM_LEVELS + demeaned.shape[1],
    )
    assert (summary.rmse, summary.r_squared) == pytest.approx(
        (rmse, 1 - rmse**2 / rides_pdf.tip_amount.var(ddof=0))
    )
    steps = sorted(collect_rows(diagnostics.forward_selection(df, RECIPE)))
    assert steps[0] == (1, "payment_type", pytest.approx(tips.std(ddof=0)))
    assert steps[-1][2] == pytest.approx(rmse)
    assert fit_sample(df, RECIPE, 1.0, seed=1)[0].rmse == pytest.approx(rmse)
    sampled_model, usable_count = fit_sample(
        df, replace(RECIPE, formula=THREE_FACTOR_FORMULA), 0.5, seed=1
    )
    assert usable_count == len(rides_pdf) and sampled_model.rows_used == pytest.approx(
        len(rides_pdf) / 2, rel=0.05
    )


def test_ridge_supports_three_high_cardinality_factors(spark, tmp_path):
    rides_pdf = make_rides(NUM_LEVELS, rows=3 * NUM_LEVELS, seed=0)
    rng = np.random.default_rng(1)
    for name in ("medallion", "vendor_id"):
        rides_pdf[name] = [
            f"{level:05d}" for level in rng.integers(NUM_LEVELS, size=len(rides_pdf))
        ]
    train = rides_pdf[: 2 * NUM_LEVELS]
    test = rides_pdf[2 * NUM_LEVELS :]
    formula = Formula(
        "tip_amount",
        (*PREDICTORS, "medallion"),
        ("vendor_id", "payment_type", "medallion"),
    )
    split_dfs = [spark.createDataFrame(split).coalesce(2) for split in (train, test)]
    (model,) = fits_to_models(
        solve_ridge(
            collect_cells(compute_cell_moments(split_dfs[0], formula), formula),
            formula,
            [0.1],
        ),
        formula,
    )

    # First-order optimality condition: each term's inner product with the residuals equals its penalty gradient.
    residuals = compute_residuals(train, model)
    for name in formula.numeric:
        assert (residuals * train[name]).mean() == pytest.approx(
            0.1 * train[name].var(ddof=0) * model.slope(name), abs=1e-8
        )
    for name in formula.factors:
        frequency = train[name].value_counts(normalize=True).sort_index()
        penalty_gradient = (
            0.1
            * len(train)
            * frequency
            * (1 - frequency)
            * pd.Series(model.effects(name))
        )
        assert np.allclose(
            residuals.groupby(train[name]).sum()[1:], penalty_gradient[1:], atol=1e-8
        )
    rmses = (
        float(np.sqrt((compute_residuals(split, model) ** 2).mean()))
        for split in (train, test)
    )
    assert_same_rows(
        tune_ridge(*split_dfs, replace(RECIPE, formula=formula, dropped=()), [-1]),
        [(-1, *rmses, True)],
    )


def test_high_cardinality_huber_fit_matches_reference_irls_loss(wide):
    rides_pdf, df = wide

    def huber_loss(residuals: np.ndarray) -> float:
        return float(
            np.mean(
                np.where(abs(residuals) <= 1, residuals**2 / 2, abs(residuals) - 0.5)
            )
        )

    design = pd.get_dummies(
        rides_pdf[list(PREDICTORS)].drop(columns="payment_type"),
        drop_first=True,
        dtype=float,
    )
    by_level = np.column_stack([design, rides_pdf.tip_amount]).reshape(
        5, NUM_LEVELS, -1
    )
    weights = np.ones((5, NUM_LEVELS, 1))
    for _ in range(100):
        demeaned = (
            by_level - (weights * by_level).sum(axis=0) / weights.sum(axis=0)
        ).reshape(len(rides_pdf), -1)
        gram = np.einsum("ri,rj->ij", demeaned * weights.reshape(-1, 1), demeaned)
        residuals = demeaned @ np.append(
            -np.linalg.solve(gram[:-1, :-1], gram[:-1, -1]), 1
        )
        weights = 1 / np.maximum(abs(residuals), 1).reshape(weights.shape)

    model, final_loss = fit_huber(df, RECIPE)
    assert final_loss == pytest.approx(huber_loss(compute_residuals(rides_pdf, model)))
    assert final_loss == pytest.approx(huber_loss(residuals), rel=2e-5)
