"""Tests for fits with a high-cardinality categorical predictor. All rides are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows, collect_rows
from tripflow.models import diagnostics, solvers
from tripflow.models.linear import explode_coefficients, fit_linear
from tripflow.models.refits import fit_per_group
from tripflow.models.scoring import score
from tripflow.plans import Formula
from tripflow.plans.taxi import TAXI_RECIPE

PREDICTORS = (
    "fare_amount",
    "vendor_id",
    "pickup_week",
    "payment_type",
    "trip_distance",
    "pickup_hour",
)
RECIPE = replace(
    TAXI_RECIPE,
    ranges=(),
    formula=Formula("tip_amount", PREDICTORS, ("vendor_id", "payment_type")),
)


def make_rides(levels: int, rows: int, seed: int) -> pd.DataFrame:
    """Generate rides, using the seed as a bitmask that selects which predictors are determined by payment type."""
    rng = np.random.default_rng(seed)
    level_ids = np.arange(rows) % levels

    def make_column(bit: int, cardinality: int) -> np.ndarray:
        return (
            rng.integers(cardinality, size=levels)[level_ids]
            if seed >> bit & 1
            else rng.integers(cardinality, size=rows)
        )

    return pd.DataFrame(
        {
            "medallion": f"C{seed}",
            "fare_amount": make_column(0, 90) / 10 + 1000,
            "vendor_id": [f"V{vendor}" for vendor in make_column(1, 3)],
            "pickup_week": make_column(2, 2) + 7.0,
            "payment_type": [f"P{level_id:05d}" for level_id in level_ids],
            "trip_distance": make_column(3, 50) / 7,
            "pickup_hour": make_column(4, 4) * 1.0,
            "tip_amount": rng.normal(size=rows) + level_ids % 5,
        }
    )


@pytest.mark.parametrize(
    "factors",
    [("vendor_id", "payment_type"), ("vendor_id", "payment_type", "pickup_hour")],
)
def test_block_elimination_zeroes_dependent_terms_in_formula_order(
    spark, monkeypatch, factors
):
    monkeypatch.setattr(solvers, "_DENSE_TERMS", 0)
    recipe = replace(RECIPE, formula=replace(RECIPE.formula, categorical=factors))
    groups = [
        make_rides(levels=12, rows=(60, 14, 12, 1)[seed // 32], seed=seed)
        for seed in range(100)
    ]
    fits = fit_per_group(
        spark.createDataFrame(pd.concat(groups)), recipe, ["medallion"]
    )
    expected = [
        (group.medallion[0], *term)
        for group in groups
        for term in brute_force.terms(group, recipe.formula)
    ]
    assert_same_rows(
        explode_coefficients(fits, ["medallion"]), expected, rel=1e-6, abs=1e-7
    )


def test_dense_and_sparse_solvers_give_same_standard_errors(spark, monkeypatch):
    df = spark.createDataFrame(make_rides(levels=30, rows=200, seed=0b01010))
    dense_errors = collect_rows(diagnostics.coefficient_errors(df, RECIPE))
    monkeypatch.setattr(solvers, "_DENSE_TERMS", 0)
    assert_same_rows(diagnostics.coefficient_errors(df, RECIPE), dense_errors, rel=1e-7)


@pytest.mark.parametrize("levels", [4_500, 20_000])
def test_high_cardinality_fit_matches_demeaned_regression(spark, levels):
    # Payment type determines both pickup_week, which precedes it in the formula, and trip_distance, which follows it.
    rides_pdf = make_rides(levels, rows=3 * levels, seed=0b01100)
    week = rides_pdf.pickup_week[:levels].to_numpy()
    aliased_level = f"P{np.flatnonzero(week != week[0])[-1]:05d}"
    pooled_levels = rides_pdf.payment_type.replace(aliased_level, "P00000")
    design = rides_pdf[["fare_amount", "vendor_id", "pickup_week", "pickup_hour"]]
    design = pd.get_dummies(design, prefix_sep="=", drop_first=True, dtype=float)
    demeaned = (
        values - values.groupby(pooled_levels).transform("mean")
        for values in (design, rides_pdf.tip_amount)
    )
    slopes = np.linalg.lstsq(*demeaned)[0]
    effects = (rides_pdf.tip_amount - design @ slopes).groupby(pooled_levels).mean()
    expected = {
        f"payment_type={level}": effect - effects.iloc[0]
        for level, effect in effects[1:].items()
    }
    expected |= {"intercept": effects.iloc[0], **dict(zip(design.columns, slopes))}
    aliased = ["trip_distance", f"payment_type={aliased_level}"]
    expected = [
        *((name, float(value), False) for name, value in expected.items()),
        *((n, 0.0, True) for n in aliased),
    ]

    df = spark.createDataFrame(rides_pdf)
    model = fit_linear(df, RECIPE)
    assert_same_rows(
        [(term.name, term.estimate, term.aliased) for term in model.coefficients()],
        expected,
        abs=1e-8,
    )
    per_cab_df = explode_coefficients(
        fit_per_group(df, RECIPE, ["medallion"]), ["medallion"]
    )
    assert_same_rows(
        per_cab_df.select("term", "estimate", "aliased"), expected, abs=1e-8
    )
    predicted = score(df, model, unseen="error").toArrow()["prediction"].to_numpy()
    assert np.allclose(
        predicted, design @ slopes + pooled_levels.map(effects), atol=1e-8
    )
