"""Tests for fitting models with two high-cardinality categorical predictors. All rides are synthetic."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.test_wide_factors import RECIPE
from tripflow.models import solvers
from tripflow.models.linear import explode_coefficients, fit_linear
from tripflow.models.refits import fit_per_group
from tripflow.models.scoring import score


def make_collinear_rides(seed: int) -> pd.DataFrame:
    """Generate rides whose vendor and payment levels fall into up to three disconnected groups.

    Every other predictor is either independent or a function of one or both factors.
    """
    rng = np.random.default_rng(seed)
    num_rows = (90, 30, 12, 2)[seed % 4]
    group = rng.integers(1 + seed % 3, size=num_rows)
    vendor, payment = (
        rng.permutation(12)[group * 4 + rng.integers(4, size=num_rows)]
        for _ in range(2)
    )

    def make_predictor(num_values: int) -> np.ndarray:
        by_vendor, by_payment = (
            rng.integers(num_values, size=12)[level] for level in (vendor, payment)
        )
        return (
            rng.integers(num_values, size=num_rows),
            by_vendor,
            by_payment,
            by_vendor + by_payment,
        )[rng.integers(4)]

    return pd.DataFrame(
        {
            "medallion": f"C{seed}",
            "fare_amount": make_predictor(90) / 10 + 1000,
            "vendor_id": [f"V{level:02d}" for level in vendor],
            "pickup_week": make_predictor(2) + 7.0,
            "payment_type": [f"P{level:02d}" for level in payment],
            "trip_distance": make_predictor(50) / 7,
            "pickup_hour": make_predictor(3) * 1.0,
            "tip_amount": rng.normal(size=num_rows) + vendor % 5 - payment % 3,
        }
    )


@pytest.mark.parametrize(
    "narrow", [(), ("pickup_hour",), ("pickup_week", "pickup_hour")]
)
def test_sparse_solver_zeroes_collinear_terms_in_formula_order(
    spark, monkeypatch, narrow
):
    monkeypatch.setattr(solvers, "_DENSE_TERMS", 0)
    monkeypatch.setattr(solvers, "_is_crossed", lambda *_: True)
    recipe = replace(
        RECIPE,
        formula=replace(RECIPE.formula, categorical=(*RECIPE.formula.factors, *narrow)),
    )
    cab_pdfs = [make_collinear_rides(seed) for seed in range(120)]
    fits_df = fit_per_group(
        spark.createDataFrame(pd.concat(cab_pdfs)), recipe, ["medallion"]
    )
    expected = [
        (pdf.medallion[0], *term)
        for pdf in cab_pdfs
        for term in brute_force.terms(pdf, recipe.formula)
    ]
    assert_same_rows(
        explode_coefficients(fits_df, ["medallion"]), expected, rel=1e-6, abs=1e-7
    )


@pytest.mark.parametrize(
    ("levels", "reach"), [(20_000, 20_000), (4_500, 2)], ids=["mixed", "one long chain"]
)
def test_recovers_true_coefficients_of_high_cardinality_factors(spark, levels, reach):
    rng = np.random.default_rng(1)
    num_rows = 4 * levels
    vendor, ride_index = np.divmod(np.arange(num_rows), 4)
    payment = np.where(
        ride_index < 2,
        np.minimum(vendor + ride_index, levels - 1),
        abs(vendor - rng.integers(reach, size=num_rows)),
    )
    vendor_effects, payment_effects = rng.normal(size=(2, levels)) * (
        np.arange(levels) > 0
    )
    pdf = pd.DataFrame(
        {
            "fare_amount": rng.uniform(3, 60, num_rows),
            "vendor_id": [f"V{level:05d}" for level in vendor],
            "pickup_week": 7.0,
            "payment_type": [f"P{level:05d}" for level in payment],
            "trip_distance": vendor % 7 + payment % 5 / 3,
            "pickup_hour": rng.integers(24, size=num_rows) * 1.0,
        }
    )
    pdf["tip_amount"] = (
        2
        + pdf.fare_amount / 8
        - pdf.pickup_hour / 50
        + vendor_effects[vendor]
        + payment_effects[payment]
    )
    true_coefs = {"intercept": 2.0, "fare_amount": 1 / 8, "pickup_hour": -1 / 50}
    for prefix, effects in (
        ("vendor_id=V", vendor_effects),
        ("payment_type=P", payment_effects),
    ):
        true_coefs |= {
            f"{prefix}{level:05d}": float(effects[level]) for level in range(1, levels)
        }
    expected = [
        *((*term, False) for term in true_coefs.items()),
        ("pickup_week", 0.0, True),
        ("trip_distance", 0.0, True),
    ]

    df = spark.createDataFrame(pdf)
    model = fit_linear(df, RECIPE)
    assert_same_rows(
        [(term.name, term.estimate, term.aliased) for term in model.coefficients()],
        expected,
        abs=1e-7,
    )
    predictions = score(df, model, unseen="error").toArrow()["prediction"].to_numpy()
    assert np.allclose(predictions, pdf.tip_amount, atol=1e-7)
