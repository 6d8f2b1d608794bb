"""Test the pipeline stages on a synthetic dataset whose column names, key types and time type differ from the taxi schema."""

from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows
from tripflow.jobs.end_to_end import prepare_train_score
from tripflow.jobs.prepare import prepare
from tripflow.jobs.train import train
from tripflow.models import diagnostics, evaluation
from tripflow.models.linear import explode_coefficients, fit_sample
from tripflow.models.refits import fit_expanding_window
from tripflow.models.robust import fit_huber
from tripflow.models.scoring import score_as_of
from tripflow.models.store import ModelStore
from tripflow.operators.joining import join_feeds
from tripflow.plans import Recipe
from tripflow.sources.formats import CSV, read_feed

# The column names are chosen to expose collisions with a library's internal columns.
PARCELS_RECIPE = Recipe.from_toml("""
    name = "postage"
    left_key = ["salt"]
    right_key = ["parcel no"]
    time_column = "order"
    calendar_prefix = "sent"
    joined_columns = ["salt", "order", "weight", "size", "stage", "position", "sent_weekday", "price"]
    ranges = [{ column = "weight", low = 0, high = 100 }]
    left.name = "parcels"
    left.columns = { salt = "int", order = "date", weight = "double", size = "int" }
    right.name = "bills"
    right.columns = { "parcel no" = "bigint", stage = "string", position = "int", price = "double" }
    formula = { label = "price", predictors = ["weight", "size", "stage", "position"], categorical = ["size", "stage"] }
""")
EXPECTED_COEFFICIENTS = {
    "intercept": 3,
    "weight": 0.5,
    "size=10": 1,
    "stage=b": 2,
    "position": 0,
}


@pytest.fixture
def feeds(tmp_path) -> list[str]:
    parcels = [
        f"{n},2016-0{1 + n % 4}-11,{n % 7 + 1},{(9, 10)[n % 3 == 0]}" for n in range(80)
    ]
    bills = [
        f"{n},{'ab'[n % 5 == 0]},{n % 11},{3.5 + n % 7 / 2 + (n % 3 == 0) + 2 * (n % 5 == 0)}"
        for n in range(80)
    ]
    for name, lines in (("parcels", parcels), ("bills", bills)):
        (tmp_path / f"{name}.csv").write_text("\n".join(["header", *lines]))
    return [f"{tmp_path}/parcels.csv", f"{tmp_path}/bills.csv"]


def estimates(model) -> dict:
    return pytest.approx(
        {term.name: term.estimate for term in model.coefficients()}, abs=1e-9
    )


def test_jobs_support_custom_recipe(spark, tmp_path, feeds):
    assert prepare(spark, *feeds, f"{tmp_path}/joined", PARCELS_RECIPE) == 80
    assert (
        estimates(
            train(spark, f"{tmp_path}/joined", f"{tmp_path}/models", PARCELS_RECIPE)
        )
        == EXPECTED_COEFFICIENTS
    )
    predictions_df = prepare_train_score(
        spark,
        *feeds,
        f"{tmp_path}/m",
        f"{tmp_path}/out",
        datetime(2016, 4, 1),
        PARCELS_RECIPE,
    )
    assert_same_rows(
        predictions_df,
        [
            (n, 3.5 + n % 7 / 2 + (n % 3 == 0) + 2 * (n % 5 == 0))
            for n in range(3, 80, 4)
        ],
    )


def test_models_support_custom_recipe(spark, tmp_path, feeds):
    left_df, right_df = (
        read_feed(spark, path, feed, CSV)
        for path, feed in zip(feeds, (PARCELS_RECIPE.left, PARCELS_RECIPE.right))
    )
    joined_df = join_feeds(left_df, right_df, PARCELS_RECIPE)
    assert (
        estimates(fit_sample(joined_df, PARCELS_RECIPE, 0.9, seed=1)[0])
        == EXPECTED_COEFFICIENTS
    )
    assert estimates(fit_huber(joined_df, PARCELS_RECIPE)[0]) == EXPECTED_COEFFICIENTS
    assert diagnostics.fit_summary(joined_df, PARCELS_RECIPE).first().model_rank == 5

    store = ModelStore(spark, f"{tmp_path}/models", PARCELS_RECIPE)
    store.publish_slices(
        fit_expanding_window(joined_df, PARCELS_RECIPE, "month"), "month"
    )
    assert explode_coefficients(store.slice_fits(), ["slice_start"]).count() == 4 * 5
    scored_df = score_as_of(joined_df, store, "order").filter("model_id IS NOT NULL")
    assert_same_rows(
        scored_df.select("salt", "prediction"),
        joined_df.filter("salt % 4 > 0").select("salt", "price"),
    )
    assert (
        evaluation.compare_versions(store, joined_df, PARCELS_RECIPE)
        .agg({"rmse": "max"})
        .first()[0]
        < 1e-9
    )
    errors_df = evaluation.compute_prediction_errors(
        store.current(), joined_df, PARCELS_RECIPE
    )
    assert (
        evaluation.find_largest_errors(errors_df, "stage", top=1)
        .select("stage")
        .distinct()
        .count()
        == 2
    )
