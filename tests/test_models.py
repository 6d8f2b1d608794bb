import shutil
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.support import brute_force
from tests.support.awkward import random_rides
from tests.support.brute_force import make_large_offset_rides, get_slope_terms
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    TABLE_SCHEMAS,
    create_arrow_table,
    append_parquet_file,
    write_model_version,
    create_df,
    make_ride,
)
from tripflow.models import diagnostics
from tripflow.models.classifier import fit_logistic, predict_probability
from tripflow.models.design import design_matrix, get_feature_names
from tripflow.models.evaluation import compare_versions, error_by_model_age
from tripflow.models.forest import (
    ForestSettings,
    fit_forest,
    load_forest,
    publish_forest,
    score_with_forest,
)
from tripflow.models.linear import (
    explode_coefficients,
    build_coefficient_table,
    fit_linear,
    fit_sample,
)
from tripflow.models.refits import fit_per_group, fit_per_slice, fit_expanding_window
from tripflow.models.robust import fit_huber
from tripflow.models.scoring import score, score_as_of
from tripflow.models.store import ModelNotFound, ModelStore
from tripflow.plans import Formula
from tripflow.plans.taxi import TAXI_RECIPE, TAXI_CALENDAR_RECIPE
from tripflow.sources.columnar import overwrite_table

SMALL_RECIPE = replace(
    TAXI_RECIPE,
    ranges=(),
    formula=Formula("tip_amount", ("fare_amount", "vendor_id"), ("vendor_id",)),
)
# tip = 1 + 2 * fare + 3 * [b] - 1 * [c]
EXACT_FIT_ROWS = [
    (0, "a", 1),
    (1, "a", 3),
    (2, "a", 5),
    (0, "b", 4),
    (1, "b", 6),
    (0, "c", 0),
    (2, "c", 4),
]


def create_small_rides_df(spark, rows):
    return create_df(
        spark,
        "train_rides",
        [
            make_ride(fare_amount=fare, vendor_id=vendor, tip_amount=tip)
            for fare, vendor, tip in rows
        ],
    )


def rides_to_pandas(rides: list[dict]):
    return create_arrow_table(rides, TABLE_SCHEMAS["train_rides"]).to_pandas()


def predictions(df, model, **options) -> list:
    return [
        value
        for (value,) in collect_rows(score(df, model, **options).select("prediction"))
    ]


def test_exact_fit_round_trips_through_model_store(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path), SMALL_RECIPE)
    model = fit_linear(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)
    store.publish(model)
    assert store.current() == model
    expected_coefficients = {
        "intercept": 1,
        "fare_amount": 2,
        "vendor_id=b": 3,
        "vendor_id=c": -1,
    }
    assert {term.name: term.estimate for term in model.coefficients()} == pytest.approx(
        expected_coefficients
    )
    assert model.rmse == 0
    df = create_small_rides_df(
        spark,
        [
            (3, "b", 0),
            (0, "c", 0),
            (1, "z", 0),
            (None, "a", 0),
            (1, None, 0),
            (1, "", 0),
        ],
    )
    assert predictions(df, store.current()) == pytest.approx(
        [10, 0, 3, None, None, None]
    )


def test_unseen_level_policies(spark):
    model = fit_linear(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)
    df = create_small_rides_df(spark, [(1, "a", 0), (1, "z", 0), (1, None, 0)])
    assert predictions(df, model, unseen="null") == pytest.approx([3, None, None])
    with pytest.raises(PySparkException, match="vendor_id = 'z'"):
        predictions(df, model, unseen="error")
    assert predictions(
        df.where("vendor_id IS DISTINCT FROM 'z'"), model, unseen="error"
    ) == pytest.approx([3, None])
    with pytest.raises(ValueError, match="policy"):
        score(df, model, unseen="skip")


def test_constant_and_collinear_terms_get_zero_coefficients(spark):
    rides = [
        row
        | {
            "pickup_week": 27.1,
            "trip_time_in_secs": row["trip_distance"] * 60.1,
            "vendor_id": "only",
        }
        for row in random_rides(300, seed=1)
    ]
    model = fit_linear(create_df(spark, "train_rides", rides), TAXI_RECIPE)
    assert {term.name for term in model.terms if term.aliased} == {
        "pickup_week",
        "trip_distance",
    }
    assert_same_rows(
        build_coefficient_table(spark, model),
        brute_force.terms(rides_to_pandas(rides)),
        rel=1e-7,
    )


def test_detects_constant_predictor_in_a_million_rows(spark):
    df = create_small_rides_df(spark, [(0.1, "a", 1)]).selectExpr(
        "*", "explode(sequence(1, 1000000)) AS n"
    )
    model = fit_linear(df.withColumn("tip_amount", df.n % 7 / 10), SMALL_RECIPE)
    assert [term.name for term in model.terms if term.aliased] == ["fare_amount"]


def test_fit_is_independent_of_partitioning(spark):
    rides_df = create_df(spark, "train_rides", random_rides(300, seed=2, dirt=0.02))
    coalesced_model = fit_linear(rides_df.coalesce(1), TAXI_RECIPE)
    repartitioned_model = fit_linear(rides_df.repartition(17), TAXI_RECIPE)
    assert_same_rows(
        build_coefficient_table(spark, coalesced_model),
        build_coefficient_table(spark, repartitioned_model),
    )


def test_near_constant_predictor_is_retained_in_three_million_rows(spark):
    recipe = replace(SMALL_RECIPE, formula=Formula("tip_amount", ("pickup_week",)))
    df = spark.range(3_000_000).selectExpr(
        "if(id = 0, 51D, 52D) AS pickup_week", "if(id = 0, 30D, id % 3) AS tip_amount"
    )
    assert fit_linear(df, recipe).slope("pickup_week") == pytest.approx(-29, abs=1e-5)
    assert collect_rows(diagnostics.compute_correlations(df, recipe))[0][
        -1
    ] == pytest.approx(-0.0205, abs=1e-4)


def test_large_offset_predictor_is_fitted_and_its_duplicate_is_aliased(spark):
    rides, centred_pdf = make_large_offset_rides()
    rides_df = create_df(spark, "train_rides", rides)
    months = centred_pdf.pickup_datetime.str[:7]
    assert_same_rows(
        get_slope_terms(
            build_coefficient_table(spark, fit_linear(rides_df, TAXI_RECIPE))
        ),
        get_slope_terms(brute_force.terms(centred_pdf)),
        rel=1e-5,
        abs=1e-6,
    )
    latest_fit_df = explode_coefficients(
        fit_expanding_window(rides_df, TAXI_RECIPE, "month"), ["slice_start"]
    ).where(f"slice_start = '{months.max()}-01'")
    assert_same_rows(
        get_slope_terms(latest_fit_df.drop("slice_start")),
        get_slope_terms(brute_force.terms(centred_pdf)),
        rel=1e-5,
        abs=1e-6,
    )


def test_all_estimators_handle_high_cardinality_factor(spark):
    df = create_small_rides_df(
        spark,
        [
            (x, f"level {index:04d}", index % 2 + x)
            for index in range(2001)
            for x in (0, 1)
        ],
    )
    model = fit_linear(df, SMALL_RECIPE)
    assert model.effects("vendor_id") == pytest.approx(
        {f"level {index:04d}": index % 2 for index in range(2001)}, abs=1e-8
    )
    matrix_df = design_matrix(df, SMALL_RECIPE).selectExpr(
        "size(features)", "array_position(slice(features, 3, 2000), 1D)"
    )
    assert sorted(set(collect_rows(matrix_df))) == [
        (2002, index) for index in range(2001)
    ]
    assert len(fit_logistic(df, SMALL_RECIPE, max_iterations=2).terms) == 2003
    assert (
        score_with_forest(
            df,
            fit_forest(df, SMALL_RECIPE, ForestSettings(trees=1, max_depth=1)),
            SMALL_RECIPE,
        ).count()
        == 4002
    )


def test_memory_limits_raise_but_exempt_two_highest_cardinality_predictors(spark):
    recipe = replace(
        TAXI_RECIPE,
        formula=replace(TAXI_RECIPE.formula, max_terms=12, max_cells=20, max_levels=5),
    )
    rides = [
        make_ride(
            medallion=cab,
            vendor_id=f"V{n}",
            payment_type=f"P{n * (cab == 'two wide')}",
            pickup_hour=float(n),
        )
        for cab, level_count in (
            ("narrow", 1),
            ("one wide", 14),
            ("two wide", 7),
            ("many cells", 30),
        )
        for n in range(level_count)
    ]
    rides_df = create_df(spark, "train_rides", rides)
    factors = (*recipe.formula.factors, "pickup_hour")
    three_factor_recipe = replace(
        recipe, formula=replace(recipe.formula, categorical=factors, max_cells=3 * 7)
    )
    failing_cases = (
        (fit_linear, three_factor_recipe, "max_terms"),
        (diagnostics.coefficient_errors, recipe, "max_terms"),
        (design_matrix, recipe, "max_levels"),
    )
    for func, oversized_recipe, limit_name in failing_cases:
        with pytest.raises(ValueError, match=limit_name):
            func(rides_df.where("medallion = 'two wide'"), oversized_recipe)
    with pytest.raises(PySparkException, match="'many cells'} has more combinations"):
        fit_per_group(
            rides_df.where("medallion = 'many cells'"), recipe, ["medallion"]
        ).collect()
    fits_df = fit_per_group(
        rides_df.where("medallion != 'many cells'"), recipe, ["medallion"]
    )
    intercepts_df = (
        explode_coefficients(fits_df, ["medallion"])
        .where("term = 'intercept'")
        .select("medallion", "estimate")
    )
    assert_same_rows(
        intercepts_df, [("narrow", 2.0), ("one wide", 2.0), ("two wide", 2.0)]
    )


def test_metrics_are_null_on_division_by_zero(spark):
    one_row_df = create_small_rides_df(spark, EXACT_FIT_ROWS[:1])
    two_row_df = create_small_rides_df(spark, EXACT_FIT_ROWS[:2])
    exact_fit_df = create_small_rides_df(spark, EXACT_FIT_ROWS)
    assert_same_rows(
        diagnostics.fit_summary(one_row_df, SMALL_RECIPE),
        [(1, 1, 1, 1, 0.0, None, None, None, None)],
    )
    assert_same_rows(
        diagnostics.fit_summary(exact_fit_df, SMALL_RECIPE),
        [(7, 7, 7, 4, 0.0, 0.0, 1.0, 1.0, None)],
    )
    assert {
        row[2:]
        for row in collect_rows(
            diagnostics.coefficient_errors(exact_fit_df, SMALL_RECIPE)
        )
    } == {(0.0, None)}
    assert {
        row[2:]
        for row in collect_rows(
            diagnostics.coefficient_errors(two_row_df, SMALL_RECIPE)
        )
    } == {(None, None)}
    constant_fare_df = create_small_rides_df(spark, [(0.1, "a", y) for y in range(9)])
    assert collect_rows(
        diagnostics.compute_correlations(constant_fare_df, SMALL_RECIPE)
    ) == [("fare_amount", "tip_amount", 9, 0.0, None)]


def test_feature_names_are_persisted_with_design_matrix(spark, tmp_path):
    overwrite_table(
        design_matrix(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE),
        str(tmp_path),
    )
    assert get_feature_names(spark.read.parquet(str(tmp_path))) == [
        "intercept",
        "fare_amount",
        "vendor_id=b",
        "vendor_id=c",
    ]


def test_fit_sample_respects_fraction_and_seed(spark):
    rides_df = create_df(spark, "train_rides", random_rides(400, seed=3))
    model, same_seed_model, other_seed_model = (
        fit_sample(rides_df, TAXI_RECIPE, 0.5, seed)[0] for seed in (1, 1, 2)
    )
    assert model.rows_used == same_seed_model.rows_used
    assert (
        model.intercept
        == pytest.approx(same_seed_model.intercept)
        != other_seed_model.intercept
    )
    assert fit_sample(rides_df, TAXI_RECIPE, 1.0, seed=1)[0].rows_used == 400


def test_per_group_fits_handle_multiple_arrow_batches_and_group_specific_levels(
    spark, settings
):
    settings(execution_arrow_maxRecordsPerBatch=7)
    rides = [
        row | {"vendor_id": row["vendor_id"] + row["medallion"]}
        for row in random_rides(500, seed=4)
    ]
    group_cols = ["medallion", "rate_code"]
    coefficients_df = explode_coefficients(
        fit_per_group(create_df(spark, "train_rides", rides), TAXI_RECIPE, group_cols),
        group_cols,
    )
    expected = [
        (*group_key, *term)
        for group_key, group_pdf in rides_to_pandas(rides).groupby(group_cols)
        for term in brute_force.terms(group_pdf)
    ]
    assert_same_rows(coefficients_df, expected, rel=1e-6, abs=1e-8)


def test_many_groups_with_distinct_levels_are_solved_in_chunks(spark):
    rides = [
        make_ride(medallion=f"C{n}", vendor_id=f"V{n}-{k}", tip_amount=n + k)
        for n in range(1500)
        for k in range(2)
    ]
    coefficients_df = explode_coefficients(
        fit_per_group(
            create_df(spark, "train_rides", rides), SMALL_RECIPE, ["medallion"]
        ),
        ["medallion"],
    )
    expected = [
        (f"C{n}", *term)
        for n in range(1500)
        for term in (
            ("intercept", float(n)),
            ("fare_amount", 0.0),
            (f"vendor_id=V{n}-1", 1.0),
        )
    ]
    assert_same_rows(coefficients_df.select("medallion", "term", "estimate"), expected)


@pytest.mark.parametrize(
    "recipe",
    [
        TAXI_CALENDAR_RECIPE,
        replace(TAXI_RECIPE, formula=Formula("tip_amount", ("fare_amount",))),
    ],
    ids=["wide", "narrow"],
)
def test_expanding_and_rolling_window_fits_match_reference_across_missing_month(
    spark, recipe
):
    rides = [
        row
        for row in random_rides(900, seed=5)
        if not row["pickup_datetime"].startswith("2016-02")
    ]
    rides_df = create_df(spark, "train_rides", rides)
    rides_pdf = rides_to_pandas(rides)
    months = (
        rides_pdf.pickup_datetime.str[:7]
        .map(np.datetime64)
        .to_numpy()
        .astype("datetime64[M]")
    )
    expanding_df = fit_expanding_window(rides_df, recipe, "month")
    rolling_df = fit_per_slice(rides_df, recipe, "month", window=2)
    for fits_df, window_months in ((expanding_df, 99), (rolling_df, 2)):
        expected = [
            (month.astype("datetime64[s]").item(), *term)
            for month in np.unique(months)
            for term in brute_force.terms(
                rides_pdf[(months <= month) & (months > month - window_months)],
                recipe.formula,
            )
        ]
        assert_same_rows(
            explode_coefficients(fits_df, ["slice_start"]), expected, rel=1e-6, abs=1e-8
        )


def test_wide_expanding_window_fit_is_solved_in_chunks(spark):
    start = datetime(2016, 1, 1)
    recipe = replace(
        SMALL_RECIPE, formula=Formula("tip_amount", ("vendor_id",), ("vendor_id",))
    )
    rides = [
        make_ride(
            pickup_datetime=str(start + timedelta(hours=n)),
            vendor_id=f"V{n % 150:03d}",
            tip_amount=n,
        )
        for n in range(300)
    ]
    coefficients_df = explode_coefficients(
        fit_expanding_window(create_df(spark, "train_rides", rides), recipe, "hour"),
        ["slice_start"],
    )
    # The intercept is the mean tip of the first vendor (the reference level), whose tips are 0 and then 150.
    expected = [
        (start + timedelta(hours=n), 0.0 if n < 150 else 75.0, n + 1)
        for n in range(300)
    ]
    assert_same_rows(
        coefficients_df.where("term = 'intercept'").select(
            "slice_start", "estimate", "rows_used"
        ),
        expected,
    )


def test_huber_fit_is_robust_to_outlier(spark):
    df = create_small_rides_df(
        spark, [(x % 10, "a", 1 + 2 * (x % 10)) for x in range(200)] + [(9, "a", 1e6)]
    )
    assert fit_huber(df, SMALL_RECIPE)[0].slope("fare_amount") == pytest.approx(
        2, abs=0.1
    )
    assert fit_huber(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)[
        1
    ] == pytest.approx(0)


@pytest.mark.parametrize("tip", [0, 1])
def test_classifier_handles_single_class(spark, tip):
    df = create_small_rides_df(spark, [(x, "a", tip) for x in range(5)])
    assert df.select(predict_probability(df, fit_logistic(df, SMALL_RECIPE))).first()[
        0
    ] == pytest.approx(tip, abs=0.01)


def test_publish_sets_current_version_and_retains_other_versions(spark, tmp_path):
    store = ModelStore(
        spark,
        write_model_version(tmp_path, 40, datetime(2100, 1, 1), 7.0),
        SMALL_RECIPE,
    )
    assert store.current().intercept == 7
    version = store.publish(
        fit_linear(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)
    )
    assert version.model_id == 41 and version.published_at.year < 2100
    assert [
        model.intercept for model in (store.current(), *store.load(store.timeline()))
    ] == pytest.approx([1, 1, 7])


def test_ignores_uncommitted_files_from_interrupted_publish(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"), SMALL_RECIPE)
    model = fit_linear(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)
    ModelStore(spark, str(tmp_path / "elsewhere"), SMALL_RECIPE).publish(model)
    (part_file,) = (tmp_path / "elsewhere").rglob("part-*.parquet")
    uncommitted_dir = (
        tmp_path / "models" / "versions" / "killed" / "_temporary" / "0" / "task_1"
    )
    uncommitted_dir.mkdir(parents=True)
    shutil.copy(part_file, uncommitted_dir)
    assert store.timeline() == []
    store.publish(model)
    assert store.load(store.timeline()) == [model]


def test_missing_model_or_formula_mismatch_raises_with_store_path(spark, tmp_path):
    with pytest.raises(ModelNotFound, match=str(tmp_path)):
        ModelStore(spark, str(tmp_path), TAXI_RECIPE).current()
    ModelStore(spark, str(tmp_path), SMALL_RECIPE).publish(
        fit_linear(create_small_rides_df(spark, EXACT_FIT_ROWS), SMALL_RECIPE)
    )
    with pytest.raises(
        ValueError, match=f"{tmp_path} holds models of tip_amount ~ fare_amount"
    ):
        ModelStore(spark, str(tmp_path), TAXI_RECIPE).current()


def test_score_as_of_uses_version_current_at_row_timestamp(spark, tmp_path):
    for model_id, published_at in (
        (9, "2013-02-01"),
        (4, "2013-04-01 12:00"),
        (5, "2013-04-01 12:00"),
    ):
        write_model_version(
            tmp_path, model_id, datetime.fromisoformat(published_at), model_id / 10
        )
    expected = {
        "2013-01-31 23:59:59": None,
        "2013-02-01 00:00:00": 9,
        "2013-04-01 11:59:59": 9,
        "2013-04-01 12:00:00": 5,
        "2036-01-01 00:00:00": 5,
        "junk": None,
    }
    rides_df = create_df(
        spark,
        "score_rides",
        [make_ride(pickup_datetime=timestamp) for timestamp in expected],
    )
    scored_df = score_as_of(
        rides_df, ModelStore(spark, str(tmp_path), TAXI_RECIPE), "pickup_datetime"
    )
    assert_same_rows(
        scored_df.select("pickup_datetime", "model_id", "prediction"),
        [
            (timestamp, model_id, model_id and model_id / 10)
            for timestamp, model_id in expected.items()
        ],
    )


def test_compares_each_version_with_its_predecessor(spark, tmp_path):
    for index in range(40):
        write_model_version(
            tmp_path,
            100 - index,
            datetime(2016, 1, 1) + timedelta(days=index),
            2.0 + index**2,
        )
    comparison_df = compare_versions(
        ModelStore(spark, str(tmp_path), TAXI_RECIPE),
        create_df(spark, "score_rides", [make_ride()] * 3),
        TAXI_RECIPE,
    )
    expected = [
        ("delivered", 100 - n, 3, float(n**2), float(n**2), 2.0 * n - 1 if n else None)
        for n in range(40)
    ]
    assert_same_rows(comparison_df, expected)


def test_comparison_plan_size_does_not_grow_with_version_count(spark, tmp_path):
    start = datetime(2015, 1, 1)
    rides_df = create_df(spark, "score_rides", [make_ride()])
    plan_sizes = []
    for version_count in (3, 3000):
        hourly_versions = [
            {
                "model_id": n,
                "published_at": start + timedelta(hours=n),
                "intercept": 2.0 + n,
            }
            for n in range(version_count)
        ]
        for table, rows in (("tip_models", hourly_versions), ("tip_model_terms", [])):
            append_parquet_file(tmp_path / str(version_count), table, rows)
        store = ModelStore(spark, str(tmp_path / str(version_count)), TAXI_RECIPE)
        comparison_df, error_by_age_df = compare_versions(
            store, rides_df, TAXI_RECIPE
        ), error_by_model_age(store, rides_df, TAXI_RECIPE)
        assert sorted(collect_rows(comparison_df.select("model_id", "mae"))) == [
            (n, n) for n in range(version_count)
        ]
        assert (
            sum(row.predictions for row in error_by_age_df.collect()) == version_count
        )
        plan_sizes.append(
            sum(
                len(df._jdf.queryExecution().analyzed().toString())
                for df in (comparison_df, error_by_age_df)
            )
        )
    assert plan_sizes[1] < 1.1 * plan_sizes[0]


def test_loads_only_fully_published_forest(spark, tmp_path):
    with pytest.raises(ModelNotFound, match=str(tmp_path)):
        load_forest(spark, str(tmp_path))
    train_df = create_small_rides_df(
        spark, [(x % 2, "ab"[x % 4 // 2], 10 * (x % 4 == 3)) for x in range(200)]
    )
    publish_forest(
        spark,
        fit_forest(train_df, SMALL_RECIPE, ForestSettings(trees=3, feature_share=1.0)),
        str(tmp_path),
    )
    (tmp_path / "00000002" / "model").mkdir(parents=True)
    test_df = create_small_rides_df(
        spark, [(1, "b", 0), (1, "a", 0), (0, "unseen", 0), (None, "a", 0)]
    )
    scored_df = score_with_forest(
        test_df, load_forest(spark, str(tmp_path)), SMALL_RECIPE
    )
    assert_same_rows(
        scored_df.select("vendor_id", "prediction"),
        [("b", 10.0), ("a", 0.0), ("unseen", 0.0)],
    )


@pytest.mark.parametrize("vendors", ["a", "abc"])
def test_forest_fits_with_one_row_per_level(spark, vendors):
    df = create_small_rides_df(spark, [(1, vendor, 2) for vendor in vendors])
    prediction_rows = collect_rows(
        score_with_forest(df, fit_forest(df, SMALL_RECIPE), SMALL_RECIPE).select(
            "prediction"
        )
    )
    assert len(prediction_rows) == len(vendors)
    assert all(0 <= value <= 2 for (value,) in prediction_rows)
