"""Tests for version ID collisions, concurrent publishing, rollbacks and prediction intervals, using synthetic models."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from threading import Barrier
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    append_parquet_file,
    write_model_version,
    create_df,
    make_ride,
)
from tests.test_recurring_jobs import SimulatedFailure, arriving
from tripflow.jobs.intervals import predict_with_ranges
from tripflow.jobs.monthly import score_monthly
from tripflow.jobs.rollback import roll_back_bad_versions
from tripflow.models.evaluation import compare_versions
from tripflow.models.linear import LinearModel, Term
from tripflow.models.scoring import score_as_of
from tripflow.models.store import (
    DELIVERED,
    OWN,
    ModelNotFound,
    ModelStore,
    ModelVersion,
)
from tripflow.operators import order_statistics
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df


def make_model(intercept: float, slope: float) -> LinearModel:
    return LinearModel(
        TAXI_RECIPE.formula,
        (Term(None, None, intercept), Term("fare_amount", None, slope)),
    )


def test_versions_with_same_id_are_distinguished_by_origin(spark, tmp_path):
    store = ModelStore(spark, f"{tmp_path}/m", TAXI_RECIPE)
    published_version = store.publish(make_model(1.0, 0.1))
    write_model_version(
        tmp_path / "m",
        published_version.model_id,
        datetime(2016, 1, 1),
        5.0,
        {"fare_amount": 0.2},
    )
    assert store.current() == make_model(1.0, 0.1)
    assert store.load(store.timeline()) == [make_model(5.0, 0.2), make_model(1.0, 0.1)]

    rides = [make_ride(), make_ride(arrived_at=datetime(2100, 1, 1))]
    rides_df = create_df(spark, "score_rides", rides)
    expected = [(DELIVERED, 1, 7.0), (OWN, 1, 2.0)]
    monthly_df = score_monthly(
        spark,
        append_parquet_file(tmp_path, "score_rides", rides),
        store.folder,
        f"{tmp_path}/out",
    )
    for scored_df in (score_as_of(rides_df, store, "arrived_at"), monthly_df):
        assert_same_rows(scored_df.select("origin", "model_id", "prediction"), expected)
    assert_same_rows(
        compare_versions(store, rides_df, TAXI_RECIPE).select("origin", "mae"),
        [(DELIVERED, 5.0), (OWN, 0.0)],
    )


def test_duplicate_delivered_id_raises_instead_of_summing(spark, tmp_path):
    for day in (1, 2):
        store = ModelStore(
            spark,
            write_model_version(tmp_path, 7, datetime(2016, 1, day), 1.0),
            TAXI_RECIPE,
        )
    with pytest.raises(ValueError, match="delivered version 7 more than once"):
        store.current()
    with pytest.raises(PySparkException, match="delivered 7 is listed more than once"):
        score_as_of(
            create_df(spark, "score_rides", [make_ride()]), store, "arrived_at"
        ).collect()


def test_concurrent_publishers_get_unique_ids(spark, tmp_path, monkeypatch):
    barrier = Barrier(4)
    original_write_note = storage.write_note
    remaining_waits = iter(range(4))

    def write_after_barrier(*args):
        if next(remaining_waits, None) is not None:
            barrier.wait(60)
        original_write_note(*args)

    monkeypatch.setattr(storage, "write_note", write_after_barrier)
    models = [make_model(float(index), index / 10) for index in range(4)]
    with ThreadPoolExecutor(4) as pool:
        versions = list(
            pool.map(
                lambda model: ModelStore(spark, str(tmp_path), TAXI_RECIPE).publish(
                    model
                ),
                models,
            )
        )
    assert len({version.model_id for version in versions}) == 4
    assert ModelStore(spark, str(tmp_path), TAXI_RECIPE).load(versions) == models


def test_rolls_back_one_version_per_day_and_is_idempotent_after_failure(
    spark, tmp_path, monkeypatch
):
    for model_id in range(1, 11):
        models_dir = write_model_version(
            tmp_path / "m", model_id, datetime(2015, 12, model_id), 1.0 + model_id
        )
    rides_path = append_parquet_file(
        tmp_path, "score_rides", [arriving(1, day) for day in range(1, 14)]
    )
    store = ModelStore(spark, models_dir, TAXI_RECIPE)

    def run_rollback(day: int):
        return roll_back_bad_versions(
            spark,
            rides_path,
            models_dir,
            window_days=3,
            min_rows=2,
            now=datetime(2016, 1, day, 12),
        )

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ModelStore, "withdraw", Mock(side_effect=SimulatedFailure))
        run_rollback(3)
    assert store.current_with_id()[0] == 10
    write_model_version(tmp_path / "m", 11, datetime(2016, 1, 12, 23), 2.0)
    expected = [
        (1, 10, 1, False),
        *((day, 12 - day, min(day, 3), True) for day in range(2, 11)),
    ]
    expected += [(11, 1, 3, False), (12, 11, 3, False)]
    for _ in range(2):
        decisions_df = run_rollback(13).select(
            "arrival_day", "model_id", "rows", "rolled_back"
        )
        assert_same_rows(
            decisions_df, [(date(2016, 1, day), *rest) for day, *rest in expected]
        )
    assert [version.model_id for version in store.timeline()] == [1, 11]
    store.withdraw(DELIVERED, 11)
    assert store.current_with_id()[0] == 1
    assert (
        store.load([ModelVersion(datetime(2015, 12, 10), 10, DELIVERED)])[0].intercept
        == 11
    )


def test_order_statistics_are_exact_with_ties_outliers_and_close_values(
    spark, monkeypatch
):
    monkeypatch.setattr(order_statistics, "BINS", 16)
    rng = random.Random(1)
    groups = {
        "close": [1 + rng.random() ** 9 * 1e-9 for _ in range(3000)]
        + [1e300, math.inf],
        "signed": [rng.gauss(-2, 1) for _ in range(500)] + [0.0] * 9,
        "tied": [float(rng.randrange(3)) for _ in range(500)],
        "single": [4.0],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        (None, 1.0),
        ("tied", None),
    ]
    result_df = order_statistics.kth_smallest(
        create_local_df(spark, rows, "group string, value double"), "n * 2 div 3"
    )
    del groups["single"]
    expected = [
        (name, len(values), sorted(values)[len(values) * 2 // 3 - 1])
        for name, values in groups.items()
    ]
    assert_same_rows(result_df, expected, rel=0, abs=0)


def test_prediction_intervals_fall_back_from_segment_to_global_errors_to_null(
    spark, tmp_path
):
    models_dir = write_model_version(tmp_path / "m", 1, datetime(2016, 1, 1), 0.0)
    output_path = f"{tmp_path}/out"
    rides_path = append_parquet_file(
        tmp_path,
        "score_rides",
        [make_ride(payment_type=payment) for payment in ("CARD", "CASH", None)],
    )

    def compute_intervals(holdout_rides: list[dict]) -> list[tuple]:
        intervals_df = predict_with_ranges(
            spark,
            append_parquet_file(tmp_path, "train_rides", holdout_rides),
            rides_path,
            models_dir,
            output_path,
        )
        return collect_rows(
            intervals_df.orderBy("payment_type").select("upper_bound", "held_out_rows")
        )

    assert (
        compute_intervals([make_ride(payment_type="CASH", tip_amount=30.0)] * 8)
        == [(None, 8)] * 3
    )
    assert compute_intervals(
        [make_ride(tip_amount=float(tip)) for tip in range(1, 20)]
    ) == [(None, 27), (18.0, 19), (30.0, 27)]
    with pytest.raises(ModelNotFound, match="absent"):
        predict_with_ranges(
            spark, rides_path, rides_path, f"{tmp_path}/absent", output_path
        )
