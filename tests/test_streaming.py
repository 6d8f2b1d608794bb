"""Tests for streaming jobs across multiple micro-batches, restarts and batch replays."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tests.support import brute_force
from tests.support.awkward import random_rides
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    format_csv_line,
    append_parquet_file,
    write_model_version,
    make_file_lines,
    create_df,
    make_ride,
)
from tripflow.jobs.score import predict_clean_rows
from tripflow.jobs.upsert import get_current_predictions, get_prediction_table
from tripflow.models.linear import build_coefficient_table, fit_linear
from tripflow.models.store import ModelNotFound, ModelStore
from tripflow.operators import skew
from tripflow.operators.joining import join_feeds
from tripflow.plans.taxi import FARES, TAXI_RECIPE, TRIPS
from tripflow.streaming import Pace
from tripflow.streaming.ingest import read_ingested_file_stats, start_ingest
from tripflow.streaming.pace import state_partitions, await_queries
from tripflow.streaming.prepare import start_prepare, read_joined_output
from tripflow.streaming.scoring import (
    read_daily_errors,
    start_error_monitor,
    start_scoring,
    read_streamed_predictions,
)
from tripflow.streaming.training import (
    get_hourly_totals_table,
    start_hourly_slices,
    start_model_refresh,
)
from tripflow.streaming.upsert import start_upsert

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


@pytest.fixture(autouse=True)
def few_state_partitions(settings):
    settings(shuffle_partitions=2)


def delete_last_commit(output_path: str) -> None:
    """Delete the latest checkpoint commit so that the next start replays that batch.

    This simulates a failure between writing a batch and committing it.
    """
    commits_dir = Path(output_path) / "_checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def test_scoring_processes_each_file_exactly_once(spark, tmp_path):
    models_path = write_model_version(
        tmp_path / "m", 1, datetime(2016, 1, 1), 0.5, {"fare_amount": 0.1}
    )
    rides = random_rides(90, seed=1, dirt=0.05)
    output_path = f"{tmp_path}/out"
    append_parquet_file(tmp_path, "score_rides", rides[:30])
    input_path = append_parquet_file(tmp_path, "score_rides", rides[30:60])
    await_queries(
        start_scoring(
            spark, input_path, models_path, output_path, pace=ONE_FILE_PER_BATCH
        )
    )
    delete_last_commit(output_path)
    append_parquet_file(tmp_path, "score_rides", rides[60:])
    os.utime(max(Path(input_path).iterdir()), (0, 1e9))
    model = ModelStore(spark, models_path, TAXI_RECIPE).current()
    expected_df = predict_clean_rows(
        create_df(spark, "score_rides", rides), model, TAXI_RECIPE, keep=["arrived_at"]
    )
    for _ in range(2):
        await_queries(start_scoring(spark, input_path, models_path, output_path))
        assert_same_rows(read_streamed_predictions(spark, output_path), expected_df)


def test_scoring_raises_when_model_is_missing(spark, tmp_path):
    with pytest.raises(ModelNotFound, match=f"{tmp_path}/absent"):
        start_scoring(
            spark,
            append_parquet_file(tmp_path, "score_rides", []),
            f"{tmp_path}/absent",
            f"{tmp_path}/out",
        )


def test_join_retains_rows_for_exactly_31_days_across_restarts(spark, tmp_path):
    # The join window spans the start of daylight saving time in the session time zone.
    start = datetime(2016, 3, 1)
    join_window = timedelta(days=31)
    output_path = f"{tmp_path}/joined"

    def append_and_join(trips: dict[str, datetime], fares: dict[str, datetime]):
        input_paths = [
            append_parquet_file(
                tmp_path,
                table,
                [
                    make_ride(medallion=cab, arrived_at=arrived_at)
                    for cab, arrived_at in arrivals.items()
                ],
            )
            for table, arrivals in (("trips", trips), ("fares", fares))
        ]
        await_queries(start_prepare(spark, *input_paths, output_path))

    append_and_join(
        {"at once": start, "in time": start, "too late": start},
        {"at once": start, "fare first": start},
    )
    append_and_join({"filler": start + join_window}, {"other": start + join_window})
    delete_last_commit(output_path)
    window_end = start + join_window
    append_and_join(
        {"fare first": window_end},
        {"in time": window_end, "too late": window_end + timedelta(seconds=1)},
    )
    append_and_join(
        {"out of order": start}, {"out of order": start + timedelta(days=1)}
    )
    # Files outside the join window are never read again, so corrupting them must have no effect.
    for file in tmp_path.glob("*.parquet/part-*"):
        file.write_bytes(b"damaged")
    append_and_join(
        {"much later": start + 3 * join_window}, {"much later": start + 3 * join_window}
    )
    joined_df = read_joined_output(spark, output_path)
    assert joined_df.dtypes == list(TAXI_RECIPE.joined.columns.items())
    assert_same_rows(
        joined_df.select("medallion"),
        [
            (cab,)
            for cab in (
                "at once",
                "in time",
                "fare first",
                "out of order",
                "much later",
            )
        ],
    )


def test_ingest_stages_valid_rows_and_quarantines_malformed_rows_exactly_once(
    spark, tmp_path
):
    output_path = f"{tmp_path}/staged"
    # "junk" is a synthetic malformed line.
    trip_lines = make_file_lines(
        "trips/a.csv",
        [
            "header",
            format_csv_line(make_ride(), TRIPS),
            "junk",
            format_csv_line(make_ride(), TRIPS),
        ],
    )
    input_path = append_parquet_file(tmp_path, "csv_lines", trip_lines[:3])
    await_queries(*start_ingest(spark, input_path, output_path))
    for table in ("trips", "quarantine"):
        delete_last_commit(f"{output_path}/{table}")
    append_parquet_file(
        tmp_path,
        "csv_lines",
        trip_lines[3:]
        + make_file_lines(
            "fares/b.csv", ["header", format_csv_line(make_ride(), FARES)]
        ),
    )
    await_queries(*start_ingest(spark, input_path, output_path))
    assert_same_rows(
        read_ingested_file_stats(spark, output_path),
        [("trips/a.csv", "trips", 2, 1), ("fares/b.csv", "fares", 1, 0)],
    )
    fare_values = [make_ride()[name] for name in FARES.names]
    assert collect_rows(spark.read.parquet(f"{output_path}/fares")) == [
        (*fare_values, "fares/b.csv", 2)
    ]


def test_model_refresh_matches_batch_fit_on_all_rows(spark, tmp_path):
    models_path = f"{tmp_path}/models"
    rides = random_rides(200, seed=2, dirt=0.02)
    new_baseline_rides = [
        row | {"vendor_id": " first"} for row in random_rides(20, seed=3)
    ]
    for batch in (rides[:100], [make_ride(fare_amount=0)], rides[100:]):
        input_path = append_parquet_file(tmp_path, "train_rides", batch)
    await_queries(
        start_model_refresh(spark, input_path, models_path, pace=ONE_FILE_PER_BATCH)
    )
    delete_last_commit(models_path)
    append_parquet_file(tmp_path, "train_rides", new_baseline_rides)
    await_queries(query := start_model_refresh(spark, input_path, models_path))

    store = ModelStore(spark, models_path, TAXI_RECIPE)
    assert len(store.timeline()) == 3
    assert query.lastProgress["numInputRows"] == len(new_baseline_rides)
    expected_model = fit_linear(
        create_df(spark, "train_rides", rides + new_baseline_rides), TAXI_RECIPE
    )
    assert_same_rows(
        build_coefficient_table(spark, store.current()),
        build_coefficient_table(spark, expected_model),
    )


def test_small_state_uses_few_partitions_and_restores_session_config(
    spark, tmp_path, settings
):
    settings(shuffle_partitions=500)
    await_queries(
        query := start_model_refresh(
            spark,
            append_parquet_file(tmp_path, "train_rides", [make_ride()]),
            f"{tmp_path}/models",
        )
    )
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 16
    assert spark.conf.get("spark.sql.shuffle.partitions") == "500"

    spark.conf.unset("spark.sql.shuffle.partitions")
    with state_partitions(spark):
        assert (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            == spark.sparkContext.defaultParallelism
        )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_hourly_totals_include_late_rows_and_write_only_changed_hours(spark, tmp_path):
    output_path = f"{tmp_path}/totals"
    initial_rides = [
        make_ride(),
        make_ride(pickup_datetime="2036-02-07 06:28:16"),
        make_ride(pickup_datetime="junk", tip_amount=None),
    ]
    input_path = append_parquet_file(tmp_path, "train_rides", initial_rides)
    await_queries(start_hourly_slices(spark, input_path, output_path))
    delete_last_commit(output_path)
    append_parquet_file(
        tmp_path,
        "train_rides",
        [make_ride(tip_amount=3.0, arrived_at=datetime(2016, 3, 20))],
    )
    await_queries(start_hourly_slices(spark, input_path, output_path))

    initial_arrival = make_ride()["arrived_at"]
    updated_row = (datetime(2016, 1, 5, 10), 2, 2, 5.0, datetime(2016, 3, 20))
    expected = [
        updated_row,
        (datetime(2036, 2, 7, 6), 1, 1, 2.0, initial_arrival),
        (None, 1, 0, 0.0, initial_arrival),
    ]
    assert_same_rows(get_hourly_totals_table(spark, output_path).read(), expected)
    assert collect_rows(
        spark.read.parquet(str(max(Path(output_path).glob("*-changes"))))
    ) == [updated_row]


def test_error_monitor_switches_models_while_running_without_double_counting(
    spark, tmp_path
):
    models_path = write_model_version(tmp_path / "m", 1, datetime(2016, 1, 6), 3.0)
    output_path = f"{tmp_path}/errors"
    input_path = append_parquet_file(
        tmp_path,
        "score_rides",
        [make_ride(), make_ride(arrived_at=datetime(2016, 1, 5))],
    )
    query = start_error_monitor(
        spark, input_path, models_path, output_path, pace=Pace(every="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        write_model_version(tmp_path / "m", 2, datetime(2016, 1, 6, 12), 0.0)
        # A running stream must not see a partial file, so write it to a staging folder and link it in atomically.
        new_rides = [
            make_ride(tip_amount=4.0),
            make_ride(arrived_at=datetime(2016, 1, 6, 12)),
        ]
        staging_path = append_parquet_file(
            tmp_path / "upload", "score_rides", new_rides
        )
        os.link(next(Path(staging_path).iterdir()), Path(input_path) / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    delete_last_commit(output_path)
    await_queries(start_error_monitor(spark, input_path, models_path, output_path))
    day = make_ride()["arrived_at"].date()
    expected = [(day, "delivered", 1, 2, 1.0, 0.0), (day, "delivered", 2, 1, 2.0, -2.0)]
    assert_same_rows(read_daily_errors(spark, output_path), expected)


def test_join_distributes_newly_skewed_keys_without_losing_matches(
    spark, tmp_path, monkeypatch, settings
):
    settings(shuffle_partitions=4)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    monkeypatch.setattr(skew, "PAIRS_PER_TASK", 100)
    unskewed_rides, output_path = random_rides(60, seed=4), f"{tmp_path}/joined"
    unskewed_rides = [
        row | {"arrived_at": make_ride()["arrived_at"]} for row in unskewed_rides
    ]
    hot_trip, hot_fare, hot_in_both = (
        make_ride(medallion=cab) for cab in ("hot trips", "hot fares", "both")
    )
    first_batch = {
        "trips": [*unskewed_rides, hot_fare, hot_fare],
        "fares": [*unskewed_rides, *[hot_trip] * 3],
    }
    skewed_batch = {
        "trips": [*[hot_trip] * 50, *[hot_in_both] * 40],
        "fares": [*[hot_fare] * 50, *[hot_in_both] * 40],
    }
    for batch in (first_batch, skewed_batch):
        await_queries(
            start_prepare(
                spark,
                *(
                    append_parquet_file(tmp_path, table, rows)
                    for table, rows in batch.items()
                ),
                output_path,
            )
        )

    rows_per_file_df = (
        spark.read.parquet(output_path)
        .filter("medallion = 'both'")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) <= 1600 / 2
    monkeypatch.undo()
    expected_df = join_feeds(
        *(
            create_df(spark, table, first_batch[table] + skewed_batch[table])
            for table in first_batch
        ),
        TAXI_RECIPE,
    )
    assert_same_rows(read_joined_output(spark, output_path), expected_df)


def test_model_refresh_is_numerically_stable_with_large_predictor_offset(
    spark, tmp_path
):
    rides, centred_rides = brute_force.make_large_offset_rides()
    for batch in (rides[:200], rides[200:]):
        input_path = append_parquet_file(tmp_path, "train_rides", batch)
    await_queries(
        start_model_refresh(
            spark, input_path, f"{tmp_path}/models", pace=ONE_FILE_PER_BATCH
        )
    )
    coefficients_df = build_coefficient_table(
        spark, ModelStore(spark, f"{tmp_path}/models", TAXI_RECIPE).current()
    )
    assert_same_rows(
        brute_force.get_slope_terms(coefficients_df),
        brute_force.get_slope_terms(brute_force.terms(centred_rides)),
        rel=1e-5,
        abs=1e-6,
    )


def test_streaming_upsert_is_independent_of_order_replays_and_earlier_models(
    spark, tmp_path
):
    models_path = write_model_version(tmp_path / "m", 1, datetime(2016, 1, 1), 9.0)
    table_path = f"{tmp_path}/t"
    later_arrival = datetime(2016, 2, 1)
    newer_rides = [
        make_ride(medallion="corrected", tip_amount=1.0, arrived_at=later_arrival),
        make_ride(medallion="refunded", fare_amount=-1, arrived_at=later_arrival),
    ]
    input_path = append_parquet_file(
        tmp_path,
        "score_rides",
        [*newer_rides, make_ride(medallion="tied", trip_distance=1.0)],
    )
    with pytest.raises(ModelNotFound, match=f"{tmp_path}/absent"):
        start_upsert(spark, input_path, f"{tmp_path}/absent", table_path)
    await_queries(start_upsert(spark, input_path, models_path, table_path))
    delete_last_commit(table_path)
    append_parquet_file(
        tmp_path,
        "score_rides",
        [make_ride(medallion=cab) for cab in ("corrected", "refunded", "tied")],
    )
    await_queries(start_upsert(spark, input_path, models_path, table_path))
    get_prediction_table(spark, table_path).compact()
    assert get_prediction_table(spark, table_path).contenders().count() == 4
    write_model_version(
        tmp_path / "m", 2, datetime(2016, 1, 2), 5.0, {"trip_distance": -1.0}
    )
    result_df = get_current_predictions(spark, table_path, models_path).select(
        "medallion", "tip_amount", "model_id", "prediction"
    )
    assert_same_rows(result_df, [("corrected", 1.0, 2, 2.5), ("tied", 2.0, 2, 4.0)])
