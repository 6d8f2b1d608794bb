"""Tests for recurring monthly jobs: reruns, failure recovery and late-arriving data."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support.awkward import random_rides
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    append_parquet_file,
    write_model_version,
    make_file_lines,
    create_df,
    month,
    make_ride,
)
from tripflow.jobs.analysis import load_analysis, run_analysis
from tripflow.jobs.end_to_end import refresh_monthly
from tripflow.jobs.joined_table import backfill_joined, grow_joined
from tripflow.jobs.landing import backfill_copy
from tripflow.jobs.monthly import score_monthly, train_monthly
from tripflow.jobs.promotion import promote_monthly
from tripflow.jobs.scheduled import analyse_on_schedule
from tripflow.jobs.train import retrain_by_slice
from tripflow.jobs.upsert import get_current_predictions, upsert_predictions
from tripflow.models.linear import build_coefficient_table, fit_linear
from tripflow.models.store import ModelStore
from tripflow.operators.joining import join_feeds
from tripflow.plans import Period
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources.line_tree import read_landed
from tripflow.sources.run_log import RunLog


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopping_before_the_record(after: int = 0):
    """Allow `after` run log writes, then fail the job after it writes its output but before it logs the run."""
    allowed_calls = iter(range(after))
    original_record = RunLog.record

    def record_or_fail(log, runs):
        if next(allowed_calls, None) is None:
            raise SimulatedFailure
        original_record(log, runs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(RunLog, "record", record_or_fail)
        yield


def files_in(folder: Path | str) -> set[Path]:
    """Return the Parquet part files under `folder`.

    Spark generates new file names on every write, so equal sets mean that nothing was rewritten.
    """
    return set(Path(folder).rglob("part-*.parquet"))


def arriving(number: int, day: int = 10, **changes) -> dict:
    return make_ride(arrived_at=datetime(2016, number, day), **changes)


def make_ride_in_month(number: int, arrived: int | None = None, **changes) -> dict:
    return arriving(
        arrived or number, pickup_datetime=f"2016-{number:02d}-05 10:00:00", **changes
    )


def test_monthly_training_publishes_each_month_once(spark, tmp_path):
    rides = random_rides(300, seed=1)
    models_path = f"{tmp_path}/models"
    input_path = append_parquet_file(tmp_path, "train_rides", rides)
    store = ModelStore(spark, models_path, TAXI_RECIPE)
    train_monthly(
        spark,
        input_path,
        models_path,
        Period(datetime(2016, 1, 1), datetime(2016, 3, 1)),
    )
    assert [version.published_at for version in store.timeline()] == [
        datetime(2016, 2, 1),
        datetime(2016, 3, 1),
    ]
    assert store.current().rows_used == sum(
        row["arrived_at"] < datetime(2016, 3, 1) for row in rides
    )

    initial_moment_files = files_in(f"{models_path}/monthly_moments")
    with stopping_before_the_record(after=1):
        train_monthly(spark, input_path, models_path)
    for _ in range(2):
        train_monthly(spark, input_path, models_path)
        assert len(store.timeline()) == len({row["arrived_at"].month for row in rides})
    assert initial_moment_files <= files_in(f"{models_path}/monthly_moments")
    expected_model = fit_linear(create_df(spark, "train_rides", rides), TAXI_RECIPE)
    assert_same_rows(
        build_coefficient_table(spark, store.current()),
        build_coefficient_table(spark, expected_model),
    )


def test_monthly_training_retrains_month_with_new_rows(spark, tmp_path):
    input_path = append_parquet_file(
        tmp_path, "train_rides", [arriving(1), arriving(2, fare_amount=0)]
    )
    models_path = f"{tmp_path}/models"
    assert sorted(
        collect_rows(train_monthly(spark, input_path, models_path).select("rows_used"))
    ) == [(1,), (1,)]
    append_parquet_file(tmp_path, "train_rides", [arriving(2, day=20)])
    assert sorted(
        collect_rows(train_monthly(spark, input_path, models_path).select("rows_used"))
    ) == [(1,), (2,)]
    assert ModelStore(spark, models_path, TAXI_RECIPE).current().rows_used == 2


def test_retraining_adds_versions_only_for_slices_changed_by_late_rows(spark, tmp_path):
    future_ride = arriving(1, pickup_datetime="2036-02-07 06:28:16")
    input_path = append_parquet_file(
        tmp_path,
        "train_rides",
        [make_ride_in_month(1), make_ride_in_month(2), future_ride],
    )
    models_path = f"{tmp_path}/models"

    def retrain() -> list[tuple]:
        fits_df = retrain_by_slice(
            spark,
            input_path,
            models_path,
            "month",
            window=1,
            period=Period(end=datetime(2017, 1, 1)),
        )
        return sorted(collect_rows(fits_df.select("slice_start", "rows_used")))

    assert (
        retrain() == retrain() == [(datetime(2016, 1, 1), 1), (datetime(2016, 2, 1), 1)]
    )
    append_parquet_file(tmp_path, "train_rides", [make_ride_in_month(1, arrived=3)])
    assert retrain() == [(datetime(2016, 1, 1), 2), (datetime(2016, 2, 1), 1)]
    assert [
        version.model_id
        for version in ModelStore(spark, models_path, TAXI_RECIPE).timeline()
    ] == [1, 3, 2]


def test_monthly_scoring_waits_for_model_resumes_and_reruns_selected_months(
    spark, tmp_path
):
    input_path = append_parquet_file(tmp_path, "score_rides", map(arriving, (1, 2, 3)))
    models_path = tmp_path / "m"
    output_path = f"{tmp_path}/out"

    def run_scoring(**options) -> list[tuple]:
        scored_df = score_monthly(
            spark, input_path, str(models_path), output_path, **options
        )
        return sorted(collect_rows(scored_df.select("slice_start", "model_id")))

    assert run_scoring() == []
    write_model_version(models_path, 1, datetime(2016, 2, 1), 1.0)
    with stopping_before_the_record(after=1):
        run_scoring(months_per_pass=1)
    february_files = files_in(f"{output_path}/slice_start=2016-02-01")
    write_model_version(models_path, 2, datetime(2016, 2, 15), 2.0)
    assert run_scoring() == [(month(2), 1), (month(3), 2)]
    assert files_in(f"{output_path}/slice_start=2016-02-01") == february_files

    march_files = files_in(f"{output_path}/slice_start=2016-03-01")
    assert run_scoring(rerun=True, period=Period(end=datetime(2016, 3, 1))) == [
        (month(2), 2),
        (month(3), 2),
    ]
    assert files_in(f"{output_path}/slice_start=2016-03-01") == march_files


def test_backfill_rebuilds_only_missing_or_stale_months_newest_first(spark, tmp_path):
    rows = [make_ride_in_month(1), make_ride_in_month(2), make_ride_in_month(3)]
    output_path = f"{tmp_path}/joined"
    trips_path = append_parquet_file(tmp_path, "trips", rows)
    fares_path = append_parquet_file(tmp_path, "fares", rows)
    with stopping_before_the_record(after=1):
        backfill_joined(spark, trips_path, fares_path, output_path, months_per_pass=1)
    report_df = backfill_joined(spark, trips_path, fares_path, output_path)
    assert collect_rows(report_df) == [
        (month(2), "missing", 1, 1),
        (month(1), "missing", 2, 1),
    ]
    assert (
        collect_rows(backfill_joined(spark, trips_path, fares_path, output_path)) == []
    )

    unaffected_files = files_in(output_path) - files_in(
        f"{output_path}/slice_start=2016-01-01"
    )
    append_parquet_file(tmp_path, "fares", [make_ride_in_month(1, arrived=4)])
    assert collect_rows(
        backfill_joined(spark, trips_path, fares_path, output_path)
    ) == [(month(1), "stale", 1, 2)]
    assert unaffected_files <= files_in(output_path)
    assert spark.read.parquet(output_path).count() == 4

    unchanged_fares = [
        make_ride_in_month(1),
        make_ride_in_month(1, arrived=4),
        make_ride_in_month(3),
    ]
    corrected_fares_path = append_parquet_file(
        tmp_path / "corrected",
        "fares",
        [*unchanged_fares, make_ride_in_month(2, arrived=5, medallion="CAB2")],
    )
    assert collect_rows(
        backfill_joined(spark, trips_path, corrected_fares_path, output_path)
    ) == [(month(2), "stale", 1, 0)]
    assert_same_rows(
        spark.read.parquet(output_path).select("slice_start"),
        [(month(1),), (month(1),), (month(3),)],
    )


def test_incremental_join_matches_batch_join(spark, tmp_path):
    rides = random_rides(200, seed=2, dirt=0.05)
    output_path = f"{tmp_path}/joined"
    fares = [
        row | {"arrived_at": other["arrived_at"]}
        for row, other in zip(rides * 2, random_rides(260, seed=3))
    ]
    trips_path = append_parquet_file(tmp_path, "trips", rides)
    fares_path = append_parquet_file(tmp_path, "fares", fares)
    grow_joined(
        spark, trips_path, fares_path, output_path, Period(end=datetime(2016, 2, 1))
    )
    initial_files = files_in(output_path)
    with stopping_before_the_record(after=1):
        grow_joined(spark, trips_path, fares_path, output_path, months_per_pass=1)
    report_df = grow_joined(
        spark, trips_path, fares_path, output_path, months_per_pass=2
    )

    assert initial_files <= files_in(output_path)
    assert_same_rows(
        report_df, grow_joined(spark, trips_path, fares_path, f"{tmp_path}/at_once")
    )
    expected_df = join_feeds(
        create_df(spark, "trips", rides), create_df(spark, "fares", fares), TAXI_RECIPE
    )
    assert_same_rows(
        spark.read.parquet(output_path).drop("slice_start", "part", "arrived_at"),
        expected_df,
    )


def test_incremental_jobs_process_rows_loaded_out_of_order(spark, tmp_path):
    trips_path = append_parquet_file(
        tmp_path,
        "trips",
        [make_ride_in_month(1, medallion="CAB2"), make_ride_in_month(1, arrived=2)],
    )
    fares_path = append_parquet_file(
        tmp_path, "fares", [make_ride_in_month(1, medallion="CAB2")]
    )
    rides_path = append_parquet_file(
        tmp_path, "train_rides", [arriving(1), arriving(2)]
    )
    models_path = write_model_version(tmp_path / "given", 1, datetime(2015, 1, 1), 1.0)

    def run_all_jobs() -> list[int]:
        grow_joined(spark, trips_path, fares_path, f"{tmp_path}/grown")
        backfill_joined(spark, trips_path, fares_path, f"{tmp_path}/rebuilt")
        train_monthly(spark, rides_path, f"{tmp_path}/trained")
        return [
            *(
                spark.read.parquet(f"{tmp_path}/{table}").count()
                for table in ("grown", "rebuilt")
            ),
            ModelStore(spark, f"{tmp_path}/trained", TAXI_RECIPE).current().rows_used,
            score_monthly(spark, rides_path, models_path, f"{tmp_path}/scored").count(),
            upsert_predictions(
                spark, rides_path, models_path, f"{tmp_path}/current"
            ).count(),
        ]

    assert run_all_jobs() == [1, 1, 2, 2, 1]
    # These rows are loaded last but have an earlier arrived_at than any row already processed.
    append_parquet_file(tmp_path, "fares", [make_ride_in_month(1, day=6)])
    append_parquet_file(tmp_path, "train_rides", [arriving(1, day=6, medallion="CAB3")])
    assert run_all_jobs() == [2, 2, 3, 3, 2]


def test_copy_backfill_copies_only_unprocessed_files_once(spark, tmp_path):
    target_path = f"{tmp_path}/landed"
    lines = make_file_lines("a/1.csv", "xy", datetime(2016, 1, 5)) + make_file_lines(
        "a/2.csv", "z", datetime(2016, 2, 5)
    )
    with stopping_before_the_record(after=1):
        backfill_copy(
            create_df(spark, "csv_lines", lines), target_path, months_per_pass=1
        )
    assert collect_rows(
        backfill_copy(create_df(spark, "csv_lines", lines), target_path)
    ) == [("a/1.csv", month(1), 1, 2)]

    landed_files = files_in(target_path)
    lines += make_file_lines("a/3.csv", "w", datetime(2016, 2, 6))
    assert collect_rows(
        backfill_copy(create_df(spark, "csv_lines", lines), target_path)
    ) == [("a/3.csv", month(2), 1, 1)]
    assert landed_files <= files_in(target_path)
    assert_same_rows(
        read_landed(spark, target_path), create_df(spark, "csv_lines", lines)
    )


def test_upsert_inserts_updates_and_deletes_keys(spark, tmp_path):
    models_path = write_model_version(
        tmp_path / "m", 1, datetime(2016, 1, 1), 0.0, {"fare_amount": 1.0}
    )
    table_path = f"{tmp_path}/t"
    input_path = append_parquet_file(
        tmp_path,
        "score_rides",
        [arriving(1, medallion=cab) for cab in ("kept", "corrected", "refunded")],
    )

    def collect_tips(df) -> dict:
        return dict(collect_rows(df.select("medallion", "tip_amount")))

    assert collect_tips(
        upsert_predictions(spark, input_path, models_path, table_path)
    ) == {"kept": 2, "corrected": 2, "refunded": 2}
    corrections = [
        arriving(2, medallion="corrected", tip_amount=tip) for tip in (1.0, 0.5, 99.0)
    ]
    append_parquet_file(
        tmp_path,
        "score_rides",
        [*corrections, arriving(2, medallion="refunded", fare_amount=-10), arriving(2)],
    )
    expected = {"kept": 2, "corrected": 1, "CAB1": 2}
    with stopping_before_the_record():
        upsert_predictions(spark, input_path, models_path, table_path)
    assert (
        collect_tips(get_current_predictions(spark, table_path, models_path))
        == expected
    )
    assert (
        collect_tips(upsert_predictions(spark, input_path, models_path, table_path))
        == expected
    )

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(RunLog, "coverage", lambda *_, **__: {})
        january_rerun_df = upsert_predictions(
            spark, input_path, models_path, table_path, Period(end=datetime(2016, 2, 1))
        )
    assert collect_tips(january_rerun_df) == expected


def test_analysis_runs_on_complete_months_and_retries_only_failures(spark, tmp_path):
    input_path = append_parquet_file(
        tmp_path, "train_rides", map(arriving, (1, 2, 2, 3))
    )
    output_path = f"{tmp_path}/out"
    script = tmp_path / "count.py"
    script.write_text(
        "def analyse(rides, month):\n    return rides.selectExpr('count(*) AS rides')\n"
    )
    count_rides = load_analysis(str(script))
    analysed_months = []
    mid_march = datetime(2016, 3, 15)

    def fail_in_february(rides, slice_month):
        return (
            rides.selectExpr("no_such_column")
            if slice_month == month(2)
            else count_rides(rides, slice_month)
        )

    def spy_analysis(rides, slice_month):
        analysed_months.append(slice_month)
        return count_rides(rides, slice_month)

    with pytest.raises(ExceptionGroup, match="1 of 2"):
        run_analysis(spark, input_path, output_path, fail_in_february, now=mid_march)
    assert_same_rows(
        run_analysis(spark, input_path, output_path, spy_analysis, now=mid_march),
        [(month(1), 1), (month(2), 2)],
    )
    assert analysed_months == [month(2)]


def test_future_dated_model_is_not_current_and_corrected_slice_is_republished(
    spark, tmp_path
):
    future_ride = arriving(1, pickup_datetime="2136-02-07 06:28:16", tip_amount=9.0)
    models_path = f"{tmp_path}/models"
    store = ModelStore(spark, models_path, TAXI_RECIPE)
    for version, tip in enumerate((1.0, 3.0, 1.0)):
        input_path = append_parquet_file(
            tmp_path / str(version),
            "train_rides",
            [make_ride_in_month(1, tip_amount=tip), future_ride],
        )
        assert (
            retrain_by_slice(spark, input_path, models_path, "month", window=1).count()
            == 2
        )
        assert store.current().intercept == tip
    store.publish(
        fit_linear(
            create_df(spark, "train_rides", [make_ride(tip_amount=5.0)]), TAXI_RECIPE
        )
    )
    assert (store.current().intercept, len(store.timeline())) == (5.0, 5)


def test_upsert_uses_current_model_for_predictions_and_tie_breaking(spark, tmp_path):
    for day, (intercept, slope) in enumerate(
        [(9.0, 1.0), (1.0, 1.0), (5.0, -1.0)], start=1
    ):
        models_path = write_model_version(
            tmp_path / "m",
            day,
            datetime(2016, 1, day),
            intercept,
            {"trip_distance": slope},
        )
        input_path = append_parquet_file(
            tmp_path,
            "score_rides",
            [
                arriving(1, day, medallion=f"C{day}", trip_distance=miles)
                for miles in (1.0, 2.0)
            ],
        )
        result_df = upsert_predictions(
            spark, input_path, models_path, f"{tmp_path}/table"
        )
    assert_same_rows(
        result_df.select("medallion", "prediction"),
        [(f"C{day}", 4.0) for day in (1, 2, 3)],
    )


def test_monthly_refresh_processes_only_unfinished_stages_and_new_months(
    spark, tmp_path
):
    output_paths = [f"{tmp_path}/{name}" for name in ("joined", "models", "scores")]

    def append_month(month_number: int, tip: float) -> list[str]:
        rows = [arriving(month_number, medallion=f"C{month_number}", tip_amount=tip)]
        return [
            append_parquet_file(tmp_path, table, rows)
            for table in ("trips", "fares", "score_rides")
        ]

    append_parquet_file(
        tmp_path,
        "score_rides",
        [make_ride(arrived_at=datetime(2015, 12, 9)), arriving(2)],
    )
    input_paths = append_month(1, 3.0)
    with stopping_before_the_record(after=1):
        refresh_monthly(spark, *input_paths, *output_paths)
    joined_files = files_in(output_paths[0])
    assert refresh_monthly(spark, *input_paths, *output_paths).count() == 2
    assert files_in(output_paths[0]) == joined_files
    existing_files = set().union(*map(files_in, output_paths))
    result_df = refresh_monthly(spark, *append_month(3, 5.0), *output_paths).select(
        "slice_start", "rows_used", "prediction"
    )
    assert_same_rows(
        result_df, [(month(1), 1, 3.0), (month(2), 1, 3.0), (month(3), 2, 4.0)]
    )
    assert existing_files <= set().union(*map(files_in, output_paths))


def test_promotion_rejects_worse_candidate_and_evaluates_each_month_once(
    spark, tmp_path, monkeypatch
):
    tips_by_month = {1: 2.0, 2: 8.0, 3: 2.0, 4: 4.0, 5: 1.0}
    models_path = f"{tmp_path}/models"
    input_path = append_parquet_file(
        tmp_path,
        "train_rides",
        [
            arriving(month_number, tip_amount=tip)
            for month_number, tip in tips_by_month.items()
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ModelStore, "publish_slices", Mock(side_effect=SimulatedFailure))
        promote_monthly(spark, input_path, models_path, now=datetime(2016, 4, 1))
    store = ModelStore(spark, models_path, TAXI_RECIPE)
    assert not store.has_current()
    decisions_df = promote_monthly(
        spark, input_path, models_path, now=datetime(2016, 5, 20)
    )
    expected = [
        (month(2), 1, 1, 6.0, None, None, True),
        (month(3), 2, 1, 3.0, month(2), 0.0, False),
        (month(4), 3, 1, 0.0, month(2), 2.0, True),
    ]
    assert_same_rows(decisions_df, expected)
    assert [model.intercept for model in store.load(store.timeline())] == pytest.approx(
        [2, 4]
    )


def test_scheduled_analysis_isolates_failed_day_and_reruns_only_pending_or_requested_days(
    spark, tmp_path
):
    rows = [arriving(1, day, medallion=f"C{day}") for day in (7, 8, 9, 11, 12)]
    paths = [
        *(append_parquet_file(tmp_path, table, rows) for table in ("trips", "fares")),
        f"{tmp_path}/joined",
        f"{tmp_path}/out",
    ]

    def count(rides, mark: str, bad_day: int = 0):
        if not rides.filter(f"day(slice_start) = {bad_day}").isEmpty():
            raise SimulatedFailure
        return rides.groupBy("slice_start").count().selectExpr("*", f"'{mark}' AS mark")

    def run_job(**kwargs) -> list[tuple]:
        options = {
            "period": kwargs.pop("period", Period()),
            "rerun": kwargs.pop("rerun", False),
            "now": datetime(2016, 1, 12),
        }
        result_df = analyse_on_schedule(
            spark, *paths, count, "business_day", kwargs, **options
        )
        return sorted((start.day, *rest) for start, *rest in collect_rows(result_df))

    with pytest.raises(ExceptionGroup):
        run_job(mark="first", bad_day=8)
    assert run_job(mark="second") == [
        (7, 1, "first"),
        (8, 1, "second"),
        (11, 2, "first"),
    ]
    monday_period = Period(datetime(2016, 1, 11), datetime(2016, 1, 12))
    assert run_job(mark="third", rerun=True, period=monday_period) == [
        (7, 1, "first"),
        (8, 1, "second"),
        (11, 2, "third"),
    ]
