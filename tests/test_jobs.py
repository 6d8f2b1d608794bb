"""End-to-end tests for the one-off batch jobs, from input files to output files."""

from datetime import datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from tests.support import brute_force
from tests.support.awkward import random_rides
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    TABLE_SCHEMAS,
    create_arrow_table,
    format_csv_line,
    append_parquet_file,
    write_model_version,
    make_file_lines,
    create_df,
    make_ride,
    write_csv,
)
from tripflow.jobs import end_to_end
from tripflow.jobs.landing import copy_tree
from tripflow.jobs.prepare import prepare, prepare_from_lines
from tripflow.jobs.score import score
from tripflow.jobs.staging import (
    import_lines,
    write_partitioned_by_month,
    write_rejected_rows,
)
from tripflow.jobs.train import train
from tripflow.models.linear import build_coefficient_table
from tripflow.models.store import ModelNotFound, ModelStore
from tripflow.operators import skew
from tripflow.operators.joining import join_feeds
from tripflow.plans.taxi import FARES, RIDES_FEED, TAXI_RECIPE, TIP_FORMULA, TRIPS
from tripflow.sources.delimited import write_csv_with_header
from tripflow.sources.formats import PARQUET
from tripflow.sources.text_import import read_imported


def read_output_lines(output_dir: Path) -> list[str]:
    return sorted(
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )


def test_prepare_overwrites_output_with_csv_including_header(spark, tmp_path):
    trips_path = write_csv(
        tmp_path / "trips.csv", [make_ride(), make_ride(medallion="CAB2")], TRIPS
    )
    output = tmp_path / "joined"
    assert (
        prepare(
            spark,
            trips_path,
            write_csv(tmp_path / "a.csv", [make_ride()] * 3, FARES),
            str(output),
        )
        == 3
    )
    assert (output / "_SUCCESS").exists()
    fares_path = write_csv(tmp_path / "b.csv", [make_ride()], FARES)
    assert (
        prepare(spark, trips_path, fares_path, str(output), success_marker=False) == 1
    )
    assert not (output / "_SUCCESS").exists()
    expected_ride = make_ride(pickup_hour=10, pickup_week=1, pickup_weekday=2)
    assert read_output_lines(output) == [
        format_csv_line(expected_ride, RIDES_FEED),
        ",".join(RIDES_FEED.names),
    ]


@pytest.mark.parametrize(
    ("job", "paths", "missing"),
    [
        (prepare, ("t", "f", ""), "output"),
        (train, (None, "m"), "data_path"),
        (score, ("d", "", "o"), "model_folder"),
    ],
)
def test_missing_path_raises(spark, job, paths, missing):
    with pytest.raises(ValueError, match=missing):
        job(spark, *paths)


def test_prepare_rejects_output_overlapping_input(spark, tmp_path):
    trips_path, fares_path = (
        write_csv(tmp_path / f"{feed.name}.csv", [make_ride()], feed)
        for feed in (TRIPS, FARES)
    )
    with pytest.raises(ValueError, match="overlaps"):
        prepare(spark, trips_path, fares_path, str(tmp_path))


def test_salted_join_is_written_and_counted_once_when_tasks_are_retried(
    spark, tmp_path, settings, monkeypatch
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a made-up loss of the executor")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    settings(autoBroadcastJoinThreshold=-1)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    rides = random_rides(200, seed=1)
    trips_df = spark.read.parquet(
        append_parquet_file(tmp_path, "trips", [*rides, *[make_ride()] * 400])
    )
    fares_df = spark.read.parquet(
        append_parquet_file(tmp_path, "fares", [*rides, make_ride(), make_ride()])
    )
    assert (
        write_csv_with_header(
            inject_task_failure(
                join_feeds(
                    inject_task_failure(trips_df),
                    inject_task_failure(fares_df),
                    TAXI_RECIPE,
                )
            ),
            f"{tmp_path}/joined",
        )
        == 1000
    )
    assert spark.read.csv(f"{tmp_path}/joined", header=True).count() == 1000


def test_malformed_lines_are_quarantined_with_source_path(spark, tmp_path):
    # Line 3 of the trips file is deliberately malformed.
    lines = make_file_lines(
        "trips/a.csv",
        [
            "header",
            format_csv_line(make_ride(), TRIPS),
            format_csv_line(make_ride(trip_distance="n/a"), TRIPS),
        ],
    )
    lines += make_file_lines(
        "fares/b.csv", ["header", format_csv_line(make_ride(), FARES)]
    )
    assert (
        prepare_from_lines(
            create_df(spark, "csv_lines", lines),
            f"{tmp_path}/joined",
            f"{tmp_path}/quarantine",
        )
        == 1
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_rows(quarantine_df.select("file_path", "line_no", "bad_column")) == [
        ("trips/a.csv", 3, "trip_distance")
    ]


def test_import_marks_categorical_columns_in_schema_metadata(spark, tmp_path):
    lines = make_file_lines(
        "joined/a.csv",
        [",".join(RIDES_FEED.names), format_csv_line(make_ride(), RIDES_FEED)],
    )
    import_lines(create_df(spark, "csv_lines", lines), RIDES_FEED, str(tmp_path))
    categorical_columns = [
        field.name
        for field in spark.read.parquet(str(tmp_path)).schema
        if field.metadata.get("categorical")
    ]
    assert categorical_columns == ["vendor_id", "rate_code", "payment_type"]


def test_rejected_rows_are_written_with_all_columns(spark, tmp_path):
    write_rejected_rows(
        create_df(
            spark,
            "train_rides",
            [make_ride(), make_ride(fare_amount=0, tip_amount=None)],
        ),
        TAXI_RECIPE,
        str(tmp_path),
    )
    (rejected_row,) = spark.read.parquet(str(tmp_path)).collect()
    assert rejected_row.asDict() == make_ride(
        fare_amount=0, tip_amount=None, failed_rules="tip_amount,fare_amount"
    )


def test_single_month_partition_is_readable(spark, tmp_path):
    pickup_times = ["2016-01-31 23:59:59", "2016-02-01 00:00:00", "junk"]
    trips_df = create_df(
        spark, "trips", [make_ride(pickup_datetime=time) for time in pickup_times]
    )
    assert (
        write_partitioned_by_month(trips_df, "pickup_datetime", str(tmp_path)).count()
        == 3
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/slice_start=2016-02-01").select(
            "pickup_datetime"
        )
    ) == [(pickup_times[1],)]


def test_train_writes_staging_tables_and_supersedes_previous_model(spark, tmp_path):
    model_dir = f"{tmp_path}/models"
    staging = f"{tmp_path}/staging"
    train(
        spark,
        write_csv(tmp_path / "old" / "a.csv", random_rides(50, seed=1), RIDES_FEED),
        model_dir,
        staging=staging,
    )
    rides = random_rides(120, seed=2)
    write_csv(
        tmp_path / "new" / "a.csv", rides[:60] + [make_ride(fare_amount=0)], RIDES_FEED
    )
    write_csv(tmp_path / "new" / "b.csv", rides[60:], sorted(RIDES_FEED.names))
    model = train(spark, f"{tmp_path}/new", model_dir, staging=staging)

    assert_same_rows(
        build_coefficient_table(spark, model),
        brute_force.terms(create_arrow_table(rides, RIDES_FEED.columns).to_pandas()),
    )
    assert ModelStore(spark, model_dir, TAXI_RECIPE).current() == model
    imported_df = read_imported(spark, f"{staging}/imported", RIDES_FEED).drop(
        "file_path", "arrived_at"
    )
    cleaned_df = spark.read.parquet(f"{staging}/cleaned")
    assert (imported_df.count(), imported_df.dtypes) == (
        121,
        list(RIDES_FEED.columns.items()),
    )
    assert (cleaned_df.count(), set(cleaned_df.columns)) == (
        120,
        set(TIP_FORMULA.columns),
    )

    assert (
        train(spark, write_csv(tmp_path / "none" / "a.csv", [], RIDES_FEED), model_dir)
        is None
    )
    assert ModelStore(spark, model_dir, TAXI_RECIPE).current() == model


def test_score_overwrites_output_and_omits_keys_by_default(spark, tmp_path):
    model_dir = write_model_version(
        tmp_path / "m", 1, datetime(2016, 1, 1), 0.5, {"fare_amount": 0.25}
    )
    output = tmp_path / "out"
    rides_path = write_csv(
        tmp_path / "a.csv",
        [make_ride(), make_ride(vendor_id=None), make_ride(tip_amount=None)],
        RIDES_FEED,
    )
    score(spark, rides_path, model_dir, str(output), with_keys=True)
    assert read_output_lines(output) == [
        "CAB1,LIC1,2016-01-05 10:00:00,",
        "CAB1,LIC1,2016-01-05 10:00:00,3.00",
    ]
    score(spark, rides_path, model_dir, str(output), staging=f"{tmp_path}/staging")
    assert read_output_lines(output) == ["", "3.0"]
    assert read_imported(spark, f"{tmp_path}/staging/imported", RIDES_FEED).count() == 3
    for table, expected_count in {"cleaned": 2, "predictions": 2}.items():
        assert (
            spark.read.parquet(f"{tmp_path}/staging/{table}").count() == expected_count
        )


def test_score_accepts_rows_without_label_column(spark, tmp_path):
    model_dir = write_model_version(tmp_path / "m", 1, datetime(2016, 1, 1), 0.5)
    create_df(spark, "score_rides", [make_ride()]).drop("tip_amount").write.parquet(
        f"{tmp_path}/rides"
    )
    scored_df = score(
        spark,
        f"{tmp_path}/rides",
        model_dir,
        f"{tmp_path}/out",
        TAXI_RECIPE.for_unlabelled_rows(),
        PARQUET,
    )
    assert collect_rows(scored_df.select("prediction")) == [(0.5,)]


def test_score_without_model_raises_with_path_and_writes_nothing(spark, tmp_path):
    with pytest.raises(ModelNotFound, match=f"{tmp_path}/absent"):
        score(
            spark,
            write_csv(tmp_path / "a.csv", [make_ride()], RIDES_FEED),
            f"{tmp_path}/absent",
            f"{tmp_path}/out",
        )
    assert not (tmp_path / "out").exists()


def test_train_and_score_use_separate_staging_tables(spark, tmp_path):
    data_paths = [
        write_csv(tmp_path / f"{count}.csv", random_rides(count, seed=1), RIDES_FEED)
        for count in (40, 7)
    ]
    end_to_end.train_then_score(
        spark,
        *data_paths,
        f"{tmp_path}/models",
        f"{tmp_path}/out",
        staging=f"{tmp_path}/s",
    )
    assert [
        spark.read.parquet(f"{tmp_path}/s/{job}/cleaned").count()
        for job in ("train", "score")
    ] == [40, 7]
    assert len(read_output_lines(tmp_path / "out")) == 7


@pytest.mark.parametrize("failing_stage", ["fit_and_publish", "store_and_export"])
def test_failed_run_resumes_at_first_incomplete_stage(
    spark, tmp_path, monkeypatch, failing_stage
):
    rides = random_rides(80, seed=3)
    cutoff = datetime(2016, 4, 1)
    feed_paths = [
        append_parquet_file(tmp_path, table, rides) for table in ("trips", "fares")
    ]
    paths = *feed_paths, f"{tmp_path}/models", f"{tmp_path}/out"

    def run_with_failing_stage(stage: str):
        with monkeypatch.context() as patch:
            patch.setattr(
                end_to_end, stage, lambda *_: pytest.fail(f"stopped in {stage}")
            )
            return end_to_end.prepare_train_score(
                spark.newSession(), *paths, cutoff, data_format=PARQUET
            )

    with pytest.raises(pytest.fail.Exception, match=failing_stage):
        run_with_failing_stage(failing_stage)
    predictions_df = run_with_failing_stage("join_feeds")
    rides_after_cutoff = (
        create_arrow_table(rides, TABLE_SCHEMAS["score_rides"])
        .to_pandas()
        .query("pickup_datetime >= '2016-04'")
    )
    assert (
        predictions_df.count()
        == len(read_output_lines(tmp_path / "out"))
        == len(rides_after_cutoff)
    )
    assert len(ModelStore(spark, paths[2], TAXI_RECIPE).timeline()) == 1
    with pytest.raises(pytest.fail.Exception, match="join_feeds"):
        run_with_failing_stage("join_feeds")


def test_copy_tree_is_idempotent_and_skips_hidden_files(spark, tmp_path):
    visible_files = {
        "top.txt": ["a", "a", ""],
        "01/dépôt 100%/run=2/x.csv": ["\ufeffh", ' "b" \r'],
        "1/x.csv": ["c"],
    }
    hidden_files = {
        "_SUCCESS": ["d"],
        "01/_temporary/x.csv": ["e"],
        "01/.x.csv.tmp": ["f"],
        "_run=1/x.csv": ["g"],
    }
    for name, lines in (visible_files | hidden_files).items():
        (tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source" / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    expected = [
        (name, line_no, text)
        for name, lines in visible_files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    for _ in range(2):
        assert_same_rows(
            copy_tree(spark, f"{tmp_path}/source", f"{tmp_path}/target").drop(
                "arrived_at"
            ),
            expected,
        )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/target/source_dir=1").select("line_text")
    ) == [("c",)]


def test_copy_tree_handles_deep_paths_and_long_file_names(spark, tmp_path):
    nested_dir = "/".join(f"level {n} é" for n in range(30))
    names = [
        f"{nested_dir}/one/a.csv",
        f"{nested_dir}/two/a.csv",
        "a/" + "n=é" * 55,
        "a/" + "*" * 100,
        "a{1,2}/b?.csv",
    ]
    for name in names:
        (tmp_path / "source" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "source" / name).write_text("line\n")
    landed_df = copy_tree(spark, f"{tmp_path}/source", f"{tmp_path}/target")
    assert_same_rows(
        landed_df.select("file_path", "line_text"), [(name, "line") for name in names]
    )
    assert len(list((tmp_path / "target").glob("source_dir=*/file_name=*"))) == len(
        names
    )
