"""Tests that recurring jobs read only the files they need. All rides are synthetic and file corruption is simulated."""

import os
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import (
    TABLE_SCHEMAS,
    create_arrow_table,
    append_parquet_file,
    write_model_version,
    month,
    make_ride,
    write_csv,
)
from tests.test_recurring_jobs import (
    SimulatedFailure,
    arriving,
    files_in,
    make_ride_in_month,
    stopping_before_the_record,
)
from tests.test_streaming import delete_last_commit
from tripflow.jobs.joined_table import (
    backfill_joined,
    grow_joined,
    read_incremental_join,
)
from tripflow.jobs.landing import backfill_tree, import_new_files
from tripflow.jobs.monthly import (
    score_and_retrain_monthly,
    score_monthly,
    train_monthly,
)
from tripflow.jobs.prepare import prepare
from tripflow.jobs.promotion import promote_monthly
from tripflow.jobs.scheduled import analyse_on_schedule, bisect_failures
from tripflow.jobs.upsert import upsert_predictions
from tripflow.models.store import ModelStore
from tripflow.plans.taxi import FARES, RIDES_FEED, TAXI_RECIPE, TRIPS
from tripflow.sources.line_tree import read_landed
from tripflow.sources.text_import import ValidationReport
from tripflow.streaming import Pace
from tripflow.streaming.pace import await_queries
from tripflow.streaming.prepare import start_prepare, read_joined_output
from tripflow.streaming.text_scoring import read_scored_text_rows, start_text_scoring


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings(shuffle_partitions=2)


@contextmanager
def unreadable(files: Iterable[Path]):
    """Temporarily corrupt files, preserving size and mtime, so a job that reads one fails or gets invalid data."""

    def overwrite_preserving_mtime(file: Path, content: bytes) -> None:
        mtime_ns = file.stat().st_mtime_ns
        file.write_bytes(content)
        os.utime(file, ns=(mtime_ns, mtime_ns))

    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, b"x" * len(content))
    yield
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, content)


def set_modification_times(files: Iterable[Path], modified_at: datetime) -> None:
    for file in files:
        os.utime(file, (0, modified_at.replace(tzinfo=UTC).timestamp()))


def test_jobs_read_only_months_with_new_files(spark, tmp_path):
    model_dir = write_model_version(tmp_path / "given", 1, datetime(2015, 1, 1), 1.0)
    rides_path = f"{tmp_path}/train_rides.parquet"

    def append_and_run_jobs(*months: int) -> list[int]:
        for month_number in months:
            for table in ("trips", "fares", "train_rides"):
                append_parquet_file(tmp_path, table, [make_ride_in_month(month_number)])
        backfill_df = backfill_joined(
            spark,
            f"{tmp_path}/trips.parquet",
            f"{tmp_path}/fares.parquet",
            f"{tmp_path}/joined",
        )
        return [
            sum(row.joined_rows for row in backfill_df.collect()),
            max(
                row.rows_used
                for row in train_monthly(
                    spark, rides_path, f"{tmp_path}/trained"
                ).collect()
            ),
            score_monthly(spark, rides_path, model_dir, f"{tmp_path}/scored").count(),
            upsert_predictions(
                spark, rides_path, model_dir, f"{tmp_path}/current"
            ).count(),
            promote_monthly(spark, rides_path, f"{tmp_path}/gated").count(),
        ]

    assert append_and_run_jobs(1, 2) == [2, 2, 2, 2, 1]
    with unreadable(tmp_path.glob("*.parquet/part-*")):
        assert append_and_run_jobs() == [0, 2, 2, 2, 1]
    with unreadable(tmp_path.glob("*.parquet/part-0000*")):
        assert append_and_run_jobs(2) == [4, 3, 3, 2, 1]


def test_promotion_evaluates_new_month_without_reading_unchanged_months(
    spark, tmp_path
):
    def append_ride(month_number: int, tip: float) -> str:
        return append_parquet_file(
            tmp_path, "train_rides", [arriving(month_number, tip_amount=tip)]
        )

    def run_promotion() -> list[tuple]:
        return collect_rows(promote_monthly(spark, rides_path, f"{tmp_path}/gated"))

    rides_path = append_ride(1, 1.0)
    _ = append_ride(2, 3.0)
    february_decision = (month(2), 1, 1, 2.0, None, None, True)
    assert_same_rows(run_promotion(), [february_decision])
    with unreadable([Path(rides_path, "part-0000.parquet")]):
        corrected_table = create_arrow_table(
            [arriving(2, tip_amount=7.0)], TABLE_SCHEMAS["train_rides"]
        )
        pq.write_table(corrected_table, f"{rides_path}/part-0001.parquet")
        append_ride(3, 5.0)
        assert_same_rows(
            run_promotion(),
            [february_decision, (month(3), 2, 1, 1.0, month(2), 4.0, True)],
        )


def test_backfill_tree_reads_only_new_or_modified_files_regardless_of_date(
    spark, tmp_path
):
    source = tmp_path / "in é%20"
    target = f"{tmp_path}/landed"
    runs_path = f"{tmp_path}/runs"
    run_columns = (
        "'copy' AS activity",
        "DATE '2016-03-01' AS slice_start",
        "'Succeeded' AS run_status",
    )
    spark.range(1).selectExpr(
        *run_columns, "TIMESTAMP_NTZ '2016-03-20' AS started_at"
    ).write.parquet(runs_path)

    def write_source_file(name: str, text: str, month_number: int, day: int) -> Path:
        (file := source / name).parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text)
        set_modification_times([file], datetime(2016, month_number, day))
        return file

    def run_backfill() -> list[tuple]:
        return sorted(
            collect_rows(
                backfill_tree(spark, str(source), target, runs_path, months_per_pass=1)
            )
        )

    write_source_file("a/1.csv", "x\ny\n", 1, 9)
    unchanged_files = [
        write_source_file("a b/2%.csv", "z\n", 2, 9),
        write_source_file("covered.csv", "c\n", 3, 9),
        write_source_file("_run=1/3.csv", "h\n", 2, 9),
    ]
    with stopping_before_the_record(after=1):
        run_backfill()
    with unreadable(unchanged_files):
        assert run_backfill() == [("a/1.csv", month(1), 1, 2)]
        assert run_backfill() == []
        write_source_file("a/1.csv", "new\n", 1, 10)
        write_source_file("old date.csv", "w\n", 1, 2)
        assert run_backfill() == [
            ("a/1.csv", month(1), 1, 1),
            ("old date.csv", month(1), 1, 1),
        ]
    expected = [("a/1.csv", 1, "new"), ("a b/2%.csv", 1, "z"), ("old date.csv", 1, "w")]
    assert_same_rows(read_landed(spark, target).drop("arrived_at"), expected)


@pytest.mark.parametrize("job", ["stream", "schedule"])
def test_hourly_join_reads_only_files_with_matching_keys_and_appends_results(
    spark, tmp_path, job
):
    output = f"{tmp_path}/joined"
    start = datetime(2016, 1, 6)

    def append_and_join(
        hour: int, trip_medallions: str, fare_medallions: str
    ) -> list[tuple]:
        paths = [
            append_parquet_file(
                tmp_path,
                table,
                [
                    make_ride(medallion=cab, arrived_at=start + timedelta(hours=hour))
                    for cab in cabs
                ],
            )
            for table, cabs in (("trips", trip_medallions), ("fares", fare_medallions))
        ]
        if job == "stream":
            await_queries(start_prepare(spark, *paths, output))
            return sorted(
                cab
                for (cab,) in collect_rows(
                    read_joined_output(spark, output).select("medallion")
                )
            )
        result_df = analyse_on_schedule(
            spark, *paths, output, f"{tmp_path}/out", lambda df: df, "hour"
        )
        return sorted(cab for (cab,) in collect_rows(result_df.select("medallion")))

    assert append_and_join(0, "ab", "ac") == ["a"]
    assert append_and_join(1, "de", "df") == ["a", "d"]
    existing_files = files_in(output)
    with unreadable(
        [
            tmp_path / "trips.parquet/part-0001.parquet",
            tmp_path / "fares.parquet/part-0000.parquet",
        ]
    ):
        assert append_and_join(2, "fg", "bg") == ["a", "b", "d", "f", "g"]
    assert existing_files <= files_in(output)


def test_incremental_join_recovers_from_failure_and_rebuilds_changed_months(
    spark, tmp_path
):
    output = f"{tmp_path}/joined"

    def append_rides(table: str, month_number: int, cabs: str) -> str:
        return append_parquet_file(
            tmp_path, table, [arriving(month_number, medallion=cab) for cab in cabs]
        )

    def run_join() -> tuple:
        report_df = grow_joined(spark, trips_path, fares_path, output).select(
            "pairs_added", "pairs_with_older_row"
        )
        return collect_rows(report_df), "".join(
            sorted(
                row.medallion for row in read_incremental_join(spark, output).collect()
            )
        )

    append_rides("fares", 2, "b")
    trips_path = append_rides("trips", 1, "abcd")
    fares_path = append_rides("fares", 1, "a")
    assert run_join() == ([(1, 0), (1, 1)], "ab")
    append_rides("fares", 2, "c")
    with stopping_before_the_record():
        run_join()
    append_rides("fares", 2, "d")
    assert run_join() == ([(1, 0), (3, 3)], "abcd")
    january_files = files_in(f"{output}/slice_start=2016-01-01")
    pq.write_table(
        create_arrow_table([arriving(2, medallion="a")], TABLE_SCHEMAS["fares"]),
        f"{fares_path}/part-0002.parquet",
    )
    assert run_join() == ([(1, 0), (3, 3)], "aabd")
    assert files_in(f"{output}/slice_start=2016-01-01") == january_files


def test_bisect_failures_completes_all_non_failing_hours_in_one_run():
    completed_hours = []
    failing_hours = set(range(7, 8760, 168))

    def process_batch(hours: list[int]) -> None:
        if failing_hours & set(hours):
            raise SimulatedFailure
        completed_hours.extend(hours)

    assert {
        hour for hour, _ in bisect_failures(process_batch, [list(range(8760))])
    } == failing_hours
    assert (
        sorted(completed_hours) == sorted(set(range(8760)) - failing_hours)
        and len(completed_hours) == 8707
    )


def test_monthly_jobs_parse_each_text_file_once(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "joined"
    model_dir = f"{tmp_path}/models"
    output = f"{tmp_path}/scores"

    def write_input_file(month_number: int, tip: float) -> None:
        file = Path(
            write_csv(
                input_dir / f"{month_number}.csv",
                [make_ride(tip_amount=tip)],
                RIDES_FEED,
            )
        )
        file.write_text(file.read_text().replace("\n", '\n"cut within quotes\n', 1))
        set_modification_times([file], datetime(2016, month_number, 9))

    def run_job() -> list[tuple]:
        scored_df = score_and_retrain_monthly(spark, str(input_dir), model_dir, output)
        return sorted(
            collect_rows(
                scored_df.select("slice_start", "file_path", "rows_used", "prediction")
            )
        )

    write_input_file(1, 1.0)
    write_input_file(2, 3.0)
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(ValidationReport, "store", Mock(side_effect=SimulatedFailure))
        run_job()
    assert run_job() == [(month(2), "2.csv", 1, 1.0)]
    with unreadable([*input_dir.iterdir(), *files_in(f"{output}/_intake/rows")]):
        write_input_file(4, 8.0)
        assert run_job() == [(month(2), "2.csv", 1, 1.0), (month(4), "4.csv", 2, 2.0)]
    store = ModelStore(spark, model_dir, TAXI_RECIPE)
    assert (len(store.timeline()), store.current().intercept) == (3, 4.0)
    quarantine_df = spark.read.parquet(f"{output}/_intake/quarantine").select(
        "file_path", "line_no"
    )
    assert_same_rows(
        quarantine_df, [(f"{month_number}.csv", 2) for month_number in (1, 2, 4)]
    )


def test_imported_text_files_are_valid_input_for_recurring_jobs(spark, tmp_path):
    for feed in (TRIPS, FARES):
        set_modification_times(
            [
                Path(
                    write_csv(
                        tmp_path / "in" / feed.name / "a.csv", [make_ride()], feed
                    )
                )
            ],
            datetime(2016, 3, 9),
        )
        source, target = f"{tmp_path}/in/{feed.name}", f"{tmp_path}/{feed.name}"
        assert [
            import_new_files(spark, source, target, feed.name) for _ in range(2)
        ] == [1, 0]
    report_df = grow_joined(
        spark, f"{tmp_path}/trips/rows", f"{tmp_path}/fares/rows", f"{tmp_path}/joined"
    )
    assert collect_rows(report_df) == [(month(3), 1, 1, 1, 0, 1)]


def test_text_scoring_waits_for_model_and_scores_files_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "joined"
    model_dir = tmp_path / "models"
    output = f"{tmp_path}/scores"

    def prepare_batch(month_number: int) -> None:
        feed_paths = (
            write_csv(
                tmp_path / f"{f.name}.csv", [make_ride(medallion=f"C{month_number}")], f
            )
            for f in (TRIPS, FARES)
        )
        prepare(spark, *feed_paths, f"{input_dir}/{month_number}")
        set_modification_times(
            input_dir.glob(f"{month_number}/*"), datetime(2016, month_number, 1)
        )

    def read_scores() -> list[tuple]:
        scored_df = read_scored_text_rows(spark, output).select(
            "medallion", "arrived_at", "model_id", "prediction"
        )
        return sorted(collect_rows(scored_df))

    prepare_batch(1)
    write_csv(input_dir / "upload.csv.part", [make_ride()], RIDES_FEED)
    query = start_text_scoring(
        spark,
        str(input_dir),
        str(model_dir),
        output,
        pace=Pace(every="100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        assert read_scores() == []
        ModelStore(
            spark,
            write_model_version(tmp_path / "m", 1, datetime(2016, 1, 20), 1.0),
            TAXI_RECIPE,
        ).copy_delivered(ModelStore(spark, str(model_dir), TAXI_RECIPE))
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert read_scores() == [("C1", datetime(2016, 1, 1), 1, 1.0)]

    delete_last_commit(output)
    write_model_version(model_dir, 2, datetime(2016, 3, 1), 2.0)
    with unreadable(input_dir.glob("1/*.csv")):
        set_modification_times(
            [
                Path(
                    write_csv(
                        input_dir / "2.csv",
                        [make_ride(medallion="C2", mta_tax="n/a")],
                        RIDES_FEED,
                    )
                )
            ],
            datetime(2016, 2, 1),
        )
        prepare_batch(3)
        await_queries(
            start_text_scoring(
                spark,
                str(input_dir),
                str(model_dir),
                output,
                pace=Pace(files_per_batch=1),
            )
        )
    assert read_scores() == [
        (f"C{n}", datetime(2016, n, 1), model_id, float(model_id))
        for n, model_id in ((1, 1), (2, 1), (3, 2))
    ]
    assert collect_rows(
        spark.read.parquet(f"{output}/_findings/quarantine").select(
            "file_path", "reason"
        )
    ) == [("2.csv", "bad_number")]
