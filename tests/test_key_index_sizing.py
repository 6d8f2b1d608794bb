"""Tests that the number of keys per key index task stays bounded regardless of feed size. All rides are synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support.compare import assert_same_rows
from tests.support.rows import append_parquet_file, make_ride
from tests.test_join_sizing import write_feeds, make_rides
from tripflow.examples.median_tips import analyse
from tripflow.jobs.end_to_end import refresh_monthly
from tripflow.jobs.joined_table import grow_joined
from tripflow.jobs.scheduled import analyse_on_schedule
from tripflow.sources import key_index

KEYS_PER_TASK = 100
FEBRUARY = datetime(2016, 2, 6, 7)


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    settings(shuffle_partitions=2)
    monkeypatch.setattr(key_index, "KEYS_PER_TASK", KEYS_PER_TASK, raising=False)


def read_index_entries_by_task(joined_dir: Path, feed: str) -> list[list[dict]]:
    return [
        pq.read_table(file).to_pylist()
        for file in joined_dir.glob(f"_keys/{feed}/1/part-*.parquet")
    ]


def assert_indexed_by_bounded_tasks(joined_dir: Path, expected_count: int) -> None:
    for feed in ("trips", "fares"):
        task_sizes = list(map(len, read_index_entries_by_task(joined_dir, feed)))
        assert sum(task_sizes) == expected_count
        assert max(task_sizes) < 1.5 * KEYS_PER_TASK


def test_scheduled_analysis_bounds_keys_per_task_and_joins_late_arriving_rows(
    spark, tmp_path
):
    paths = *write_feeds(tmp_path, 1500), f"{tmp_path}/joined", f"{tmp_path}/results"
    analyse_on_schedule(spark, *paths, analyse, "hour", now=datetime.max)
    assert_indexed_by_bounded_tasks(tmp_path / "joined", 1500)

    append_parquet_file(
        tmp_path,
        "fares",
        [make_ride(medallion="CAB1499", tip_amount=9.0, arrived_at=FEBRUARY)],
    )
    results_df = analyse_on_schedule(spark, *paths, analyse, "hour", now=datetime.max)
    assert_same_rows(results_df.select("rides", "median_tip"), [(1500, 2.0), (1, 9.0)])


def test_hot_key_is_indexed_across_tasks_and_all_rows_are_matched(spark, tmp_path):
    trips_path = append_parquet_file(
        tmp_path, "trips", [make_ride(medallion="CAB1")] * 1500
    )
    paths = (
        trips_path,
        append_parquet_file(tmp_path, "fares", make_rides(1)),
        f"{tmp_path}/joined",
    )
    grow_joined(spark, *paths)
    task_sizes = list(
        map(len, read_index_entries_by_task(tmp_path / "joined", "trips"))
    )
    assert sum(task_sizes) == 1500 // KEYS_PER_TASK
    assert max(task_sizes) < sum(task_sizes) / 2

    append_parquet_file(
        tmp_path, "fares", [make_ride(medallion="CAB1", arrived_at=FEBRUARY)]
    )
    assert [row.pairs_added for row in grow_joined(spark, *paths).collect()] == [
        0,
        1500,
    ]


def test_monthly_refresh_bounds_keys_per_task_and_trains_on_late_arriving_rows(
    spark, tmp_path
):
    input_paths = *write_feeds(tmp_path, 1000), append_parquet_file(
        tmp_path, "score_rides", make_rides(1)
    )
    paths = *input_paths, *(
        f"{tmp_path}/{name}" for name in ("joined", "models", "scores")
    )
    refresh_monthly(spark, *paths)
    assert_indexed_by_bounded_tasks(tmp_path / "joined", 1000)

    for table in ("fares", "score_rides"):
        append_parquet_file(
            tmp_path, table, [make_ride(medallion="CAB999", arrived_at=FEBRUARY)]
        )
    assert_same_rows(
        refresh_monthly(spark, *paths).select("rows_used", "prediction"),
        [(1000, 2.0), (1001, 2.0)],
    )
