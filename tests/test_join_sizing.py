"""Tests that the number of rows per join task stays bounded regardless of feed size. All rides are synthetic."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_same_rows
from tests.support.rows import append_parquet_file, make_ride
from tests.test_physical_plans import get_query_plan
from tripflow.examples.median_tips import analyse
from tripflow.jobs.end_to_end import refresh_monthly
from tripflow.jobs.joined_table import grow_joined
from tripflow.jobs.scheduled import analyse_on_schedule
from tripflow.operators import joining, skew
from tripflow.operators.joining import join_feeds
from tripflow.operators.skew import Salting
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.queries.data_folder import DataFolder

ROWS_PER_TASK = 200


@pytest.fixture(autouse=True)
def small_tasks(settings, monkeypatch):
    settings(shuffle_partitions=2)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 50, raising=False)
    monkeypatch.setattr(joining, "ROWS_PER_TASK", ROWS_PER_TASK, raising=False)


def make_rides(count: int) -> list[dict]:
    return [
        make_ride(medallion=f"CAB{i}", tip_amount=float(i % 5)) for i in range(count)
    ]


def write_feeds(base_dir: Path, count: int) -> list[str]:
    return [
        append_parquet_file(base_dir, table, make_rides(count))
        for table in ("trips", "fares")
    ]


def assert_written_by_bounded_tasks(joined_dir: Path, expected_count: int) -> None:
    rows_by_task = Counter()
    for file in joined_dir.glob("slice_start=*/*/part-*.parquet"):
        rows_by_task[file.name.split("-")[1]] += pq.read_metadata(file).num_rows
    assert rows_by_task.total() == expected_count
    assert max(rows_by_task.values()) < ROWS_PER_TASK


@pytest.mark.parametrize("count", [600, 1800])
def test_join_task_count_scales_with_feed_size(spark, tmp_path, count):
    report_df = grow_joined(spark, *write_feeds(tmp_path, count), f"{tmp_path}/joined")
    assert [row.pairs_added for row in report_df.collect()] == [count]
    assert_written_by_bounded_tasks(tmp_path / "joined", count)


def test_salted_join_bounds_partition_size(spark, tmp_path):
    append_parquet_file(
        tmp_path, "trips", [*make_rides(1200), *[make_ride(medallion="CAB1")] * 400]
    )
    append_parquet_file(tmp_path, "fares", make_rides(1200))
    data = DataFolder(spark, str(tmp_path))
    joined_df = join_feeds(data.trips, data.fares, TAXI_RECIPE)
    assert_same_rows(
        joined_df, join_feeds(data.trips, data.fares, TAXI_RECIPE, Salting())
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < ROWS_PER_TASK
    )


@pytest.mark.parametrize(("fares", "is_broadcast"), [(40, True), (80, False)])
def test_feed_is_broadcast_only_below_row_threshold(
    spark, tmp_path, fares, is_broadcast
):
    append_parquet_file(tmp_path, "trips", make_rides(100))
    append_parquet_file(tmp_path, "fares", make_rides(fares))
    data = DataFolder(spark, str(tmp_path))
    assert (
        "BroadcastHashJoin"
        in get_query_plan(join_feeds(data.trips, data.fares, TAXI_RECIPE))
    ) == is_broadcast


def test_scheduled_analysis_bounds_rows_per_join_task(spark, tmp_path):
    paths = *write_feeds(tmp_path, 1000), f"{tmp_path}/joined", f"{tmp_path}/results"
    results_df = analyse_on_schedule(spark, *paths, analyse, "hour", now=datetime.max)
    assert_same_rows(results_df.select("rides", "median_tip"), [(1000, 2.0)])
    assert_written_by_bounded_tasks(tmp_path / "joined", 1000)


def test_monthly_refresh_bounds_rows_per_join_task(spark, tmp_path):
    input_paths = *write_feeds(tmp_path, 1000), append_parquet_file(
        tmp_path, "score_rides", make_rides(1)
    )
    scored_df = refresh_monthly(
        spark,
        *input_paths,
        *(f"{tmp_path}/{name}" for name in ("joined", "models", "scores")),
    )
    assert_same_rows(scored_df.select("rows_used", "prediction"), [(1000, 2.0)])
    assert_written_by_bounded_tasks(tmp_path / "joined", 1000)
