"""Test the physical plan properties that jobs need in order to scale: pushdown, minimal shuffles and skew handling."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.awkward import random_rides
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import append_parquet_file, make_ride
from tests.support.session import data_folder
from tripflow.models.cells import compute_cell_moments
from tripflow.operators import skew
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.operators.joining import join_feeds, joined_columns, match_rows
from tripflow.operators.reconciliation import find_unmatched_rows
from tripflow.operators.skew import Salting
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.queries import accuracy, deliveries, feeds, predictions, quality, training
from tripflow.queries.data_folder import DataFolder


@pytest.fixture(autouse=True)
def tables_too_large_to_broadcast(settings):
    settings(autoBroadcastJoinThreshold=-1)


@pytest.fixture
def data(spark):
    return DataFolder(spark, data_folder("awkward"))


def get_query_plan(df, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue()


def operators_above_scans(plan: str):
    """Yield the operator names on the path from each file scan to the plan root, starting with the scan."""
    stack = []
    for indent, name in re.findall(r"^([ :+-]*)(\w+)", plan, re.MULTILINE):
        stack = [
            *(node for node in stack if node[0] < len(indent)),
            (len(indent), name),
        ]
        if name == "FileScan":
            yield [name for _, name in reversed(stack)]


def test_predicate_pushdown_and_column_pruning_apply_to_both_join_inputs(
    data, settings
):
    settings(maxMetadataStringLength=10_000)
    plan = get_query_plan(
        compute_cell_moments(
            filter_usable_rows(
                join_feeds(data.trips, data.fares, TAXI_RECIPE), TAXI_RECIPE
            ),
            TAXI_RECIPE.formula,
        ),
        "formatted",
    )
    pushed_filters, read_schemas = (
        "".join(re.findall(f"{name}: .*", plan))
        for name in ("PushedFilters", "ReadSchema")
    )
    assert all(
        f"LessThanOrEqual({name}," in pushed_filters
        for name in ("tip_amount", "fare_amount", "trip_distance")
    )
    assert "pickup_longitude" not in read_schemas and "tolls_amount" not in read_schemas
    assert "salt" not in plan


@pytest.mark.parametrize(
    "query",
    [
        deliveries.trip_file_scan,
        feeds.calendar_features,
        training.design_matrix,
        predictions.score_unseen_levels,
        predictions.score_untipped_rides,
    ],
    ids=lambda query: query.__name__,
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, data, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query(spark, data.root))
    )


@pytest.mark.parametrize(
    "query",
    [predictions.asof_scoring, accuracy.largest_errors],
    ids=lambda query: query.__name__,
)
def test_small_table_joins_do_not_shuffle_rides(spark, data, query):
    assert not re.search(
        "SortMergeJoin|NestedLoop|Cartesian|Window",
        get_query_plan(query(spark, data.root)),
    )


@pytest.mark.parametrize(
    "query",
    [
        deliveries.file_header_check,
        feeds.sql_over_views,
        feeds.join_reconciliation,
        feeds.repeated_ride_keys,
        feeds.slice_readiness,
        quality.factor_levels,
        quality.predictor_drift,
        training.per_cab_models,
        accuracy.error_by_segment,
        accuracy.model_version_comparison,
        accuracy.monthly_backtest,
    ],
    ids=lambda query: query.__name__,
)
def test_rows_are_aggregated_before_any_shuffle(spark, data, query):
    plan = get_query_plan(query(spark, data.root))
    assert not re.search("NestedLoop|Cartesian", plan)
    operator_chains = list(operators_above_scans(plan))
    assert operator_chains
    for chain in operator_chains:
        assert (
            next(name for name in chain if name in ("HashAggregate", "Exchange"))
            == "HashAggregate"
        )


def test_skewed_join_keys_are_spread_across_partitions(
    spark, tmp_path, settings, monkeypatch
):
    settings(adaptive_coalescePartitions_enabled=False)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    unskewed_rides = random_rides(800, seed=1)
    hot_trip, hot_fare, unmatched_trip = (
        make_ride(medallion=cab) for cab in ("many trips", "many fares", "no fare")
    )
    append_parquet_file(
        tmp_path,
        "trips",
        [*unskewed_rides, *[hot_trip] * 800, hot_fare, *[unmatched_trip] * 800],
    )
    append_parquet_file(
        tmp_path, "fares", [*unskewed_rides, hot_trip, hot_trip, *[hot_fare] * 800]
    )
    data = DataFolder(spark, str(tmp_path))

    joined_df = join_feeds(data.trips, data.fares, TAXI_RECIPE)
    assert_same_rows(
        joined_df,
        joined_columns(
            match_rows(data.trips, data.fares, TAXI_RECIPE, Salting()), TAXI_RECIPE
        ),
    )
    for result_df, expected_count in (
        (joined_df, 3200),
        (find_unmatched_rows(data.trips, data.fares), 800),
    ):
        partition_sizes = [
            count
            for _, count in result_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert sum(partition_sizes) == expected_count
        assert max(partition_sizes) < expected_count / 3


def test_key_with_high_join_fanout_is_spread_across_partitions(
    spark, tmp_path, settings
):
    settings(autoBroadcastJoinThreshold="10m")
    for table in ("trips", "fares"):
        append_parquet_file(tmp_path, table, [make_ride()] * 6000)
    data = DataFolder(spark, str(tmp_path))
    partition_sizes = [
        count
        for _, count in join_feeds(data.trips, data.fares, TAXI_RECIPE)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6000**2
    assert max(partition_sizes) < 6000**2 / 2


@pytest.mark.parametrize("slots", [3, 1 << 18])
def test_salts_hot_keys_beyond_listed_key_limit(spark, monkeypatch, slots):
    for name, value in {
        "MIN_HOT_ROWS": 1000,
        "PAIRS_PER_TASK": 100,
        "_LISTED_KEYS": 2,
        "_SLOTS": slots,
    }.items():
        monkeypatch.setattr(skew, name, value)
    left_df = spark.range(600, numPartitions=2).selectExpr(
        "if(id < 480, id % 12, id) AS key", "id AS one"
    )
    right_df = spark.range(600, numPartitions=2).selectExpr(
        "if(id < 240, id % 12, id) AS key", "id AS other"
    )
    salting = Salting.measure(left_df.select("key"), right_df.select("key"))
    assert len(salting.grids) == 2 and len(salting.slots) <= slots

    joined_rows = collect_rows(
        salting.left(left_df, ["key"]).join(
            salting.right(right_df, ["key"]), ["key", skew.SALT_COLUMN]
        )
    )
    assert_same_rows(
        [(key, left_id, right_id) for key, _, left_id, right_id in joined_rows],
        left_df.join(right_df, "key"),
    )
    assert max(Counter(row[:2] for row in joined_rows).values()) < 40 * 20 / 3
