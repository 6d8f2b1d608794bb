from datetime import datetime
from math import inf, nan

import pytest

from tests.support.compare import assert_same_rows, collect_rows
from tests.support.rows import make_file_lines, create_df, make_ride
from tripflow.operators.cleaning import (
    filter_clean_rows,
    clean_table,
    drop_columns,
    get_rejected_rows,
)
from tripflow.operators.delivered_files import check_headers, parse_by_position
from tripflow.operators.joining import join_feeds
from tripflow.operators.reconciliation import (
    reconcile_by_month,
    find_duplicate_keys,
    find_unmatched_rows,
)
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.sketches import approx_quantiles_by_group
from tripflow.operators.slicing import count_by_slice
from tripflow.operators.views import run_sql
from tripflow.plans import Feed, Period
from tripflow.plans.taxi import VALID_RIDE_RANGES, TAXI_RECIPE, TIP_FORMULA

PAIR_FEED = Feed("pairs", {"name": "string", "size": "int"})


@pytest.mark.parametrize(
    ("trips", "fares", "pairs"),
    [
        ([make_ride()], [make_ride()], 1),
        ([make_ride()] * 2, [make_ride()] * 3, 6),
        ([make_ride()], [make_ride(medallion="cab1")], 0),
        ([make_ride()], [make_ride(pickup_datetime="2016-01-05T10:00:00")], 0),
        (
            [make_ride(hack_license=None), make_ride(medallion="")],
            [make_ride(hack_license=None), make_ride(medallion="")],
            0,
        ),
        ([make_ride(pickup_datetime="junk")], [make_ride(pickup_datetime="junk")], 1),
    ],
)
def test_join_matches_only_identical_non_empty_keys(spark, trips, fares, pairs):
    assert (
        join_feeds(
            create_df(spark, "trips", trips),
            create_df(spark, "fares", fares),
            TAXI_RECIPE,
        ).count()
        == pairs
    )


def test_joined_row_has_trip_vendor_and_calendar_columns(spark):
    trips_df = create_df(spark, "trips", [make_ride(rate_code="")])
    fares_df = create_df(spark, "fares", [make_ride(vendor_id="OTHER")])
    expected = make_ride(rate_code=None)
    assert join_feeds(trips_df, fares_df, TAXI_RECIPE).first().asDict() == {
        name: expected[name] for name in TAXI_RECIPE.joined_columns
    }


@pytest.mark.parametrize(
    ("column", "kept", "dropped"),
    [
        ("passenger_count", [1, 7], [0, 8]),
        ("tip_amount", [0, 40], [-0.01, 40.01]),
        ("fare_amount", [0.01, 200], [0, 200.01]),
        ("trip_distance", [0.01, 100], [0, 100.01]),
        ("trip_time_in_secs", [11, 7200], [10, 7201]),
    ],
)
def test_range_rules_split_valid_and_rejected_rows_at_exact_bounds(
    spark, column, kept, dropped
):
    dropped = [*map(float, dropped), None, nan, inf, -inf]
    rides_df = create_df(
        spark, "train_rides", [make_ride(**{column: value}) for value in kept + dropped]
    )
    assert_same_rows(
        filter_clean_rows(rides_df, VALID_RIDE_RANGES).select(column),
        [(float(value),) for value in kept],
    )
    rejected_df = get_rejected_rows(rides_df, VALID_RIDE_RANGES).select(
        column, "failed_rules"
    )
    assert_same_rows(rejected_df, [(value, column) for value in dropped])


def test_cleaning_keeps_label_and_predictors_and_validates_dropped_columns(spark):
    rides_df = create_df(spark, "train_rides", [make_ride()]).drop("arrived_at")
    assert set(clean_table(rides_df, TAXI_RECIPE).columns) == set(TIP_FORMULA.columns)
    with pytest.raises(ValueError, match="'surcharge '"):
        drop_columns(rides_df, ["surcharge "])


def test_malformed_lines_are_flagged_with_first_parse_error(spark):
    # Synthetic CSV lines, some of them deliberately malformed.
    lines = ["name,size", "k,1", "m,oops", "n", "o,", "p,x,3", "  ", '"q,""r""","4"']
    parsed_df = parse_by_position(
        create_df(spark, "csv_lines", make_file_lines("pairs/a.csv", lines)), PAIR_FEED
    )
    assert_same_rows(
        parsed_df.select(
            "line_no", "name", "size", "field_count", "reason", "bad_column"
        ),
        [
            (2, "k", 1, 2, None, None),
            (3, "m", None, 2, "bad_number", "size"),
            (4, "n", None, 1, "too_few_fields", None),
            (5, "o", None, 2, None, None),
            (6, "p", None, 3, "too_many_fields", None),
            (8, 'q,"r"', 4, 2, None, None),
        ],
    )


def test_header_statuses(spark):
    headers = {
        "ok": '\ufeff Name ,"SIZE"',
        "reordered": "size,name",
        "no_header": "k,1",
        "mismatch": "name,weight",
    }
    lines = [
        line
        for status, header in headers.items()
        for line in make_file_lines(f"pairs/{status}.csv", [header, "a,1", ""])
    ]
    missing_columns = {
        "ok": "",
        "reordered": "",
        "no_header": "name,size",
        "mismatch": "size",
    }
    expected = [
        (f"pairs/{status}.csv", "pairs", status, columns, 1)
        for status, columns in missing_columns.items()
    ]
    assert_same_rows(
        check_headers(create_df(spark, "csv_lines", lines), [PAIR_FEED]), expected
    )


def test_unmatched_rows_distinguish_key_formatting_mismatches_from_missing_keys(spark):
    trips = [
        make_ride(),
        make_ride(medallion=" cab1"),
        make_ride(medallion="CAB2"),
        make_ride(medallion="CAB2"),
        make_ride(medallion=""),
    ]
    unmatched_df = find_unmatched_rows(
        create_df(spark, "trips", trips),
        create_df(spark, "fares", [make_ride(), make_ride(medallion="cab2 ")]),
    )
    expected = [
        ("trip", " cab1", "spelling"),
        *[("trip", "CAB2", "spelling")] * 2,
        ("trip", "", "null_key"),
    ]
    assert_same_rows(
        unmatched_df.select("side", "medallion", "reason"),
        [*expected, ("fare", "cab2 ", "spelling")],
    )


def test_counts_heavily_duplicated_key_without_materializing_join(spark):
    trips_df, fares_df = (
        create_df(spark, table, [make_ride()])
        .selectExpr("*", "explode(sequence(1, 1000000))")
        .drop("col")
        for table in ("trips", "fares")
    )
    assert reconcile_by_month(trips_df, fares_df).first().joined_rows == 10**12
    assert collect_rows(find_duplicate_keys(trips_df, fares_df))[0][3:] == (
        10**6,
        1,
        10**6,
        1,
        10**12,
    )


def test_slices_are_active_when_they_overlap_the_period(spark):
    timestamps = [
        "2016-03-31 23:59:59",
        "2016-04-01 00:00:00",
        "2016-04-02 00:00:00",
        "junk",
    ]
    trips_df = create_df(
        spark,
        "trips",
        [make_ride(pickup_datetime=timestamp) for timestamp in timestamps],
    )
    slices_df = count_by_slice(
        trips_df,
        "pickup_datetime",
        ["day"],
        Period(datetime(2016, 4, 1, 12), datetime(2016, 4, 2)),
    )
    days = [datetime(2016, 3, 31), datetime(2016, 4, 1), datetime(2016, 4, 2), None]
    assert_same_rows(
        slices_df.select("slice_start", "rows", "active"),
        [(day, 1, day == days[1]) for day in days],
    )


def test_lookup_table_is_broadcast_only_within_row_limit(spark):
    def join_lookup(max_rows: int):
        return spark.range(100).join(
            broadcast_if_small(spark.range(10), max_rows), "id"
        )

    for max_rows, strategy in ((10, "BroadcastHashJoin"), (9, "SortMergeJoin")):
        assert join_lookup(max_rows).count() == 10
        assert (
            strategy
            in join_lookup(max_rows)._jdf.queryExecution().executedPlan().toString()
        )


def test_views_stay_available_for_later_statements(spark):
    views = {"some_trips": create_df(spark, "trips", [make_ride()])}
    assert run_sql(spark, "SELECT count(*) FROM some_trips", views).first()[0] == 1
    assert run_sql(spark, "SELECT medallion FROM some_trips", {}).first()[0] == "CAB1"


def test_approx_quantiles_of_millions_of_values_are_within_rank_error(spark):
    row_count = 3_000_000
    permuted_df = spark.range(row_count, numPartitions=300).selectExpr(
        "'all' AS part", f"id * 7919 % {row_count} AS value"
    )
    for _, per_mille, count, quantile in approx_quantiles_by_group(
        permuted_df, "part", "value", [1, 500, 999], scale=1000
    ).collect():
        assert count == row_count
        assert quantile / row_count == pytest.approx(per_mille / 1000, abs=0.0005)
