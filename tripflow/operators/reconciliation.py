"""Reconcile the join of two feeds: matched rows, unmatched rows and fan-out from duplicate keys.

The feeds are never joined row by row. Each side is aggregated to counts per key before the shuffle and the counts are
multiplied, so a key with millions of duplicates costs no more than any other.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, expr, when

from tripflow.functions import clock
from tripflow.functions.fields import ascii_upper
from tripflow.functions.values import prevent_filter_pushdown, fails, quoted
from tripflow.operators.joining import has_join_key
from tripflow.operators.skew import SALT_COLUMN, Salting
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.taxi import FARES, RIDE_KEY, TRIPS

_HAS_JOIN_KEY = has_join_key(TRIPS, RIDE_KEY)
_PICKUP_TIME_SQL = clock.parse_timestamp("pickup_datetime")


def reconcile_by_month(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Count each feed's rows, joined rows, unmatched rows and vendor conflicts per pickup month.

    Rows with an invalid pickup time are grouped under a null `slice_start`.
    """
    # Rows without a join key only need counting, so null out their key columns to group them by month.
    key_exprs = [f"if({_HAS_JOIN_KEY}, {name}, NULL) AS {name}" for name in RIDE_KEY]
    combined_df = _union_feeds(
        trips,
        fares,
        f"{clock.month_of(_PICKUP_TIME_SQL)} AS slice_start",
        *key_exprs,
        "vendor_id",
    )
    vendor_counts = combined_df.groupBy("slice_start", *RIDE_KEY, "vendor_id").agg(
        expr("count_if(side = 'trip') AS trips"),
        expr("count_if(side = 'fare') AS fares"),
    )
    key_counts = vendor_counts.groupBy("slice_start", *RIDE_KEY).agg(
        expr("sum(trips) AS trips"),
        expr("sum(fares) AS fares"),
        expr("sum(if(vendor_id IS NULL, 0, trips)) AS trips_with_vendor"),
        expr("sum(if(vendor_id IS NULL, 0, fares)) AS fares_with_vendor"),
        expr(
            "sum(if(vendor_id IS NULL OR medallion IS NULL, 0, trips * fares)) AS agreeing_pairs"
        ),
    )
    is_matched = "(medallion IS NOT NULL AND trips > 0 AND fares > 0)"
    return key_counts.groupBy("slice_start").agg(
        expr("sum(trips) AS trip_rows"),
        expr("sum(fares) AS fare_rows"),
        expr(f"sum(if({is_matched}, trips * fares, 0)) AS joined_rows"),
        expr(f"sum(if({is_matched}, 0, trips)) AS trips_without_fare"),
        expr(f"sum(if({is_matched}, 0, fares)) AS fares_without_trip"),
        expr(
            f"sum(if({is_matched}, trips_with_vendor * fares_with_vendor - agreeing_pairs, 0)) AS vendor_conflicts"
        ),
    )


def find_unmatched_rows(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return every trip and fare that the join drops, with the reason: `null_key`, `spelling` or `absent`.

    `spelling` means the key matches the other feed after normalization: trimming, uppercasing and replacing the `T`
    in the timestamp with a space.
    """
    combined_df = _union_feeds(trips, fares, *RIDE_KEY, ARRIVED_AT)
    keyed_df = combined_df.filter(_HAS_JOIN_KEY)
    key_presence = keyed_df.groupBy(*RIDE_KEY).agg(
        expr("bool_or(side = 'trip') AS in_trips"),
        expr("bool_or(side = 'fare') AS in_fares"),
    )
    medallion, licence, pickup = (ascii_upper(f"trim({name})") for name in RIDE_KEY)
    key_window = Window.partitionBy(
        expr(medallion), expr(licence), expr(f"replace({pickup}, 'T', ' ')")
    )
    has_normalized_match = bool_or("in_trips").over(key_window) & bool_or(
        "in_fares"
    ).over(key_window)
    reasons = key_presence.withColumn(
        "reason", when(has_normalized_match, "spelling").otherwise("absent")
    )
    unmatched_keys = reasons.filter("in_trips != in_fares").select(*RIDE_KEY, "reason")

    null_key_df = combined_df.filter(fails(_HAS_JOIN_KEY)).selectExpr(
        "*", "'null_key' AS reason"
    )
    salting = Salting.measure(keyed_df.select(*RIDE_KEY))
    unmatched_df = salting.left(keyed_df, RIDE_KEY).join(
        salting.right(unmatched_keys, RIDE_KEY), [*RIDE_KEY, SALT_COLUMN]
    )
    return null_key_df.unionByName(unmatched_df.drop(SALT_COLUMN))


def find_duplicate_keys(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """Return the keys duplicated in either feed. Exact duplicates count as one distinct row; corrections add another."""
    distinct_trips = trips.filter(_HAS_JOIN_KEY).groupBy(*TRIPS.names).count()
    distinct_fares = fares.filter(_HAS_JOIN_KEY).groupBy(*FARES.names).count()
    key_counts = (
        _union_feeds(distinct_trips, distinct_fares, *RIDE_KEY, quoted("count"))
        .groupBy(*RIDE_KEY)
        .agg(
            expr("sum(if(side = 'trip', `count`, 0)) AS trip_rows"),
            expr("count_if(side = 'trip') AS distinct_trips"),
            expr("sum(if(side = 'fare', `count`, 0)) AS fare_rows"),
            expr("count_if(side = 'fare') AS distinct_fares"),
        )
    )
    return key_counts.filter("trip_rows > 1 OR fare_rows > 1").selectExpr(
        "*", "trip_rows * fare_rows AS joined_rows"
    )


def compute_daily_readiness(trips: DataFrame, fares: DataFrame) -> DataFrame:
    """For each pickup day, compute when both feeds first had data to join and count the late-arriving rows."""
    combined_df = _union_feeds(
        trips,
        fares,
        f"{prevent_filter_pushdown(clock.to_date(_PICKUP_TIME_SQL))} AS slice_day",
        ARRIVED_AT,
    )
    deliveries = combined_df.groupBy(
        "slice_day", "side", expr(f"{clock.to_date(ARRIVED_AT)} AS arrival_day")
    ).agg(
        expr("count(*) AS rows"),
        expr(f"min({ARRIVED_AT}) AS first"),
        expr(f"max({ARRIVED_AT}) AS last"),
    )
    first_trip = "min(if(side = 'trip', first, NULL)) OVER (PARTITION BY slice_day)"
    first_fare = "min(if(side = 'fare', first, NULL)) OVER (PARTITION BY slice_day)"
    readiness_df = deliveries.selectExpr(
        "*", f"{first_trip} AS first_trip", f"{first_fare} AS first_fare"
    ).selectExpr(
        "*",
        "if(first_trip IS NULL OR first_fare IS NULL, NULL, greatest(first_trip, first_fare)) AS ready_at",
        "CASE WHEN first_trip IS NULL THEN 'trips' WHEN first_fare IS NULL THEN 'fares' END AS waiting_for",
    )
    daily_stats = readiness_df.groupBy("slice_day", "ready_at", "waiting_for").agg(
        expr("sum(if(side = 'trip', rows, 0)) AS trip_rows"),
        expr("sum(if(side = 'fare', rows, 0)) AS fare_rows"),
        expr(
            f"sum(if(arrival_day > {clock.to_date('ready_at')}, rows, 0)) AS late_rows"
        ),
        expr("max(last) AS last_arrival"),
    )
    columns = [
        "slice_day",
        "trip_rows",
        "fare_rows",
        "ready_at",
        "waiting_for",
        "late_rows",
        "last_arrival",
    ]
    return daily_stats.filter("slice_day IS NOT NULL").select(*columns)


def _union_feeds(trips: DataFrame, fares: DataFrame, *columns: str) -> DataFrame:
    return trips.selectExpr("'trip' AS side", *columns).union(
        fares.selectExpr("'fare' AS side", *columns)
    )
