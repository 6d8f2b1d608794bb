"""DuckDB SQL equivalents of the `feeds` queries, using row-level joins without pre-aggregation."""

from tripflow.queries.common_sql import (
    ARRIVAL_MONTH,
    HAS_KEY,
    PICKUP_TS,
    PICKUP_MONTH,
    RIDE_KEY,
    trip_fare_join_sql,
)

_FEEDS_UNION = f"""(SELECT 'trip' AS side, {RIDE_KEY}, arrived_at FROM trips
                   UNION ALL SELECT 'fare', {RIDE_KEY}, arrived_at FROM fares)"""


def _unmatched_rows_sql(table: str, other_table: str) -> str:
    return f"(SELECT * FROM {table} ANTI JOIN (SELECT * FROM {other_table} WHERE {HAS_KEY}) USING ({RIDE_KEY}))"


def _normalised(column: str) -> str:
    return f"translate(trim({column}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


_NORMALISED_KEY = f"""[{_normalised("medallion")}, {_normalised("hack_license")},
                   replace({_normalised("pickup_datetime")}, 'T', ' ')]"""

TIPS_BY_VENDOR_PAYMENT_AND_HOUR = f"""
    SELECT t.vendor_id, payment_type, hour({PICKUP_TS})::INT AS pickup_hour, count(*) AS rides,
           count(*) FILTER (isfinite(tip_amount) AND tip_amount > 0) AS tipped_rides,
           avg(tip_amount) FILTER (isfinite(tip_amount)) AS mean_tip,
           avg(fare_amount) FILTER (isfinite(fare_amount)) AS mean_fare
    FROM {trip_fare_join_sql()} GROUP BY ALL"""

PICKUP_CALENDAR = f"""
    SELECT {RIDE_KEY}, {PICKUP_TS} AS pickup_ts, epoch(pickup_ts)::BIGINT AS epoch_seconds,
           hour(pickup_ts)::INT AS pickup_hour, weekofyear(pickup_ts)::INT AS pickup_week,
           isodow(pickup_ts)::INT AS pickup_weekday
    FROM trips"""

TRIPS_BY_SLICE = " UNION ALL ".join(f"""
    SELECT '{grain}' AS grain, slice_start, slice_start + INTERVAL 1 {grain} AS slice_end, trip_rows,
           coalesce(slice_end > '2016-04-01' AND slice_start < '2016-04-02', false) AS active
    FROM (SELECT date_trunc('{grain}', {PICKUP_TS})::TIMESTAMP AS slice_start, count(*) AS trip_rows
          FROM trips GROUP BY 1)""" for grain in ("hour", "day", "month"))

JOIN_TOTALS_BY_MONTH = f"""
    SELECT {PICKUP_MONTH} AS slice_start,
           count(*) FILTER (kind = 'trip') AS trip_rows, count(*) FILTER (kind = 'fare') AS fare_rows,
           count(*) FILTER (kind = 'pair') AS joined_rows, count(*) FILTER (kind = 'lone trip') AS trips_without_fare,
           count(*) FILTER (kind = 'lone fare') AS fares_without_trip,
           count(*) FILTER (kind = 'clash') AS vendor_conflicts
    FROM (
        SELECT side AS kind, pickup_datetime FROM {_FEEDS_UNION}
        UNION ALL SELECT 'pair', pickup_datetime FROM {trip_fare_join_sql()}
        UNION ALL SELECT 'clash', pickup_datetime FROM {trip_fare_join_sql()} WHERE t.vendor_id != f.vendor_id
        UNION ALL SELECT 'lone trip', pickup_datetime FROM {_unmatched_rows_sql("trips", "fares")}
        UNION ALL SELECT 'lone fare', pickup_datetime FROM {_unmatched_rows_sql("fares", "trips")}
    ) GROUP BY 1"""

UNMATCHED_ROWS = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {RIDE_KEY}, arrived_at,
           CASE WHEN NOT {HAS_KEY} THEN 'null_key'
                WHEN {_NORMALISED_KEY} IN (SELECT {_NORMALISED_KEY} FROM {other_table} WHERE {HAS_KEY}) THEN 'spelling'
                ELSE 'absent' END AS reason
    FROM {_unmatched_rows_sql(table, other_table)}"""
    for side, table, other_table in (
        ("trip", "trips", "fares"),
        ("fare", "fares", "trips"),
    )
)

DUPLICATE_KEYS = f"""
    SELECT {RIDE_KEY}, count(*) FILTER (kind = 'trip') AS trip_rows,
           count(*) FILTER (kind = 'one trip') AS distinct_trips,
           count(*) FILTER (kind = 'fare') AS fare_rows, count(*) FILTER (kind = 'one fare') AS distinct_fares,
           trip_rows * fare_rows AS joined_rows
    FROM (
        SELECT side AS kind, {RIDE_KEY} FROM {_FEEDS_UNION}
        UNION ALL SELECT 'one trip', {RIDE_KEY} FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM trips)
        UNION ALL SELECT 'one fare', {RIDE_KEY} FROM (SELECT DISTINCT * EXCLUDE (arrived_at) FROM fares)
    )
    WHERE {HAS_KEY} GROUP BY {RIDE_KEY} HAVING trip_rows > 1 OR fare_rows > 1"""

READINESS_BY_DAY = f"""
    WITH delivery AS (SELECT side, arrived_at, ({PICKUP_TS})::DATE AS slice_day FROM {_FEEDS_UNION}),
    day AS (
        SELECT slice_day, count(*) FILTER (side = 'trip') AS trip_rows, count(*) FILTER (side = 'fare') AS fare_rows,
               CASE WHEN trip_rows > 0 AND fare_rows > 0 THEN
                   greatest(min(arrived_at) FILTER (side = 'trip'), min(arrived_at) FILTER (side = 'fare'))
               END AS ready_at,
               CASE WHEN trip_rows = 0 THEN 'trips' WHEN fare_rows = 0 THEN 'fares' END AS waiting_for
        FROM delivery GROUP BY slice_day
    )
    SELECT slice_day, trip_rows, fare_rows, ready_at, waiting_for,
           count(*) FILTER (arrived_at::DATE > ready_at::DATE) AS late_rows, max(arrived_at) AS last_arrival
    FROM day JOIN delivery USING (slice_day) GROUP BY ALL"""

MONTHS_TO_REBUILD = f"""
    WITH month AS (SELECT {PICKUP_MONTH} AS slice_start, max(arrived_at) AS last_arrival FROM {_FEEDS_UNION} GROUP BY 1),
    success AS (
        SELECT slice_start, max(started_at) AS last_success FROM slice_runs
        WHERE activity = 'prepare' AND run_status = 'Succeeded' GROUP BY 1
    ),
    joined AS (SELECT {PICKUP_MONTH} AS slice_start, count(*) AS pairs FROM {trip_fare_join_sql()} GROUP BY 1)
    SELECT slice_start, CASE WHEN last_success IS NULL THEN 'missing' ELSE 'stale' END AS reason,
           row_number() OVER (ORDER BY slice_start DESC)::INT AS run_order, coalesce(pairs, 0) AS joined_rows
    FROM month LEFT JOIN success USING (slice_start) LEFT JOIN joined USING (slice_start)
    WHERE slice_start IS NOT NULL AND (last_success IS NULL OR last_arrival > last_success)"""

NEW_JOINED_ROWS_BY_MONTH = f"""
    SELECT {ARRIVAL_MONTH} AS slice_start, count(*) FILTER (side = 'trip') AS new_trips,
           count(*) FILTER (side = 'fare') AS new_fares, count(*) FILTER (side LIKE '%pair') AS pairs_added,
           count(*) FILTER (side = 'late pair') AS pairs_with_older_row,
           (sum(pairs_added) OVER (ORDER BY slice_start))::BIGINT AS table_rows
    FROM (
        SELECT side, arrived_at FROM {_FEEDS_UNION}
        UNION ALL
        SELECT CASE WHEN datediff('month', t.arrived_at, f.arrived_at) = 0 THEN 'pair' ELSE 'late pair' END,
               greatest(t.arrived_at, f.arrived_at)
        FROM {trip_fare_join_sql()}
    ) GROUP BY 1"""

ROWS_BY_ARRIVAL_DELAY = f"""
    SELECT side || 's' AS feed, datediff('day', {PICKUP_TS}, arrived_at)::INT AS delay_days, count(*) AS delivered_rows,
           sum(count(*)) OVER (PARTITION BY side ORDER BY delay_days) / sum(count(*)) OVER (PARTITION BY side)
           AS share_arrived
    FROM {_FEEDS_UNION} WHERE {PICKUP_TS} IS NOT NULL GROUP BY side, delay_days"""

TOTAL_MISMATCHES_BY_VENDOR_AND_PAYMENT = """
    SELECT vendor_id, payment_type, count(*) AS fare_rows,
           count(*) FILTER (gap IS NULL OR NOT isfinite(gap)) AS incomplete,
           count(*) FILTER (isfinite(gap) AND abs(gap) > 0.005) AS wrong_total,
           coalesce(sum(gap) FILTER (isfinite(gap) AND abs(gap) > 0.005), 0) AS unexplained_amount
    FROM (SELECT *, total_amount - (fare_amount + surcharge + mta_tax + tip_amount + tolls_amount) AS gap FROM fares)
    GROUP BY ALL"""
