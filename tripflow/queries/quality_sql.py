"""DuckDB SQL equivalents of the `quality` queries."""

from itertools import combinations

from tripflow.plans.taxi import RIDES_FEED
from tripflow.queries.common_sql import (
    ARRIVAL_MONTH,
    IS_CLEAN,
    RANGE_PREDICATES,
    NUMERIC_PREDICTORS,
    PICKUP_TS,
    RIDE_KEY,
    RANGE_RULES,
    IS_USABLE,
    trip_fare_join_sql,
)

_DATASETS = ("train", "score")

CLEAN_TRAINING_RIDES = f"""
    SELECT vendor_id, pickup_hour, pickup_week, pickup_weekday, passenger_count, trip_time_in_secs, trip_distance,
           payment_type, fare_amount, tip_amount
    FROM train_rides WHERE {IS_CLEAN}"""

REJECTED_TRAINING_RIDES = f"""
    SELECT {RIDE_KEY}, {", ".join(RANGE_RULES)},
           concat_ws(',', {", ".join(f"CASE WHEN NOT {predicate} THEN '{name}' END" for name, predicate in RANGE_PREDICATES.items())})
           AS failed_rules
    FROM train_rides WHERE NOT {IS_CLEAN}"""

ROWS_REMOVED_BY_RULE = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS data_set, '{name}' AS column_name, count(*) AS total_rows,
           count(*) FILTER ({name} IS NULL OR isnan({name})) AS not_a_number,
           count(*) FILTER (NOT isnan({name}) AND NOT {lower_bound_check}) AS too_low,
           count(*) FILTER (NOT isnan({name}) AND NOT {upper_bound_check}) AS too_high,
           count(*) FILTER (NOT {RANGE_PREDICATES[name]} AND {" + ".join(f"{predicate}::INT" for predicate in RANGE_PREDICATES.values())} = 4)
           AS only_failure,
           count(*) FILTER ({IS_CLEAN}) AS clean_rows
    FROM {dataset}_rides"""
    for dataset in _DATASETS
    for name, (lower_bound_check, upper_bound_check) in RANGE_RULES.items()
)

NUMERIC_COLUMN_SUMMARIES = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS data_set, '{name}' AS column_name, count(x) AS finite_rows,
           count(*) FILTER ({name} IS NULL) AS null_rows, count(*) FILTER (NOT isfinite({name})) AS nonfinite_rows,
           min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value, stddev_samp(x) AS std_dev
    FROM (SELECT {name}, CASE WHEN isfinite({name}) THEN {name} END AS x FROM {dataset}_rides)"""
    for dataset in _DATASETS
    for name in RIDES_FEED.numeric
)

FACTOR_LEVELS_BY_DATASET = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, factor_level, count(*) FILTER (trained) AS train_rows,
           count(*) FILTER (NOT trained) AS score_rows,
           CASE WHEN train_rows > 0 THEN sum((train_rows > 0)::INT) OVER (ORDER BY factor_level) END::INT AS train_code
    FROM (SELECT {name} AS factor_level, true AS trained FROM train_rides
          UNION ALL SELECT {name}, false FROM score_rides)
    WHERE factor_level != '' GROUP BY factor_level"""
    for name in ("vendor_id", "rate_code", "payment_type")
)

CALENDAR_MISMATCHES_BY_VENDOR = " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS data_set, vendor_id, count(*) AS rides, count(*) - count(pickup) AS invalid_time,
           count(*) FILTER (pickup_hour IS DISTINCT FROM hour(pickup)) AS wrong_hour,
           count(*) FILTER (pickup_week IS DISTINCT FROM weekofyear(pickup)) AS wrong_week,
           count(*) FILTER (pickup_weekday IS DISTINCT FROM isodow(pickup)) AS wrong_weekday
    FROM (SELECT *, {PICKUP_TS} AS pickup FROM {dataset}_rides) GROUP BY vendor_id"""
    for dataset in _DATASETS
)

PAIRWISE_CORRELATIONS = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS rows_used, covar_samp({a}, {b}) AS covariance,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM train_rides WHERE {IS_USABLE}"""
    for a, b in combinations(sorted([*NUMERIC_PREDICTORS, "tip_amount"]), 2)
)

MEAN_DRIFT_BY_MONTH = " UNION ALL ".join(f"""
    SELECT {ARRIVAL_MONTH} AS slice_start, '{name}' AS column_name, count(*) AS score_rows, avg({name}) AS score_mean,
           (SELECT avg({name}) FROM train_rides WHERE {IS_USABLE}) AS train_mean,
           (avg({name}) - (SELECT avg({name}) FROM train_rides WHERE {IS_USABLE}))
               / (SELECT nullif(stddev_samp({name}), 0) FROM train_rides WHERE {IS_USABLE}) AS shift
    FROM score_rides WHERE {IS_USABLE} GROUP BY 1""" for name in NUMERIC_PREDICTORS)

TIP_STATS_BY_MONTH = f"""
    SELECT {ARRIVAL_MONTH} AS slice_start, payment_type, count(*) AS rides, avg((tip_amount > 0)::INT) AS tipped_share,
           sum(tip_amount) / sum(fare_amount) AS tip_rate
    FROM train_rides WHERE {IS_CLEAN} GROUP BY ALL"""

MEDIAN_TIPS_BY_SCHEDULE = f"""
    WITH kept AS (
        SELECT greatest(t.arrived_at, f.arrived_at) AS landed, nullif(payment_type, '') AS payment_type,
               tip_amount, fare_amount
        FROM {trip_fare_join_sql()} WHERE {IS_CLEAN}
    ),
    runs AS (
        SELECT 'hour' AS grain, date_trunc('hour', landed) AS slice_start, * FROM kept
        UNION ALL
        SELECT 'business_day', (landed::DATE + CASE isodow(landed) WHEN 6 THEN 2 WHEN 7 THEN 1 ELSE 0 END)::TIMESTAMP, *
        FROM kept
    )
    SELECT grain, slice_start, payment_type, count(*) AS rides, median(tip_amount) AS median_tip,
           sum(tip_amount) / sum(fare_amount) AS tip_share
    FROM runs GROUP BY grain, slice_start, payment_type"""
