"""DuckDB SQL batch queries that compute the final results of the `streams` queries from full tables."""

from tripflow.plans.taxi import FARES, TRIPS
from tripflow.queries.common_sql import (
    IS_CLEAN,
    CLEAN_SCORE_RIDES,
    CURRENT_MODEL_ID,
    JOINED_COLUMNS,
    PICKUP_TS,
    RIDE_KEY,
    USABLE_SCORE_RIDES,
    latest_model_id_sql,
    trip_fare_join_sql,
    scored_rides_sql,
)
from tripflow.queries.deliveries_sql import parsed_lines_sql
from tripflow.queries.predictions_sql import CURRENT_PREDICTION_BY_KEY

STAGED_LINES_BY_FILE = " UNION ALL ".join(
    f"""SELECT file_path, '{feed.name}' AS feed, count(*) - count(reason) AS staged_rows,
               count(reason) AS malformed_lines
        FROM {parsed_lines_sql(feed)} GROUP BY file_path"""
    for feed in (TRIPS, FARES)
)

RIDES_JOINED_WITHIN_A_MONTH = f"""
    SELECT {JOINED_COLUMNS} FROM {trip_fare_join_sql()}
    WHERE t.arrived_at BETWEEN f.arrived_at - INTERVAL 744 HOUR AND f.arrived_at + INTERVAL 744 HOUR"""

TOTALS_BY_PICKUP_HOUR = f"""
    SELECT date_trunc('hour', {PICKUP_TS}) AS slice_start, count(*) AS ride_rows, count(*) FILTER ({IS_CLEAN}) AS clean_rows,
           coalesce(sum(tip_amount) FILTER ({IS_CLEAN}), 0) AS tip_total, max(arrived_at) AS last_arrival
    FROM train_rides GROUP BY 1"""

PREDICTIONS_WITH_ARRIVAL = f"SELECT {RIDE_KEY}, arrived_at, prediction FROM {scored_rides_sql(CLEAN_SCORE_RIDES)}"

ERRORS_BY_DAY_AND_VERSION = f"""
    SELECT arrived_at::DATE AS arrival_day, model_id, count(*) AS rides,
           sqrt(avg((prediction - tip_amount) ** 2)) AS rmse, avg(prediction - tip_amount) AS mean_error
    FROM {scored_rides_sql(USABLE_SCORE_RIDES, latest_model_id_sql("published_at <= arrived_at"))}
    WHERE model_id IS NOT NULL GROUP BY ALL"""

CURRENT_PREDICTION_AND_MODEL_BY_KEY = f"""
    SELECT {RIDE_KEY}, arrived_at, tip_amount, {CURRENT_MODEL_ID} AS model_id, prediction
    FROM ({CURRENT_PREDICTION_BY_KEY})"""
