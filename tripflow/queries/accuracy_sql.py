"""DuckDB reference SQL for the `accuracy` queries that use published models."""

from tripflow.queries.common_sql import (
    ARRIVAL_MONTH,
    PICKUP_TS,
    RIDE_KEY,
    USABLE_SCORE_RIDES,
    scored_rides_sql,
)

CURRENT_ERRORS = f"(SELECT *, prediction - tip_amount AS error FROM {scored_rides_sql(USABLE_SCORE_RIDES)})"

_RIDES_BY_MODEL_VERSION = f"""(
    SELECT *, unnest((SELECT list(model_id) FROM tip_models)) AS version
    FROM (SELECT *, row_number() OVER () AS ride_id FROM {USABLE_SCORE_RIDES})
)"""

ERRORS_BY_SEGMENT = f"""
    SELECT vendor_id, payment_type, count(*) AS rides, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           avg(error) AS mean_error
    FROM {CURRENT_ERRORS} GROUP BY CUBE (vendor_id, payment_type) HAVING rides > 0"""

TIPS_BY_PREDICTION_BUCKET = f"""
    SELECT CASE WHEN prediction < 0 THEN -1 WHEN prediction >= 40 THEN 40 ELSE floor(prediction) END::INT AS band,
           count(*) AS rides, avg(prediction) AS mean_prediction, avg(tip_amount) AS mean_tip,
           count(*) FILTER (tip_amount > 0) AS tipped_rides
    FROM {CURRENT_ERRORS} GROUP BY band"""

LARGEST_ERRORS_BY_MONTH = f"""
    SELECT {ARRIVAL_MONTH} AS slice_start,
           rank() OVER (PARTITION BY {ARRIVAL_MONTH} ORDER BY abs(error) DESC)::INT AS error_rank,
           {RIDE_KEY}, tip_amount, prediction
    FROM {CURRENT_ERRORS} QUALIFY error_rank <= 20"""

ERRORS_BY_VERSION = f"""
    SELECT model_id, count(*) AS rides, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
           avg(abs(change)) AS mean_change
    FROM (
        SELECT model_id, prediction - tip_amount AS error,
               prediction - lag(prediction) OVER (PARTITION BY ride_id ORDER BY published_at, model_id) AS change
        FROM {scored_rides_sql(_RIDES_BY_MODEL_VERSION, "version")} JOIN tip_models USING (model_id)
    ) GROUP BY model_id"""

ERRORS_BY_MODEL_AGE = f"""
    SELECT datediff('month', published_at, {PICKUP_TS})::INT AS age_months, count(*) AS predictions,
           sqrt(avg((prediction - tip_amount) ** 2)) AS rmse, avg(abs(prediction - tip_amount)) AS mae,
           avg(prediction - tip_amount) AS mean_error
    FROM {scored_rides_sql(_RIDES_BY_MODEL_VERSION, "version")} JOIN tip_models USING (model_id)
    WHERE published_at <= {PICKUP_TS} GROUP BY age_months"""
