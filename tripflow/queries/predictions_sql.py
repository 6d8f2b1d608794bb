"""DuckDB SQL equivalents of the `predictions` queries that use published models."""

from tripflow.queries.common_sql import (
    ARRIVAL_MONTH,
    IS_CLEAN,
    CLEAN_SCORE_RIDES,
    HAS_KEY,
    RANGE_PREDICATES,
    PICKUP_TS,
    RIDE_KEY,
    IS_USABLE,
    latest_model_id_sql,
    scored_rides_sql,
)

_IS_CLEAN_EXCEPT_TIP = " AND ".join(
    predicate for name, predicate in RANGE_PREDICATES.items() if name != "tip_amount"
)


def _is_unseen_level_sql(column: str) -> str:
    known_level_sql = f"""SELECT 1 FROM tip_model_terms t
                WHERE t.model_id = s.model_id AND predictor = '{column}' AND factor_level = {column}"""
    return f"(coalesce({column}, '') != '' AND NOT EXISTS ({known_level_sql}))"


PREDICTIONS_BY_MONTH = f"""
    SELECT {ARRIVAL_MONTH} AS slice_start, model_id, {RIDE_KEY}, prediction
    FROM {scored_rides_sql(CLEAN_SCORE_RIDES, latest_model_id_sql(f"published_at < {ARRIVAL_MONTH} + INTERVAL 1 MONTH"))}
    WHERE model_id IS NOT NULL"""

CURRENT_PREDICTION_BY_KEY = f"""
    WITH latest AS (
        SELECT * FROM score_rides WHERE {HAS_KEY} QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY {RIDE_KEY})
    )
    SELECT {RIDE_KEY}, arrived_at, tip_amount, prediction FROM {scored_rides_sql("latest")} WHERE {IS_CLEAN}
    QUALIFY row_number() OVER (PARTITION BY {RIDE_KEY} ORDER BY tip_amount DESC, prediction DESC NULLS LAST) = 1"""

KEYED_EXPORT_LINES = f"""
    SELECT concat(medallion, ',', hack_license, ',', pickup_datetime, ',',
                  prediction::VARCHAR::DECIMAL(38, 2)::VARCHAR) AS line
    FROM {scored_rides_sql(CLEAN_SCORE_RIDES)}
    WHERE NOT regexp_matches(concat({RIDE_KEY}), '[,\\r\\n]')"""

PREDICTIONS_UNDER_BOTH_POLICIES = f"""
    SELECT {RIDE_KEY}, vendor_id, payment_type, unseen, prediction AS baseline_prediction,
           CASE WHEN NOT unseen THEN prediction END AS strict_prediction
    FROM (SELECT *, {_is_unseen_level_sql("vendor_id")} OR {_is_unseen_level_sql("payment_type")} AS unseen FROM {scored_rides_sql(CLEAN_SCORE_RIDES)} s)"""

PREDICTIONS_WITHOUT_TIP_RULE = f"""
    SELECT {RIDE_KEY}, prediction FROM {scored_rides_sql("score_rides")} WHERE {_IS_CLEAN_EXCEPT_TIP}"""

PREDICTIONS_AS_OF_PICKUP = f"""
    SELECT {RIDE_KEY}, model_id, prediction
    FROM {scored_rides_sql(CLEAN_SCORE_RIDES, latest_model_id_sql(f"published_at <= {PICKUP_TS}"))}"""

PREDICTIONS_WITH_INTERVALS = f"""
    WITH errors AS (
        SELECT payment_type, abs(prediction - tip_amount) AS error FROM {scored_rides_sql(f"(FROM train_rides WHERE {IS_USABLE})")}
    ),
    margins AS (
        SELECT payment_type AS segment, count(*) AS n, list_sort(list(error))[(9 * (count(*) + 1) + 9) // 10] AS margin
        FROM errors GROUP BY ROLLUP (payment_type)
    )
    SELECT {RIDE_KEY}, payment_type, prediction, prediction - margin AS lower_bound, prediction + margin AS upper_bound,
           n AS held_out_rows
    FROM (SELECT *, (SELECT segment FROM margins WHERE segment = payment_type AND n >= 9) AS used
          FROM {scored_rides_sql(CLEAN_SCORE_RIDES)})
    JOIN margins ON segment IS NOT DISTINCT FROM used"""
