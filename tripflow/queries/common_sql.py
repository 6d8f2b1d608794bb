"""DuckDB SQL fragments shared by the `_sql` modules.

Rules are deliberately reimplemented rather than imported, so library bugs do not carry over into the reference SQL.
"""

RIDE_KEY = "medallion, hack_license, pickup_datetime"
HAS_KEY = (
    "coalesce(medallion != '' AND hack_license != '' AND pickup_datetime != '', false)"
)

_TIMESTAMP_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}"
PICKUP_TS = f"""CASE WHEN regexp_full_match(pickup_datetime, '{_TIMESTAMP_PATTERN}') AND pickup_datetime >= '0001'
                  THEN try_cast(pickup_datetime AS TIMESTAMP) END"""
PICKUP_MONTH = f"date_trunc('month', {PICKUP_TS})::DATE"
ARRIVAL_MONTH = "date_trunc('month', arrived_at)::DATE"

RANGE_RULES = {
    "passenger_count": ("passenger_count > 0", "passenger_count < 8"),
    "tip_amount": ("tip_amount >= 0", "tip_amount <= 40"),
    "fare_amount": ("fare_amount > 0", "fare_amount <= 200"),
    "trip_distance": ("trip_distance > 0", "trip_distance <= 100"),
    "trip_time_in_secs": ("trip_time_in_secs > 10", "trip_time_in_secs <= 7200"),
}
RANGE_PREDICATES = {
    name: f"coalesce(isfinite({name}) AND {low} AND {high}, false)"
    for name, (low, high) in RANGE_RULES.items()
}
IS_CLEAN = f"({' AND '.join(RANGE_PREDICATES.values())})"

NUMERIC_PREDICTORS = (
    "fare_amount",
    "pickup_hour",
    "pickup_week",
    "pickup_weekday",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
)
IS_COMPLETE = f"""coalesce(vendor_id != '' AND payment_type != ''
                        AND {" AND ".join(f"isfinite({name})" for name in NUMERIC_PREDICTORS)}, false)"""
IS_USABLE = f"({IS_CLEAN} AND {IS_COMPLETE})"

CURRENT_MODEL_ID = "(SELECT model_id FROM tip_models ORDER BY published_at DESC, model_id DESC LIMIT 1)"


def latest_model_id_sql(condition: str) -> str:
    """Return a subquery for the ID of the latest model version whose `published_at` meets the condition."""
    return f"(SELECT max({{'at': published_at, 'id': model_id}}).id FROM tip_models WHERE {condition})"


def scored_rides_sql(rides: str, model_id: str = CURRENT_MODEL_ID) -> str:
    """Return a subquery that adds `model_id` and its `prediction`, summed term by term, to each ride."""
    numeric_cases = " ".join(
        f"WHEN '{name}' THEN {name}" for name in NUMERIC_PREDICTORS
    )
    return f"""(
        WITH ride AS MATERIALIZED (SELECT *, {model_id} AS model_id, row_number() OVER () AS ride_no FROM {rides}),
        total AS (
            SELECT ride_no, list_sum(list(estimate * CASE predictor {numeric_cases}
                                          WHEN 'vendor_id' THEN (vendor_id = factor_level)::INT
                                          WHEN 'payment_type' THEN (payment_type = factor_level)::INT END
                                          ORDER BY predictor, factor_level)) AS terms
            FROM ride JOIN tip_model_terms USING (model_id) WHERE {IS_COMPLETE} GROUP BY ride_no
        )
        SELECT ride.*, CASE WHEN {IS_COMPLETE} THEN intercept + coalesce(terms, 0) END AS prediction
        FROM ride LEFT JOIN tip_models USING (model_id) LEFT JOIN total USING (ride_no)
    )"""


def trip_fare_join_sql(trips: str = "trips", fares: str = "fares") -> str:
    """Return a FROM clause that inner joins trips `t` to fares `f` on the ride key, excluding incomplete keys."""
    return (
        f"(SELECT * FROM {trips} WHERE {HAS_KEY}) t JOIN {fares} f USING ({RIDE_KEY})"
    )


CLEAN_SCORE_RIDES = f"(SELECT * FROM score_rides WHERE {IS_CLEAN})"
USABLE_SCORE_RIDES = f"(SELECT * FROM score_rides WHERE {IS_USABLE})"

JOINED_COLUMNS = f"""
    medallion, hack_license, nullif(t.vendor_id, '') AS vendor_id, nullif(rate_code, '') AS rate_code,
    nullif(store_and_fwd_flag, '') AS store_and_fwd_flag, nullif(dropoff_datetime, '') AS dropoff_datetime,
    pickup_datetime, hour({PICKUP_TS})::INT AS pickup_hour, weekofyear({PICKUP_TS})::INT AS pickup_week,
    isodow({PICKUP_TS})::INT AS pickup_weekday, passenger_count, trip_time_in_secs, trip_distance, pickup_longitude,
    pickup_latitude, dropoff_longitude, dropoff_latitude, nullif(payment_type, '') AS payment_type, fare_amount,
    surcharge, mta_tax, tip_amount, tolls_amount, total_amount"""
