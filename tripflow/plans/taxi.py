"""Feeds, validation rules and tip models for the taxi dataset."""

from tripflow.plans.feed import Feed
from tripflow.plans.formula import Formula
from tripflow.plans.ranges import Range
from tripflow.plans.recipe import Recipe

# The columns of a meter's trip file, in file order.
TRIPS = Feed(
    "trips",
    {
        "medallion": "string",
        "hack_license": "string",
        "vendor_id": "string",
        "rate_code": "string",
        "store_and_fwd_flag": "string",
        "pickup_datetime": "string",
        "dropoff_datetime": "string",
        "passenger_count": "int",
        "trip_time_in_secs": "double",
        "trip_distance": "double",
        "pickup_longitude": "double",
        "pickup_latitude": "double",
        "dropoff_longitude": "double",
        "dropoff_latitude": "double",
    },
)

# The columns of a payment file, in file order.
FARES = Feed(
    "fares",
    {
        "medallion": "string",
        "hack_license": "string",
        "vendor_id": "string",
        "pickup_datetime": "string",
        "payment_type": "string",
        "fare_amount": "double",
        "surcharge": "double",
        "mta_tax": "double",
        "tip_amount": "double",
        "tolls_amount": "double",
        "total_amount": "double",
    },
)

# Join key: cab, licence and pickup time. Not unique, because resent and corrected records share a key.
RIDE_KEY = ("medallion", "hack_license", "pickup_datetime")

# The columns of a joined ride file, in file order.
JOINED_COLUMNS = (
    "medallion",
    "hack_license",
    "vendor_id",
    "rate_code",
    "store_and_fwd_flag",
    "dropoff_datetime",
    "pickup_datetime",
    "pickup_hour",
    "pickup_week",
    "pickup_weekday",
    "passenger_count",
    "trip_time_in_secs",
    "trip_distance",
    "pickup_longitude",
    "pickup_latitude",
    "dropoff_longitude",
    "dropoff_latitude",
    "payment_type",
    "fare_amount",
    "surcharge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)

# Valid ranges for a ride. Amounts are in currency units, distance in miles and duration in seconds.
VALID_RIDE_RANGES = (
    Range("passenger_count", 0, 8, include_high=False),
    Range("tip_amount", 0, 40, include_low=True),
    Range("fare_amount", 0, 200),
    Range("trip_distance", 0, 100),
    Range("trip_time_in_secs", 10, 7200),
)

# The terms of the standard tip model, in fitting order.
TIP_FORMULA = Formula(
    label="tip_amount",
    predictors=(
        "fare_amount",
        "vendor_id",
        "pickup_hour",
        "pickup_week",
        "pickup_weekday",
        "passenger_count",
        "trip_time_in_secs",
        "trip_distance",
        "payment_type",
    ),
    categorical=("vendor_id", "payment_type"),
)

TAXI_RECIPE = Recipe(
    name="tip",
    left=TRIPS,
    right=FARES,
    left_key=RIDE_KEY,
    right_key=RIDE_KEY,
    time_column="pickup_datetime",
    calendar_prefix="pickup",
    joined_columns=JOINED_COLUMNS,
    categorical=("vendor_id", "rate_code", "payment_type"),
    ranges=VALID_RIDE_RANGES,
    dropped=tuple(name for name in JOINED_COLUMNS if name not in TIP_FORMULA.columns),
    formula=TIP_FORMULA,
)

RIDES_FEED = TAXI_RECIPE.imported

# Uses only the features available at pickup time.
TAXI_PICKUP_RECIPE = TAXI_RECIPE.with_formula(
    Formula(
        label="tip_amount",
        predictors=(
            "vendor_id",
            "rate_code",
            "pickup_hour",
            "pickup_week",
            "pickup_weekday",
            "passenger_count",
        ),
        categorical=("vendor_id", "rate_code"),
    )
)

# Treats hour, week and weekday as categorical, fitting an effect per value instead of one slope per column.
TAXI_CALENDAR_RECIPE = TAXI_RECIPE.with_formula(
    Formula(
        TIP_FORMULA.label,
        TIP_FORMULA.predictors,
        (*TIP_FORMULA.categorical, *TAXI_RECIPE.calendar_columns),
    ),
    extra_ranges=(
        Range("pickup_hour", 0, 23, include_low=True, whole_numbers=True),
        Range("pickup_week", 1, 53, include_low=True, whole_numbers=True),
        Range("pickup_weekday", 1, 7, include_low=True, whole_numbers=True),
    ),
)
