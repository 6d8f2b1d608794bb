"""Queries on the trip and fare feeds: timestamps, join reconciliation and the joined table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import GRAINS, parse_timestamp
from tripflow.functions.values import finite_or_null
from tripflow.jobs.joined_table import backfill_joined, grow_joined
from tripflow.jobs.staging import write_partitioned_by_month
from tripflow.operators import audits, reconciliation
from tripflow.operators.joining import with_calendar_columns
from tripflow.operators.sketches import approx_distinct_by_group
from tripflow.operators.slicing import count_by_slice, with_month_start
from tripflow.operators.views import run_sql
from tripflow.plans import Period
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import FARES, RIDE_KEY
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.storage import join_path, scratch_folder

ACTIVE_PERIOD = Period(datetime(2016, 4, 1), datetime(2016, 4, 2))

# Pre-aggregate both feeds by join key and weight the sums by the other side's row count, so duplicate keys
# do not cause join fan-out.
RIDES_AND_TIPS_BY_HOUR = f"""
    WITH trip_counts AS (
        SELECT medallion, hack_license, pickup_datetime, vendor_id, count(*) AS trips
        FROM trips
        WHERE medallion != '' AND hack_license != '' AND pickup_datetime != ''
        GROUP BY ALL
    ), fare_sums AS (
        SELECT medallion, hack_license, pickup_datetime, payment_type, count(*) AS fares,
               count_if(tip > 0) AS tipped, count(tip) AS tips, sum(tip) AS tip_total,
               count(fare) AS amounts, sum(fare) AS fare_total
        FROM (SELECT *, {finite_or_null("tip_amount")} AS tip, {finite_or_null("fare_amount")} AS fare FROM fares)
        GROUP BY ALL
    )
    SELECT vendor_id, payment_type, hour({parse_timestamp("pickup_datetime")}) AS pickup_hour,
           sum(trips * fares) AS rides,
           sum(trips * tipped) AS tipped_rides,
           try_divide(sum(trips * tip_total), sum(trips * tips)) AS mean_tip,
           try_divide(sum(trips * fare_total), sum(trips * amounts)) AS mean_fare
    FROM trip_counts JOIN fare_sums USING (medallion, hack_license, pickup_datetime)
    GROUP BY ALL
"""


def sql_over_views(
    spark: SparkSession, data_dir: str, statement: str = RIDES_AND_TIPS_BY_HOUR
) -> DataFrame:
    """Run SQL on the `trips` and `fares` views; defaults to rides and tips by vendor, payment type and hour."""
    data = DataFolder(spark, data_dir)
    return run_sql(spark, statement, {"trips": data.trips, "fares": data.fares})


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's pickup timestamp, epoch seconds, hour, ISO week and weekday; null if parsing fails."""
    return with_calendar_columns(
        DataFolder(spark, data_dir).trips.select(*RIDE_KEY), "pickup_datetime", "pickup"
    )


def calendar_slices(
    spark: SparkSession,
    data_dir: str,
    grains: tuple[str, ...] = GRAINS,
    period: Period = ACTIVE_PERIOD,
) -> DataFrame:
    """Write trips partitioned by pickup month and count them at each grain, flagging slices that overlap `period`."""
    output_path = join_path(scratch_folder(spark, "slices"), "trips")
    trips = write_partitioned_by_month(
        DataFolder(spark, data_dir).trips, "pickup_datetime", output_path
    )
    return count_by_slice(trips, "pickup_datetime", grains, period).withColumnRenamed(
        "rows", "trip_rows"
    )


def join_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the input, joined and unmatched row counts of the trip-fare join by month."""
    data = DataFolder(spark, data_dir)
    return reconciliation.reconcile_by_month(data.trips, data.fares)


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched trips and fares with a reason: missing join key, key formatting mismatch or no matching row."""
    data = DataFolder(spark, data_dir)
    return reconciliation.find_unmatched_rows(data.trips, data.fares)


def repeated_ride_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride keys in either feed, which cause join fan-out."""
    data = DataFolder(spark, data_dir)
    return reconciliation.find_duplicate_keys(data.trips, data.fares)


def slice_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each pickup day, report when both feeds were first available and count the late-arriving rows."""
    data = DataFolder(spark, data_dir)
    return reconciliation.compute_daily_readiness(data.trips, data.fares)


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and fares by days from pickup to arrival, to help set the allowed lateness for slices and joins."""
    data = DataFolder(spark, data_dir)
    delays = audits.compute_arrival_delays(
        {"trips": data.trips, "fares": data.fares}, "pickup_datetime"
    )
    return delays.withColumnRenamed("rows", "delivered_rows")


def fare_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fares whose components do not sum to the total (a sign of unreliable tips) by vendor and payment type."""
    fares = DataFolder(spark, data_dir).fares
    component_columns = [name for name in FARES.numeric if name != "total_amount"]
    counts = audits.count_total_mismatches(
        fares, "total_amount", component_columns, by=["vendor_id", "payment_type"]
    )
    return counts.withColumnRenamed("rows", "fare_rows")


def approx_distinct_per_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cabs, licences and ride keys per arrival month, as a cheap check for missing or resent data."""
    distinct_columns = {
        "cabs": ["medallion"],
        "drivers": ["hack_license"],
        "ride_keys": RIDE_KEY,
    }
    trips = with_month_start(DataFolder(spark, data_dir).trips, ARRIVED_AT)
    return approx_distinct_by_group(
        trips, SLICE_COLUMN, distinct_columns
    ).withColumnRenamed("rows", "trip_rows")


def prepare_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and list the pickup months that have no successful run or are stale due to late-arriving rows."""
    data = DataFolder(spark, data_dir)
    output_path = join_path(scratch_folder(spark, "backfill"), "joined")
    return backfill_joined(
        spark,
        data.path("trips"),
        data.path("fares"),
        output_path,
        data.path("slice_runs"),
    )


def incremental_prepare_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the joined table by arrival month and report the row counts added by each run."""
    data = DataFolder(spark, data_dir)
    output_path = join_path(scratch_folder(spark, "grow"), "joined")
    return grow_joined(spark, data.path("trips"), data.path("fares"), output_path)
