"""Ingestion of raw text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.landing import backfill_copy
from tripflow.jobs.prepare import prepare_from_lines, quarantine_malformed
from tripflow.jobs.staging import import_lines
from tripflow.operators.delivered_files import check_headers, scan_feed
from tripflow.plans.taxi import FARES, RIDES_FEED, TAXI_RECIPE, TRIPS
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.delimited import read_by_position
from tripflow.sources.storage import join_path, scratch_folder


def trip_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the trip files' data lines with the declared schema, keeping and flagging malformed lines."""
    return scan_feed(DataFolder(spark, data_dir).csv_lines, TRIPS)


def fare_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fare files' data lines with the declared schema, keeping and flagging malformed lines."""
    return scan_feed(DataFolder(spark, data_dir).csv_lines, FARES)


def joined_file_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the joined ride files into a columnar table, resolving columns from each file's header."""
    return import_lines(
        DataFolder(spark, data_dir).csv_lines,
        RIDES_FEED,
        join_path(scratch_folder(spark, "import"), "rides"),
    )


def file_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file's header against its feed's schema to catch columns that a positional read would misalign."""
    return check_headers(
        DataFolder(spark, data_dir).csv_lines, [TRIPS, FARES, RIDES_FEED]
    )


def malformed_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine trip and fare lines that violate their schema, and return them with file, line number and reason."""
    quarantine_path = join_path(scratch_folder(spark, "malformed"), "quarantine")
    return quarantine_malformed(
        DataFolder(spark, data_dir).csv_lines, quarantine_path, TRIPS, FARES
    )


def prepare_raw_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build joined ride files from the well-formed trip and fare lines, then read them back."""
    work_dir = scratch_folder(spark, "prepare-lines")
    prepare_from_lines(
        DataFolder(spark, data_dir).csv_lines,
        join_path(work_dir, "joined"),
        join_path(work_dir, "quarantine"),
    )
    return read_by_position(spark, join_path(work_dir, "joined"), TAXI_RECIPE.joined)


def copy_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and list the files not covered by any successful scheduled copy run."""
    data = DataFolder(spark, data_dir)
    return backfill_copy(
        data.csv_lines,
        join_path(scratch_folder(spark, "copy"), "landed"),
        data.path("slice_runs"),
    )
