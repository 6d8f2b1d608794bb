"""Data quality checks and profiling of the joined rides, before and after cleaning."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import BUSINESS_DAY
from tripflow.jobs.analysis import load_analysis, run_analysis
from tripflow.jobs.scheduled import analyse_on_schedule
from tripflow.jobs.staging import write_clean_rows, write_rejected_rows
from tripflow.models.diagnostics import compute_correlations
from tripflow.operators import audits, profiling
from tripflow.plans.taxi import VALID_RIDE_RANGES, RIDE_KEY, RIDES_FEED, TAXI_RECIPE
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.storage import join_path, scratch_folder

RANGE_CHECKED_COLUMNS = [rule.column for rule in VALID_RIDE_RANGES]
QUANTILES_PER_MILLE = (1, 10, 250, 500, 750, 990, 999)


def clean_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the training rides that pass validation, keeping only the label and predictors."""
    rides = DataFolder(spark, data_dir).train_rides.select(*RIDES_FEED.names)
    return write_clean_rows(
        rides, TAXI_RECIPE, join_path(scratch_folder(spark, "clean"), "rides")
    )


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the training rides that fail validation and return each with its failed rules."""
    quarantine_path = join_path(scratch_folder(spark, "rejects"), "quarantine")
    rejected_rides = write_rejected_rows(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE, quarantine_path
    )
    return rejected_rides.select(*RIDE_KEY, *RANGE_CHECKED_COLUMNS, "failed_rules")


def cleaning_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures by rule and reason in the training and scoring datasets."""
    datasets = _load_datasets(spark, data_dir).items()
    return profiling.union_summaries(
        {
            name: profiling.count_rule_violations(rides, VALID_RIDE_RANGES)
            for name, rides in datasets
        }
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column of the training and scoring datasets before cleaning."""
    datasets = _load_datasets(spark, data_dir).items()
    return profiling.union_summaries(
        {
            name: profiling.profile_columns(rides, RIDES_FEED.numeric)
            for name, rides in datasets
        }
    )


def factor_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the levels of each categorical column between the training and scoring datasets."""
    data = DataFolder(spark, data_dir)
    return profiling.compare_levels(
        data.train_rides, data.score_rides, RIDES_FEED.categorical
    )


def approx_range_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the range-checked columns before cleaning, to review the validation bounds."""
    return profiling.approximate_quantiles(
        DataFolder(spark, data_dir).train_rides,
        RANGE_CHECKED_COLUMNS,
        QUANTILES_PER_MILLE,
    )


def calendar_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per vendor, the rides whose supplied hour, week or weekday does not match the pickup timestamp."""
    datasets = _load_datasets(spark, data_dir).items()
    counts = {
        name: audits.count_calendar_mismatches(rides, TAXI_RECIPE, by=["vendor_id"])
        for name, rides in datasets
    }
    return profiling.union_summaries(counts).withColumnRenamed("rows", "rides")


def predictor_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the numeric predictors and the tip, to detect collinearity before fitting."""
    return compute_correlations(DataFolder(spark, data_dir).train_rides, TAXI_RECIPE)


def predictor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure monthly feature drift between the scoring and training data, to indicate when retraining is needed."""
    data = DataFolder(spark, data_dir)
    return profiling.compute_monthly_drift(
        data.train_rides, data.score_rides, TAXI_RECIPE
    )


def user_script_job(
    spark: SparkSession,
    data_dir: str,
    script: str = "tripflow.examples.tipping_habits:analyse",
) -> DataFrame:
    """Run a user-defined analysis on each complete month of training rides; defaults to tipping by payment type."""
    output_path = join_path(scratch_folder(spark, "analysis"), "results")
    return run_analysis(
        spark,
        DataFolder(spark, data_dir).path("train_rides"),
        output_path,
        load_analysis(script),
    )


def scheduled_analysis_job(
    spark: SparkSession,
    data_dir: str,
    script: str = "tripflow.examples.median_tips:analyse",
) -> DataFrame:
    """Run a user-defined analysis on newly joined rides, hourly and at the end of each business day."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "scheduled")
    paths = (
        data.path("trips"),
        data.path("fares"),
        join_path(work_dir, "joined"),
        join_path(work_dir, "results"),
    )
    hourly, daily = (
        analyse_on_schedule(
            spark, *paths, load_analysis(script), schedule, now=datetime.max
        )
        for schedule in ("hour", BUSINESS_DAY)
    )
    return hourly.selectExpr("'hour' AS grain", "*").union(
        daily.selectExpr(f"'{BUSINESS_DAY}'", "*")
    )


def _load_datasets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    data = DataFolder(spark, data_dir)
    return {"train": data.train_rides, "score": data.score_rides}
