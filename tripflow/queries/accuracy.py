"""Out-of-sample evaluation of tip models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.rollback import roll_back_bad_versions
from tripflow.models import evaluation, validation
from tripflow.models.scoring import PREDICTION
from tripflow.operators.slicing import with_month_start
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import RIDE_KEY, TAXI_RECIPE
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.storage import scratch_folder

PENALTY_EXPONENTS = (-3, -2, -1, 0, 1)
ERROR_PERCENTILES = (50, 90, 99)
MAX_PREDICTION_BUCKET = 40


def error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current model's error overall, by vendor, by payment type and by both; null means all values."""
    segments_df = evaluation.error_by_segment(
        _get_current_model_errors(spark, data_dir), ["vendor_id", "payment_type"]
    )
    return segments_df.withColumnRenamed("rows", "rides")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the current model's error for each payment type."""
    quantiles_df = evaluation.error_quantiles(
        _get_current_model_errors(spark, data_dir), "payment_type", ERROR_PERCENTILES
    )
    return quantiles_df.withColumnRenamed("rows", "rides")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual tips per prediction bucket to reveal bias and negative predictions."""
    calibration_df = evaluation.compute_calibration(
        _get_current_model_errors(spark, data_dir), "tip_amount", MAX_PREDICTION_BUCKET
    )
    return calibration_df.withColumnsRenamed(
        {"rows": "rides", "mean_label": "mean_tip", "positive_rows": "tipped_rides"}
    )


def largest_errors(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the rides with the current model's largest errors in each arrival month, for manual review."""
    top_errors_df = evaluation.find_largest_errors(
        with_month_start(_get_current_model_errors(spark, data_dir), ARRIVED_AT),
        SLICE_COLUMN,
        top,
    )
    return top_errors_df.select(
        SLICE_COLUMN, "error_rank", *RIDE_KEY, "tip_amount", PREDICTION
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every published version on the same rides, to see whether retraining helped and which one to keep."""
    data = DataFolder(spark, data_dir)
    comparison_df = evaluation.compare_versions(
        data.models, data.score_rides, TAXI_RECIPE
    )
    return comparison_df.drop("origin").withColumnRenamed("rows", "rides")


def model_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each day whether the current version has degraded and should be rolled back to the previous one.

    Rollbacks are applied to a working copy of the model folder.
    """
    data = DataFolder(spark, data_dir)
    working_copy = DataFolder(spark, scratch_folder(spark, "models"))
    data.models.copy_delivered(working_copy.models)
    decisions_df = roll_back_bad_versions(
        spark, data.path("score_rides"), working_copy.root, now=datetime.max
    )
    return decisions_df.drop("origin", "fallback_origin").withColumnRenamed(
        "rows", "rides"
    )


def error_by_model_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error by months since a version was published, to help choose a retraining frequency."""
    data = DataFolder(spark, data_dir)
    return evaluation.error_by_model_age(data.models, data.score_rides, TAXI_RECIPE)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model trained on rides that arrived before it."""
    return validation.backtest_by_month(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE
    )


def monthly_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and test error, holding out each arrival month in turn."""
    return validation.cross_validate_by_month(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE
    )


def ridge_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate several ridge regularization strengths on the scoring rides."""
    data = DataFolder(spark, data_dir)
    return validation.tune_ridge(
        data.train_rides, data.score_rides, TAXI_RECIPE, PENALTY_EXPONENTS
    )


def _get_current_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return evaluation.compute_prediction_errors(
        data.models.current(), data.score_rides, TAXI_RECIPE
    )
