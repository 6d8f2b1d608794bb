"""Tip model training: single fits, model variants, per-group fits and scheduled retraining."""

from datetime import datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripflow.jobs.end_to_end import prepare_and_train
from tripflow.jobs.monthly import train_monthly
from tripflow.jobs.promotion import promote_monthly
from tripflow.jobs.train import retrain_by_slice
from tripflow.models import design, diagnostics
from tripflow.models.linear import (
    explode_coefficients,
    build_coefficient_table,
    fit_linear,
    fit_sample,
)
from tripflow.models.refits import fit_per_group
from tripflow.models.robust import fit_huber
from tripflow.plans import Recipe
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import RIDE_KEY, TAXI_RECIPE, TAXI_CALENDAR_RECIPE
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.formats import PARQUET
from tripflow.sources.storage import scratch_folder


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable training ride's label and feature array, with features in `design.get_feature_names` order."""
    return design.design_matrix(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE, keep=RIDE_KEY
    )


def fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip model's training row count and goodness-of-fit metrics."""
    return diagnostics.fit_summary(DataFolder(spark, data_dir).train_rides, TAXI_RECIPE)


def coefficient_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tip model's coefficients with standard errors and t-values, to assess each term's significance."""
    return diagnostics.coefficient_errors(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE
    )


def forward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors by error reduction using forward selection, to identify those that contribute little."""
    return diagnostics.forward_selection(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE
    )


def calendar_factor_model(
    spark: SparkSession, data_dir: str, recipe: Recipe = TAXI_CALENDAR_RECIPE
) -> DataFrame:
    """Fit the tip model with hour, week and weekday as categorical features (about 100 terms)."""
    return build_coefficient_table(
        spark, fit_linear(DataFolder(spark, data_dir).train_rides, recipe)
    )


def subset_training(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 1
) -> DataFrame:
    """Fit the tip model on a random sample of the usable rides."""
    model, usable_count = fit_sample(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE, fraction, seed
    )
    count_exprs = [f"{usable_count}L AS usable_rows", "rows_used AS sample_rows"]
    return build_coefficient_table(spark, model).selectExpr(
        "term", "estimate", *count_exprs
    )


def robust_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tip model with Huber loss to limit the influence of outlier tips that remain after cleaning."""
    model, mean_loss = fit_huber(
        DataFolder(spark, data_dir).train_rides, TAXI_RECIPE
    ) or (None, 0.0)
    return (
        build_coefficient_table(spark, model)
        .drop("aliased")
        .withColumn("mean_loss", lit(float(mean_loss)))
    )


def per_cab_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate tip model for each cab."""
    return explode_coefficients(
        fit_per_group(
            DataFolder(spark, data_dir).train_rides, TAXI_RECIPE, ["medallion"]
        ),
        ["medallion"],
    )


def custom_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish an order line price model, reusing the pipeline on another dataset via configuration alone."""
    recipe = Recipe.from_toml(
        files("tripflow.plans").joinpath("order_lines.toml").read_text()
    )
    left_path, right_path = (
        DataFolder(spark, data_dir).path(feed.name)
        for feed in (recipe.left, recipe.right)
    )
    model = prepare_and_train(
        spark, left_path, right_path, scratch_folder(spark, "models"), recipe, PARQUET
    )
    return build_coefficient_table(spark, model)


def monthly_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one model version per month, trained on all rides that had arrived by the end of that month."""
    fits = train_monthly(
        spark,
        DataFolder(spark, data_dir).path("train_rides"),
        scratch_folder(spark, "models"),
    )
    return _get_coefficients_by_date(fits, SLICE_COLUMN).drop("aliased")


def model_promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the candidate and current models on each month's rides and report whether the candidate was promoted."""
    rides_path = DataFolder(spark, data_dir).path("train_rides")
    return promote_monthly(
        spark, rides_path, scratch_folder(spark, "models"), now=datetime.max
    )


def retrain_each_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one model version per pickup month, trained only on that month's rides to track trends."""
    return _get_coefficients_by_date(
        _retrain(spark, data_dir, "month", window=1), SLICE_COLUMN
    )


def retrain_daily_window(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Publish one model version per pickup day, trained on a rolling window of `days` days."""
    return _get_coefficients_by_date(
        _retrain(spark, data_dir, "day", window=days), "slice_day"
    ).drop("aliased")


def retrain_hourly(
    spark: SparkSession, data_dir: str, min_rows: int = 100
) -> DataFrame:
    """Publish one model version per pickup hour, trained on all rides to date; return its RMSE and fare coefficient."""
    fits = _retrain(spark, data_dir, "hour", window=None, min_rows=min_rows)
    fare_estimate_expr = "filter(terms, term -> term.predictor = 'fare_amount')[0].estimate AS fare_estimate"
    return fits.selectExpr(SLICE_COLUMN, "rows_used", "rmse", fare_estimate_expr)


def _retrain(
    spark: SparkSession,
    data_dir: str,
    grain: str,
    window: int | None,
    min_rows: int = 1,
) -> DataFrame:
    rides_path = DataFolder(spark, data_dir).path("train_rides")
    return retrain_by_slice(
        spark,
        rides_path,
        scratch_folder(spark, "models"),
        grain,
        window,
        min_rows=min_rows,
    )


def _get_coefficients_by_date(fits: DataFrame, name: str) -> DataFrame:
    return explode_coefficients(
        fits.withColumn(name, col(SLICE_COLUMN).cast("date")), [name]
    )
