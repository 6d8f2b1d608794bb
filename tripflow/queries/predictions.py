"""Tip predictions for out-of-sample rides."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.jobs.end_to_end import (
    prepare_train_score,
    refresh_monthly,
    train_then_score,
)
from tripflow.jobs.intervals import predict_with_ranges
from tripflow.jobs.monthly import score_monthly
from tripflow.jobs.score import export_with_keys, predict_clean_rows
from tripflow.jobs.upsert import upsert_predictions
from tripflow.models.classifier import fit_logistic, predict_probability
from tripflow.models.forest import (
    fit_forest,
    load_forest,
    publish_forest,
    score_with_forest,
)
from tripflow.models.linear import fit_linear
from tripflow.models.scoring import PREDICTION, has_unseen_level, predict, score_as_of
from tripflow.operators.cleaning import filter_clean_rows, filter_usable_rows
from tripflow.plans import Recipe
from tripflow.plans.taxi import (
    VALID_RIDE_RANGES,
    RIDE_KEY,
    TAXI_RECIPE,
    TAXI_PICKUP_RECIPE,
)
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.delimited import read_headerless_lines
from tripflow.sources.formats import PARQUET
from tripflow.sources.storage import join_path, scratch_folder

FIRST_SCORED_PICKUP = datetime(2016, 4, 1)


def prepare_train_score_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = FIRST_SCORED_PICKUP
) -> DataFrame:
    """Run the pipeline end to end: join trips and fares, train on rides before `cutoff` and score the later ones."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "end-to-end")
    paths = (
        data.path("trips"),
        data.path("fares"),
        join_path(work_dir, "models"),
        join_path(work_dir, "export"),
    )
    return prepare_train_score(
        spark,
        *paths,
        cutoff,
        data_format=PARQUET,
        staging=join_path(work_dir, "staging"),
    )


def train_then_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training dataset, publish and reload it, then apply it to the scoring dataset."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "train-score")
    paths = (
        data.path("train_rides"),
        data.path("score_rides"),
        join_path(work_dir, "models"),
        join_path(work_dir, "export"),
    )
    return train_then_score(
        spark, *paths, data_format=PARQUET, staging=join_path(work_dir, "staging")
    )


def monthly_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each arrival month's rides with the latest model version published before the end of that month."""
    output_path = join_path(scratch_folder(spark, "monthly-scores"), "predictions")
    return score_monthly(
        spark, DataFolder(spark, data_dir).path("score_rides"), data_dir, output_path
    ).drop("origin")


def monthly_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each month, join new trips and fares, retrain on all joined rows to date and score its unseen rides."""
    data = DataFolder(spark, data_dir)
    work_dir = scratch_folder(spark, "monthly-refresh")
    inputs = map(data.path, ("trips", "fares", "score_rides"))
    return refresh_monthly(
        spark,
        *inputs,
        *(join_path(work_dir, name) for name in ("joined", "models", "predictions")),
    )


def prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each month's rows, including resends, corrections and refunds; return the current prediction per ride."""
    table_path = join_path(scratch_folder(spark, "upsert"), "predictions")
    return upsert_predictions(
        spark, DataFolder(spark, data_dir).path("score_rides"), data_dir, table_path
    )


def keyed_prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ride keys and predictions for consumers that cannot parse headers or quotes, and return the lines."""
    data = DataFolder(spark, data_dir)
    output_path = join_path(scratch_folder(spark, "export"), "lines")
    export_with_keys(
        predict_clean_rows(data.score_rides, data.models.current(), TAXI_RECIPE),
        output_path,
    )
    return read_headerless_lines(spark, output_path)


def score_unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score clean rides under both unseen-level policies, flagging vendors or payment types not seen in training."""
    data = DataFolder(spark, data_dir)
    rides = filter_clean_rows(data.score_rides, VALID_RIDE_RANGES)
    model = data.models.current()
    return rides.select(
        *RIDE_KEY,
        *TAXI_RECIPE.formula.factors,
        has_unseen_level(rides, model).alias("unseen"),
        predict(rides, model, unseen="baseline").alias("baseline_prediction"),
        predict(rides, model, unseen="null").alias("strict_prediction"),
    )


def score_untipped_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score rides without requiring a label: drop `tip_amount` and skip its validation rule."""
    data = DataFolder(spark, data_dir)
    return predict_clean_rows(
        data.score_rides.drop("tip_amount"),
        data.models.current(),
        TAXI_RECIPE.for_unlabelled_rows(),
    )


def asof_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean ride with the model version that was current as of its pickup time."""
    data = DataFolder(spark, data_dir)
    scored = score_as_of(
        filter_clean_rows(data.score_rides, VALID_RIDE_RANGES),
        data.models,
        "pickup_datetime",
    )
    return scored.select(*RIDE_KEY, "model_id", PREDICTION)


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tips with approximate 90% prediction intervals, calibrated by payment type.

    The published model was trained on separate data, so the training rides serve as its held-out calibration set.
    """
    data = DataFolder(spark, data_dir)
    output_path = join_path(scratch_folder(spark, "ranges"), "predictions")
    return predict_with_ranges(
        spark, data.path("train_rides"), data.path("score_rides"), data_dir, output_path
    )


def ride_start_model(
    spark: SparkSession, data_dir: str, recipe: Recipe = TAXI_PICKUP_RECIPE
) -> DataFrame:
    """Predict tips with a model trained only on features available at pickup time."""
    data = DataFolder(spark, data_dir)
    model = fit_linear(data.train_rides, recipe)
    if model is None:
        return _empty_predictions(data.score_rides).select(*RIDE_KEY, PREDICTION)
    return predict_clean_rows(data.score_rides, model, recipe.for_unlabelled_rows())


def tip_given_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a tip and the actual outcome for each usable scoring ride."""
    data = DataFolder(spark, data_dir)
    rides = filter_usable_rows(data.score_rides, TAXI_RECIPE)
    model = fit_logistic(data.train_rides, TAXI_RECIPE)
    scored = (
        rides.withColumn(PREDICTION, predict_probability(rides, model))
        if model
        else _empty_predictions(rides)
    )
    return scored.selectExpr(
        *RIDE_KEY, "tip_amount > 0 AS tipped", f"{PREDICTION} AS probability"
    )


def forest_tip_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish a random forest, then reload it to predict tips."""
    data = DataFolder(spark, data_dir)
    model_dir = scratch_folder(spark, "forest")
    rides = filter_usable_rows(data.score_rides, TAXI_RECIPE)
    forest = fit_forest(data.train_rides, TAXI_RECIPE)
    if forest:
        publish_forest(spark, forest, model_dir)
    scored = (
        score_with_forest(rides, load_forest(spark, model_dir), TAXI_RECIPE)
        if forest
        else _empty_predictions(rides)
    )
    return scored.select(*RIDE_KEY, "tip_amount", PREDICTION)


def _empty_predictions(rides: DataFrame) -> DataFrame:
    """Return an empty DataFrame with a prediction column, for when there is no usable training data."""
    return rides.limit(0).withColumn(PREDICTION, expr("double(NULL)"))
