"""Fit a model and publish it."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions import clock
from tripflow.jobs.staging import import_files, write_clean_rows
from tripflow.models.linear import LinearModel, fit_linear
from tripflow.models.refits import fit_per_slice, fit_expanding_window
from tripflow.models.store import ModelStore
from tripflow.plans import Recipe
from tripflow.plans.period import UNBOUNDED_PERIOD, SLICE_COLUMN, Period
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.formats import CSV, PARQUET, read_feed

log = logging.getLogger(__name__)


def train(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
    staging: str | None = None,
) -> LinearModel | None:
    """Import joined files, clean them, fit the recipe's formula and publish the model as the current version.

    Overwrites the `imported` and `cleaned` tables under `staging`, which defaults to a job-specific folder. For
    CSV input, `imported/account` counts every record and `imported/quarantine` holds the malformed ones.
    If there are no usable rows, nothing is published, the previous version stays current, and None is returned.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    staging = staging or storage.get_staging_folder(spark, "train", model_folder)
    storage.require_disjoint_paths(spark, staging, data_path)
    imported_df = import_files(
        spark,
        data_path,
        recipe.imported,
        data_format,
        storage.join_path(staging, "imported"),
    )
    cleaned_df = write_clean_rows(
        imported_df, recipe, storage.join_path(staging, "cleaned")
    )
    return fit_and_publish(cleaned_df, replace(recipe, ranges=()), model_folder)


def fit_and_publish(
    df: DataFrame, recipe: Recipe, model_folder: str
) -> LinearModel | None:
    model = fit_linear(df, recipe)
    if model is None:
        log.warning("No usable rows; nothing was published to %s", model_folder)
        return None
    version = ModelStore(df.sparkSession, model_folder, recipe).publish(model)
    log.info(
        "Published version %d to %s, fitted on %d rows",
        version.model_id,
        model_folder,
        model.rows_used,
    )
    return model


def retrain_by_slice(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    grain: str,
    window: int | None = None,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = PARQUET,
    period: Period = UNBOUNDED_PERIOD,
    min_rows: int = 1,
) -> DataFrame:
    """Publish one model version per hour, day or month of the recipe's time column, and return the stored fits.

    Each version is fitted on the last `window` slices, or on all history if `window` is None. Slices outside the period
    and fits on fewer than `min_rows` rows are not published. A rerun adds a version only where the fit has changed.
    A future-dated slice, such as one caused by a clock reset, is stored but does not become the current version.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    df = read_feed(spark, data_path, recipe.imported, data_format, by_header=True)
    fits_df = (
        fit_expanding_window(df, recipe, grain)
        if window is None
        else fit_per_slice(df, recipe, grain, window)
    )
    is_publishable = f"rows_used >= {int(min_rows)} AND {period.overlaps(SLICE_COLUMN, clock.slice_end(SLICE_COLUMN, grain))}"
    store = ModelStore(spark, model_folder, recipe)
    store.publish_slices(fits_df.filter(is_publishable), grain)
    return store.slice_fits()
