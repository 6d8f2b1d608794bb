"""Apply the published model to a dataset and export the predictions."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.functions.values import format_two_decimals
from tripflow.jobs.staging import import_files, write_clean_rows
from tripflow.models import scoring
from tripflow.models.linear import LinearModel
from tripflow.models.scoring import PREDICTION, UnseenPolicy
from tripflow.models.store import ModelStore
from tripflow.operators.cleaning import filter_clean_rows
from tripflow.plans import Feed, Recipe
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import overwrite_table
from tripflow.sources.delimited import write_headerless_csv
from tripflow.sources.formats import CSV

log = logging.getLogger(__name__)


def score(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
    staging: str | None = None,
    unseen: UnseenPolicy = "baseline",
    with_keys: bool = False,
) -> DataFrame:
    """Score every clean row with the current model and overwrite `output` with a headerless CSV of predictions.

    Overwrites the `imported`, `cleaned` and `predictions` tables under `staging`, which defaults to a job-specific
    folder, and returns `predictions`, including the row keys. For CSV input, `imported/account` counts every record
    and `imported/quarantine` holds the malformed ones. To score unlabelled rows, pass
    `recipe.for_unlabelled_rows()`. Set `with_keys` to export in the `export_with_keys` format.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)
    staging = staging or storage.get_staging_folder(spark, "score", output)
    storage.require_disjoint_paths(spark, output, data_path, model_folder, staging)
    storage.require_disjoint_paths(spark, staging, data_path)
    model = ModelStore(spark, model_folder, recipe).current()
    imported_df = import_files(
        spark,
        data_path,
        _build_scoring_feed(recipe),
        data_format,
        storage.join_path(staging, "imported"),
    )
    cleaned_df = write_clean_rows(
        imported_df, recipe, storage.join_path(staging, "cleaned"), keep=recipe.left_key
    )
    predictions_df = scoring.score(cleaned_df, model, unseen).select(
        *recipe.left_key, PREDICTION
    )
    return store_and_export(
        predictions_df, storage.join_path(staging, "predictions"), output, with_keys
    )


def predict_clean_rows(
    df: DataFrame, model: LinearModel, recipe: Recipe, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, the `keep` columns and the prediction for each row that passes the recipe's validation rules."""
    return scoring.score(filter_clean_rows(df, recipe.ranges), model).select(
        *recipe.left_key, *keep, PREDICTION
    )


def store_and_export(
    predictions_df: DataFrame, table_path: str, output: str, with_keys: bool = False
) -> DataFrame:
    """Write keyed predictions to a table and export them as headerless CSV, where a null becomes an empty line."""
    stored_df = overwrite_table(predictions_df, table_path)
    if with_keys:
        export_with_keys(stored_df, output)
    else:
        write_headerless_csv(stored_df.select(PREDICTION), output)
    return stored_df


def export_with_keys(predictions_df: DataFrame, output: str) -> int:
    """Overwrite `output` with a headerless CSV of the keys and the prediction, formatted to two decimals.

    Rows whose keys contain a comma or a line break would need quoting and are skipped. Returns the skipped row count.
    """
    skipped_count = write_headerless_csv(
        predictions_df.withColumn(PREDICTION, expr(format_two_decimals(PREDICTION))),
        output,
    )
    log.log(
        logging.WARNING if skipped_count else logging.INFO,
        "Left %d rows out of %s",
        skipped_count,
        output,
    )
    return skipped_count


def _build_scoring_feed(recipe: Recipe) -> Feed:
    """Return the joined feed without the label column, unless a validation rule needs it."""
    feed = recipe.imported
    label = recipe.formula.label
    if any(rule.column == label for rule in recipe.ranges) or label in feed.categorical:
        return feed
    return Feed(
        feed.name,
        {name: data_type for name, data_type in feed.columns.items() if name != label},
        feed.categorical,
    )
