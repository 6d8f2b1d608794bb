"""End-to-end pipelines that chain the copy, prepare, train and score stages."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import timestamp_literal
from tripflow.jobs.joined_table import grow_joined
from tripflow.jobs.landing import copy_tree
from tripflow.jobs.monthly import score_monthly, train_monthly, with_rows_used
from tripflow.jobs.prepare import join_lines
from tripflow.jobs.score import predict_clean_rows, score, store_and_export
from tripflow.jobs.train import fit_and_publish, train
from tripflow.models.linear import LinearModel
from tripflow.models.scoring import PREDICTION
from tripflow.models.store import ModelStore
from tripflow.operators.joining import join_feeds, timestamp_sql
from tripflow.plans import Recipe
from tripflow.plans.period import UNBOUNDED_PERIOD, Period
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_table
from tripflow.sources.formats import CSV, LANDED, read_feed
from tripflow.sources.line_tree import read_landed

log = logging.getLogger(__name__)


def prepare_and_train(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    model_folder: str,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
) -> LinearModel | None:
    """Join, clean, fit and publish in one query plan, so predicate pushdown and column pruning apply to both scans."""
    storage.require_paths(
        left_path=left_path, right_path=right_path, model_folder=model_folder
    )
    return fit_and_publish(
        _read_and_join_feeds(spark, left_path, right_path, recipe, data_format),
        recipe,
        model_folder,
    )


def train_then_score(
    spark: SparkSession,
    train_path: str,
    score_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
    staging: str | None = None,
) -> DataFrame:
    """Train on one dataset, then score the other with the model loaded from `model_folder`; see `train` and `score`.

    If no model exists, scoring is skipped, the output is left unchanged and an empty DataFrame is returned.
    """
    storage.require_paths(
        train_path=train_path,
        score_path=score_path,
        model_folder=model_folder,
        output=output,
    )
    train_staging, score_staging = (
        staging and storage.join_path(staging, job) for job in ("train", "score")
    )
    model = train(spark, train_path, model_folder, recipe, data_format, train_staging)
    if not model and not ModelStore(spark, model_folder, recipe).has_current():
        return _empty_predictions(spark, recipe)
    return score(
        spark, score_path, model_folder, output, recipe, data_format, score_staging
    )


def prepare_train_score(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    model_folder: str,
    output: str,
    cutoff: datetime,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
    staging: str | None = None,
) -> DataFrame:
    """Join the feeds, train on the rows before `cutoff`, score the rest, and return the predictions with their keys.

    Each stage is checkpointed, so retrying an interrupted run resumes at the first incomplete stage. After a
    completed run, the same call starts over. Rows without a valid timestamp are excluded from training and scoring.
    """
    storage.require_paths(
        left_path=left_path,
        right_path=right_path,
        model_folder=model_folder,
        output=output,
    )
    staging = staging or storage.get_staging_folder(
        spark, "prepare-train-score", output
    )
    storage.require_disjoint_paths(
        spark, output, left_path, right_path, model_folder, staging
    )
    run_folder = storage.join_path(
        staging,
        storage.fingerprint(left_path, right_path, model_folder, cutoff, recipe),
    )
    checkpoint_path = storage.join_path(run_folder, "progress")
    joined_path = storage.join_path(run_folder, "joined")

    last_stage = storage.read_text_file(spark, checkpoint_path)
    if last_stage not in ("joined", "trained"):
        overwrite_table(
            _read_and_join_feeds(spark, left_path, right_path, recipe, data_format),
            joined_path,
        )
        storage.write_note(spark, checkpoint_path, "joined")
    joined_df = read_table(spark, joined_path, recipe.joined.schema)
    before_cutoff = (
        f"{timestamp_sql(joined_df, recipe.time_column)} < {timestamp_literal(cutoff)}"
    )

    if last_stage != "trained":
        if not fit_and_publish(joined_df.filter(before_cutoff), recipe, model_folder):
            storage.write_note(spark, checkpoint_path, "nothing to learn from")
            return _empty_predictions(spark, recipe)
        storage.write_note(spark, checkpoint_path, "trained")

    model = ModelStore(spark, model_folder, recipe).current()
    predictions_df = predict_clean_rows(
        joined_df.filter(f"NOT ({before_cutoff})"), model, recipe
    )
    predictions_df = store_and_export(
        predictions_df, storage.join_path(run_folder, "predictions"), output
    )
    storage.write_note(spark, checkpoint_path, "scored")
    return predictions_df


def copy_prepare_train_score(
    spark: SparkSession,
    source: str,
    landed: str,
    quarantine: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    staging: str | None = None,
) -> DataFrame:
    """Ingest `source`, train on its two feeds, score its joined files, and return the predictions with their keys.

    Stages after the first read only the landed copy. The quarantine table is overwritten with the two feeds'
    malformed lines. Each stage is checkpointed, so retrying an interrupted run, in any session, resumes at the first
    incomplete stage.
    """
    storage.require_paths(
        source=source,
        landed=landed,
        quarantine=quarantine,
        model_folder=model_folder,
        output=output,
    )
    staging = staging or storage.get_staging_folder(
        spark, "copy-prepare-train-score", output
    )
    for target, other_target in ((output, quarantine), (quarantine, output)):
        storage.require_disjoint_paths(
            spark, target, other_target, source, landed, model_folder, staging
        )
    run_folder = storage.join_path(
        staging, storage.fingerprint(source, landed, quarantine, model_folder, recipe)
    )
    checkpoint_path = storage.join_path(run_folder, "progress")
    joined_path = storage.join_path(run_folder, "joined")

    last_stage = storage.read_text_file(spark, checkpoint_path)
    if last_stage not in ("copied", "joined", "trained"):
        copy_tree(spark, source, landed)
        storage.write_note(spark, checkpoint_path, last_stage := "copied")
    if last_stage == "copied":
        overwrite_table(
            join_lines(
                read_landed(spark, landed, keep_carriage_returns=False),
                quarantine,
                recipe,
            ),
            joined_path,
        )
        storage.write_note(spark, checkpoint_path, last_stage := "joined")
    if last_stage == "joined":
        if not fit_and_publish(
            read_table(spark, joined_path, recipe.joined.schema), recipe, model_folder
        ):
            storage.write_note(spark, checkpoint_path, "nothing to learn from")
            return _empty_predictions(spark, recipe)
        storage.write_note(spark, checkpoint_path, "trained")
    predictions_df = score(
        spark,
        landed,
        model_folder,
        output,
        recipe,
        LANDED,
        storage.join_path(run_folder, "score"),
    )
    storage.write_note(spark, checkpoint_path, "scored")
    return predictions_df


def refresh_monthly(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    score_path: str,
    joined_path: str,
    model_folder: str,
    output: str,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
) -> DataFrame:
    """For each arrival month, append its joined rows, retrain on all rows so far, and score the month with that model.

    Each stage tracks its own completed months and starts once the previous stage has caught up, so a rerun processes
    only incomplete or new months. Months before `period` are joined and used for training, but not scored. Returns
    all stored predictions, each with the `rows_used` of its model.
    """
    training_period = Period(end=period.end)
    grow_joined(spark, left_path, right_path, joined_path, training_period, recipe)
    train_monthly(spark, joined_path, model_folder, training_period, recipe)
    scored_df = score_monthly(
        spark, score_path, model_folder, output, period, recipe, own_month=True
    )
    return with_rows_used(scored_df, ModelStore(spark, model_folder, recipe))


def _read_and_join_feeds(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    recipe: Recipe,
    data_format: str,
) -> DataFrame:
    left_df = read_feed(spark, left_path, recipe.left, data_format)
    return join_feeds(
        left_df, read_feed(spark, right_path, recipe.right, data_format), recipe
    )


def _empty_predictions(spark: SparkSession, recipe: Recipe) -> DataFrame:
    log.warning("There is no model, so nothing was scored")
    return create_local_df(
        spark, [], f"{recipe.imported.schema}, {PREDICTION} double"
    ).select(*recipe.left_key, PREDICTION)
