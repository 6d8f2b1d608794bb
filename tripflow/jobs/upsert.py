"""Maintain one current prediction per key as duplicates, corrections and retractions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tripflow.functions.values import fails, quoted
from tripflow.models.scoring import PREDICTION, predict
from tripflow.models.store import ModelStore
from tripflow.operators.cleaning import is_clean
from tripflow.operators.joining import has_join_key
from tripflow.operators.slicing import (
    arrived_in,
    find_pending_months,
    split_into_passes,
    with_month_start,
)
from tripflow.plans import Feed, Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import UNBOUNDED_PERIOD, SLICE_COLUMN, Period
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.manifest import Manifest, get_monthly_arrivals
from tripflow.sources.run_log import RunLog
from tripflow.sources.upsert_table import UpsertTable


def upsert_predictions(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    table_path: str,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    months_per_pass: int | None = None,
) -> DataFrame:
    """Upsert each pending month's rows into the prediction table and return the current predictions.

    Only the latest rows for each key are considered. A new key is inserted. A corrected key is updated to its clean row
    with the highest label, breaking ties by highest prediction. A key whose latest rows all fail validation is deleted,
    leaving a tombstone so that replaying an older month cannot restore it. The table stores the latest rows'
    predictors, so predictions always come from the current model, regardless of which was current at merge time.
    """
    storage.require_paths(
        data_path=data_path, model_folder=model_folder, table_path=table_path
    )
    storage.require_disjoint_paths(spark, table_path, data_path)
    ModelStore(spark, model_folder, recipe).current()
    table = get_prediction_table(spark, table_path, recipe)
    run_log = RunLog(spark, table_path, "upsert")

    manifest = Manifest(spark, data_path, recipe.imported, table_path)
    arrivals = get_monthly_arrivals(manifest)
    for months in split_into_passes(
        find_pending_months(arrivals, run_log.coverage(arrivals=arrivals), period),
        months_per_pass,
    ):
        changes_df = with_month_start(
            prepare_upsert_rows(manifest.read_months(months), recipe), ARRIVED_AT
        )
        table.merge(changes_df.filter(arrived_in(months)), batches_by=[SLICE_COLUMN])
        run_log.record_months(months, arrivals)
    return get_current_predictions(spark, table_path, model_folder, recipe).drop(
        "model_id"
    )


def get_current_predictions(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    recipe: Recipe = TAXI_RECIPE,
) -> DataFrame:
    """Return one row per non-deleted key with its latest arrival time, label, `model_id` and prediction."""
    model_id, model = ModelStore(spark, model_folder, recipe).current_with_id()
    candidates_df = get_prediction_table(spark, table_path, recipe).contenders()
    label = quoted(recipe.formula.label)
    sort_key = struct(
        ARRIVED_AT, "clean", label, predict(candidates_df, model).alias(PREDICTION)
    )
    latest_df = (
        candidates_df.groupBy(*recipe.left_key)
        .agg(F.max(sort_key).alias("winner"))
        .select(*recipe.left_key, "winner.*")
    )
    current_df = latest_df.filter("clean").withColumn(
        "model_id", lit(model_id).cast("long")
    )
    return current_df.select(
        *recipe.left_key, ARRIVED_AT, label, "model_id", PREDICTION
    )


def prepare_upsert_rows(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Project rows that have a key onto the table schema. Rows that are not `clean` become tombstones with null values."""
    clean_expr = f"NOT {fails(is_clean(recipe.ranges))}"
    value_exprs = (
        f"if({clean_expr}, {quoted(name)}, NULL) AS {quoted(name)}"
        for name in _get_value_column_types(recipe)
    )
    keyed_df = df.filter(has_join_key(recipe.imported, recipe.left_key))
    return keyed_df.selectExpr(
        *map(quoted, recipe.left_key),
        ARRIVED_AT,
        f"{clean_expr} AS clean",
        *value_exprs,
    )


def get_prediction_table(
    spark: SparkSession, table_path: str, recipe: Recipe = TAXI_RECIPE
) -> UpsertTable:
    """Return the prediction table. It keeps all rows tied on arrival time and label, as the tiebreak depends on the model."""
    value_types = _get_value_column_types(recipe)
    schema = f"{recipe.key_schema}, {ARRIVED_AT} timestamp_ntz, clean boolean, {Feed('values', value_types).schema}"
    return UpsertTable(
        spark, table_path, schema, recipe.left_key, carried=list(value_types)[1:]
    )


def _get_value_column_types(recipe: Recipe) -> dict[str, str]:
    """Return column types by name for the label, followed by the non-key predictors."""
    names = [
        recipe.formula.label,
        *(name for name in recipe.formula.predictors if name not in recipe.left_key),
    ]
    return {name: recipe.imported.columns[name] for name in names}
