"""Maintain one current prediction per key as files arrive."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripflow.jobs.upsert import prepare_upsert_rows, get_prediction_table
from tripflow.models.store import ModelStore
from tripflow.plans import Recipe
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.streaming.pace import CATCH_UP, Pace


def start_upsert(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    table_path: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Upsert each batch of new files into the table read by `jobs.upsert.get_current_predictions`.

    Rows are ranked by arrival time, so an out-of-order row cannot overwrite a newer one or restore a deleted key, and
    replays are idempotent. A new model applies to all keys immediately, without a restart or a rewrite.
    """
    storage.require_paths(
        data_path=data_path, model_folder=model_folder, table_path=table_path
    )
    storage.require_disjoint_paths(spark, table_path, data_path)
    ModelStore(spark, model_folder, recipe).current()
    table = get_prediction_table(spark, table_path, recipe)
    changes_df = prepare_upsert_rows(
        pace.read(spark, data_path, recipe.imported.delivered_schema), recipe
    )
    return pace.start(
        changes_df.writeStream.foreachBatch(
            lambda batch_df, _batch_id: table.merge(batch_df)
        ),
        table_path,
    )
