"""Incrementally update a model, and the hourly slices used for retraining, as labelled rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import clock
from tripflow.functions.values import quoted
from tripflow.models.cells import compute_cell_moments
from tripflow.models.linear import fit_cells
from tripflow.models.store import ModelStore
from tripflow.operators.cleaning import is_clean, filter_usable_rows
from tripflow.operators.joining import timestamp_sql
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.upsert_table import UpsertTable
from tripflow.streaming.pace import CATCH_UP, Pace, state_partitions

_SMALL_STATE_PARTITIONS = 16
_TOTALS_SCHEMA = (
    "rows bigint, clean_rows bigint, label_total double, last_arrival timestamp_ntz"
)


def start_model_refresh(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """After each batch with usable rows, publish the least-squares fit on all rows so far.

    The streaming state holds per-cell moments and does not grow with the row count, so earlier batches are never reread
    and the result does not depend on batch boundaries.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    store = ModelStore(spark, model_folder, recipe)

    def fit_and_publish(moments_df: DataFrame, _batch_id: int) -> None:
        model = fit_cells(moments_df, recipe.formula)
        # An unchanged row count means the batch had no usable rows or was replayed after a restart.
        if model and model.rows_used != store.current_rows():
            store.publish(model)

    usable_df = filter_usable_rows(
        pace.read(spark, data_path, recipe.imported.delivered_schema), recipe
    )
    writer = (
        compute_cell_moments(usable_df, recipe.formula)
        .writeStream.outputMode("complete")
        .foreachBatch(fit_and_publish)
    )
    with state_partitions(spark, at_most=_SMALL_STATE_PARTITIONS):
        return pace.start(writer, model_folder)


def start_hourly_slices(
    spark: SparkSession,
    data_path: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain hourly totals by the recipe's time column, upserting only the hours that each batch changes.

    There is no watermark, so late rows are never dropped and a far-future timestamp cannot close a slice. The state has
    one row per hour, plus one for all rows without a valid timestamp.
    """
    storage.require_paths(data_path=data_path, output=output)
    df = pace.read(spark, data_path, recipe.imported.delivered_schema)
    derived_exprs = (
        f"{timestamp_sql(df, recipe.time_column)} AS _time",
        f"{is_clean(recipe.ranges)} AS _clean",
    )
    hour = expr(f"{clock.slice_start('_time', 'hour')} AS {SLICE_COLUMN}")
    totals_df = (
        df.selectExpr("*", *derived_exprs)
        .groupBy(hour)
        .agg(
            expr("count(*) AS rows"),
            expr("count_if(_clean) AS clean_rows"),
            expr(f"sum(if(_clean, {quoted(recipe.formula.label)}, 0)) AS label_total"),
            expr(f"max({ARRIVED_AT}) AS last_arrival"),
        )
    )
    table = get_hourly_totals_table(spark, output)
    writer = totals_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _batch_id: table.merge(batch_df)
    )
    with state_partitions(spark, at_most=_SMALL_STATE_PARTITIONS):
        return pace.start(writer, output)


def get_hourly_totals_table(spark: SparkSession, output: str) -> UpsertTable:
    """Return the hourly totals table. Counts only grow, so the greatest row is the latest and replays are idempotent."""
    return UpsertTable(
        spark, output, f"{SLICE_COLUMN} timestamp_ntz, {_TOTALS_SCHEMA}", [SLICE_COLUMN]
    )
