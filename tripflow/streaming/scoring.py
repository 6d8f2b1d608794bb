"""Score rows as they arrive and monitor prediction error across model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import clock
from tripflow.jobs.score import predict_clean_rows
from tripflow.models.evaluation import with_error
from tripflow.models.scoring import PREDICTION, score_as_of
from tripflow.models.store import VERSION_KEY, VERSION_SCHEMA, ModelStore
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import read_table
from tripflow.sources.upsert_table import UpsertTable
from tripflow.streaming.pace import CATCH_UP, Pace

_ERROR_SUMS_KEY = ["arrival_day", *VERSION_KEY]
_ERROR_SUMS_SCHEMA = f"arrival_day date, {VERSION_SCHEMA}, batch_id bigint, rows bigint, squared double, signed double"


def start_scoring(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Append a prediction for each clean row of each new file, using the model that is current when the query starts."""
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)
    model = ModelStore(spark, model_folder, recipe).current()
    df = pace.read(spark, data_path, recipe.imported.delivered_schema)
    return pace.append_to(
        predict_clean_rows(df, model, recipe, keep=[ARRIVED_AT]), output
    )


def read_streamed_predictions(
    spark: SparkSession, output: str, recipe: Recipe = TAXI_RECIPE
) -> DataFrame:
    return read_table(
        spark,
        output,
        f"{recipe.key_schema}, {ARRIVED_AT} timestamp_ntz, {PREDICTION} double",
    )


def start_error_monitor(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Track daily error per model version, scoring each usable row with the version current at its arrival time.

    The model folder is reloaded for each batch, so new versions are picked up without a restart. Stored sums record the
    last batch ID they include, which prevents double-counting a replayed batch.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = score_as_of(
            batch_df,
            ModelStore(batch_df.sparkSession, model_folder, recipe),
            ARRIVED_AT,
        )
        errors_df = with_error(scored_df.filter("model_id IS NOT NULL"), recipe)
        batch_sums_df = errors_df.groupBy(
            expr(f"{clock.to_date(ARRIVED_AT)} AS arrival_day"), *VERSION_KEY
        ).agg(
            expr("count(*) AS rows"),
            expr("sum(error * error) AS squared"),
            expr("sum(error) AS signed"),
        )
        table = _get_error_sums_table(batch_df.sparkSession, output)
        joined_df = batch_sums_df.alias("new").join(
            table.read().alias("old"), _ERROR_SUMS_KEY, "left"
        )
        total_exprs = [
            f"new.{name} + coalesce(old.{name}, 0) AS {name}"
            for name in ("rows", "squared", "signed")
        ]
        pending_df = joined_df.filter(
            f"old.batch_id IS NULL OR old.batch_id < {batch_id}"
        )
        table.merge(
            pending_df.selectExpr(
                *_ERROR_SUMS_KEY, f"{batch_id}L AS batch_id", *total_exprs
            )
        )

    usable_df = filter_usable_rows(
        pace.read(spark, data_path, recipe.imported.delivered_schema), recipe
    )
    # Select columns explicitly because Spark does not apply column pruning through foreachBatch.
    return pace.start(
        usable_df.select(*recipe.formula.columns, ARRIVED_AT).writeStream.foreachBatch(
            process_batch
        ),
        output,
    )


def read_daily_errors(spark: SparkSession, output: str) -> DataFrame:
    """Return the row count, RMSE and mean error per arrival day and model version from `start_error_monitor` output."""
    sums_df = _get_error_sums_table(spark, output).read()
    return sums_df.selectExpr(
        *_ERROR_SUMS_KEY,
        "rows",
        "sqrt(squared / rows) AS rmse",
        "signed / rows AS mean_error",
    )


def _get_error_sums_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, _ERROR_SUMS_SCHEMA, _ERROR_SUMS_KEY)
