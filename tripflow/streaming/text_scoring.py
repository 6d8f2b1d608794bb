"""Score joined text files, such as the prepare job's output, as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.clock import timestamp_literal
from tripflow.models.scoring import PREDICTION, score_by_version, with_version_as_of
from tripflow.models.store import VERSION_KEY, VERSION_SCHEMA, ModelStore
from tripflow.operators.cleaning import filter_clean_rows
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import read_table, overwrite_table
from tripflow.sources.line_tree import TextFiles
from tripflow.sources.text_import import DATA_FILE_GLOB, import_text
from tripflow.streaming.pace import CATCH_UP, Pace

VALIDATION_REPORT_FOLDER = "_findings"


def start_text_scoring(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
    pattern: str = DATA_FILE_GLOB,
) -> StreamingQuery:
    """Append a prediction for each clean row of each new CSV file, exactly once.

    A row's `arrived_at` is its file's modification time, and it is scored with the model version current at that time.
    Files that arrive before any version exists are deferred until the first is published. The model folder is also a
    stream source, so publishing triggers their scoring without a restart or new input. Marker files, hidden files and
    names that do not match `pattern` are skipped. Per-file counts and quarantined records go to `output/_findings`.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)
    storage.require_disjoint_paths(spark, output, data_path)
    store = ModelStore(spark, model_folder, recipe)

    def get_progress_path(stage: str, batch_id: int) -> str:
        return storage.join_path(output, "_progress", stage, str(batch_id))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if storage.exists(spark, get_progress_path("scored", batch_id)):
            return
        overwrite_table(
            batch_df.filter("file IS NOT NULL"), get_progress_path("landed", batch_id)
        )
        if not store.has_current():
            return
        # Write all pending batches to the first pending batch's partition, so that a replay overwrites it.
        first_pending = batch_id
        while first_pending and not storage.exists(
            spark, get_progress_path("scored", first_pending - 1)
        ):
            first_pending -= 1
        pending_df = spark.read.schema("file string").parquet(
            *(
                get_progress_path("landed", n)
                for n in range(first_pending, batch_id + 1)
            )
        )
        if files := [file for (file,) in pending_df.collect()]:
            _score_files(
                TextFiles(spark, data_path, only=files),
                store,
                recipe,
                output,
                f"batch={first_pending}",
            )
        storage.write_note(spark, get_progress_path("scored", batch_id), "")

    model_updates_df = CATCH_UP.list_files(spark, store.listing_pattern).selectExpr(
        "string(NULL) AS file"
    )
    arrivals_df = pace.list_files(
        spark, storage.literal_pattern(data_path), pattern
    ).union(model_updates_df)
    return pace.start(arrivals_df.writeStream.foreachBatch(process_batch), output)


def read_scored_text_rows(
    spark: SparkSession, output: str, recipe: Recipe = TAXI_RECIPE
) -> DataFrame:
    """Read the output of `start_text_scoring`: each row's file path, arrival time, model version, key and prediction."""
    schema = f"file_path string, {ARRIVED_AT} timestamp_ntz, {VERSION_SCHEMA}, {recipe.key_schema}, {PREDICTION} double"
    return read_table(spark, output, schema, missing_ok=True).drop("batch")


def _score_files(
    files: TextFiles, store: ModelStore, recipe: Recipe, output: str, partition: str
) -> None:
    timeline = store.timeline()
    as_of_time = expr(
        f"greatest({ARRIVED_AT}, {timestamp_literal(timeline[0].published_at)})"
    )
    with storage.scratch_scope(files.spark):
        df, report = import_text(files, recipe.imported, by_header=True)
        df = with_version_as_of(
            filter_clean_rows(df, recipe.ranges).withColumn("_due", as_of_time),
            timeline,
            "_due",
        )
        scored_df = score_by_version(df, store.terms(), recipe.formula)
        columns = ["file_path", ARRIVED_AT, *VERSION_KEY, *recipe.left_key, PREDICTION]
        overwrite_table(scored_df.select(columns), storage.join_path(output, partition))
        report.store(storage.join_path(output, VALIDATION_REPORT_FOLDER), partition)
