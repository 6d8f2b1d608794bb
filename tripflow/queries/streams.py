"""Queries that run a streaming job over all available input in a data folder and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.upsert import get_current_predictions
from tripflow.models.linear import build_coefficient_table
from tripflow.models.store import ModelStore
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.queries.data_folder import DataFolder
from tripflow.sources.storage import scratch_folder
from tripflow.streaming.ingest import read_ingested_file_stats, start_ingest
from tripflow.streaming.pace import await_queries
from tripflow.streaming.prepare import start_prepare, read_joined_output
from tripflow.streaming.scoring import (
    read_daily_errors,
    start_error_monitor,
    start_scoring,
    read_streamed_predictions,
)
from tripflow.streaming.training import (
    get_hourly_totals_table,
    start_hourly_slices,
    start_model_refresh,
)
from tripflow.streaming.upsert import start_upsert


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each trip or fare file exactly once and count its staged and malformed lines."""
    output_path = scratch_folder(spark, "ingest")
    await_queries(
        *start_ingest(spark, DataFolder(spark, data_dir).path("csv_lines"), output_path)
    )
    return read_ingested_file_stats(spark, output_path)


def stream_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of trips and fares that arrive within 31 days of each other."""
    data = DataFolder(spark, data_dir)
    output_path = scratch_folder(spark, "stream-joined")
    await_queries(
        start_prepare(spark, data.path("trips"), data.path("fares"), output_path)
    )
    return read_joined_output(spark, output_path)


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the tip model incrementally as labelled rides arrive, without rereading earlier rides."""
    store = ModelStore(spark, scratch_folder(spark, "stream-models"), TAXI_RECIPE)
    await_queries(
        start_model_refresh(
            spark, DataFolder(spark, data_dir).path("train_rides"), store.folder
        )
    )
    return build_coefficient_table(
        spark, store.current() if store.has_current() else None
    ).drop("aliased")


def stream_hourly_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain totals per pickup hour, including late-arriving rides with no limit on lateness."""
    output_path = scratch_folder(spark, "hourly-totals")
    await_queries(
        start_hourly_slices(
            spark, DataFolder(spark, data_dir).path("train_rides"), output_path
        )
    )
    return (
        get_hourly_totals_table(spark, output_path)
        .read()
        .withColumnsRenamed({"rows": "ride_rows", "label_total": "tip_total"})
    )


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each clean incoming ride exactly once."""
    output_path = scratch_folder(spark, "stream-scores")
    await_queries(
        start_scoring(
            spark,
            DataFolder(spark, data_dir).path("score_rides"),
            data_dir,
            output_path,
        )
    )
    return read_streamed_predictions(spark, output_path)


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction error, using the model version that was current when each ride arrived."""
    output_path = scratch_folder(spark, "daily-errors")
    await_queries(
        start_error_monitor(
            spark,
            DataFolder(spark, data_dir).path("score_rides"),
            data_dir,
            output_path,
        )
    )
    return (
        read_daily_errors(spark, output_path)
        .drop("origin")
        .withColumnRenamed("rows", "rides")
    )


def stream_prediction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one current prediction per ride as files arrive, always using the latest published model."""
    table_path = scratch_folder(spark, "stream-upsert")
    await_queries(
        start_upsert(
            spark, DataFolder(spark, data_dir).path("score_rides"), data_dir, table_path
        )
    )
    return get_current_predictions(spark, table_path, data_dir)
