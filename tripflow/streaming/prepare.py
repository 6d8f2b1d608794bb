"""Incrementally join two feeds as their files arrive."""

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions.clock import timestamp_literal
from tripflow.functions.paths import decode_uri
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_table
from tripflow.sources.key_index import LEFT, RIGHT, SIDES, KeyIndex
from tripflow.sources.manifest import URI
from tripflow.streaming.pace import CATCH_UP, Pace

_FILES_SCHEMA = (
    "side int, file string, first timestamp_ntz, last timestamp_ntz, batch bigint"
)


def start_prepare(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pace: Pace = CATCH_UP,
    max_wait: timedelta = timedelta(days=31),
) -> StreamingQuery:
    """Append every pair of rows that share a join key and arrived at most `max_wait` apart, in either order.

    No rows are held in streaming state. The job indexes each file's arrival time range and join keys, then joins a
    batch's files with each other and with earlier files that fall within the time window and share a key. Late rows are
    therefore never dropped, files may arrive in any order, and key skew is measured for each batch. Input files must
    stay in place for `max_wait`. Each batch overwrites its own partition, so replays are idempotent;
    `read_joined_output` reads all partitions.
    """
    storage.require_paths(left_path=left_path, right_path=right_path, output=output)
    feeds = (recipe.left, recipe.right)
    index = KeyIndex(spark, output, recipe)
    manifest_path = storage.join_path(output, "_landed", "files")
    wait_interval = f"INTERVAL '{max_wait.total_seconds():.0f}' SECOND"

    def stream_arrivals(side: int, path: str) -> DataFrame:
        df = pace.read(spark, path, feeds[side].delivered_schema)
        return df.selectExpr(
            f"{side} AS side", f"_metadata.file_path AS {URI}", ARRIVED_AT
        )

    def read_files(side: int, files: Collection[str]) -> DataFrame:
        if not files:
            return create_local_df(spark, [], feeds[side].delivered_schema)
        return spark.read.schema(feeds[side].delivered_schema).parquet(
            *map(storage.literal_pattern, sorted(files))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_ranges = overwrite_table(
            _get_arrival_ranges(batch_df),
            storage.join_path(manifest_path, f"batch={batch_id}"),
        ).collect()
        new_files = [
            {row.file for row in arrival_ranges if row.side == side} for side in SIDES
        ]

        def filter_files_in_window(side: int, files_df: DataFrame) -> DataFrame:
            other_ranges = [row for row in arrival_ranges if row.side != side]
            first = timestamp_literal(min(r.first for r in other_ranges))
            last = timestamp_literal(max(r.last for r in other_ranges))
            earlier_files_df = read_table(spark, manifest_path, _FILES_SCHEMA).filter(
                f"batch < {batch_id} AND side = {side}"
            )
            in_window_df = earlier_files_df.filter(
                f"last >= {first} - {wait_interval} AND first <= {last} + {wait_interval}"
            )
            return files_df.join(in_window_df, "file", "left_semi")

        for side in {row.side for row in arrival_ranges}:
            index.add(
                side,
                read_files(side, new_files[side]).withColumn(
                    URI, col("_metadata.file_path")
                ),
                batch_id,
            )
        if arrival_ranges:
            time_condition = f"abs(l.{ARRIVED_AT} - r.{ARRIVED_AT}) <= {wait_interval}"
            joined_df = index.new_pairs(
                read_files,
                new_files,
                filter_files_in_window if batch_id else None,
                time_condition,
            )
            overwrite_table(joined_df, storage.join_path(output, f"batch={batch_id}"))

    arrivals_df = stream_arrivals(LEFT, left_path).union(
        stream_arrivals(RIGHT, right_path)
    )
    return pace.start(arrivals_df.writeStream.foreachBatch(process_batch), output)


def read_joined_output(
    spark: SparkSession, output: str, recipe: Recipe = TAXI_RECIPE
) -> DataFrame:
    """Read the joined table written by `start_prepare`."""
    return read_table(spark, output, recipe.joined.schema, missing_ok=True).select(
        *recipe.joined_columns
    )


def _get_arrival_ranges(arrivals_df: DataFrame) -> DataFrame:
    """Return the earliest and latest arrival time in each file."""
    ranges_df = arrivals_df.groupBy("side", URI).agg(
        F.min(ARRIVED_AT).alias("first"), F.max(ARRIVED_AT).alias("last")
    )
    return ranges_df.filter("first IS NOT NULL").selectExpr(
        "side", f"{decode_uri(URI)} AS file", "first", "last"
    )
