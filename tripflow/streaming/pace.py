"""File source and trigger settings for streaming queries."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tripflow.sources import storage

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass(frozen=True)
class Pace:
    """Batch size and trigger. A stream stops after the available data unless `every` is set, e.g. to "5 minutes"."""

    files_per_batch: int | None = None
    every: str | None = None

    def read(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        """Stream rows from a single Parquet file, or recursively from all Parquet files under `path`."""
        pattern = storage.literal_pattern(storage.absolute(spark, path))
        if storage.is_file(spark, path):
            # The streaming file source accepts a folder or a glob, but not a plain file path.
            folder, name = pattern.rsplit("/", 1)
            pattern = f"{folder}/{{{name}}}"
        return self._reader(spark, schema).parquet(pattern)

    def list_files(
        self, spark: SparkSession, glob: str, name_pattern: str = "*"
    ) -> DataFrame:
        """Stream the paths of all non-hidden files under `glob`, recursively, in a `file` column."""
        reader = (
            self._reader(spark, _FILE_SCHEMA)
            .format("binaryFile")
            .option("pathGlobFilter", name_pattern)
        )
        return reader.load(glob).selectExpr("path AS file")

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", storage.join_path(output, "_checkpoint"))
            .start()
        )

    def append_to(self, df: DataFrame, output: str) -> StreamingQuery:
        """Append the stream to a Parquet table. Readers see a batch only after it is committed."""
        return self.start(
            df.writeStream.format("parquet").option("path", output), output
        )

    def _reader(self, spark: SparkSession, schema: str) -> DataStreamReader:
        # By default Spark ignores files over a week older than the newest. Raise maxFileAge so late files are still read.
        reader = spark.readStream.schema(schema).options(
            recursiveFileLookup=True, maxFileAge="36500d"
        )
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )


CATCH_UP = Pace()


@contextmanager
def state_partitions(spark: SparkSession, at_most: int | None = None) -> Iterator[None]:
    """Set the state partition count for queries started in this block. Spark fixes it permanently on first start.

    Every partition is committed in every batch, even when empty, so this uses one per core unless the session sets the
    number of shuffle partitions. Use `at_most` to cap the count for state that does not grow with the data.
    """
    original_setting = spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None)
    num_partitions = int(original_setting or spark.sparkContext.defaultParallelism)
    spark.conf.set(
        _SHUFFLE_PARTITIONS_KEY, min(num_partitions, at_most or num_partitions)
    )
    try:
        yield
    finally:
        if original_setting:
            spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original_setting)
        else:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def await_queries(*queries: StreamingQuery) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    try:
        while running := [
            query for query in queries if not query.awaitTermination(0.001)
        ]:
            running[0].awaitTermination(5)
    finally:
        for query in queries:
            query.stop()
