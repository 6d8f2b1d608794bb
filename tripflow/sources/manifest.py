"""Per-file statistics for a growing Parquet table, computed once so incremental jobs read only the files they need."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripflow.functions import clock
from tripflow.functions.paths import decode_uri
from tripflow.plans import Feed
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN, ArrivalStats, is_in_months
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table
from tripflow.sources.formats import select_declared_columns

URI = "_uri"
ARRIVAL_MONTH = clock.slice_start(ARRIVED_AT, "month")

FILE_IDENTITY_COLUMNS = ["file", "size", "modified"]
FILE_IDENTITY_SCHEMA = "file string, size bigint, modified timestamp_ntz"
_ENTRY_SCHEMA = f"""{FILE_IDENTITY_SCHEMA}, generation int, {SLICE_COLUMN} timestamp_ntz, rows bigint,
                    first_arrival timestamp_ntz, last_arrival timestamp_ntz"""


class Tally(NamedTuple):
    """Row count and latest arrival time for one month in one generation of files."""

    month: date
    generation: int
    rows: int
    latest: datetime


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """List non-hidden, non-empty files at or under `path` as (file, size, modified), without opening them."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern or "*"
    )
    modified = clock.to_timestamp_ntz("modificationTime", "timestamp")
    return (
        reader.load(storage.to_glob_pattern(spark, path))
        .selectExpr("path", "length", modified)
        .toDF(*FILE_IDENTITY_COLUMNS)
    )


class Manifest:
    """Snapshot, taken at construction, of a table holding a feed's rows and their `arrived_at`.

    `entries` has one row per file and slice, with `rows`, `first_arrival` and `last_arrival`, and is stored in a
    hidden folder of the job's target. Files without entries are scanned at construction as the next `generation`;
    `on_new` receives their rows, including the `URI` column, before the entries are written. Files are identified by
    path, size and modification time, so a rewritten file counts as new, and entries for deleted files are ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        feed: Feed,
        target: str,
        slice_start: str = ARRIVAL_MONTH,
        on_new: Callable[[DataFrame, int], None] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._feed = feed
        manifest_path = storage.join_path(
            target, "_manifests", f"{feed.name}-{storage.fingerprint(slice_start)}"
        )
        generation = 1 + max(
            map(int, storage.list_folder(spark, manifest_path)), default=0
        )

        def read_entries() -> DataFrame:
            return read_table(
                spark, manifest_path, _ENTRY_SCHEMA, missing_ok=True, recursive=True
            )

        files_df = list_files(spark, path)
        new_files = (
            files_df.join(read_entries(), FILE_IDENTITY_COLUMNS, "left_anti")
            if generation > 1
            else files_df
        ).collect()
        if new_files:
            new_df = self._read([row.file for row in new_files])
            if on_new:
                on_new(new_df, generation)
            entries_df = create_local_df(spark, new_files, FILE_IDENTITY_SCHEMA).join(
                _summarize_files(new_df, slice_start), "file", "left"
            )
            # Keep each file's entries in one partition, so an interrupted write never records a file partially.
            entries_df = entries_df.withColumn(
                "generation", lit(generation)
            ).repartition("file")
            entries_df.write.parquet(storage.join_path(manifest_path, str(generation)))
        self.entries = read_entries().filter(f"{SLICE_COLUMN} IS NOT NULL")
        if generation > 1:
            self.entries = self.entries.join(
                files_df, FILE_IDENTITY_COLUMNS, "left_semi"
            )

    @cached_property
    def tallies(self) -> list[Tally]:
        """Statistics per month and generation. The collected result is bounded by the number of months and runs."""
        by_month = self.entries.groupBy(
            expr(clock.month_of(SLICE_COLUMN)), "generation"
        )
        return [
            Tally(*row)
            for row in by_month.agg(F.sum("rows"), F.max("last_arrival")).collect()
        ]

    def files(self, condition: str) -> set[str]:
        """Collect files with an entry matching the SQL condition. Spark holds the same list to read them anyway."""
        return {
            file
            for (file,) in self.entries.filter(condition)
            .select("file")
            .distinct()
            .collect()
        }

    def read(self, files: Iterable[str]) -> DataFrame:
        """Read all rows from the given files only."""
        return self._read(sorted(files)).drop(URI)

    def read_months(self, months: Iterable[date]) -> DataFrame:
        """Read the files with rows in any of the given months. The result may include rows from other months."""
        return self.read(self.files(is_in_months(months, clock.month_of(SLICE_COLUMN))))

    def _read(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return create_local_df(
                self._spark, [], f"{self._feed.delivered_schema}, {URI} string"
            )
        reader = self._spark.read
        if storage.is_folder(self._spark, self._path):
            reader = reader.option("basePath", self._path)
        df = reader.parquet(*map(storage.literal_pattern, files)).withColumn(
            URI, col("_metadata.file_path")
        )
        return select_declared_columns(
            df,
            {**self._feed.columns, ARRIVED_AT: "timestamp_ntz", URI: "string"},
            self._path,
        )


def get_monthly_arrivals(*manifests: Manifest) -> dict[date, ArrivalStats]:
    """Return the latest arrival time and per-manifest row counts for each month with rows in any manifest."""
    arrivals = {}
    for side, manifest in enumerate(manifests):
        for stats in manifest.tallies:
            latest, row_counts = arrivals.get(
                stats.month, (stats.latest, (0,) * len(manifests))
            )
            row_counts = tuple(
                count + stats.rows * (index == side)
                for index, count in enumerate(row_counts)
            )
            arrivals[stats.month] = ArrivalStats(max(latest, stats.latest), row_counts)
    return arrivals


def _summarize_files(df: DataFrame, slice_start: str) -> DataFrame:
    stats_df = df.groupBy(URI, expr(f"{slice_start} AS {SLICE_COLUMN}")).agg(
        F.count("*").alias("rows"),
        F.min(ARRIVED_AT).alias("first_arrival"),
        F.max(ARRIVED_AT).alias("last_arrival"),
    )
    return stats_df.withColumn("file", expr(decode_uri(URI))).drop(URI)
