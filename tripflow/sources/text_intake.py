"""Incrementally ingest a folder of CSV files into the Parquet table that the recurring jobs read."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans import Feed
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_table
from tripflow.sources.formats import CSV, PARQUET
from tripflow.sources.line_tree import TextFiles
from tripflow.sources.manifest import list_files
from tripflow.sources.text_import import DATA_FILE_GLOB, import_text

_FILES_SCHEMA = "file string, modified timestamp_ntz, batch int"


class TextIntake:
    """A folder holding the `rows`, `account` and `quarantine` tables for all ingested files, partitioned by batch.

    Each row has its `file_path` and, as `arrived_at`, the file's modification time. Files are tracked by path and
    imported once, so a file must be complete by the time its name matches the pattern. A batch is committed by writing
    its file list last; after an interruption, the next run overwrites the same partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self.rows_path = storage.join_path(folder, "rows")

    @classmethod
    def within(cls, spark: SparkSession, target: str) -> "TextIntake":
        """Return a job's intake, located in a hidden subfolder of its target."""
        return cls(spark, storage.join_path(target, "_intake"))

    def catch_up(
        self,
        path: str,
        feed: Feed,
        by_header: bool = True,
        pattern: str = DATA_FILE_GLOB,
    ) -> int:
        """Import the new files at or below `path` and return how many were imported."""
        spark = self._spark
        imported_files_df = self._files()
        storage.make_folder(spark, self.rows_path)
        new_files = (
            list_files(spark, path, pattern)
            .join(imported_files_df, "file", "left_anti")
            .select("file", "modified")
            .collect()
        )
        if new_files:
            batch_id = 1 + (imported_files_df.agg(F.max("batch")).first()[0] or 0)
            with storage.scratch_scope(spark):
                files = TextFiles(spark, path, only=[row.file for row in new_files])
                df, report = import_text(files, feed, by_header=by_header)
                overwrite_table(
                    df, storage.join_path(self.rows_path, f"batch={batch_id}")
                )
                report.store(self._folder, f"batch={batch_id}")
            manifest_df = create_local_df(
                spark, [(*row, batch_id) for row in new_files], _FILES_SCHEMA
            ).coalesce(1)
            manifest_df.write.parquet(
                storage.unique_subfolder(storage.join_path(self._folder, "files"))
            )
        return len(new_files)

    def last_arrival(self) -> datetime | None:
        return self._files().agg(F.max("modified")).first()[0]

    def _files(self) -> DataFrame:
        return read_table(
            self._spark,
            storage.join_path(self._folder, "files"),
            _FILES_SCHEMA,
            True,
            recursive=True,
        )


def resolve_input_table(
    spark: SparkSession, path: str, feed: Feed, data_format: str, target: str
) -> str:
    """Return the path of a Parquet table with `arrived_at`: `path` itself, or for CSV a table ingested under `target`."""
    if data_format not in (CSV, PARQUET):
        raise ValueError(
            f"A recurring job reads {CSV} or {PARQUET}, not {data_format!r}"
        )
    if data_format == PARQUET:
        return path
    storage.require_disjoint_paths(spark, target, path)
    intake = TextIntake.within(spark, target)
    intake.catch_up(path, feed)
    return intake.rows_path
