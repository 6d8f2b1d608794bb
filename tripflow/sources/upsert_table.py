"""A keyed Parquet table with idempotent, atomic upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from tripflow.functions.values import quoted
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df

_CHANGES = "changes"
_SNAPSHOT = "snapshot"


class UpsertTable:
    """A merge-on-read table keeping the greatest row per key, comparing non-key columns in schema order, nulls lowest.

    The `carried` columns are excluded from the comparison, so rows that differ only in those columns are all kept.

    A merge writes only the changed keys to a new numbered folder, which is committed once its success marker exists.
    Merges therefore scale with the batch rather than the table, are idempotent, and leave the previous version readable
    if interrupted. After `compact_after` merges, the folders are compacted into a snapshot to keep reads cheap.
    Nothing is deleted; `obsolete_folders` lists what is safe to remove. Assumes one writer at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        compact_after: int = 24,
        carried: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._key = list(key)
        self._carried = list(carried)
        self._ranked = f"struct({', '.join(quoted(name) for name in self._columns if name not in (*key, *carried))})"
        self._compact_after = compact_after

    def read(self) -> DataFrame:
        folders = self._live_folders()
        if len(folders) == 1 and folders[0].endswith(_SNAPSHOT):
            return self._stored(folders)
        deduplicated_df = self._winners(self._stored(folders), self._key)
        if not self._carried:
            return deduplicated_df
        rank = F.rank().over(
            Window.partitionBy(*self._key).orderBy(expr(self._ranked).desc())
        )
        return (
            deduplicated_df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
        )

    def contenders(self) -> DataFrame:
        """Return current rows plus superseded rows not yet compacted, for callers that do their own deduplication."""
        return self._stored(self._live_folders())

    def merge(self, changes_df: DataFrame, batches_by: Sequence[str] = ()) -> None:
        """Upsert the changes. The `batches_by` columns split them into batches stored as separate partitions."""
        self._write(
            self._winners(changes_df, [*batches_by, *self._key]), _CHANGES, batches_by
        )
        if len(self._live_folders()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        self._write(self.read(), _SNAPSHOT)

    def obsolete_folders(self) -> list[str]:
        """List folders older than the latest snapshot, and uncommitted folders older than the latest commit."""
        live_folders = self._live_folders()
        obsolete = [
            name
            for name in self._folders()
            if live_folders and name < live_folders[-1] and name not in live_folders
        ]
        return [storage.join_path(self._path, name) for name in obsolete]

    def _stored(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_local_df(self._spark, [], self._schema)
        paths = [storage.join_path(self._path, name) for name in folders]
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _winners(self, df: DataFrame, key: list[str]) -> DataFrame:
        group_columns = [*key, *self._carried]
        deduplicated_df = (
            df.groupBy(*group_columns)
            .agg(expr(f"max({self._ranked}) AS winner"))
            .select(*group_columns, "winner.*")
        )
        return deduplicated_df.select(
            *self._columns, *(name for name in key if name not in self._key)
        )

    def _write(
        self, df: DataFrame, kind: str, partition_by: Sequence[str] = ()
    ) -> None:
        version = 1 + max(
            (int(name.split("-")[0]) for name in self._folders()), default=0
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            storage.join_path(self._path, f"{version:08d}-{kind}"),
            partitionBy=list(partition_by) or None,
        )

    def _folders(self) -> list[str]:
        return [
            name
            for name in storage.list_folder(self._spark, self._path)
            if name.endswith((_CHANGES, _SNAPSHOT))
        ]

    def _live_folders(self) -> list[str]:
        """List the latest committed snapshot and the committed merges after it, oldest first."""
        live_folders = []
        for name in reversed(self._folders()):
            if storage.exists(
                self._spark, storage.join_path(self._path, name, "_SUCCESS")
            ):
                live_folders.append(name)
                if name.endswith(_SNAPSHOT):
                    break
        return live_folders[::-1]
