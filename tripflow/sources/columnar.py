"""Read and write Parquet tables, either whole or partitioned by monthly slice."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.plans.period import SLICE_COLUMN, is_in_months
from tripflow.sources import storage

ROWS = "rows"
PART = "part"


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame through Arrow, so Spark knows its size and needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    missing_ok: bool = False,
    recursive: bool = False,
) -> DataFrame:
    """Read a Parquet table with an explicit schema. With `missing_ok`, a missing table yields an empty DataFrame."""
    if missing_ok and not storage.exists(spark, path):
        return create_local_df(
            spark, [], schema if isinstance(schema, str) else schema.toDDL()
        )
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=recursive)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the whole table and return a DataFrame that reads the written data."""
    df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return read_table(df.sparkSession, path, df.schema)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str], codec: str | None = None
) -> None:
    """Overwrite only the partitions present in `df` (dynamic partition overwrite)."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by), codec
    )


def get_slice_path(path: str, month: date) -> str:
    return storage.join_path(path, f"{SLICE_COLUMN}={month.isoformat()}")


def overwrite_slices(
    df: DataFrame,
    path: str,
    months: Sequence[date],
    columns: Sequence[str] | None = None,
    tallies: Mapping[str, str] | None = None,
    part: str | None = None,
    order: Sequence[str] = (),
) -> dict[date, dict[str, int]]:
    """Overwrite exactly the given monthly partitions in one pass, truncating those with no rows in `df`.

    Rows are not shuffled by month, so a large month is written by many tasks. Returns, for each month, the number of
    rows written and the number matching each SQL condition in `tallies`. If the months have named subpartitions,
    `part` selects the one to overwrite in each month.

    Each task already sorts its rows by month, so sorting by `order` within a month adds no extra sort or shuffle.
    These tables are long-lived and keep growing, so they use zstd unless the session configures a codec.
    """
    columns = columns or [name for name in df.columns if name != SLICE_COLUMN]
    conditions = {ROWS: "true", **(tallies or {})}
    metrics = [(month, name) for month in months for name in conditions]
    count_sql = ", ".join(
        f"count_if({SLICE_COLUMN} = DATE '{month}' AND {conditions[name]})"
        for month, name in metrics
    )
    observation = Observation()
    output_df = df.where(is_in_months(months)).observe(
        observation, expr(f"array({count_sql}) AS counts")
    )
    output_df = output_df.select(*columns, SLICE_COLUMN)
    partition_by = [SLICE_COLUMN]
    if part:
        output_df = output_df.select("*", lit(part).alias(PART))
        partition_by = [SLICE_COLUMN, PART]
    if order:
        output_df = output_df.sortWithinPartitions(*partition_by, *order)
    overwrite_partitions(
        output_df,
        path,
        partition_by,
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )

    counts = {month: {} for month in months}
    for (month, name), count in zip(metrics, observation.get["counts"], strict=True):
        counts[month][name] = count
    for month in months:
        if not counts[month][ROWS]:
            partition_path = storage.join_path(
                get_slice_path(path, month), *([f"{PART}={part}"] if part else [])
            )
            overwrite_table(df.select(*columns).limit(0), partition_path)
    return counts
