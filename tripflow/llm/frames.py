"""DataFrame utilities shared by the operators."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.types import DataType, StructType

from tripflow.llm.arrays import CHUNK_BYTES, iter_chunks
from tripflow.operators.skew import SALT_COLUMN, Salting
from tripflow.sources import storage

MAX_BROADCAST_BYTES = 4 << 20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Return the column with this literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage, frees upstream shuffle files, and gives Spark accurate size statistics. A materialized
    side of a join is broadcast only if its actual size is small.
    """
    return materialize_to(df, storage.scratch_folder(df.sparkSession, label))


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup table with few rows per key. `how` must be an inner or left join type.

    The lookup table is materialized, and broadcast if its stored size is small. Otherwise hot keys are detected from a
    sample of `rows` and salted across many tasks. That reads `rows` twice, so it should be backed by files.
    """
    folder = storage.scratch_folder(rows.sparkSession, "lookup")
    lookup = materialize_to(lookup, folder)
    if storage.get_size_bytes(rows.sparkSession, folder) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(key), how)
    salting = Salting.measure(rows.select(*key))
    if not salting.grids:
        return rows.join(lookup, list(key), how)
    return (
        salting.left(rows, key)
        .join(salting.right(lookup, key), [*key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def materialize_to(df: DataFrame, folder: str) -> DataFrame:
    """Like `materialize`, but write to the given folder, which must be empty."""
    spark = df.sparkSession
    path = storage.join_path(folder, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(storage.literal_pattern(path))


def deduplicate_by_id(rows: DataFrame, id_column: str) -> DataFrame:
    """Drop rows with a null id and keep the greatest row per id, comparing the other columns in order.

    The id column is checked for duplicates first, to avoid shuffling full rows when the ids are already unique.
    """
    key = column(id_column)
    rows = rows.filter(key.isNotNull())
    if rows.groupBy(key.alias("id")).count().filter("count > 1").isEmpty():
        return rows
    return (
        rows.groupBy(key.alias("id"))
        .agg(F.max(struct("*")).alias("row"))
        .select("row.*")
    )


def select_unique_documents(
    docs: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return (doc_id, text) with one row per id, replacing null text with an empty string."""
    text = coalesce(column(text_column).cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(column(id_column).cast("long").alias("doc_id"), text.alias("text")),
        "doc_id",
    )


def to_valid_utf8(name: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] | None = None,
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = 4096,
) -> DataFrame:
    """Return the `keep` columns (default: all), then the `schema` columns `compute` derives from chunks of `source`."""
    computed_schema = DataType.fromDDL(schema)
    passthrough_columns = [
        name
        for name in (rows.columns if keep is None else keep)
        if name.lower() not in computed_schema.names
    ]
    input_df = rows.select(
        *(
            column(name).alias(f"kept_{i}")
            for i, name in enumerate(passthrough_columns)
        ),
        source.alias("source"),
    )
    output_schema = StructType([*input_df.schema.fields[:-1], *computed_schema.fields])
    output_columns = output_schema.names

    def append_columns(batches):
        for chunk in iter_chunks(batches, "source", max_bytes, max_rows):
            yield pa.record_batch(
                [*chunk.columns[:-1], *compute(chunk.column("source"))],
                names=output_columns,
            )

    return input_df.mapInArrow(append_columns, output_schema).toDF(
        *passthrough_columns, *computed_schema.names
    )
