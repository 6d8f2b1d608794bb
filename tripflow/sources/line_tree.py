"""Read a directory tree of text files as a DataFrame of lines, and write and read its landed copy."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tripflow.functions import paths
from tripflow.functions.clock import to_timestamp_ntz
from tripflow.functions.fields import (
    BYTE_ORDER_MARK,
    has_bare_carriage_return,
    strip_carriage_return,
)
from tripflow.operators.sizing import broadcast_if_small
from tripflow.sources import storage
from tripflow.sources.columnar import (
    create_local_df,
    overwrite_partitions,
    overwrite_table,
)

LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, arrived_at timestamp_ntz"
)
BLOCK_LINES_SCHEMA = f"{LINES_SCHEMA}, block_start bigint, position bigint, bytes int, file_size bigint, inner_return boolean"

_BLOCK_KEY = ["file_path", "block_start"]
_COMPRESSED_FILE_PATTERN = "r'[.](gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)$'"


@dataclass(frozen=True)
class TextFiles:
    """Non-hidden files at or under a path or glob, optionally limited to a name `pattern` or the paths in `only`.

    Lines are split on line feeds only, unless `any_line_end` is set to also split on carriage returns.
    """

    spark: SparkSession
    path: str
    pattern: str | None = None
    only: Sequence[str] | None = None
    any_line_end: bool = False

    def named(self, file_paths: Sequence[str]) -> "TextFiles":
        """Return a copy limited to the files with the given `file_path` values."""
        root = self.root()
        return replace(
            self, only=[storage.join_path(root, file_path) for file_path in file_paths]
        )

    def block_lines(self) -> DataFrame:
        """Read all lines as `BLOCK_LINES_SCHEMA`, with carriage returns intact and the file modification time in UTC.

        Large files are split into blocks, so a task cannot compute `line_no`; `add_line_numbers` fills it in. Write
        the lines to storage first, because a second read could split the files into different blocks.
        """
        sources = list(
            map(storage.literal_pattern, self.only or ())
        ) or storage.to_glob_pattern(self.spark, self.path)
        line_sep = None if self.any_line_end else "\n"
        text_df = self.spark.read.text(
            sources,
            lineSep=line_sep,
            recursiveFileLookup=True,
            pathGlobFilter=self.pattern,
        )
        uri = "_metadata.file_path"
        root_depth = self.root().count("/") + 1
        # Take the substring on bytes: this runs for every line, and a string would be scanned character by character.
        root_bytes = f"octet_length(substring_index({uri}, '/', {root_depth}))"
        relative_path = f"string(substring(binary({uri}), {root_bytes} + 2))"
        file_path = f"if(contains({uri}, '%'), {paths.decode_uri(relative_path)}, {relative_path})"
        has_bare_cr = f"_metadata.file_block_start = 0 AND contains(value, chr(13)) AND {has_bare_carriage_return('value')}"
        # Spark's file listing skips hidden names unless they look like a partition, such as `_run=1`.
        return text_df.filter(
            f"NOT (contains({uri}, '/_') AND {paths.is_hidden(relative_path)})"
        ).selectExpr(
            f"{file_path} AS file_path",
            "bigint(NULL) AS line_no",
            "value AS line_text",
            f"{to_timestamp_ntz('_metadata.file_modification_time', 'timestamp')} AS arrived_at",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS position",
            "octet_length(value) + 1 AS bytes",
            "_metadata.file_size AS file_size",
            f"{has_bare_cr} AS inner_return",
        )

    def root(self) -> str:
        """Return the folder that `file_path` is relative to."""
        root = storage.absolute(self.spark, self.path)
        if not storage.exists(self.spark, self.path):
            return re.split(r"[*?\[{]", root)[0].rpartition("/")[0]
        return (
            root.rpartition("/")[0]
            if storage.is_file(self.spark, self.path)
            else root.rstrip("/")
        )


def read_lines_recursive(
    spark: SparkSession, root: str, keep_carriage_returns: bool = False
) -> DataFrame:
    """Read all non-hidden files under `root` as lines with relative path, line number and modification time (UTC)."""
    return read_lines(TextFiles(spark, root), keep_carriage_returns)


def read_lines(files: TextFiles, keep_carriage_returns: bool = True) -> DataFrame:
    lines_df = overwrite_table(
        files.block_lines(), storage.scratch_folder(files.spark, "lines")
    )
    return add_line_numbers(
        lines_df, compute_block_offsets(lines_df), keep_carriage_returns
    )


def compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's line count, first position and line offset within its file from stored `block_lines`.

    `bare_returns` flags blocks of files whose header ends in a bare carriage return. The line text is not read.
    """
    blocks_df = (
        lines_df.filter("line_no IS NULL")
        .groupBy(*_BLOCK_KEY, "file_size")
        .agg(
            expr("min(position) AS first_position"),
            expr("count(*) AS lines"),
            expr("sum(bytes) AS bytes"),
            expr("coalesce(min_by(inner_return, position), false) AS bare_returns"),
        )
    )
    file_window = Window.partitionBy("file_path")
    # The text reader strips a leading byte-order mark (BOM). Detect it as a three-byte gap between the file size and
    # the total line bytes, or a two-byte gap when the last line has no line feed.
    had_bom = (col("file_size") - F.sum("bytes").over(file_window)).isin(2, 3) & ~expr(
        f"file_path RLIKE {_COMPRESSED_FILE_PATTERN}"
    )
    lines_before = F.sum("lines").over(file_window.orderBy("block_start")) - col(
        "lines"
    )
    has_bare_cr = F.max("bare_returns").over(file_window)
    offsets_df = blocks_df.withColumns(
        {
            "lines_before": lines_before,
            "lost_mark": had_bom,
            "bare_returns": has_bare_cr,
        }
    )
    return broadcast_if_small(offsets_df.drop("file_size", "bytes"))


def add_line_numbers(
    lines_df: DataFrame, offsets_df: DataFrame, keep_carriage_returns: bool = True
) -> DataFrame:
    """Number any subset of stored `block_lines` and return it as `LINES_SCHEMA`. Block offsets avoid sorting the text.

    If `keep_carriage_returns` is false, the input must contain whole files. Files whose header ends in a bare carriage
    return are then also split on every carriage return; other files only have trailing carriage returns stripped.
    """
    line_no = "coalesce(line_no, position - first_position + lines_before + 1)"
    line_text = (
        "line_text" if keep_carriage_returns else strip_carriage_return("line_text")
    )
    joined_df = lines_df.join(offsets_df, _BLOCK_KEY, "left")
    columns = (
        "file_path",
        f"{line_no} AS line_no",
        f"concat(if(lost_mark AND {line_no} = 1, '{BYTE_ORDER_MARK}', ''), {line_text}) AS line_text",
        "arrived_at",
    )
    if keep_carriage_returns or offsets_df.filter("bare_returns").isEmpty():
        return joined_df.selectExpr(*columns)
    bare_cr_df = joined_df.filter("bare_returns").selectExpr(*columns)
    return (
        joined_df.filter("bare_returns IS NOT TRUE")
        .selectExpr(*columns)
        .union(_split_on_carriage_returns(bare_cr_df))
    )


def _split_on_carriage_returns(lines_df: DataFrame) -> DataFrame:
    cr_count = expr(
        "octet_length(line_text) - octet_length(replace(line_text, chr(13), ''))"
    )
    preceding_cr_count = (
        F.sum(cr_count).over(Window.partitionBy("file_path").orderBy("line_no"))
        - cr_count
    )
    renumbered_df = lines_df.withColumn("line_no", col("line_no") + preceding_cr_count)
    exploded_df = renumbered_df.selectExpr(
        "*", "posexplode(split(line_text, chr(13), -1)) AS (place, piece)"
    )
    return exploded_df.selectExpr(
        "file_path", "line_no + place AS line_no", "piece AS line_text", "arrived_at"
    )


def land_files(lines_df: DataFrame, target: str) -> None:
    """Write numbered lines or raw `block_lines` output, partitioned by source directory and file name.

    Each file overwrites only its own partition, so retries are idempotent. Values too long for a folder name are
    truncated in the partition path; the `file_path` column keeps the full path.
    """
    partition_cols = {
        name: expr(paths.truncate_folder_name(name))
        for name in ("source_dir", "file_name")
    }
    overwrite_partitions(
        with_source_dir_and_file_name(lines_df).withColumns(partition_cols),
        target,
        list(partition_cols),
    )


def read_landed(
    spark: SparkSession, target: str, keep_carriage_returns: bool = True
) -> DataFrame:
    """Read the lines written by `land_files`, with the same schema as `read_lines_recursive`."""
    if not storage.exists(spark, target):
        return create_local_df(spark, [], LINES_SCHEMA)
    lines_df = spark.read.schema(BLOCK_LINES_SCHEMA).parquet(
        target, recursiveFileLookup=True
    )
    return add_line_numbers(
        lines_df, compute_block_offsets(lines_df), keep_carriage_returns
    )


def with_source_dir_and_file_name(lines_df: DataFrame) -> DataFrame:
    """Add `source_dir` and `file_name` columns derived from `file_path`."""
    return lines_df.selectExpr(
        "*",
        f"{paths.parent_folder('file_path')} AS source_dir",
        f"{paths.file_name('file_path')} AS file_name",
    )
