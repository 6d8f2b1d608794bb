"""Read and write CSV files with a header, and plain text for consumers that support neither headers nor quoting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.values import all_of, quoted
from tripflow.plans import Feed
from tripflow.sources.line_tree import TextFiles
from tripflow.sources.text_import import import_text

# Escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_by_position(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read CSV files, mapping fields to the feed's columns by position. Use `import_text` to also get parse errors."""
    return import_text(TextFiles(spark, path), feed).rows.select(
        *map(quoted, feed.names)
    )


def read_by_header(spark: SparkSession, path: str, feed: Feed) -> DataFrame:
    """Read CSV files, mapping fields by each file's header. Undeclared columns are ignored; missing ones are null."""
    return import_text(TextFiles(spark, path), feed, by_header=True).rows.select(
        *map(quoted, feed.names)
    )


def write_csv_with_header(
    df: DataFrame,
    path: str,
    success_marker: bool = True,
    partition_by: Sequence[str] = (),
) -> int:
    """Overwrite the target with CSV files and return the row count observed during the write."""
    observation = Observation()
    writer = (
        df.observe(observation, F.expr("count(*) AS rows"))
        .write.options(**_CSV_OPTIONS)
        .partitionBy(*partition_by)
    )
    writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", success_marker
    ).csv(path, mode="overwrite")
    return observation.get["rows"]


def write_headerless_csv(df: DataFrame, path: str) -> int:
    """Overwrite the target with one line per row, with no header or quoting and with nulls as empty strings.

    Rows containing a comma or line break cannot be written unquoted, so they are skipped. Returns the number of
    skipped rows. Uses the text writer because the CSV writer drops rows whose only value is null.
    """
    field_exprs = [f"coalesce(string({quoted(name)}), '')" for name in df.columns]
    string_exprs = [
        expr for expr, (_, dtype) in zip(field_exprs, df.dtypes) if dtype == "string"
    ]
    is_writable = all_of(
        f"NOT contains({expr}, {char})"
        for expr in string_exprs
        for char in ("','", "chr(10)", "chr(13)")
    )
    lines_df = df.selectExpr(
        f"concat_ws(',', {', '.join(field_exprs)}) AS value",
        f"{is_writable} AS writable",
    )
    observation = Observation()
    lines_df = lines_df.observe(observation, F.expr("count_if(NOT writable) AS rows"))
    lines_df.filter("writable").select("value").write.mode("overwrite").text(path)
    return observation.get["rows"]


def read_headerless_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless export into a single `line` column, including empty lines."""
    return spark.read.text(path).withColumnRenamed("value", "line")
