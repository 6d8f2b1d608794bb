"""Staging steps that write columnar tables: import, clean, quarantine rejected rows, and partition by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import (
    clean_table,
    get_rejected_rows,
    cast_to_feed_schema,
)
from tripflow.operators.delivered_files import parse_by_header
from tripflow.operators.slicing import with_month_start
from tripflow.plans import Feed, Recipe
from tripflow.plans.period import SLICE_COLUMN
from tripflow.sources.columnar import overwrite_table
from tripflow.sources.formats import LANDED, read_feed
from tripflow.sources.storage import spread


def import_files(
    spark: SparkSession,
    source_path: str,
    feed: Feed,
    data_format: str,
    target_path: str,
) -> DataFrame:
    """Import text files into a typed table at `target_path`, matching columns by header. Columnar input is not copied."""
    df = cast_to_feed_schema(
        read_feed(
            spark, source_path, feed, data_format, by_header=True, staging=target_path
        ),
        feed,
    )
    return overwrite_table(df, target_path) if data_format == LANDED else df


def import_lines(lines_df: DataFrame, feed: Feed, target_path: str) -> DataFrame:
    """Parse the feed's files from the raw lines of a landing directory into a typed table at `target_path`."""
    return overwrite_table(parse_by_header(spread(lines_df), feed), target_path)


def write_clean_rows(
    df: DataFrame, recipe: Recipe, target_path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Overwrite `target_path` with the rows that pass validation, excluding the columns that the recipe drops."""
    return overwrite_table(clean_table(df, recipe, keep), target_path)


def write_rejected_rows(
    df: DataFrame, recipe: Recipe, quarantine_path: str
) -> DataFrame:
    """Overwrite `quarantine_path` with the rows that fail validation, including all columns and the violated rules."""
    return overwrite_table(get_rejected_rows(df, recipe.ranges), quarantine_path)


def write_partitioned_by_month(
    df: DataFrame, time_column: str, target_path: str
) -> DataFrame:
    """Overwrite `target_path`, partitioned by month to allow pruning. Invalid timestamps get their own partition."""
    return overwrite_table(
        with_month_start(spread(df), time_column),
        target_path,
        partition_by=[SLICE_COLUMN],
    )
