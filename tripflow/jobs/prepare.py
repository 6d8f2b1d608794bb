"""Join two feeds to produce the input files for training and scoring."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.operators.delivered_files import (
    MALFORMED_LINE_COLUMNS,
    get_malformed_lines,
    parse_by_position,
)
from tripflow.operators.joining import join_feeds
from tripflow.plans import Feed, Recipe
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import overwrite_table
from tripflow.sources.delimited import write_csv_with_header
from tripflow.sources.formats import CSV, read_feed

log = logging.getLogger(__name__)


def prepare(
    spark: SparkSession,
    left_path: str,
    right_path: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = CSV,
    success_marker: bool = True,
    staging: str | None = None,
) -> int:
    """Join the two feeds, add the calendar columns, and overwrite `output` with CSV files that have a header.

    Returns the joined row count, which is collected during the write so that the join runs only once. Each feed is
    parsed once, into a subfolder of `staging` named after the feed; `staging` defaults to a job-specific folder. The
    `account` and `quarantine` tables there report data quality issues. Hot keys are counted on the staged key columns.
    """
    storage.require_paths(left_path=left_path, right_path=right_path, output=output)
    staging = staging or storage.get_staging_folder(spark, "prepare", output)
    storage.require_disjoint_paths(spark, output, left_path, right_path, staging)
    storage.require_disjoint_paths(spark, staging, left_path, right_path)
    left_df, right_df = (
        read_feed(
            spark,
            path,
            feed,
            data_format,
            staging=storage.join_path(staging, feed.name),
        )
        for path, feed in ((left_path, recipe.left), (right_path, recipe.right))
    )
    return _write_joined(join_feeds(left_df, right_df, recipe), output, success_marker)


def prepare_from_lines(
    lines: DataFrame,
    output: str,
    quarantine: str,
    recipe: Recipe = TAXI_RECIPE,
    success_marker: bool = True,
) -> int:
    """Run the equivalent of `prepare` directly on raw landed lines, quarantining the malformed ones."""
    storage.require_paths(output=output, quarantine=quarantine)
    storage.require_disjoint_paths(lines.sparkSession, output, quarantine)
    return _write_joined(join_lines(lines, quarantine, recipe), output, success_marker)


def join_lines(
    lines: DataFrame, quarantine: str, recipe: Recipe = TAXI_RECIPE
) -> DataFrame:
    """Parse each landed line once, overwrite `quarantine` with the malformed ones, and join the valid ones."""
    scratch_path = storage.scratch_folder(lines.sparkSession, "parsed-lines")

    def parse_and_stage(feed: Feed) -> DataFrame:
        parsed_df = parse_by_position(storage.spread(lines), feed)
        parsed_df = parsed_df.withColumn(
            "line_text", expr("if(reason IS NULL, NULL, line_text)")
        )
        return overwrite_table(parsed_df, storage.join_path(scratch_path, feed.name))

    left_df = parse_and_stage(recipe.left)
    right_df = parse_and_stage(recipe.right)
    malformed_dfs = (
        df.filter("reason IS NOT NULL").select(*MALFORMED_LINE_COLUMNS)
        for df in (left_df, right_df)
    )
    overwrite_table(reduce(DataFrame.union, malformed_dfs), quarantine)
    return join_feeds(
        left_df.filter("reason IS NULL"), right_df.filter("reason IS NULL"), recipe
    )


def find_malformed_lines(lines: DataFrame, *feeds: Feed) -> DataFrame:
    """Return every line that violates its feed's schema, with its file path, line number and reason."""
    return reduce(
        DataFrame.union,
        (get_malformed_lines(parse_by_position(lines, feed)) for feed in feeds),
    )


def quarantine_malformed(lines: DataFrame, quarantine: str, *feeds: Feed) -> DataFrame:
    """Overwrite the quarantine table with the feeds' malformed lines and return it."""
    return overwrite_table(
        find_malformed_lines(storage.spread(lines), *feeds), quarantine
    )


def _write_joined(joined_df: DataFrame, output: str, success_marker: bool) -> int:
    row_count = write_csv_with_header(joined_df, output, success_marker)
    log.info("Wrote %d joined rows to %s", row_count, output)
    return row_count
