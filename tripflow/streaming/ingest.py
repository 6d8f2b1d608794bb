"""Stage the lines of newly landed text files into typed tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from tripflow.functions import paths
from tripflow.jobs.prepare import find_malformed_lines
from tripflow.operators.delivered_files import parse_by_position, get_well_formed_rows
from tripflow.plans import Feed
from tripflow.plans.taxi import FARES, TRIPS
from tripflow.sources import storage
from tripflow.sources.columnar import read_table
from tripflow.sources.line_tree import LINES_SCHEMA
from tripflow.streaming.pace import CATCH_UP, Pace

QUARANTINE = "quarantine"


def start_ingest(
    spark: SparkSession,
    lines_path: str,
    output: str,
    feeds: Sequence[Feed] = (TRIPS, FARES),
    pace: Pace = CATCH_UP,
) -> list[StreamingQuery]:
    """Append each feed's well-formed lines to `output/<feed>` as typed rows with their file path; quarantine the rest.

    `lines_path` is an append-only table of numbered lines, such as the output of `backfill_tree`. Each output table has
    its own query and checkpoint, so each gets the exactly-once guarantee of Spark's file sink.
    """
    storage.require_paths(lines_path=lines_path, output=output)
    missing_line_no_error = raise_error(
        lit(f"{lines_path} has lines without a number; land them with backfill_copy")
    )
    lines_df = pace.read(spark, lines_path, LINES_SCHEMA).withColumn(
        "line_no", coalesce("line_no", missing_line_no_error)
    )
    tables = {
        feed.name: get_well_formed_rows(parse_by_position(lines_df, feed), feed)
        for feed in feeds
    }
    tables[QUARANTINE] = find_malformed_lines(lines_df, *feeds)
    return [
        pace.append_to(df, storage.join_path(output, name))
        for name, df in tables.items()
    ]


def read_ingested_file_stats(
    spark: SparkSession, output: str, feeds: Sequence[Feed] = (TRIPS, FARES)
) -> DataFrame:
    """Return the number of staged and quarantined lines for each ingested file."""
    tables = (
        read_table(
            spark, storage.join_path(output, name), "file_path string"
        ).withColumn("table", lit(name))
        for name in (*(feed.name for feed in feeds), QUARANTINE)
    )
    by_file = reduce(DataFrame.union, tables).groupBy(
        "file_path", expr(f"{paths.top_folder('file_path')} AS feed")
    )
    is_quarantined = col("table") == QUARANTINE
    return by_file.agg(
        count_if(~is_quarantined).alias("staged_rows"),
        count_if(is_quarantined).alias("malformed_lines"),
    )
