"""Single-pass CSV import with per-file record counts and a quarantine for invalid records.

Each block is parsed independently, assuming one record per line and the same header in every file. Lines that are
unambiguously valid are stored as typed columns. The rest are stored as raw text, and only those few go through the
full parser in `operators.records`. The staged lines also reveal files that violate the assumptions: those with a
different header, different line endings, or a quoted field containing a line that looks like a record. Only those
files are read a second time.
"""

import csv
import json
import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tripflow.functions import fields
from tripflow.operators import records
from tripflow.operators.records import BAD_QUOTES, COUNT_COLUMNS, REASONS
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.sound_lines import parse_well_formed_line
from tripflow.plans import Feed
from tripflow.plans.feed import ARRIVED_AT
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_table
from tripflow.sources.line_tree import (
    TextFiles,
    compute_block_offsets,
    add_line_numbers,
    read_lines,
)

ACCOUNT, QUARANTINE = "account", "quarantine"
QUARANTINE_SCHEMA = "file_path string, line_no bigint, reason string, line_text string"
DATA_FILE_GLOB = "*.{csv,csv.gz,csv.bz2}"
_REPARSE_MARKER_FILE = "_read_again.json"

log = logging.getLogger(__name__)


class ValidationReport(NamedTuple):
    """Per-file `COUNT_COLUMNS` in `account`, and an unmodified copy of every invalid record in `quarantine`."""

    account: DataFrame
    quarantine: DataFrame

    def store(self, folder: str, *part: str) -> DataFrame:
        """Overwrite both tables in `folder`, or one partition of each, log the totals and return the stored `account`."""
        account_path, quarantine_path = (
            storage.join_path(folder, name, *part) for name in (ACCOUNT, QUARANTINE)
        )
        overwrite_table(self.quarantine, quarantine_path)
        sum_exprs = (
            expr(f"coalesce(sum({name}), 0) AS {name}") for name in COUNT_COLUMNS
        )
        observation = Observation()
        stored_df = overwrite_table(
            self.account.observe(observation, expr("count(*) AS files"), *sum_exprs),
            account_path,
        )
        totals = observation.get
        level = logging.WARNING if any(map(totals.get, REASONS)) else logging.INFO
        summary = ", ".join(f"{count} {name}" for name, count in totals.items())
        log.log(level, "Read %s; see %s and %s", summary, account_path, quarantine_path)
        return stored_df


class ImportedText(NamedTuple):
    """Import result. `rows` has the feed's columns, `file_path` and `arrived_at` for all but `bad_quotes` records."""

    rows: DataFrame
    findings: ValidationReport


def import_text(
    files: TextFiles, feed: Feed, folder: str | None = None, by_header: bool = False
) -> ImportedText:
    """Stage the files' records in `folder`, overwriting any earlier import. See `records.parse_records` for the rules.

    Lines end in LF or CRLF. If a file's header ends in a bare CR, then CR, LF and CRLF are all treated as line endings
    in that file and are normalized to LF inside quoted fields.
    """
    spark = files.spark
    folder = folder or storage.scratch_folder(spark, "import")
    source_df = files.block_lines()
    observation = Observation()
    header = _find_first_header(source_df) if by_header else ",".join(feed.names)
    column_names = next(csv.reader([header]), None) or [""]
    first_pass_df = _parse_valid_lines(source_df, feed, header, column_names)
    first_pass_df = first_pass_df.observe(
        observation,
        expr(f"count_if({fields.has_unbalanced_quotes('line_text')}) AS odd_lines"),
    )
    staged_df = overwrite_table(first_pass_df, storage.join_path(folder, "lines"))
    may_have_multiline_records = observation.get["odd_lines"] > 1

    offsets_df = compute_block_offsets(staged_df)
    unparsed_df = add_line_numbers(
        staged_df.filter("line_text IS NOT NULL"), offsets_df
    )
    header_matches = expr(_header_text_sql()) == header if by_header else lit(True)
    first_lines_df = unparsed_df.filter("line_no = 1").select(
        "file_path", header_matches.alias("expected")
    )
    headers_df = offsets_df.join(first_lines_df, "file_path", "left").fillna(False)
    reparse_df = headers_df.filter("bare_returns OR NOT expected").select(
        "file_path", "bare_returns"
    )
    if may_have_multiline_records:
        misparsed_files_df = _find_files_to_reparse(
            unparsed_df.withColumn("_width", lit(len(column_names)))
        )
        reparse_df = reparse_df.union(
            misparsed_files_df.withColumn("bare_returns", lit(False))
        )
    bare_cr_by_path = dict(
        reparse_df.groupBy("file_path").agg(F.max("bare_returns")).collect()
    )
    reparse_paths = sorted(bare_cr_by_path)
    storage.write_note(
        spark,
        storage.join_path(folder, _REPARSE_MARKER_FILE),
        json.dumps(reparse_paths),
    )
    unparsed_df = _exclude_files(unparsed_df, reparse_paths)
    for any_line_end in set(bare_cr_by_path.values()):
        file_group = files.named(
            [path for path in reparse_paths if bare_cr_by_path[path] == any_line_end]
        )
        unparsed_df = unparsed_df.union(
            read_lines(replace(file_group, any_line_end=any_line_end))
        )
    parsed_df = records.parse_records(
        unparsed_df, feed, by_header, may_have_multiline_records
    )
    parsed_df = parsed_df.withColumn(
        "line_text", expr("if(reason IS NULL, NULL, line_text)")
    )
    parsed_df = overwrite_table(parsed_df, storage.join_path(folder, "records"))

    # A file's first-pass record count is its line count minus its raw-text lines, which avoids counting each record.
    deductions_df = staged_df.filter("line_text IS NOT NULL").selectExpr(
        "file_path", "-1L AS lines"
    )
    line_counts_df = _exclude_files(
        offsets_df.select("file_path", "lines").union(deductions_df), reparse_paths
    )
    first_pass_counts_df = line_counts_df.selectExpr(
        "file_path",
        *(
            f"{'0L' if name in REASONS else 'lines'} AS {name}"
            for name in COUNT_COLUMNS
        ),
    )
    counts_df = records.record_counts(parsed_df).union(first_pass_counts_df)
    counts_df = counts_df.union(
        offsets_df.selectExpr("file_path", *(f"0L AS {name}" for name in COUNT_COLUMNS))
    )
    file_counts_df = counts_df.groupBy("file_path").agg(
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS)
    )
    quarantine_df = parsed_df.filter("reason IS NOT NULL").select(
        "file_path", "line_no", "reason", "line_text"
    )
    return ImportedText(
        read_imported(spark, folder, feed),
        ValidationReport(file_counts_df, quarantine_df),
    )


def read_imported(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read the `rows` that `import_text` staged in `folder`."""
    metadata_schema = f"file_path string, {ARRIVED_AT} timestamp_ntz"
    marker_path = storage.join_path(folder, _REPARSE_MARKER_FILE)
    lines_df = read_table(
        spark,
        storage.join_path(folder, "lines"),
        f"record struct<{feed.schema}>, {metadata_schema}",
    )
    first_pass_df = _exclude_files(
        lines_df.filter("record IS NOT NULL"),
        json.loads(storage.read_text_file(spark, marker_path)),
    )
    fallback_df = read_table(
        spark,
        storage.join_path(folder, "records"),
        f"{feed.schema}, {metadata_schema}, reason string",
    )
    readable_df = fallback_df.filter(f"reason IS DISTINCT FROM '{BAD_QUOTES}'").drop(
        "reason"
    )
    return first_pass_df.select("record.*", "file_path", ARRIVED_AT).union(readable_df)


def _parse_valid_lines(
    lines: DataFrame, feed: Feed, header: str, names: list[str]
) -> DataFrame:
    """Replace the text of each line that is unambiguously valid for this header with its typed `record`."""
    parsed_df = lines.withColumn(
        "record", parse_well_formed_line("line_text", feed, header, names)
    )
    return parsed_df.withColumn(
        "line_text", expr("if(record IS NULL, line_text, NULL)")
    )


def _header_text_sql() -> str:
    return fields.strip_byte_order_mark(fields.strip_carriage_return("line_text"))


def _find_first_header(lines: DataFrame) -> str:
    """Return the first validly quoted line at the start of any file. This takes only one short task."""
    candidates_df = lines.filter(
        f"block_start = 0 AND {fields.has_valid_quoting(_header_text_sql())}"
    )
    row = candidates_df.selectExpr(_header_text_sql()).first()
    return (
        row[0]
        if row and "\r" not in row[0] and len(row[0]) < csv.field_size_limit()
        else ""
    )


def _find_files_to_reparse(unparsed_df: DataFrame) -> DataFrame:
    """Find files where a candidate multiline record spans a line that the first pass parsed as a separate record."""
    body_df = unparsed_df.filter("line_no > 1")
    span_counts_df = (
        records.join_lines_to_spans(body_df, records.find_candidate_spans(body_df))
        .groupBy("file_path", "first", "last")
        .count()
    )
    return span_counts_df.filter("count <= last - first").select("file_path")


def _exclude_files(df: DataFrame, file_paths: list[str]) -> DataFrame:
    if not file_paths:
        return df
    excluded_df = create_local_df(
        df.sparkSession, [(path,) for path in file_paths], "file_path string"
    )
    return df.join(broadcast_if_small(excluded_df), "file_path", "left_anti")
