"""Parse the lines of delivered CSV files into typed rows, report malformed lines and validate headers.

Every function takes a DataFrame of lines (`file_path`, `line_no`, `line_text`) and processes each line independently,
so a single very large file is parallelized as far as the input partitioning allows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    lit,
    split,
    transform,
    when,
)

from tripflow.functions import fields, paths
from tripflow.functions.values import any_of, is_filled, quoted
from tripflow.operators.cleaning import cast_to_feed_schema
from tripflow.operators.sizing import broadcast_if_small
from tripflow.plans import Feed

MALFORMED_LINE_COLUMNS = (
    "file_path",
    "line_no",
    "reason",
    "field_count",
    "bad_column",
    "line_text",
)

_IS_DATA_LINE = "(line_no > 1 AND trim(line_text) != '')"


def filter_data_files(lines: DataFrame, *feeds: Feed) -> DataFrame:
    """Keep the lines of non-hidden `.csv` files at any depth under the feeds' directories."""
    in_feed_dir = any_of(f"startswith(file_path, '{feed.name}/')" for feed in feeds)
    return lines.filter(
        f"{in_feed_dir} AND endswith(file_path, '.csv') AND NOT {paths.is_hidden('file_path')}"
    )


def parse_by_position(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each of the feed's data lines by field position, appending the schema columns and validation results.

    The header (line 1) and blank lines are skipped. `reason` is null for a well-formed line; otherwise it is
    `too_few_fields`, `too_many_fields` or `bad_number`. For `bad_number`, `bad_column` names the first numeric column
    that failed to parse. The parsable fields of a malformed line are kept.
    """
    split_df = _with_split_fields(filter_data_files(lines, feed).filter(_IS_DATA_LINE))
    field_sql = {
        name: f"get(_fields, {position})" for position, name in enumerate(feed.columns)
    }
    cast_exprs = [
        f"{fields.cast_field(field_sql[name], dtype)} AS {quoted(name)}"
        for name, dtype in feed.columns.items()
    ]
    typed_df = split_df.selectExpr("*", *cast_exprs, "size(_fields) AS field_count")

    cast_failures = [
        f"if({is_filled(field_sql[c])} AND {quoted(c)} IS NULL, '{c}', NULL)"
        for c in feed.numeric
    ]
    num_columns = len(feed.columns)
    bad_column = f"if(field_count = {num_columns}, coalesce({', '.join([*cast_failures, 'string(NULL)'])}), NULL)"
    reason = f"""CASE WHEN field_count < {num_columns} THEN 'too_few_fields' WHEN field_count > {num_columns} THEN 'too_many_fields'
                      WHEN bad_column IS NOT NULL THEN 'bad_number' END"""
    return (
        typed_df.selectExpr("*", f"{bad_column} AS bad_column")
        .selectExpr("*", f"{reason} AS reason")
        .drop("_fields")
    )


def scan_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return the schema columns and a `malformed` flag for every data line."""
    return parse_by_position(lines, feed).select(
        *feed.names, expr("reason IS NOT NULL AS malformed")
    )


def get_well_formed_rows(parsed_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the well-formed rows from `parse_by_position`, with their source file and line number."""
    return _filter_without_pushdown(
        parsed_df, "reason IS NULL", [*feed.names, "file_path", "line_no"]
    )


def get_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_by_position`, with their raw text and failure reason."""
    return _filter_without_pushdown(
        parsed_df, "reason IS NOT NULL", MALFORMED_LINE_COLUMNS
    )


def parse_by_header(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse every data line into the feed's schema, matching columns by exact name against its file's header.

    Duplicate names resolve to the first occurrence, unknown names are ignored, and missing columns are null.
    """
    feed_lines = filter_data_files(lines, feed)
    names_sql = fields.split_fields(fields.strip_byte_order_mark("line_text"))
    headers = feed_lines.filter("line_no = 1").selectExpr(
        "file_path", f"{names_sql} AS names"
    )
    positions = transform(
        _string_array_literal(feed.names),
        lambda name: array_position("names", name).cast("int") - 1,
    )
    layouts = broadcast_if_small(
        headers.select("file_path", positions.alias("positions"))
    )

    split_df = _with_split_fields(
        feed_lines.filter(_IS_DATA_LINE).join(layouts, "file_path", "left")
    )
    cast_exprs = [
        f"{fields.cast_field(f'get(_fields, positions[{index}])', dtype)} AS {quoted(name)}"
        for index, (name, dtype) in enumerate(feed.columns.items())
    ]
    return cast_to_feed_schema(split_df.selectExpr(*cast_exprs), feed)


def check_headers(lines: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Validate each data file's header against its feed's schema, ignoring case, quotes and surrounding spaces.

    `status` is `ok`, `reordered`, `no_header` (no name matches a schema column) or `mismatch`.
    """
    # Group by header first so the full scan uses a hash aggregate; max() on a string would force a sort aggregate.
    counts = filter_data_files(lines, *feeds).groupBy(
        "file_path", expr("if(line_no = 1, line_text, NULL) AS header")
    )
    counts = counts.agg(expr(f"count_if({_IS_DATA_LINE}) AS data_lines"))
    files = counts.groupBy("file_path").agg(
        F.max("header").alias("header"), F.sum("data_lines").alias("data_lines")
    )

    header = fields.ascii_lower(
        f"""replace({fields.strip_byte_order_mark("header")}, '"', '')"""
    )
    actual_names = expr(
        f"coalesce(transform(split({header}, ',', -1), name -> trim(name)), array())"
    )
    feed_name = expr(paths.top_folder("file_path"))
    expected_names = coalesce(
        *(
            when(feed_name == feed.name, _string_array_literal(feed.names))
            for feed in feeds
        )
    )
    status = """CASE WHEN names = declared THEN 'ok' WHEN sort_array(names) = sort_array(declared) THEN 'reordered'
                     WHEN NOT arrays_overlap(names, declared) THEN 'no_header' ELSE 'mismatch' END"""
    return files.withColumns(
        {"feed": feed_name, "names": actual_names, "declared": expected_names}
    ).selectExpr(
        "file_path",
        "feed",
        f"{status} AS status",
        "array_join(array_except(declared, names), ',') AS missing_columns",
        "data_lines",
    )


def _with_split_fields(lines: DataFrame) -> DataFrame:
    return lines.selectExpr("*", f"{fields.split_fields('line_text')} AS _fields")


def _filter_without_pushdown(
    parsed_df: DataFrame, condition: str, columns: Sequence[str]
) -> DataFrame:
    """Filter after parsing. With a plain `where`, predicate pushdown would re-split the line for every field."""
    row_struct = f"struct({', '.join(map(quoted, columns))})"
    return parsed_df.selectExpr(f"inline(if({condition}, array({row_struct}), NULL))")


def _string_array_literal(values: Sequence[str]) -> Column:
    return split(lit("\n".join(values)), "\n")
