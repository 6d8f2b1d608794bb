"""Parse CSV records from a DataFrame of lines, without letting a malformed line corrupt other records.

Each line is one record, with one exception. A line with unbalanced quotes (an odd number) is merged with all lines
through the next unbalanced line, provided the result has valid quoting and the expected field count. This preserves
newlines in quoted fields, while a line truncated inside a quoted field invalidates only that line.

Files are never scanned sequentially. Unbalanced lines are paired within blocks of lines, and only one row per block is
exchanged between blocks, so a single very large file parallelizes as well as many small ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    lead,
    lit,
    size,
    transform,
)

from tripflow.functions import fields
from tripflow.functions.values import any_of, quoted
from tripflow.operators.sizing import broadcast_if_small
from tripflow.plans import Feed
from tripflow.sources.storage import materialize

BAD_QUOTES, BAD_WIDTH, BAD_NUMBER = REASONS = ("bad_quotes", "bad_width", "bad_number")
COUNT_COLUMNS = ("data_lines", "records", "sound_records", *REASONS)
BLOCK_LINES = 1 << 16

_LINES_PER_BUCKET = 32
_SPAN_COLUMNS = ["file_path", "first", "last"]
_LINE_TEXT_SQL = fields.strip_carriage_return("line_text")
_IS_BLANK = f"(trim({_LINE_TEXT_SQL}) = '')"


def parse_records(
    lines: DataFrame, feed: Feed, by_header: bool = False, detect_multiline: bool = True
) -> DataFrame:
    """Parse lines into one row per CSV record.

    Each row has its first line's columns, the record's full `line_text`, `data_lines`, the feed's columns and `reason`.

    Line 1 is the header, and blank lines outside quotes are skipped. Fields map to columns by position, or with
    `by_header` by the first occurrence of each exact name. `reason` is null for a well-formed record; otherwise it is
    the first of `bad_quotes`, `bad_width` and `bad_number` that applies. Missing and unparsable fields are null, and
    extra fields are ignored. If at most one line has unbalanced quotes, callers can disable `detect_multiline` to skip
    the search for multiline records.
    """
    body = (
        _with_header_layouts(lines, feed)
        if by_header
        else lines.withColumn("_width", lit(len(feed.columns)))
    )
    body = body.filter("line_no > 1")
    spans = (
        materialize(resolve_record_spans(body))
        if detect_multiline and not find_candidate_spans(body).isEmpty()
        else None
    )
    records = (
        _single_line_records(body)
        if spans is None
        else _assemble_multiline_records(body, spans)
    )

    records = records.withColumn("line_text", expr(_LINE_TEXT_SQL))
    split_df = records.withColumn("_fields", expr(fields.split_fields("line_text")))
    positions = (
        f"_positions[{index}]" if by_header else index
        for index in range(len(feed.columns))
    )
    field_specs = [
        (f"get(_fields, {pos})", name, dtype)
        for pos, (name, dtype) in zip(positions, feed.columns.items())
    ]
    reason = f"""CASE WHEN NOT {fields.has_valid_quoting("line_text")} THEN '{BAD_QUOTES}'
                      WHEN size(_fields) IS DISTINCT FROM _width THEN '{BAD_WIDTH}'
                      WHEN {any_of(fields.is_invalid_number(field, dtype) for field, _, dtype in field_specs)} THEN '{BAD_NUMBER}'
                 END AS reason"""
    cast_exprs = (
        f"{fields.cast_stored_field(field, dtype)} AS {quoted(name)}"
        for field, name, dtype in field_specs
    )
    return split_df.selectExpr(*lines.columns, "data_lines", *cast_exprs, reason)


def record_counts(records: DataFrame) -> DataFrame:
    """Return each `parse_records` row's contribution to its file's `COUNT_COLUMNS`."""
    reason_flags = (f"bigint(reason <=> '{reason}') AS {reason}" for reason in REASONS)
    return records.selectExpr(
        "file_path",
        "data_lines",
        "1L AS records",
        "bigint(reason IS NULL) AS sound_records",
        *reason_flags,
    )


def find_candidate_spans(lines: DataFrame) -> DataFrame:
    """Return (file_path, first, last) for successive unbalanced lines that could bound a record of `_width` fields."""
    unbalanced_lines = lines.filter(
        fields.has_unbalanced_quotes("line_text")
    ).selectExpr(
        "file_path",
        "_width",
        f"line_no div {BLOCK_LINES} AS block",
        f"{_count_delimiters_sql(starts_within=False, ends_within=True)} AS opening",
        f"struct(line_no, {_count_delimiters_sql(starts_within=True, ends_within=False)} AS closing) AS own",
    )
    first_per_block = unbalanced_lines.groupBy("file_path", "block").agg(
        F.min("own").alias("own")
    )
    next_after_block = lead("own").over(
        Window.partitionBy("file_path").orderBy("block")
    )
    lookahead_df = unbalanced_lines.join(
        first_per_block.select(
            "file_path", "block", next_after_block.alias("after_block")
        ),
        ["file_path", "block"],
    )
    next_in_block = lead("own").over(
        Window.partitionBy("file_path", "block").orderBy("own.line_no")
    )
    paired_df = lookahead_df.withColumn(
        "next", coalesce(next_in_block, "after_block")
    ).filter("opening + next.closing < _width")
    return paired_df.selectExpr(
        "file_path", "own.line_no AS first", "next.line_no AS last"
    )


def resolve_record_spans(lines: DataFrame) -> DataFrame:
    """Return the candidate spans that form valid records. When two share a boundary line, keep the earlier one."""
    delimiter_count = f"""CASE line_no WHEN first THEN {_count_delimiters_sql(False, True)} WHEN last THEN {_count_delimiters_sql(True, False)}
                     ELSE {_count_delimiters_sql(True, True)} END AS separators"""
    span_lines = join_lines_to_spans(lines, find_candidate_spans(lines)).selectExpr(
        *_SPAN_COLUMNS, "_width", delimiter_count
    )
    is_valid = expr(
        "count(separators) = count(*) AND sum(separators) + 1 = max(_width) AS fits"
    )
    spans = materialize(
        span_lines.groupBy(*_SPAN_COLUMNS).agg(is_valid).filter("fits").drop("fits")
    )

    # Only spans that start where another ends are ambiguous. In a chain of such spans, every second one is a record.
    span_ends = spans.selectExpr("file_path", "last AS first")
    file_window = "OVER (PARTITION BY file_path ORDER BY first)"
    chained_spans = (
        spans.join(span_ends, ["file_path", "first"], "left_semi")
        .selectExpr(
            "*", f"lag(last) {file_window} IS DISTINCT FROM first AS starts_chain"
        )
        .selectExpr("*", f"count_if(starts_chain) {file_window} AS chain")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY file_path, chain ORDER BY first) AS place",
        )
    )
    return spans.join(span_ends, ["file_path", "first"], "left_anti").union(
        chained_spans.filter("place % 2 = 0").select(_SPAN_COLUMNS)
    )


def join_lines_to_spans(
    lines: DataFrame, spans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Attach the `first` and `last` of each line's enclosing spans, using a range join on small line-number buckets."""
    buckets = f"explode(sequence(first div {_LINES_PER_BUCKET}, last div {_LINES_PER_BUCKET})) AS _bucket"
    bucketed_spans = spans.selectExpr("file_path AS _file", "first", "last", buckets)
    join_condition = f"file_path = _file AND line_no div {_LINES_PER_BUCKET} = _bucket AND line_no BETWEEN first AND last"
    return lines.join(bucketed_spans, expr(join_condition), how).drop(
        "_file", "_bucket"
    )


def _count_delimiters_sql(starts_within: bool, ends_within: bool) -> str:
    """Build SQL that counts a line's unquoted commas, given whether it starts and ends inside a quoted field.

    The count is null if the line's quoting is invalid under those assumptions.
    """
    prefix, suffix = (
        """'"'""" if in_quotes else "''" for in_quotes in (starts_within, ends_within)
    )
    balanced_line = (
        f"concat({prefix}, {'line_text' if ends_within else _LINE_TEXT_SQL}, {suffix})"
    )
    return f"if({fields.has_valid_quoting(balanced_line)}, size({fields.split_fields(balanced_line)}) - 1, NULL)"


def _single_line_records(lines: DataFrame) -> DataFrame:
    return lines.filter(f"NOT {_IS_BLANK}").withColumn(
        "data_lines", lit(1).cast("long")
    )


def _assemble_multiline_records(lines: DataFrame, spans: DataFrame) -> DataFrame:
    lines_with_spans = join_lines_to_spans(lines, spans, "left")
    file_columns = [
        name for name in lines.columns if name not in ("line_no", "line_text")
    ]
    multiline_df = (
        lines_with_spans.filter("first IS NOT NULL")
        .groupBy(*file_columns, "first")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, chr(10)) AS line_text"
            ),
            expr(f"count_if(NOT {_IS_BLANK}) AS data_lines"),
        )
    )
    single_line_df = _single_line_records(
        lines_with_spans.filter("first IS NULL").drop("first", "last")
    )
    return single_line_df.unionByName(
        multiline_df.withColumnRenamed("first", "line_no")
    )


def _with_header_layouts(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add each file's header field count (`_width`) and the header indexes of the feed's columns (`_positions`)."""
    names_sql = fields.split_fields(fields.strip_byte_order_mark(_LINE_TEXT_SQL))
    headers = lines.filter("line_no = 1").selectExpr(
        "file_path", f"{names_sql} AS names"
    )
    positions = transform(
        lit(feed.names), lambda name: array_position("names", name).cast("int") - 1
    )
    layouts = headers.select(
        "file_path", size("names").alias("_width"), positions.alias("_positions")
    )
    return lines.join(broadcast_if_small(layouts), "file_path", "left")
