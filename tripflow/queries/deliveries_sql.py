"""DuckDB reference SQL for the `deliveries` queries."""

from string import ascii_lowercase, ascii_uppercase

from tripflow.plans import Feed
from tripflow.plans.taxi import FARES, RIDES_FEED, TRIPS
from tripflow.queries.common_sql import JOINED_COLUMNS, trip_fare_join_sql

IS_VISIBLE_FILE = "NOT regexp_matches(file_path, '(^|/)[_.]')"
IS_DATA_LINE = "(line_no > 1 AND replace(line_text, ' ', '') != '')"

_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "double": "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?",
}
_LINE_WITHOUT_BOM = "regexp_replace(line_text, '^' || chr(65279), '')"


def _feed_lines_sql(feed: Feed) -> str:
    return f"(SELECT * FROM csv_lines WHERE file_path LIKE '{feed.name}/%.csv' AND {IS_VISIBLE_FILE})"


def _fields(line_expr: str) -> str:
    return f"""list_transform(regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                              lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def _cast_number_sql(field: str, sql_type: str) -> str:
    if sql_type == "string":
        return f"nullif({field}, '')"
    return f"CASE WHEN regexp_full_match({field}, '{_NUMBER_PATTERNS[sql_type]}') THEN try_cast({field} AS {sql_type}) END"


def parsed_lines_sql(feed: Feed) -> str:
    """Return a subquery parsing the feed's data lines by position, with `field_count`, `bad_column` and `reason`."""
    column_exprs = {
        name: _cast_number_sql(f"fields[{i}]", sql_type)
        for i, (name, sql_type) in enumerate(feed.columns.items(), start=1)
    }
    bad_column_cases = " ".join(
        f"WHEN fields[{i}] != '' AND {expr} IS NULL THEN '{name}'"
        for i, (name, expr) in enumerate(column_exprs.items(), 1)
    )
    return f"""(
        SELECT file_path, line_no, line_text, {", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())},
               len(fields)::INT AS field_count,
               CASE WHEN field_count != {len(column_exprs)} THEN NULL {bad_column_cases} END AS bad_column,
               CASE WHEN field_count < {len(column_exprs)} THEN 'too_few_fields'
                    WHEN field_count > {len(column_exprs)} THEN 'too_many_fields'
                    WHEN bad_column IS NOT NULL THEN 'bad_number' END AS reason
        FROM (SELECT *, {_fields("line_text")} AS fields FROM {_feed_lines_sql(feed)} WHERE {IS_DATA_LINE})
    )"""


TRIP_FILE_ROWS = f"SELECT {', '.join(TRIPS.names)}, reason IS NOT NULL AS malformed FROM {parsed_lines_sql(TRIPS)}"

FARE_FILE_ROWS = f"SELECT {', '.join(FARES.names)}, reason IS NOT NULL AS malformed FROM {parsed_lines_sql(FARES)}"

JOINED_FILE_ROWS = f"""
    SELECT {", ".join(f"{_cast_number_sql(f"fields[list_position(names, '{c}')]", t)} AS {c}" for c, t in RIDES_FEED.columns.items())}
    FROM (SELECT file_path, {_fields("line_text")} AS fields FROM {_feed_lines_sql(RIDES_FEED)} WHERE {IS_DATA_LINE})
    LEFT JOIN (SELECT file_path, {_fields(_LINE_WITHOUT_BOM)} AS names FROM {_feed_lines_sql(RIDES_FEED)} WHERE line_no = 1)
    USING (file_path)"""

HEADER_STATUS_BY_FILE = " UNION ALL ".join(f"""
    SELECT file_path, '{feed.name}' AS feed,
           CASE WHEN names = {feed.names} THEN 'ok' WHEN list_sort(names) = {sorted(feed.names)} THEN 'reordered'
                WHEN NOT list_has_any(names, {feed.names}) THEN 'no_header' ELSE 'mismatch' END AS status,
           coalesce(array_to_string([c FOR c IN {feed.names} IF NOT list_contains(names, c)], ','), '')
           AS missing_columns,
           data_lines
    FROM (
        SELECT file_path, count(*) FILTER ({IS_DATA_LINE}) AS data_lines,
               coalesce([translate(trim(replace(name, '"', ''), ' '), '{ascii_uppercase}', '{ascii_lowercase}')
                         FOR name IN string_split(max({_LINE_WITHOUT_BOM}) FILTER (line_no = 1), ',')], []) AS names
        FROM {_feed_lines_sql(feed)} GROUP BY file_path
    )""" for feed in (TRIPS, FARES, RIDES_FEED))

MALFORMED_LINES = " UNION ALL ".join(
    f"""SELECT file_path, line_no, reason, field_count, bad_column, line_text
        FROM {parsed_lines_sql(feed)} WHERE reason IS NOT NULL"""
    for feed in (TRIPS, FARES)
)

RIDES_JOINED_FROM_LINES = f"""
    WITH sound_trips AS (SELECT * FROM {parsed_lines_sql(TRIPS)} WHERE reason IS NULL),
         sound_fares AS (SELECT * FROM {parsed_lines_sql(FARES)} WHERE reason IS NULL)
    SELECT {JOINED_COLUMNS} FROM {trip_fare_join_sql("sound_trips", "sound_fares")}"""

PENDING_FILES = f"""
    WITH file AS (
        SELECT file_path, max(arrived_at) AS landed_at, date_trunc('month', landed_at)::DATE AS slice_start,
               count(*) AS line_count
        FROM csv_lines WHERE {IS_VISIBLE_FILE} GROUP BY file_path
    )
    SELECT file_path, slice_start, dense_rank() OVER (ORDER BY slice_start DESC)::INT AS run_order, line_count
    FROM file
    WHERE NOT EXISTS (
        SELECT 1 FROM slice_runs run
        WHERE run.slice_start = file.slice_start AND activity = 'copy' AND run_status = 'Succeeded'
          AND started_at >= landed_at
    )"""
