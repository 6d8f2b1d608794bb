"""Helpers for order-insensitive result comparison and for running DuckDB queries over a data directory."""

from collections.abc import Iterable, Sequence
from functools import cache
from math import isclose, isnan
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.support.rows import TABLE_SCHEMAS

Rows = DataFrame | Iterable[Sequence]


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(
    actual: Rows, expected: Rows, rel: float = 1e-9, abs: float = 1e-9
) -> None:
    """Assert that the rows match in any order, including duplicates.

    Floats are compared within the given tolerances, and NaN equals NaN.
    """
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, rel, abs
        ), f"got {actual_row!r:.600}\nwanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    actual = result_df.toArrow()
    expected = run_sql(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(collect_rows(actual), collect_rows(expected))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return _get_connection(data_dir).sql(sql).to_arrow_table()


@cache
def _get_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{files}')")
    return connection


def _row_sort_key(row: Sequence):
    """Return a key that sorts by exact values before floats, so rounding errors cannot pair the wrong rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    return exact_values, [
        (True, 0) if isnan(x) else (False, round(x, 7))
        for x in flattened
        if isinstance(x, float)
    ]


def _values_match(actual, expected, rel: float, abs: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, rel, abs) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        return isclose(actual, expected, rel_tol=rel, abs_tol=abs) or (
            isnan(actual) and isnan(expected)
        )
    return actual == expected
