"""Reference CSV parser that applies the record parsing and validation rules sequentially, one file at a time."""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from tripflow.plans import Feed

_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",]*'
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


class Record(NamedTuple):
    line_no: int
    text: str
    data_lines: int
    fields: dict[str, str]
    reason: str | None


def split(text: str) -> list[str] | None:
    """Split a CSV record into unquoted fields, or return None if the quoting is malformed."""
    if not re.fullmatch(f"(?:(?:{_FIELD_PATTERN}),)*", text + ","):
        return None
    raw_fields = re.findall(f"({_FIELD_PATTERN}),", text + ",")
    return [
        field[1:-1].replace('""', '"') if field.startswith('"') else field
        for field in raw_fields
    ]


def parse_records(
    lines: Sequence[str], feed: Feed, by_header: bool
) -> Iterator[Record]:
    header = lines[0].removeprefix("\ufeff").removesuffix("\r")
    column_names = split(header) or header.split(",") if by_header else feed.names
    unbalanced_lines, start = [
        i for i, line in enumerate(lines) if i and line.count('"') % 2
    ], 1
    while start < len(lines):
        end = (
            next((i for i in unbalanced_lines if i > start), start)
            if start in unbalanced_lines
            else start
        )
        if len(
            split("\n".join(lines[start : end + 1]).removesuffix("\r")) or ()
        ) != len(column_names):
            end = start
        text = "\n".join(lines[start : end + 1]).removesuffix("\r")
        if data_lines := sum(
            line.removesuffix("\r").strip(" ") != "" for line in lines[start : end + 1]
        ):
            fields = dict(reversed(list(zip(column_names, split(text) or ()))))
            yield Record(
                start + 1,
                text,
                data_lines,
                fields,
                _get_rejection_reason(split(text), column_names, fields, feed),
            )
        start = end + 1


def counts(records: Sequence[Record]) -> tuple[int, ...]:
    reasons = [record.reason for record in records]
    outcome_counts = map(reasons.count, (None, "bad_quotes", "bad_width", "bad_number"))
    return sum(record.data_lines for record in records), len(records), *outcome_counts


def is_plain_number(text: str, data_type: str) -> bool:
    if data_type == "int":
        return bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2**31) <= int(text) < 2**31
    return bool(re.fullmatch(_NUMBER_PATTERN, text))


def _get_rejection_reason(
    values: list[str] | None,
    column_names: list[str],
    fields: dict[str, str],
    feed: Feed,
) -> str | None:
    if values is None:
        return "bad_quotes"
    if len(values) != len(column_names):
        return "bad_width"
    if any(
        fields.get(name) and not is_plain_number(fields[name], feed.columns[name])
        for name in feed.numeric
    ):
        return "bad_number"
    return None
