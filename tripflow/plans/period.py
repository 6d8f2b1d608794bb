"""The active period of a schedule, and calendar month helpers."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from tripflow.functions.clock import timestamp_literal
from tripflow.functions.values import all_of

SLICE_COLUMN = "slice_start"


@dataclass(frozen=True)
class Period:
    """A wall-clock interval from `start` (inclusive) to `end` (exclusive). Either side may be unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    def __post_init__(self):
        if self.start and self.end and self.start >= self.end:
            raise ValueError(f"The period from {self.start} to {self.end} is empty")

    def overlaps(self, slice_start: str, slice_end: str) -> str:
        """Return a SQL predicate that is true if the slice with these bounds overlaps the period."""
        after_start = (
            [f"{slice_end} > {timestamp_literal(self.start)}"] if self.start else []
        )
        before_end = (
            [f"{slice_start} < {timestamp_literal(self.end)}"] if self.end else []
        )
        return all_of(after_start + before_end)

    def overlaps_month(self, month: date) -> bool:
        after_start = self.start is None or month >= self.start.date().replace(day=1)
        return after_start and (self.end is None or month_start(month) < self.end)


UNBOUNDED_PERIOD = Period()


class ArrivalStats(NamedTuple):
    """The latest arrival timestamp and per-table row counts for a month."""

    latest: datetime
    rows: tuple[int, ...]


def is_in_months(months: Iterable[date], column: str = SLICE_COLUMN) -> str:
    """Return a SQL predicate that is true if the date column (`slice_start` by default) equals one of `months`."""
    literals = ", ".join(f"DATE '{month}'" for month in months)
    return f"{column} IN ({literals})" if literals else "false"


def month_start(month: date) -> datetime:
    return datetime(month.year, month.month, 1)


def month_end(month: date) -> datetime:
    """Return the exclusive end of the month, which is the start of the next month."""
    return datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
