"""Timezone-naive date and time helpers. No expression depends on the session time zone or ANSI mode."""

from datetime import UTC, datetime

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_TIMESTAMP_PATTERN = (
    r"r'^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z'"
)

GRAINS = ("hour", "day", "month")
BUSINESS_DAY = "business_day"
SCHEDULES = (*GRAINS, BUSINESS_DAY)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"


def parse_timestamp(text: str) -> str:
    """Parse strictly as yyyy-MM-dd HH:mm:ss, or return null. Spark's cast alone would accept other formats."""
    return f"if({text} RLIKE {_TIMESTAMP_PATTERN}, try_cast({text} AS timestamp_ntz), NULL)"


def to_timestamp_ntz(value: str, sql_type: str) -> str:
    """Convert a string, date or timestamp column to TIMESTAMP_NTZ, using UTC for timezone-aware timestamps."""
    if sql_type == "string":
        return parse_timestamp(value)
    if sql_type == "timestamp":
        return f"({_EPOCH} + unix_micros({value}) * INTERVAL '0.000001' SECOND)"
    return f"cast({value} AS timestamp_ntz)"


def epoch_seconds(timestamp: str) -> str:
    return f"cast({timestamp} - {_EPOCH} AS bigint)"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return expressions for the hour (0-23), ISO week (1-53) and ISO weekday (Monday 1 to Sunday 7)."""
    return {
        "hour": f"hour({timestamp})",
        "week": f"weekofyear({timestamp})",
        "weekday": f"(weekday({timestamp}) + 1)",
    }


def to_date(timestamp: str) -> str:
    return f"cast({timestamp} AS date)"


def month_of(timestamp: str) -> str:
    """Return the first day of the timestamp's month as a date."""
    return f"trunc({to_date(timestamp)}, 'month')"


def month_index(timestamp: str) -> str:
    """Return a sequential month number, for counting calendar months between two timestamps."""
    return f"(12 * year({timestamp}) + month({timestamp}))"


def slice_start(timestamp: str, grain: str) -> str:
    """Truncate a timestamp to the hour, day or month. Avoids `date_trunc`, which uses the session time zone."""
    midnight = f"cast({month_of(timestamp) if _validate_grain(grain) == 'month' else to_date(timestamp)} AS timestamp_ntz)"
    return (
        f"({midnight} + hour({timestamp}) * INTERVAL '1' HOUR)"
        if grain == "hour"
        else midnight
    )


def slice_end(start: str, grain: str) -> str:
    """Return the exclusive end of the slice, which is the start of the next one."""
    return f"({start} + INTERVAL '1' {_validate_grain(grain).upper()})"


def scheduled_slice_bounds(timestamp: str, schedule: str) -> tuple[str, str]:
    """Return the start and end of the timestamp's slice. For business days, weekends roll forward to Monday."""
    if schedule != BUSINESS_DAY:
        return (start := slice_start(timestamp, schedule)), slice_end(start, schedule)
    return scheduled_slice_bounds(
        f"date_add({to_date(timestamp)}, if(weekday({timestamp}) < 5, 0, 7 - weekday({timestamp})))",
        "day",
    )


def _validate_grain(grain: str) -> str:
    if grain not in GRAINS:
        raise ValueError(
            f"Unknown grain {grain!r}; expected one of {', '.join(GRAINS)}"
        )
    return grain
