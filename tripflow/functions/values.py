"""Expressions for identifier quoting, numeric literals and missing-value handling."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Return a double literal that round-trips exactly, including infinities."""
    return f"double('{float(value)!r}')"


def double_array(values: Iterable[float]) -> str:
    return f"array({', '.join(map(double, values))})"


def is_finite(number: str) -> str:
    """True for a finite number, false for NaN and infinities, null for null. Spark orders NaN above infinity."""
    return f"(abs({number}) < double('inf'))"


def finite_or_null(number: str) -> str:
    return f"if({is_finite(number)}, {number}, NULL)"


def is_filled(text: str) -> str:
    """True for a non-empty string, null for null."""
    return f"({text} != '')"


def non_empty_or_null(text: str) -> str:
    return f"if({is_filled(text)}, {text}, NULL)"


def is_present(value: str, sql_type: str) -> str:
    """True unless the value is null, an empty string, NaN or infinite. May evaluate to null instead of false."""
    if sql_type == "string":
        return is_filled(value)
    if sql_type in ("float", "double"):
        return is_finite(value)
    return f"({value} IS NOT NULL)"


def all_of(conditions: Iterable[str]) -> str:
    return "(" + (" AND ".join(conditions) or "true") + ")"


def any_of(conditions: Iterable[str]) -> str:
    return "(" + (" OR ".join(conditions) or "false") + ")"


def fails(condition: str) -> str:
    """True where the condition is false or null, selecting exactly the rows that filtering on it would drop."""
    return f"(NOT coalesce({condition}, false))"


def prevent_filter_pushdown(expression: str) -> str:
    """Wrap an expensive expression so Spark does not evaluate it again in a downstream filter."""
    return f"explode(array({expression}))"


def format_two_decimals(number: str) -> str:
    """Format a number with two decimals (e.g. 12.50), rounding half away from zero and never producing -0.00."""
    overflow_fallback = f"if({number} IS NULL, NULL, format_string('%.2f', {number}))"
    return (
        f"coalesce(string(try_cast({number} AS decimal(38, 2))), {overflow_fallback})"
    )
