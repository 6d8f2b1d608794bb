"""Expressions for parsing and validating the fields of raw CSV lines.

Spark's CSV reader neither reports a line's field count nor rejects numbers such as `NaN`, `1d` or ` 7`.
Both are needed to quarantine a line with a rejection reason.
"""

from collections.abc import Iterable

from tripflow.functions.values import non_empty_or_null

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NUMBER_PATTERNS = {
    "int": r"r'^[+-]?[0-9]++\z'",
    "bigint": r"r'^[+-]?[0-9]++\z'",
    "double": rf"r'^{_DECIMAL_PATTERN}\z'",
}
_SAFE_NUMBER_PATTERNS = {
    "int": "-?[0-9]{1,9}",
    "bigint": "-?[0-9]{1,18}",
    "double": r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]{1,2})?",
}
_NON_FINITE_LITERALS = "('NaN', 'Infinity', '-Infinity')"
# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = f'(?:{_QUOTED_FIELD_PATTERN}|[^",]*+)'
_FIELD_AND_COMMA_PATTERN = f"r'({_QUOTED_FIELD_PATTERN}|[^,]*+),'"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BYTE_ORDER_MARK = "\ufeff"


def split_fields(line: str) -> str:
    """Split a line into unquoted, untrimmed fields. The costlier regex extraction runs only on lines with quotes."""
    unquoted = """if(field LIKE '"%"', replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    quote_aware_split = f"transform(regexp_extract_all(concat({line}, ','), {_FIELD_AND_COMMA_PATTERN}, 1), field -> {unquoted})"
    return f"""if(contains({line}, '"'), {quote_aware_split}, split({line}, ',', -1))"""


def has_valid_quoting(text: str) -> str:
    """True if every quote either encloses a whole field or is escaped by doubling inside a quoted field."""
    return rf"""(NOT contains({text}, '"') OR {text} RLIKE r'^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z')"""


def has_unbalanced_quotes(line: str) -> str:
    """True if the line has an odd number of quotes: it starts, ends or was truncated inside a quoted field."""
    return f"""(contains({line}, '"') AND (octet_length({line}) - octet_length(replace({line}, '"', ''))) % 2 = 1)"""


def has_bare_carriage_return(line: str) -> str:
    """True if text follows an unquoted carriage return, as in a file with CR-only line endings."""
    return rf"""({line} RLIKE r'^(?:"[^"]*+"|[^"\r]++)*+\r++[^\r]')"""


def build_valid_line_pattern(sql_types: Iterable[str]) -> str:
    """Build an RE2 pattern matching a whole line with valid quoting, one field per type and simple, bounded numbers.

    A carriage return is allowed only at the end of the line.
    """
    number_patterns = {
        sql_type: f'(?:{pattern}|"(?:{pattern})?"|)'
        for sql_type, pattern in _SAFE_NUMBER_PATTERNS.items()
    }
    text_pattern = r'(?:"(?:[^"\r\n]|"")*"|[^",\r\n]*)'
    return rf"^{','.join(number_patterns.get(sql_type, text_pattern) for sql_type in sql_types)}\r?\z"


def is_invalid_number(field: str, sql_type: str) -> str:
    """True if the field is non-empty and not a valid number of the given type. Always false for non-numeric types."""
    return (
        f"({field} != '' AND {cast_field(field, sql_type)} IS NULL)"
        if sql_type in _NUMBER_PATTERNS
        else "false"
    )


def cast_stored_field(field: str, sql_type: str) -> str:
    """Cast like `cast_field`, but also accept NaN and infinities in the format Spark writes them."""
    value = cast_field(field, sql_type)
    return (
        f"if({field} IN {_NON_FINITE_LITERALS}, double({field}), {value})"
        if sql_type == "double"
        else value
    )


def cast_field(field: str, sql_type: str) -> str:
    """Cast a field to its declared type. Empty fields and numbers that fail strict format validation become null."""
    if sql_type == "string":
        return non_empty_or_null(field)
    value = f"try_cast({field} AS {sql_type})"
    return (
        f"if({field} RLIKE {_NUMBER_PATTERNS[sql_type]}, {value}, NULL)"
        if sql_type in _NUMBER_PATTERNS
        else value
    )


def strip_byte_order_mark(line: str) -> str:
    return f"if(startswith({line}, '{BYTE_ORDER_MARK}'), substring({line}, 2), {line})"


def strip_carriage_return(line: str) -> str:
    return f"if(endswith({line}, chr(13)), left({line}, length({line}) - 1), {line})"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"


def ascii_upper(text: str) -> str:
    return f"translate({text}, '{_ASCII_UPPERCASE.lower()}', '{_ASCII_UPPERCASE}')"
