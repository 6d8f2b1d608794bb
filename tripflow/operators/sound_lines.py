"""Vectorized fast path for parsing well-formed CSV lines into typed records.

Nearly all input lines are well-formed. Matching, splitting and casting them row by row costs several times as much as
Arrow's CSV reader. Lines not parsed here fall back to `operators.records`, which is authoritative in ambiguous cases.
"""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as pa_csv
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, struct, when

from tripflow.functions import fields
from tripflow.functions.values import quoted
from tripflow.plans import Feed

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
_MAX_LINE_BYTES = 1 << 24


def parse_well_formed_line(
    line_expr: str, feed: Feed, header: str, field_names: Sequence[str]
) -> Column:
    """Parse a line of `field_names` into a struct of the feed's columns; null for the header or any ambiguous line."""
    sql_types = {
        name: sql_type if sql_type in _ARROW_TYPES else "string"
        for name, sql_type in feed.columns.items()
    }
    pattern = fields.build_valid_line_pattern(
        feed.columns.get(name, "string") for name in field_names
    )
    csv_columns = {
        name: str(field_names.index(name)) if name in field_names else f"absent {name}"
        for name in sql_types
    }
    arrow_types = {
        csv_columns[name]: _ARROW_TYPES[sql_type]
        for name, sql_type in sql_types.items()
    }
    headers = pa.array([header, f"{header}\r"], pa.binary())

    @arrow_udf(
        f"struct<{', '.join(f'{quoted(name)}: {sql_type}' for name, sql_type in sql_types.items())}>"
    )
    def parse(batch: pa.Array) -> pa.Array:
        lines = batch.cast(pa.binary())
        is_skipped = pc.or_(
            pc.is_in(lines, headers), pc.match_substring_regex(lines, r"^ *\r?\z")
        )
        is_valid = pc.and_not(
            pc.match_substring_regex(lines, pattern), is_skipped
        ).fill_null(False)
        # Prepend an empty line, which the reader skips, so it does not strip a byte-order mark from the first record.
        valid_lines = pa.concat_arrays(
            [pa.array([b""]), lines.filter(is_valid), pa.array([b""])]
        )
        csv_buffer = pc.binary_join(
            pa.ListArray.from_arrays([0, len(valid_lines)], valid_lines), b"\n"
        )[0].as_buffer()
        read_options = pa_csv.ReadOptions(
            column_names=list(map(str, range(len(field_names)))),
            use_threads=False,
            block_size=csv_buffer.size,
        )
        convert_options = pa_csv.ConvertOptions(
            column_types=arrow_types,
            include_columns=list(arrow_types),
            include_missing_columns=True,
            null_values=[""],
            strings_can_be_null=True,
        )
        table = pa_csv.read_csv(
            csv_buffer, read_options, convert_options=convert_options
        )
        records = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in table.columns], list(sql_types)
        )
        return records.take(
            pc.if_else(
                is_valid,
                pc.subtract(pc.cumulative_sum(is_valid.cast("int32")), 1),
                None,
            )
        )

    record = parse(
        expr(
            f"if(octet_length({line_expr}) <= {_MAX_LINE_BYTES}, try_validate_utf8({line_expr}), NULL)"
        )
    )
    if sql_types == dict(feed.columns):
        return record
    typed_columns = (
        record[name].try_cast(sql_type).alias(name)
        for name, sql_type in feed.columns.items()
    )
    return when(record.isNotNull(), struct(*typed_columns))
