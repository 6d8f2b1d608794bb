"""Common reader for all supported input formats."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.clock import to_timestamp_ntz
from tripflow.functions.values import quoted
from tripflow.operators.delivered_files import (
    parse_by_header,
    parse_by_position,
    get_well_formed_rows,
)
from tripflow.plans import Feed
from tripflow.plans.feed import validate_column_names
from tripflow.sources import storage
from tripflow.sources.line_tree import TextFiles, read_landed
from tripflow.sources.text_import import import_text

CSV = "csv"
PARQUET = "parquet"
LANDED = "landed"
FORMATS = (CSV, PARQUET, LANDED)


def read_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    data_format: str,
    by_header: bool = False,
    staging: str | None = None,
) -> DataFrame:
    """Read the feed's declared columns in order. Text fields are mapped by position unless `by_header` is set.

    `csv` files are imported into `staging`, which defaults to a scratch folder. The `account` and `quarantine` tables
    are also written there, and their totals are logged. `landed` is the directory tree written by the copy job, with
    a folder named after each feed; in that format, lines that cannot be parsed by position are dropped.
    """
    if data_format not in FORMATS:
        raise ValueError(
            f"Unknown format {data_format!r}; expected one of {', '.join(FORMATS)}"
        )
    if data_format == PARQUET:
        return select_declared_columns(spark.read.parquet(path), feed.columns, path)
    if data_format == LANDED:
        lines_df = read_landed(spark, path, keep_carriage_returns=False)
        df = (
            parse_by_header(lines_df, feed)
            if by_header
            else get_well_formed_rows(parse_by_position(lines_df, feed), feed)
        )
        return df.select(*feed.names)
    staging = staging or storage.scratch_folder(spark, "import")
    import_result = import_text(TextFiles(spark, path), feed, staging, by_header)
    import_result.findings.store(staging)
    return import_result.rows.select(*map(quoted, feed.names))


def select_declared_columns(
    df: DataFrame, columns: Mapping[str, str], path: str
) -> DataFrame:
    """Validate, select and cast the declared columns. Reading Parquet with a schema would null-fill missing ones."""
    source_types = dict(df.dtypes)
    validate_column_names(columns, source_types, f"the columns declared for {path}")

    def build_cast_expr(name: str, target_type: str) -> str:
        if target_type == source_types[name]:
            return quoted(name)
        if target_type == "timestamp_ntz":
            return to_timestamp_ntz(quoted(name), source_types[name])
        return f"try_cast({quoted(name)} AS {target_type})"

    return df.selectExpr(
        *(
            f"{build_cast_expr(name, dtype)} AS {quoted(name)}"
            for name, dtype in columns.items()
        )
    )
