"""Join a recipe's two feeds and derive calendar columns for the joined table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import clock
from tripflow.functions.values import all_of, non_empty_or_null, is_filled, quoted
from tripflow.operators.skew import SALT_COLUMN, Salting
from tripflow.plans import Feed, Recipe

# Counts rows from both feeds. Each task sorts its input, then its output by month: about 450 MB for ride-sized rows.
ROWS_PER_TASK = 1_000_000


def has_join_key(feed: Feed, key: Sequence[str]) -> str:
    """Build a SQL predicate checking that no join key column is null or empty. Rows that fail it never match."""
    return all_of(
        (
            is_filled(quoted(name))
            if feed.columns[name] == "string"
            else f"{quoted(name)} IS NOT NULL"
        )
        for name in key
    )


def measure_skew(left: DataFrame, right: DataFrame, recipe: Recipe) -> Salting:
    """Scan both feeds' join keys to determine the salting and partition count for the join."""
    left_keys = left.filter(has_join_key(recipe.left, recipe.left_key)).select(
        *recipe.left_key
    )
    right_keys = right.filter(has_join_key(recipe.right, recipe.right_key)).select(
        *recipe.right_key
    )
    return Salting.measure(left_keys, right_keys, ROWS_PER_TASK)


def match_rows(
    left: DataFrame,
    right: DataFrame,
    recipe: Recipe,
    salting: Salting | None = None,
    condition: str = "true",
) -> DataFrame:
    """Inner join the feeds on their keys, aliased as `l` and `r`. Duplicate keys fan out.

    Both feeds are fact tables, so neither gets a broadcast hint. Skew is measured first unless `salting` is provided.
    When both feeds are large, the partition count scales with the row count to keep per-task sorts bounded.
    """
    salting = salting or measure_skew(left, right, recipe)
    left = salting.left(
        left.filter(has_join_key(recipe.left, recipe.left_key)), recipe.left_key
    )
    right = salting.right(
        right.filter(has_join_key(recipe.right, recipe.right_key)), recipe.right_key
    )
    if salting.sized:
        # Force a sort-merge join: Spark estimates from file size and would broadcast a million well-compressed rows.
        right = right.hint("merge")
    key_pairs = zip([*recipe.left_key, SALT_COLUMN], [*recipe.right_key, SALT_COLUMN])
    keys_match = all_of(
        f"l.{quoted(left_col)} = r.{quoted(right_col)}"
        for left_col, right_col in key_pairs
    )
    return left.alias("l").join(
        right.alias("r"), F.expr(f"{keys_match} AND {condition}")
    )


def joined_columns(
    matched_df: DataFrame, recipe: Recipe, extra: Sequence[str] = ()
) -> DataFrame:
    """Select the recipe's columns from `match_rows`, with empty strings as null, then the `extra` expressions."""
    sources = {
        name: (f"r.{quoted(name)}", dtype)
        for name, dtype in recipe.right.columns.items()
    }
    sources |= {
        name: (f"l.{quoted(name)}", dtype)
        for name, dtype in recipe.left.columns.items()
    }
    exprs = {
        name: non_empty_or_null(expr) if dtype == "string" else expr
        for name, (expr, dtype) in sources.items()
    }
    calendar_exprs = clock.calendar_parts(
        clock.to_timestamp_ntz(*sources[recipe.time_column])
    )
    exprs |= dict(zip(recipe.calendar_columns, calendar_exprs.values()))
    return matched_df.selectExpr(
        *(f"{exprs[name]} AS {quoted(name)}" for name in recipe.joined_columns), *extra
    )


def join_feeds(
    left: DataFrame, right: DataFrame, recipe: Recipe, salting: Salting | None = None
) -> DataFrame:
    """Join the two feeds on their keys and add the hour, week and weekday, which are null for an invalid timestamp."""
    return joined_columns(match_rows(left, right, recipe, salting), recipe)


def with_calendar_columns(df: DataFrame, time_column: str, prefix: str) -> DataFrame:
    """Add the parsed timestamp, its timezone-naive epoch seconds, and its hour, ISO week and ISO weekday."""
    ts_column = f"{prefix}_ts"
    parsed_df = df.selectExpr(
        "*", f"{timestamp_sql(df, time_column)} AS {quoted(ts_column)}"
    )
    calendar_exprs = [
        f"{expr} AS {quoted(f'{prefix}_{part}')}"
        for part, expr in clock.calendar_parts(quoted(ts_column)).items()
    ]
    return parsed_df.selectExpr(
        "*",
        f"{clock.epoch_seconds(quoted(ts_column))} AS epoch_seconds",
        *calendar_exprs,
    )


def timestamp_sql(df: DataFrame, column: str) -> str:
    """Build SQL that converts a column of any supported type to a timezone-naive timestamp."""
    return clock.to_timestamp_ntz(quoted(column), dict(df.dtypes)[column])
