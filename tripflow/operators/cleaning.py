"""Data cleaning: range validation, type casting and dropping unused columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, expr, when

from tripflow.functions.values import all_of, fails, is_present, quoted
from tripflow.plans import Feed, Range, Recipe
from tripflow.plans.feed import validate_column_names

CATEGORICAL_METADATA = {"categorical": True}


def is_clean(ranges: Sequence[Range]) -> str:
    """Return a SQL predicate for rows that pass every range rule."""
    return all_of(rule.holds for rule in ranges)


def is_complete(df: DataFrame, columns: Sequence[str]) -> str:
    """Return a SQL predicate for rows where none of `columns` is null, an empty string, NaN or infinite."""
    dtypes = dict(df.dtypes)
    validate_column_names(columns, dtypes, "the model's columns")
    return all_of(is_present(quoted(name), dtypes[name]) for name in columns)


def is_usable(df: DataFrame, recipe: Recipe) -> str:
    """Return a SQL predicate for rows usable in training: clean, with the label and all predictors present."""
    return all_of([is_clean(recipe.ranges), is_complete(df, recipe.formula.columns)])


def filter_clean_rows(df: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    return df.filter(is_clean(ranges))


def filter_usable_rows(df: DataFrame, recipe: Recipe) -> DataFrame:
    return df.filter(is_usable(df, recipe))


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the given columns, raising an error if any does not exist."""
    validate_column_names(columns, df.columns, "the columns to drop")
    return df.drop(*columns)


def clean_table(df: DataFrame, recipe: Recipe, keep: Sequence[str] = ()) -> DataFrame:
    """Filter to clean rows and remove the recipe's dropped columns, except those in `keep`."""
    return drop_columns(
        filter_clean_rows(df, recipe.ranges),
        [name for name in recipe.dropped if name not in keep],
    )


def get_rejected_rows(df: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Return exactly the rows that `filter_clean_rows` drops, listing the failing columns in `failed_rules`."""
    failed_columns = [when(expr(fails(rule.holds)), rule.column) for rule in ranges]
    return df.filter(fails(is_clean(ranges))).withColumn(
        "failed_rules", concat_ws(",", *failed_columns)
    )


def cast_to_feed_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast the feed's columns to their declared types and tag categorical ones with metadata that Parquet preserves."""
    typed_df = df.selectExpr(
        *(
            f"try_cast({quoted(c)} AS {dtype}) AS {quoted(c)}"
            for c, dtype in feed.columns.items()
        )
    )
    for name in feed.categorical:
        typed_df = typed_df.withMetadata(name, CATEGORICAL_METADATA)
    return typed_df
