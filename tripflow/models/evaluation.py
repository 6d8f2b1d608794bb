"""Evaluate published models on labelled rows. Error is defined as prediction minus label."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tripflow.functions import clock
from tripflow.functions.values import prevent_filter_pushdown, quoted
from tripflow.models.linear import LinearModel
from tripflow.models.scoring import (
    POSITION,
    PREDICTION,
    pivot_coefficients_by_version,
    linear_predictor,
    version_prediction_sql,
)
from tripflow.models.store import VERSION_KEY, ModelStore
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.operators.joining import timestamp_sql
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.sketches import approx_quantiles_by_group
from tripflow.plans import Recipe

ERROR_METRICS_SCHEMA = "rmse double, mae double, mean_error double"


def with_error(scored_df: DataFrame, recipe: Recipe) -> DataFrame:
    return scored_df.selectExpr(
        "*", f"{PREDICTION} - {quoted(recipe.formula.label)} AS error"
    )


def compute_prediction_errors(
    model: LinearModel, table: DataFrame, recipe: Recipe
) -> DataFrame:
    """Return the table's usable rows with `prediction` and `error` columns."""
    df = filter_usable_rows(table, recipe)
    return with_error(df.withColumn(PREDICTION, linear_predictor(df, model)), recipe)


def error_metric_columns() -> list[Column]:
    metrics = (
        "sqrt(avg(error * error)) AS rmse",
        "avg(abs(error)) AS mae",
        "avg(error) AS mean_error",
    )
    return list(map(expr, metrics))


def error_by_segment(errors_df: DataFrame, segment_cols: Sequence[str]) -> DataFrame:
    """Compute error metrics for every combination of the segment columns, where null stands for all values.

    The cube runs on sums pre-aggregated at the finest grain, so each row is aggregated once, not once per subtotal.
    """
    sums = {
        "rows": "1",
        "squared": "error * error",
        "absolute": "abs(error)",
        "signed": "error",
    }
    sums_df = errors_df.groupBy(*segment_cols).agg(
        *(expr(f"sum({sql}) AS {name}") for name, sql in sums.items())
    )
    return sums_df.cube(*segment_cols).agg(
        expr("sum(rows) AS rows"),
        expr("sqrt(sum(squared) / sum(rows)) AS rmse"),
        expr("sum(absolute) / sum(rows) AS mae"),
        expr("sum(signed) / sum(rows) AS mean_error"),
    )


def error_quantiles(
    errors_df: DataFrame, segment_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the absolute error in each segment."""
    quantiles_df = approx_quantiles_by_group(
        errors_df, segment_col, "abs(error)", percentiles, scale=100
    )
    return quantiles_df.withColumnsRenamed(
        {"point": "per_cent", "quantile": "abs_error"}
    )


def compute_calibration(
    errors_df: DataFrame, label_col: str, max_band: int
) -> DataFrame:
    """Compute the mean prediction and label per unit-width prediction band. Negative predictions go in band -1."""
    band = f"int(floor(least(greatest({PREDICTION}, -1), {int(max_band)}))) AS band"
    return errors_df.groupBy(expr(band)).agg(
        expr("count(*) AS rows"),
        expr(f"avg({PREDICTION}) AS mean_prediction"),
        expr(f"avg({quoted(label_col)}) AS mean_label"),
        expr(f"count_if({quoted(label_col)} > 0) AS positive_rows"),
    )


def find_largest_errors(errors_df: DataFrame, group_col: str, top: int) -> DataFrame:
    """Return the `top` rows by absolute error in each group, including ties, with an `error_rank` column.

    The first pass ranks each group's largest errors, keeping `top` values per group and task regardless of ties.
    The second joins back to the rows with those values, so even millions of ties are not sent to a single task.
    """
    window = f"OVER (PARTITION BY {quoted(group_col)} ORDER BY _size DESC)"
    abs_errors_df = errors_df.selectExpr("*", "abs(error) AS _size")
    ranked_df = abs_errors_df.selectExpr(
        quoted(group_col), "_size", f"row_number() {window} AS place"
    )
    top_df = (
        ranked_df.filter(f"place <= {int(top)}")
        .groupBy(group_col, "_size")
        .agg(F.min("place").alias("error_rank"))
    )
    return abs_errors_df.join(broadcast_if_small(top_df), [group_col, "_size"]).drop(
        "_size"
    )


def compare_versions(store: ModelStore, table: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each version's error on the same usable rows and its mean absolute change from the previous version.

    The table is read once regardless of the number of versions, and only one row per version and task is shuffled.
    """
    df = filter_usable_rows(table, recipe)
    predictions = [
        f"{version_prediction_sql(df, recipe.formula)} AS {PREDICTION}",
        f"if({POSITION} > 1, {version_prediction_sql(df, recipe.formula, '_preceding')}, NULL) AS _earlier",
    ]
    errors_df = with_error(
        _cross_join_versions(df, store).selectExpr("*", *predictions), recipe
    )
    mean_change = expr(f"avg(abs({PREDICTION} - _earlier)) AS mean_change")
    return errors_df.groupBy(*VERSION_KEY).agg(
        expr("count(*) AS rows"), *error_metric_columns()[:2], mean_change
    )


def error_by_model_age(
    store: ModelStore, table: DataFrame, recipe: Recipe
) -> DataFrame:
    """Measure model decay: error metrics by calendar months from a version's publication to the row's timestamp.

    Each usable row is scored with every version published as of its timestamp, and counts once per version.
    """
    df = filter_usable_rows(table, recipe).selectExpr(
        "*",
        f"{prevent_filter_pushdown(timestamp_sql(table, recipe.time_column))} AS _as_of",
    )
    age = f"{clock.month_index('_as_of')} - {clock.month_index('published_at')} AS age_months"
    joined_df = _cross_join_versions(df, store).filter("published_at <= _as_of")
    errors_df = with_error(
        joined_df.selectExpr(
            "*", age, f"{version_prediction_sql(df, recipe.formula)} AS {PREDICTION}"
        ),
        recipe,
    )
    return errors_df.groupBy("age_months").agg(
        expr("count(*) AS predictions"), *error_metric_columns()
    )


def _cross_join_versions(df: DataFrame, store: ModelStore) -> DataFrame:
    """Cross join rows with each version's coefficients and the `_preceding` ones. Aggregate the result immediately.

    Absolute error needs row-level data and cannot be derived from summary statistics. Coefficients are joined as data,
    so the query plan is the same for any number of versions. The unpartitioned window has one row per version, so its
    size is bounded by the publishing schedule.
    """
    window = "OVER (ORDER BY published_at, model_id, origin)"
    versions_df = store.versions().select(*VERSION_KEY, "published_at")
    models_df = versions_df.join(
        pivot_coefficients_by_version(df, store.terms(), store.formula), VERSION_KEY
    ).selectExpr(
        "*",
        f"row_number() {window} AS {POSITION}",
        f"coalesce(lag(_version) {window}, _version) AS _preceding",
    )
    exploded_df = df.selectExpr(
        "*", f"explode(sequence(1, {max(versions_df.count(), 1)})) AS {POSITION}"
    )
    return exploded_df.join(broadcast_if_small(models_df), POSITION)
