"""Profile datasets before and after cleaning. Each summary scans a table once and shuffles only partial aggregates."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    when,
    xxhash64,
)

from tripflow.functions.values import (
    all_of,
    fails,
    non_empty_or_null,
    finite_or_null,
    quoted,
)
from tripflow.operators.cleaning import is_clean, filter_usable_rows
from tripflow.operators.sketches import approx_quantiles_by_group
from tripflow.operators.slicing import with_month_start
from tripflow.plans import Range, Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN

_BOUNDARY_PREFIX_CHARS = 256


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union summaries that share a schema, labeling each one's rows in a leading `data_set` column."""
    labeled_dfs = (
        summary.select(lit(name).alias("data_set"), "*")
        for name, summary in summaries.items()
    )
    return reduce(DataFrame.union, labeled_dfs)


def count_rule_violations(df: DataFrame, ranges: Sequence[Range]) -> DataFrame:
    """Count each rule's violations by type, along with the rows that violate only that rule."""

    def build_metrics(rule: Range) -> dict[str, str]:
        is_number = (
            f"NOT isnan({quoted(rule.column)}) AND {quoted(rule.column)} IS NOT NULL"
        )
        passes_other_rules = is_clean([other for other in ranges if other is not rule])
        return {
            "total_rows": "count(*)",
            "not_a_number": f"count_if({fails(is_number)})",
            "too_low": f"count_if({is_number} AND NOT {rule.keeps_low})",
            "too_high": f"count_if({is_number} AND NOT {rule.keeps_high})",
            "only_failure": f"count_if({all_of([fails(rule.holds), passes_other_rules])})",
            "clean_rows": f"count_if({is_clean(ranges)})",
        }

    return _aggregate_per_column(
        df, [(rule.column, build_metrics(rule)) for rule in ranges]
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each numeric column's finite, null and non-finite values, and compute summary statistics of the finite ones.

    Columns are unpivoted first: a narrow aggregation benefits from codegen, while one with a hundred sums does not.
    """
    unpivoted_df = _unpivot_columns(df, columns).selectExpr(
        "*", f"{finite_or_null('value')} AS finite"
    )
    summaries = unpivoted_df.groupBy("place").agg(
        expr("count(finite) AS finite_rows"),
        expr("count(*) - count(value) AS null_rows"),
        expr("count(value) - count(finite) AS nonfinite_rows"),
        expr("min(finite) AS min_value"),
        expr("max(finite) AS max_value"),
        expr("avg(finite) AS mean_value"),
        expr("if(count(finite) > 1, stddev_samp(finite), NULL) AS std_dev"),
    )
    # Safe to broadcast: one summary row per column, or none if the input is empty.
    profile = (
        _build_column_name_lookup(df, columns)
        .join(broadcast(summaries), "place", "left")
        .drop("place")
    )
    return profile.fillna(0, ["finite_rows", "null_rows", "nonfinite_rows"])


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], per_mille: Sequence[int]
) -> DataFrame:
    """Estimate quantiles of each column's finite values. Columns with no finite values get null quantiles."""
    quantiles = approx_quantiles_by_group(
        _unpivot_columns(df, columns), "place", "value", per_mille, scale=1000
    )
    requested_df = _build_column_name_lookup(df, columns).withColumn(
        "point", explode(lit(list(per_mille)))
    )
    return requested_df.join(
        broadcast(quantiles), ["place", "point"], "left"
    ).selectExpr(
        "column_name",
        "point AS per_mille",
        "coalesce(rows, 0) AS finite_rows",
        "quantile AS quantile_value",
    )


def compare_levels(
    train_df: DataFrame, score_df: DataFrame, columns: Sequence[str], ranges: int = 256
) -> DataFrame:
    """Return each categorical level's row count in both datasets and its 1-based rank among the training levels.

    Each column is ranked in up to `ranges` range buckets, so no single task sorts all its values. The bucket count
    does not affect the result.
    """
    stack_args = ", ".join(
        f"'{name}', {non_empty_or_null(quoted(name))}" for name in columns
    )
    stack_sql = f"stack({len(columns)}, {stack_args}) AS (column_name, factor_level)"
    unpivoted_df = train_df.selectExpr(stack_sql, "true AS in_train").union(
        score_df.selectExpr(stack_sql, "false AS in_train")
    )
    # The branches below reuse one scan only if predicate pushdown and column pruning cannot make their plans differ.
    # So filter nulls from both keys up front, and compute `train_rows` as a difference that depends on both counts.
    non_null_df = unpivoted_df.filter(
        "column_name IS NOT NULL AND factor_level IS NOT NULL"
    )
    levels = non_null_df.groupBy("column_name", "factor_level").agg(
        expr("count(*) - count_if(NOT in_train) AS train_rows"),
        expr("count_if(NOT in_train) AS score_rows"),
    )
    in_train = col("train_rows") > 0
    bucketed_df = _assign_range_buckets(levels, levels.filter(in_train), ranges)
    bucket_sizes = bucketed_df.groupBy("column_name", "range").agg(
        count_if(in_train).alias("size")
    )
    offset = F.sum("size").over(
        Window.partitionBy("column_name").orderBy("range")
    ) - col("size")
    # Levels unseen in training are not ranked, so each gets its own window partition.
    window = Window.partitionBy(
        "column_name", "range", when(~in_train, col("factor_level"))
    )
    ranked_df = bucketed_df.withColumn(
        "within", row_number().over(window.orderBy("factor_level"))
    )
    # Safe to broadcast: one offset per column and bucket.
    ranked_df = ranked_df.join(
        broadcast(bucket_sizes.withColumn("start", offset)),
        ["column_name", "range"],
        "left",
    )
    return ranked_df.select(
        *levels.columns, when(in_train, expr("int(start + within)")).alias("train_code")
    )


def compute_monthly_drift(
    train_df: DataFrame, score_df: DataFrame, recipe: Recipe
) -> DataFrame:
    """Compute the shift of each numeric predictor's monthly mean from its training mean, in standard deviations."""
    predictors = recipe.formula.numeric
    train_metrics = [
        (c, {"train_mean": f"avg({quoted(c)})", "spread": f"stddev_samp({quoted(c)})"})
        for c in predictors
    ]
    score_metrics = [
        (c, {"score_rows": "count(*)", "score_mean": f"avg({quoted(c)})"})
        for c in predictors
    ]
    baseline = _aggregate_per_column(
        filter_usable_rows(train_df, recipe), train_metrics
    )
    monthly_stats = _aggregate_per_column(
        with_month_start(filter_usable_rows(score_df, recipe), ARRIVED_AT),
        score_metrics,
        by=[SLICE_COLUMN],
    )
    shift = "if(spread > 0 AND NOT isnan(spread), (score_mean - train_mean) / spread, NULL) AS shift"
    # Safe to broadcast: the baseline has one row per predictor.
    joined_df = monthly_stats.join(broadcast(baseline), "column_name")
    return joined_df.selectExpr(
        SLICE_COLUMN, "column_name", "score_rows", "score_mean", "train_mean", shift
    )


def _assign_range_buckets(
    levels: DataFrame, reference_levels: DataFrame, ranges: int
) -> DataFrame:
    """Add an order-preserving bucket ID, `range`, that splits each column's `reference_levels` roughly evenly.

    Boundaries are prefixes of the values with the smallest hashes, so they are few, short and stable across retries.
    """
    hash_rank = row_number().over(
        Window.partitionBy("column_name").orderBy(
            xxhash64("factor_level"), "factor_level"
        )
    )
    sampled_df = reference_levels.withColumn("lot", hash_rank).filter(
        col("lot") < ranges
    )
    boundaries = sampled_df.groupBy("column_name").agg(
        expr(
            f"sort_array(collect_list(left(factor_level, {_BOUNDARY_PREFIX_CHARS}))) AS cuts"
        )
    )
    bucketed_df = levels.join(broadcast(boundaries), "column_name", "left").withColumn(
        "range", lit(0)
    )
    # Binary search for the number of boundaries less than or equal to the value.
    for bit in reversed(range((ranges - 1).bit_length())):
        probe = f"range + {1 << bit}"
        bucketed_df = bucketed_df.withColumn(
            "range", expr(f"if(get(cuts, {probe} - 1) <= factor_level, {probe}, range)")
        )
    return bucketed_df.drop("cuts")


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per `value`, where `place` is the index of its source column in `columns`."""
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    return df.selectExpr(f"posexplode(array({values_sql})) AS (place, value)")


def _build_column_name_lookup(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    single_row_df = df.sparkSession.range(1, numPartitions=1)
    return single_row_df.select(
        posexplode(lit(list(columns))).alias("place", "column_name")
    )


def _aggregate_per_column(
    df: DataFrame,
    metrics: Sequence[tuple[str, Mapping[str, str]]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute every column's named metrics in a single aggregation, then unpivot to one row per column."""

    def build_struct_sql(column: str, aggregates: Mapping[str, str]) -> str:
        return f"struct('{column}' AS column_name, {', '.join(f'{sql} AS {n}' for n, sql in aggregates.items())})"

    structs = ", ".join(
        build_struct_sql(column, aggregates) for column, aggregates in metrics
    )
    return (
        df.groupBy(*by)
        .agg(expr(f"array({structs}) AS figures"))
        .selectExpr(*by, "inline(figures)")
    )
