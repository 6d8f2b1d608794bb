"""Approximate aggregations using mergeable sketches, for cases where exact results need a full sort or shuffle.

Each task produces a sketch of a few hundred kilobytes per group. With a million tasks that would overload a single
reducer, so sketches are merged in two stages: first within buckets of tasks, then across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_estimate, hll_union_agg

from tripflow.functions.values import all_of, double_array, is_filled, is_finite, quoted

# Keeps the quantile rank error within 0.02% at 99% confidence.
QUANTILE_SKETCH_SIZE = 16_000
# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

_TASK_BUCKET_SQL = "spark_partition_id() % 256 AS task_bucket"


def approx_quantiles_by_group(
    df: DataFrame, group_column: str, value_sql: str, points: Sequence[int], scale: int
) -> DataFrame:
    """Estimate quantiles of a SQL expression's finite values per group, without interpolating between values.

    `points` are in units of 1/`scale`. Returns the group column, `point`, `rows` (an exact count) and `quantile`.
    """
    finite_df = df.selectExpr(
        quoted(group_column), f"double({value_sql}) AS value"
    ).filter(is_finite("value"))
    partial_aggs = (
        finite_df.selectExpr("*", _TASK_BUCKET_SQL)
        .groupBy(group_column, "task_bucket")
        .agg(
            expr("count(*) AS rows"),
            expr(f"kll_sketch_agg_double(value, {QUANTILE_SKETCH_SIZE}) AS sketch"),
        )
    )
    sketch_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    quantiles_sql = f"kll_sketch_get_quantile_double({sketch_sql}, {double_array(point / scale for point in points)}) AS found"
    merged_df = partial_aggs.groupBy(group_column).agg(
        expr("sum(rows) AS rows"), expr(quantiles_sql)
    )
    exploded_df = merged_df.selectExpr(
        "*", f"posexplode(array({', '.join(map(str, points))})) AS (position, point)"
    )
    return exploded_df.selectExpr(
        quoted(group_column), "point", "rows", "found[position] AS quantile"
    )


def approx_distinct_by_group(
    df: DataFrame, group_column: str, metrics: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the exact `rows` count and approximate distinct counts per group, plus a grand total (null group).

    `metrics` maps each output column to the string columns whose distinct combinations it counts. Combinations with a
    null or empty value are excluded. The grand total merges the group sketches, so values are not double-counted.
    """

    def build_sketch_sql(columns: Sequence[str]) -> str:
        quoted_columns = list(map(quoted, columns))
        hash_sql = f"if({all_of(map(is_filled, quoted_columns))}, xxhash64({', '.join(quoted_columns)}), NULL)"
        return f"hll_sketch_agg({hash_sql}, {DISTINCT_SKETCH_BITS})"

    required_columns = dict.fromkeys(
        [group_column, *(name for columns in metrics.values() for name in columns)]
    )
    partial_aggs = df.selectExpr(
        *map(quoted, required_columns), _TASK_BUCKET_SQL
    ).groupBy(group_column, "task_bucket")
    partial_aggs = partial_aggs.agg(
        expr("count(*) AS rows"),
        *(expr(build_sketch_sql(metrics[name])).alias(name) for name in metrics),
    )
    merge_exprs = [
        expr("coalesce(sum(rows), 0) AS rows"),
        *(hll_union_agg(name).alias(name) for name in metrics),
    ]
    merged_df = partial_aggs.groupBy(group_column).agg(*merge_exprs)
    rollup_df = merged_df.unionByName(
        merged_df.agg(*merge_exprs), allowMissingColumns=True
    )
    return rollup_df.select(
        group_column,
        "rows",
        *(hll_sketch_estimate(name).alias(name) for name in metrics),
    )
