"""Exact order statistics per group, without sorting any group."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tripflow.operators.sizing import broadcast_if_small
from tripflow.sources.storage import materialize

BINS = 4096


def kth_smallest(df: DataFrame, rank_sql: str) -> DataFrame:
    """Return each group's size and k-th smallest value as (group, n, value), given (group, value) rows.

    `rank_sql` is a SQL expression for k in terms of the group size n. Duplicates count separately, NaN sorts last, and
    rows containing nulls are dropped. Groups whose rank is not between 1 and n are omitted.

    Each iteration builds a histogram and keeps only the bin containing the target rank, until the value is resolved.
    The initial bins are logarithmic, so outliers do not force all other values into one bin. Only counts are shuffled,
    and each iteration reads about 0.1% of the previous one's rows, so heavily skewed groups add no extra cost.
    """
    log_bin = (
        f"coalesce(signum(value) * (rint({BINS // 4} * log2(abs(value))) + 1e9), 0)"
    )
    candidates, results = (
        df.dropna().selectExpr("group", "value", f"{log_bin} AS bin"),
        [],
    )
    while True:
        group_columns = [name for name in candidates.columns if name != "value"]
        bins = candidates.groupBy(group_columns).agg(
            count("*"), F.min("value"), F.max("value")
        )
        bins = bins.toDF(*group_columns, "size", "low", "high")
        if not results:
            bins = bins.selectExpr(
                "*", "sum(size) OVER (PARTITION BY group) AS n"
            ).withColumn("rank", expr(rank_sql))
        rank_in_bin = expr(
            "rank + size - sum(size) OVER (PARTITION BY group ORDER BY low)"
        )
        target_bins = materialize(
            bins.withColumn("rank", rank_in_bin).filter("rank BETWEEN 1 AND size")
        )
        is_resolved = "(low = high OR rank IN (1, size))"
        results.append(
            target_bins.filter(is_resolved).selectExpr(
                "group", "n", "if(rank = 1, low, high) AS value"
            )
        )
        unresolved_bins = target_bins.filter(f"NOT {is_resolved}")
        if unresolved_bins.isEmpty():
            return reduce(DataFrame.union, results)
        remaining_df = candidates.drop("n", "rank").join(
            broadcast_if_small(unresolved_bins), ["group", "bin"]
        )
        refined_bin = f"rint((value - low) / (high - low) * {BINS}) AS bin"
        candidates = materialize(
            remaining_df.selectExpr("group", "value", refined_bin, "n", "rank")
        )
