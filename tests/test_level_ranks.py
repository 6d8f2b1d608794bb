import pytest

from tests.support.compare import assert_same_rows
from tripflow.operators.profiling import compare_levels


@pytest.mark.parametrize("ranges", [1, 7, 256])
def test_ranks_only_training_levels_starting_at_one_per_column(spark, ranges):
    train_df = spark.range(0, 600, 2).selectExpr(
        "format_string('%03d', id) AS cab", "'A' AS vendor"
    )
    score_df = spark.range(0, 600, 3).selectExpr(
        "format_string('%03d', id) AS cab", "'B' AS vendor"
    )
    expected = [
        (
            "cab",
            f"{cab:03d}",
            int(cab % 2 == 0),
            int(cab % 3 == 0),
            None if cab % 2 else cab // 2 + 1,
        )
        for cab in range(600)
        if cab % 2 == 0 or cab % 3 == 0
    ]
    expected += [("vendor", "A", 300, 0, 1), ("vendor", "B", 0, 200, None)]
    assert_same_rows(
        compare_levels(train_df, score_df, ["cab", "vendor"], ranges), expected
    )


def test_ranks_follow_code_point_order_across_ranges_and_long_common_prefixes(spark):
    values = [
        prefix + suffix
        for prefix in ("", "x" * 300, "\uff5e", "\U0001f695")
        for suffix in ("a", "a ", "B", "\u00e9")
    ]
    train_df = spark.createDataFrame(
        [(value, None) for value in values], "cab string, vendor string"
    )
    score_df = spark.createDataFrame([(None, "only scored")], train_df.schema)
    expected = [
        ("cab", value, 1, 0, rank) for rank, value in enumerate(sorted(values), start=1)
    ]
    expected.append(("vendor", "only scored", 0, 1, None))
    assert_same_rows(
        compare_levels(train_df, score_df, ["cab", "vendor"], ranges=9), expected
    )


def test_range_partitioned_ranking_scans_each_table_once(spark, tmp_path):
    spark.range(500).selectExpr("string(id) AS cab").write.parquet(
        str(tmp_path / "train")
    )
    spark.range(400, 900).selectExpr("string(id) AS cab").write.parquet(
        str(tmp_path / "score")
    )
    levels_df = compare_levels(
        *(spark.read.parquet(str(tmp_path / name)) for name in ("train", "score")),
        ["cab"],
    )
    assert len(levels_df.collect()) == 900
    final_plan = (
        levels_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 2
