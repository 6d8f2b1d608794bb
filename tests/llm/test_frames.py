import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support.compare import assert_same_rows
from tripflow.llm import frames
from tripflow.llm.frames import join_lookup, materialize
from tripflow.operators import skew


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_lookup_salts_hot_keys_when_too_large_to_broadcast(
    spark, monkeypatch, settings, how
):
    settings(autoBroadcastJoinThreshold=-1)
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 100)
    skewed_df = materialize(
        spark.range(3000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
        ),
        "rows",
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
