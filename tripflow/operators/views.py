"""Ad hoc SQL over temporary views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession, statement: str, views: Mapping[str, DataFrame]
) -> DataFrame:
    """Register each DataFrame as a temporary view and run the statement. The views remain for later statements."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
