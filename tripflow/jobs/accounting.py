"""Validate and count every record in a source directory tree before downstream jobs depend on it."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from tripflow.operators.records import COUNT_COLUMNS
from tripflow.plans import Recipe
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df
from tripflow.sources.line_tree import TextFiles
from tripflow.sources.text_import import (
    QUARANTINE_SCHEMA,
    ValidationReport,
    import_text,
)


def account_for_tree(
    spark: SparkSession,
    source: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
    pattern: str = "*.csv",
) -> DataFrame:
    """Parse each feed's folder under `source` as prepare, train and score would, and return record counts per file.

    Columns are mapped by position for the left and right feeds and by header for joined files. Overwrites the `account`
    and `quarantine` tables in `output`. Feeds without a folder are skipped.
    """
    storage.require_paths(source=source, output=output)
    storage.require_disjoint_paths(spark, output, source)
    if not storage.exists(spark, source):
        raise FileNotFoundError(f"No delivered tree at {source}")
    count_dfs = [
        create_local_df(
            spark,
            [],
            f"file_path string, feed string, {' bigint, '.join(COUNT_COLUMNS)} bigint",
        )
    ]
    quarantine_dfs = [create_local_df(spark, [], QUARANTINE_SCHEMA)]
    with storage.scratch_scope(spark):
        for feed, by_header in (
            (recipe.left, False),
            (recipe.right, False),
            (recipe.imported, True),
        ):
            if storage.exists(spark, folder := storage.join_path(source, feed.name)):
                report = import_text(
                    TextFiles(spark, folder, pattern), feed, by_header=by_header
                ).findings
                prefixed_path = {"file_path": concat(lit(f"{feed.name}/"), "file_path")}
                count_dfs.append(
                    report.account.withColumns(prefixed_path | {"feed": lit(feed.name)})
                )
                quarantine_dfs.append(report.quarantine.withColumns(prefixed_path))
        return ValidationReport(
            *(reduce(DataFrame.unionByName, dfs) for dfs in (count_dfs, quarantine_dfs))
        ).store(output)
