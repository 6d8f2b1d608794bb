"""Shared Spark session and test data directories."""

import os
import tempfile
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession

from tests.support.awkward import write_awkward_folder, write_empty_folder

DATA_SETS = os.environ.get("TEST_DATA_SETS", "sf0.01,awkward,empty").split(",")


@cache
def local_session() -> SparkSession:
    """Return a local session tuned for many small queries, with one retry per task to mimic a cluster.

    The time zone deliberately observes daylight saving time: results must not depend on it.
    """
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@cache
def data_folder(name: str) -> str:
    """Return a dataset's path. `awkward` and `empty` are generated; other names resolve under TEST_DATA_DIR."""
    builders = {"awkward": write_awkward_folder, "empty": write_empty_folder}
    if name not in builders:
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)
    data_dir = tempfile.mkdtemp(prefix=f"tripflow-{name}-")
    builders[name](Path(data_dir))
    return data_dir
