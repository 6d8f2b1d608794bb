"""Layout of a taxi data folder, where each `<name>.parquet` file or folder is one Parquet table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.store import ModelStore
from tripflow.plans.taxi import FARES, RIDES_FEED, TAXI_RECIPE, TRIPS
from tripflow.sources import storage
from tripflow.sources.columnar import read_table
from tripflow.sources.line_tree import LINES_SCHEMA


@dataclass(frozen=True)
class DataFolder:
    """Reader for a data folder, which is also a model store with versions in `tip_models` and `tip_model_terms`."""

    spark: SparkSession
    root: str

    def path(self, table_name: str) -> str:
        return storage.join_path(self.root, f"{table_name}.parquet")

    @property
    def trips(self) -> DataFrame:
        """Raw trip records from the taxi meters."""
        return read_table(self.spark, self.path("trips"), TRIPS.delivered_schema)

    @property
    def fares(self) -> DataFrame:
        """Payment records, delivered separately from their trips."""
        return read_table(self.spark, self.path("fares"), FARES.delivered_schema)

    @property
    def train_rides(self) -> DataFrame:
        """Joined rides for training, before cleaning."""
        return read_table(
            self.spark, self.path("train_rides"), RIDES_FEED.delivered_schema
        )

    @property
    def score_rides(self) -> DataFrame:
        """Joined rides for scoring, separate from the training set."""
        return read_table(
            self.spark, self.path("score_rides"), RIDES_FEED.delivered_schema
        )

    @property
    def csv_lines(self) -> DataFrame:
        """Raw CSV lines from the `trips`, `fares` and `joined` landing folders."""
        return read_table(self.spark, self.path("csv_lines"), LINES_SCHEMA)

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, self.root, TAXI_RECIPE)
