"""Random forest alternative to the linear model that can learn interactions such as fare by payment type."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from tripflow.models.design import Design, build_level_indexers, with_text_levels
from tripflow.models.scoring import PREDICTION
from tripflow.models.store import ModelNotFound
from tripflow.operators.cleaning import is_complete, filter_usable_rows
from tripflow.plans import Recipe
from tripflow.sources import storage

_PUBLISHED_MARKER = "published"


@dataclass(frozen=True)
class ForestSettings:
    trees: int = 10
    max_depth: int = 5
    min_rows_per_leaf: int = 10
    bins: int = 32
    feature_share: float = 0.8
    seed: int = 1


def fit_forest(
    table: DataFrame, recipe: Recipe, settings: ForestSettings = ForestSettings()
) -> PipelineModel | None:
    """Fit an MLlib random forest on the usable rows. Return None if there are no usable rows.

    Categorical predictors use categorical splits. All values unseen in training share one extra category.
    """
    formula = recipe.formula
    train_df = filter_usable_rows(table, recipe).select(*formula.columns)
    design = Design.discover(train_df, formula)
    if design.is_empty(train_df):
        return None
    indexers = build_level_indexers(design.labels)
    input_cols = [
        f"{name}_code" if name in design.labels else name for name in formula.predictors
    ]
    assembler = VectorAssembler(inputCols=input_cols, outputCol="features")
    regressor = RandomForestRegressor(
        labelCol=formula.label,
        predictionCol=PREDICTION,
        numTrees=settings.trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        maxBins=max([settings.bins, *map(len, design.labels.values())]),
        featureSubsetStrategy=str(settings.feature_share),
        seed=settings.seed,
    )
    model = regressor.fit(
        PipelineModel([*indexers, assembler]).transform(
            with_text_levels(storage.spread(train_df), formula)
        )
    )
    # Add the category for unseen values after fitting, because MLlib rejects more categories than training rows.
    return PipelineModel(
        [*(indexer.setHandleInvalid("keep") for indexer in indexers), assembler, model]
    )


def score_with_forest(df: DataFrame, model: PipelineModel, recipe: Recipe) -> DataFrame:
    """Return the rows that have all predictors, with a `prediction` column."""
    complete_df = storage.spread(df.filter(is_complete(df, recipe.formula.predictors)))
    return model.transform(with_text_levels(complete_df, recipe.formula)).select(
        *df.columns, PREDICTION
    )


def publish_forest(spark: SparkSession, model: PipelineModel, model_dir: str) -> None:
    """Save a new numbered version, writing the published marker last so a partial write is never loaded."""
    version_dir = storage.join_path(
        model_dir,
        f"{1 + max(map(int, _list_versions(spark, model_dir)), default=0):08d}",
    )
    model.save(storage.join_path(version_dir, "model"))
    storage.write_note(spark, storage.join_path(version_dir, _PUBLISHED_MARKER), "")


def load_forest(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest published version."""
    for version in reversed(_list_versions(spark, model_dir)):
        if storage.exists(
            spark, storage.join_path(model_dir, version, _PUBLISHED_MARKER)
        ):
            return PipelineModel.load(storage.join_path(model_dir, version, "model"))
    raise ModelNotFound(model_dir)


def _list_versions(spark: SparkSession, model_dir: str) -> list[str]:
    return [name for name in storage.list_folder(spark, model_dir) if name.isdigit()]
