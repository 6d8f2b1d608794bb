"""Prediction intervals with a target coverage, computed by split conformal prediction."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, nullif

from tripflow.functions.values import quoted
from tripflow.jobs.score import predict_clean_rows
from tripflow.models.evaluation import compute_prediction_errors
from tripflow.models.scoring import PREDICTION
from tripflow.models.store import ModelStore
from tripflow.operators.order_statistics import kth_smallest
from tripflow.operators.sizing import broadcast_if_small
from tripflow.plans import Recipe
from tripflow.plans.feed import validate_column_names
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import overwrite_table
from tripflow.sources.formats import PARQUET, read_feed

_ALL_SEGMENTS = ""


def predict_with_ranges(
    spark: SparkSession,
    held_out_path: str,
    score_path: str,
    model_folder: str,
    output: str,
    segment: str = "payment_type",
    coverage: float = 0.9,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = PARQUET,
) -> DataFrame:
    """Overwrite `output` with each clean row's key, segment, prediction, bounds and `held_out_rows`, and return it.

    The held-out rows must be labelled and must not be in the current model's training data. Given n absolute errors,
    the interval's half-width is the error of rank ceil((n + 1) * coverage). A row uses its own segment's errors if
    there are enough for that rank, and otherwise falls back to all errors. The bounds are null if the prediction is
    null or there are too few errors.
    """
    storage.require_paths(
        held_out_path=held_out_path,
        score_path=score_path,
        model_folder=model_folder,
        output=output,
    )
    storage.require_disjoint_paths(
        spark, output, held_out_path, score_path, model_folder
    )
    validate_column_names([segment], recipe.joined_columns, "segment")
    if not 0 < coverage < 1:
        raise ValueError(f"The coverage must lie between 0 and 1, not {coverage}")
    model = ModelStore(spark, model_folder, recipe).current()
    quantile = Fraction(coverage).limit_denominator(10_000)
    held_out_df = read_feed(
        spark, held_out_path, recipe.imported, data_format, by_header=True
    )
    input_df = read_feed(
        spark, score_path, recipe.imported, data_format, by_header=True
    )

    segment_key = nullif(col(quoted(segment)).cast("string"), lit(_ALL_SEGMENTS))
    group_key = explode(array(segment_key, lit(_ALL_SEGMENTS)))
    errors_df = compute_prediction_errors(model, held_out_df, recipe).select(
        group_key.alias("group"), F.abs("error").alias("value")
    )
    margins_df = kth_smallest(
        errors_df,
        f"((n + 1) * {quantile.numerator} + {quantile.denominator - 1}) div {quantile.denominator}",
    )
    is_overall = col("group") == _ALL_SEGMENTS
    _, overall_count, overall_margin = margins_df.filter(is_overall).first() or (
        None,
        errors_df.filter(is_overall).count(),
        None,
    )

    scored_df = predict_clean_rows(
        input_df, model, recipe, keep=[segment] * (segment not in recipe.left_key)
    )
    margins_df = broadcast_if_small(margins_df.toDF("_segment", "_errors", "_margin"))
    margin = coalesce("_margin", lit(overall_margin).cast("double"))
    intervals_df = scored_df.join(
        margins_df, segment_key == col("_segment"), "left"
    ).select(
        *map(quoted, scored_df.columns),
        (col(PREDICTION) - margin).alias("lower_bound"),
        (col(PREDICTION) + margin).alias("upper_bound"),
        coalesce("_errors", lit(overall_count)).alias("held_out_rows"),
    )
    return overwrite_table(intervals_df, output)
