"""Logistic regression for the probability that the label is positive."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

from tripflow.functions.values import quoted
from tripflow.models.design import Design, build_level_indexers, with_text_levels
from tripflow.models.linear import LinearModel, Term
from tripflow.models.scoring import predict
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Recipe
from tripflow.sources.storage import spread


def fit_logistic(
    table: DataFrame, recipe: Recipe, reg_param: float = 3e-3, max_iterations: int = 20
) -> LinearModel | None:
    """Fit a linear model of the log odds on the usable rows with MLlib. Return None if there are no usable rows.

    The small ridge penalty keeps coefficients finite when a level is never, or always, positive. Features
    are sparse, so the cost per row does not grow with the number of levels.
    """
    usable_df = filter_usable_rows(table, recipe)
    design = Design.discover(usable_df, recipe.formula)
    if design.is_empty(usable_df):
        return None
    train_df = _encode_features(
        spread(usable_df.select(*recipe.formula.columns)), design
    )
    model = LogisticRegression(
        family="binomial", regParam=reg_param, maxIter=max_iterations, tol=1e-5
    ).fit(train_df)
    terms = (
        Term(*term, float(estimate))
        for term, estimate in zip(design.terms, model.coefficients.toArray())
    )
    return LinearModel(
        recipe.formula, (Term(None, None, model.intercept), *design.baselines(), *terms)
    )


def predict_probability(df: DataFrame, log_odds_model: LinearModel) -> Column:
    """Return the predicted probability, from 0 to 1. Unseen levels are treated as the predictor's baseline."""
    return 1 / (1 + exp(-predict(df, log_odds_model)))


def _encode_features(df: DataFrame, design: Design) -> DataFrame:
    """Build `features`, in design term order, and `label`. Baselines are indexed last so the encoder drops them."""
    formula = design.formula
    labels = {
        factor: [*levels[1:], levels[0]]
        for factor, levels in design.labels.items()
        if len(levels) > 1
    }
    df = with_text_levels(df, formula)
    for name, indexer in zip(labels, build_level_indexers(labels)):
        df = indexer.transform(df)
        df = (
            OneHotEncoder(inputCol=f"{name}_code", outputCol=f"{name}_hot")
            .fit(df)
            .transform(df)
        )
    input_cols = [
        f"{name}_hot" if name in labels else name
        for name in formula.predictors
        if name in (*labels, *formula.numeric)
    ]
    df = VectorAssembler(inputCols=input_cols, outputCol="_features").transform(df)
    return df.selectExpr(
        "_features AS features", f"double({quoted(formula.label)} > 0) AS label"
    )
