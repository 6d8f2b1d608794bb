"""Out-of-sample model evaluation: backtesting, cross-validation and ridge tuning.

None of these functions rescans the data per candidate model. Monthly moments stay on the executors; only coefficients
and error metrics are collected to the driver.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripflow.models.cells import compute_cell_moments, collect_cells
from tripflow.models.evaluation import (
    ERROR_METRICS_SCHEMA,
    error_metric_columns,
    with_error,
)
from tripflow.models.least_squares import (
    CELL_ROWS,
    VARIANCE_TOLERANCE,
    level_columns,
    mean_columns,
    product_columns,
)
from tripflow.models.linear import row_to_model, fits_to_models
from tripflow.models.normal_equations import solve_ridge
from tripflow.models.refits import fit_on_other_months
from tripflow.models.scoring import (
    POSITION,
    PREDICTION,
    ModelBank,
    pivot_coefficients_by_version,
)
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.operators.slicing import arrived_in, case_by_month, with_month_start
from tripflow.plans import Formula, Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN
from tripflow.sources.columnar import create_local_df
from tripflow.sources.storage import materialize


def backtest_by_month(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Evaluate each arrival month with a model trained on all rows that arrived before that month.

    The first pass fits all models. A second pass is needed because absolute error cannot be derived from moments.
    """
    usable_df, cells_df = compute_cells_by_arrival_month(df, recipe)
    fits = fit_on_other_months(cells_df, recipe.formula).toArrow().to_pylist()
    if not fits:
        schema = f"{SLICE_COLUMN} date, train_rows bigint, test_rows bigint, {ERROR_METRICS_SCHEMA}"
        return create_local_df(df.sparkSession, [], schema)
    months = [fit[SLICE_COLUMN] for fit in fits]
    bank = ModelBank([row_to_model(fit, recipe.formula) for fit in fits])
    position = case_by_month({month: str(index) for index, month in enumerate(months)})
    usable_df = bank.prepare(usable_df.filter(arrived_in(months))).withColumn(
        POSITION, expr(position)
    )
    errors_df = with_error(
        usable_df.selectExpr("*", f"{bank.value()} AS {PREDICTION}"), recipe
    )
    metrics_df = errors_df.groupBy(SLICE_COLUMN).agg(
        expr("count(*) AS test_rows"), *error_metric_columns()
    )
    train_rows = case_by_month(
        {fit[SLICE_COLUMN]: f"{fit['rows_used']}L" for fit in fits}
    )
    return metrics_df.selectExpr(
        SLICE_COLUMN,
        f"{train_rows} AS train_rows",
        "test_rows",
        "rmse",
        "mae",
        "mean_error",
    )


def cross_validate_by_month(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Run leave-one-month-out cross-validation by arrival month. A single pass computes the moments for all folds."""
    usable_df, cells_df = compute_cells_by_arrival_month(df, recipe)
    fold_key = [SLICE_COLUMN, "train_rows", "train_rmse"]
    fits = fit_on_other_months(cells_df, recipe.formula, later_too=True).toDF(
        *fold_key, "terms"
    )
    coefficients = pivot_coefficients_by_version(
        usable_df, fits.selectExpr(*fold_key, "inline(terms)"), recipe.formula, fold_key
    )
    metrics_df = compute_rmse_from_cells(
        cells_df.join(coefficients, SLICE_COLUMN), recipe.formula, fold_key
    )
    return metrics_df.selectExpr(
        SLICE_COLUMN,
        "train_rows",
        "rows AS test_rows",
        "train_rmse",
        "rmse AS test_rmse",
    )


def compute_rmse_from_cells(
    cells_df: DataFrame, formula: Formula, by: Sequence[str]
) -> DataFrame:
    """Compute `rows` and `rmse` per group from cells joined to the output of `pivot_coefficients_by_version`.

    Within a cell the prediction is linear in the numeric predictors, so the squared error can be derived from the
    cell's moments. Residual scatter within floating-point tolerance is treated as zero.
    """
    weights = [
        *(f"_version.slope_{index}" for index in range(len(formula.numeric))),
        "-1D",
    ]
    bias = [
        "_version.intercept",
        *(f"{weight} * {mean}" for weight, mean in zip(weights, mean_columns(formula))),
    ]
    for index, level in enumerate(level_columns(formula)):
        bias.append(f"coalesce(try_element_at(_version.effects_{index}, {level}), 0)")
    products = product_columns(formula).items()
    scatter = (
        f"{1 + (i != j)} * {weights[i]} * {weights[j]} * {name}"
        for name, (i, j) in products
    )
    spread = (
        f"abs({weights[i]}) * sqrt({name})" for name, (i, j) in products if i == j
    )
    sums = {"bias": bias, "scatter": scatter, "spread": spread}
    sums_df = cells_df.selectExpr(
        *by,
        CELL_ROWS,
        *(f"{' + '.join(terms)} AS {name}" for name, terms in sums.items()),
    )
    sse = f"if(scatter > {VARIANCE_TOLERANCE}D * spread * spread, scatter, 0) + {CELL_ROWS} * bias * bias"
    count = f"sum({CELL_ROWS})"
    return sums_df.groupBy(*by).agg(
        expr(f"bigint({count}) AS rows"), expr(f"sqrt(sum({sse}) / {count}) AS rmse")
    )


def tune_ridge(
    train_df: DataFrame, test_df: DataFrame, recipe: Recipe, exponents: Sequence[int]
) -> DataFrame:
    """Fit a ridge model for each penalty `10 ** exponent` and flag the one with the lowest test RMSE.

    The penalty applies to the coefficients of standardised terms, excluding the intercept. Ties go to the stronger
    penalty. Any number of high-cardinality predictors is supported.
    """
    formula = recipe.formula
    spark = train_df.sparkSession
    schema = "penalty_exponent int, train_rmse double, test_rmse double, best boolean"
    cells = collect_cells(
        compute_cell_moments(filter_usable_rows(train_df, recipe), formula), formula
    )
    if not cells.num_rows:
        return create_local_df(spark, [], schema)
    fits = solve_ridge(cells, formula, [10.0**exponent for exponent in exponents])
    bank = ModelBank(fits_to_models(fits, formula))
    holdout_df = bank.each_row_per_model(filter_usable_rows(test_df, recipe))
    errors_df = with_error(
        holdout_df.selectExpr("*", f"{bank.value()} AS {PREDICTION}"), recipe
    )
    metrics = (
        errors_df.groupBy(POSITION)
        .agg(*error_metric_columns())
        .select(POSITION, "rmse")
        .collect()
    )
    test_rmse = [rmse for _, rmse in sorted(metrics)]
    if not test_rmse:
        return create_local_df(spark, [], schema)
    best = min(zip(test_rmse, exponents), key=lambda result: (result[0], -result[1]))[1]
    return create_local_df(
        spark,
        [(*fit, fit[0] == best) for fit in zip(exponents, fits.rmse, test_rmse)],
        schema,
    )


def compute_cells_by_arrival_month(
    df: DataFrame, recipe: Recipe
) -> tuple[DataFrame, DataFrame]:
    """Return the usable rows with their arrival month, and the monthly cells materialized on shared storage."""
    usable_df = with_month_start(filter_usable_rows(df, recipe), ARRIVED_AT)
    return usable_df, materialize(
        compute_cell_moments(usable_df, recipe.formula, [SLICE_COLUMN])
    )
