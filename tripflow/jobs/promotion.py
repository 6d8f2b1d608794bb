"""Monthly champion/challenger retraining: a candidate model is promoted only if it is no worse on held-out rows."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tripflow.functions import clock
from tripflow.jobs.monthly_cells import refresh_monthly_cells
from tripflow.models.least_squares import FIT_SCHEMA
from tripflow.models.refits import fit_on_other_months
from tripflow.models.scoring import pivot_coefficients_by_version
from tripflow.models.store import ModelStore
from tripflow.models.validation import compute_rmse_from_cells
from tripflow.plans import Recipe
from tripflow.plans.period import SLICE_COLUMN, is_in_months, month_end
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table
from tripflow.sources.manifest import Manifest, get_monthly_arrivals

_DECISION_SCHEMA = f"""{SLICE_COLUMN} date, test_rows bigint, candidate_rmse double, current_slice date, current_rmse double,
                       promoted boolean, {FIT_SCHEMA}"""


def promote_monthly(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    recipe: Recipe = TAXI_RECIPE,
    tolerance: float = 1e-9,
    now: datetime | None = None,
) -> DataFrame:
    """Evaluate each elapsed arrival month once, publish the promoted candidates, and return all promotion decisions.

    A month's candidate is fitted on all earlier months, and is promoted if its RMSE on that month's rows exceeds the
    current version's by at most `tolerance`. The first candidate is always promoted. Decisions are persisted with
    their candidates before publishing, so a retry publishes exactly the versions that were evaluated. Both RMSEs are
    computed from monthly moments cached in the model folder, so a run reads only the files of months that are new or
    have gained rows.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    now = now or clock.utc_now()
    store = ModelStore(spark, model_folder, recipe)
    decisions_path = storage.join_path(model_folder, "decisions")
    last_decided_month = (
        _read_decisions(spark, decisions_path).agg(F.max(SLICE_COLUMN)).first()[0]
    )
    if last_decided_month:
        _publish_promoted(store, decisions_path)
    manifest = Manifest(spark, data_path, recipe.imported, model_folder)
    arrivals = {
        month: stats
        for month, stats in get_monthly_arrivals(manifest).items()
        if month_end(month) <= now
    }
    pending_months = [
        month for month in arrivals if month > (last_decided_month or date.min)
    ]
    decisions = []
    if pending_months:
        moments_path = storage.join_path(model_folder, "tested_moments")
        cells_df = refresh_monthly_cells(
            spark, manifest, arrivals, moments_path, recipe, pairwise=False
        )
        current_fit_df = (
            _read_decisions(spark, decisions_path)
            .filter("promoted")
            .orderBy(desc(SLICE_COLUMN))
            .limit(1)
        )
        decisions = list(
            _decide_promotions(
                cells_df, pending_months, current_fit_df, recipe, tolerance
            )
        )
    if decisions:
        create_local_df(spark, decisions, _DECISION_SCHEMA).coalesce(1).write.parquet(
            storage.unique_subfolder(decisions_path)
        )
        _publish_promoted(store, decisions_path)
    report_columns = [
        "test_rows",
        "candidate_rmse",
        "current_slice",
        "current_rmse",
        "promoted",
    ]
    return _read_decisions(spark, decisions_path).select(
        SLICE_COLUMN, col("rows_used").alias("train_rows"), *report_columns
    )


def _decide_promotions(
    cells_df: DataFrame,
    pending_months: list[date],
    current_fit_df: DataFrame,
    recipe: Recipe,
    tolerance: float,
) -> Iterator[tuple]:
    """Yield a promotion decision for each pending month that has a candidate.

    Each candidate and the current model are evaluated on every pending month from their own month onward, which is
    cheap because few months are pending.
    """
    empty_df = create_local_df(cells_df.sparkSession, [], recipe.imported.schema)
    candidates_df = fit_on_other_months(cells_df, recipe.formula).filter(
        is_in_months(pending_months)
    )
    fits = {
        fit.pop(SLICE_COLUMN): fit
        for fit in candidates_df.union(current_fit_df.select(candidates_df.columns))
        .toArrow()
        .to_pylist()
    }
    fits_df = create_local_df(
        cells_df.sparkSession,
        [(month, *fit.values()) for month, fit in fits.items()],
        f"fit date, {FIT_SCHEMA}",
    )
    coefficients_df = pivot_coefficients_by_version(
        empty_df, fits_df.selectExpr("fit", "inline(terms)"), recipe.formula, ["fit"]
    )
    eval_grid_df = coefficients_df.selectExpr(
        "*",
        f"explode(sequence(fit, DATE '{max(pending_months)}', INTERVAL '1' MONTH)) AS {SLICE_COLUMN}",
    )
    rmse_df = compute_rmse_from_cells(
        cells_df.filter(is_in_months(pending_months)).join(eval_grid_df, SLICE_COLUMN),
        recipe.formula,
        ["fit", SLICE_COLUMN],
    )
    metrics = {
        (fit_month, test_month): (count, rmse)
        for fit_month, test_month, count, rmse in rmse_df.collect()
    }

    current_fit_month = min(set(fits) - set(pending_months), default=None)
    for month in sorted(set(fits) & set(pending_months)):
        test_rows, candidate_rmse = metrics[month, month]
        current_rmse = current_fit_month and metrics[current_fit_month, month][1]
        promoted = (
            current_fit_month is None or candidate_rmse <= current_rmse + tolerance
        )
        yield month, test_rows, candidate_rmse, current_fit_month, current_rmse, promoted, *fits[
            month
        ].values()
        current_fit_month = month if promoted else current_fit_month


def _read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return read_table(
        spark, decisions_path, _DECISION_SCHEMA, missing_ok=True, recursive=True
    )


def _publish_promoted(store: ModelStore, decisions_path: str) -> None:
    promoted_df = _read_decisions(store.spark, decisions_path).filter("promoted")
    store.publish_slices(
        promoted_df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("timestamp_ntz")),
        "month",
    )
