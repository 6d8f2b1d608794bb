"""Cache each month's moments alongside the models, so that retraining reads only the files of new months."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.cells import compute_cell_moments, to_pairwise_cells
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.operators.slicing import arrived_in, with_month_start
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN, ArrivalStats, is_in_months
from tripflow.sources import storage
from tripflow.sources.columnar import read_table, overwrite_slices
from tripflow.sources.manifest import Manifest
from tripflow.sources.run_log import CompletedSlice, RunLog


def refresh_monthly_cells(
    spark: SparkSession,
    manifest: Manifest,
    arrivals: Mapping[date, ArrivalStats],
    cache_folder: str,
    recipe: Recipe,
    pairwise: bool,
) -> DataFrame:
    """Refresh the cached cell moments for the months in `arrivals`, and return them.

    A month is recomputed when its files change, and all months are when the recipe's ranges or formula change.
    `pairwise` cells are fewer and sufficient for fitting, but computing a model's error requires full cells. Cache
    the two kinds in separate folders.
    """
    cache_path = storage.join_path(
        cache_folder, storage.fingerprint(recipe.ranges, recipe.formula)
    )
    run_log = RunLog(spark, cache_path, "sum")
    cached_state = run_log.finished()
    latest_generations = {
        stats.month: stats.generation for stats in sorted(manifest.tallies)
    }
    expected_state = {
        month: CompletedSlice(
            stats.latest, {"generation": latest_generations[month]}, sum(stats.rows)
        )
        for month, stats in arrivals.items()
    }
    stale_months = sorted(
        month
        for month in expected_state
        if cached_state.get(month) != expected_state[month]
    )
    usable_df = with_month_start(
        filter_usable_rows(
            manifest.read_months(stale_months).filter(arrived_in(stale_months)), recipe
        ),
        ARRIVED_AT,
    )
    cells_df = compute_cell_moments(usable_df, recipe.formula, [SLICE_COLUMN])
    if pairwise:
        cells_df = to_pairwise_cells(cells_df, recipe.formula, [SLICE_COLUMN])
    if stale_months:
        overwrite_slices(cells_df, cache_path, stale_months)
        run_log.record({month: expected_state[month] for month in stale_months})
    return read_table(spark, cache_path, cells_df.schema).filter(is_in_months(arrivals))
