"""Training and scoring per arrival month. The two jobs run independently and share only the model folder."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripflow.jobs.monthly_cells import refresh_monthly_cells
from tripflow.models.least_squares import CELL_ROWS
from tripflow.models.refits import solve_expanding_window_cells
from tripflow.models.scoring import (
    PREDICTION,
    score_by_version,
    get_versions_at_month_end,
)
from tripflow.models.store import VERSION_KEY, VERSION_SCHEMA, ModelStore
from tripflow.operators.cleaning import filter_clean_rows
from tripflow.operators.sizing import broadcast_if_small
from tripflow.operators.slicing import (
    arrived_in,
    case_by_month,
    find_pending_months,
    split_into_passes,
    accumulate_arrivals,
    with_month_start,
)
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import (
    UNBOUNDED_PERIOD,
    SLICE_COLUMN,
    Period,
    is_in_months,
    month_start,
)
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table, overwrite_slices
from tripflow.sources.formats import CSV, PARQUET
from tripflow.sources.manifest import Manifest, get_monthly_arrivals
from tripflow.sources.run_log import RunLog
from tripflow.sources.text_intake import TextIntake, resolve_input_table


def train_monthly(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    data_format: str = PARQUET,
) -> DataFrame:
    """Publish one model version per arrival month, fitted on all rows up to month end, and return the stored fits.

    Completed months are not republished. Each month's moments are cached in the model folder, so a run reads only the
    files of new months, however long the history is. With `csv`, a row's arrival time is its file's modification time.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    table_path = resolve_input_table(
        spark, data_path, recipe.imported, data_format, model_folder
    )
    manifest = Manifest(spark, table_path, recipe.imported, model_folder)
    store = ModelStore(spark, model_folder, recipe)
    run_log = RunLog(spark, model_folder, "train")
    arrivals = get_monthly_arrivals(manifest)
    cumulative_arrivals = accumulate_arrivals(arrivals)
    pending_months = find_pending_months(
        cumulative_arrivals, run_log.coverage(arrivals=cumulative_arrivals), period
    )
    if pending_months:
        training_arrivals = {
            month: stats
            for month, stats in arrivals.items()
            if month <= pending_months[-1]
        }
        moments_path = storage.join_path(model_folder, "monthly_moments")
        cells_df = refresh_monthly_cells(
            spark, manifest, training_arrivals, moments_path, recipe, pairwise=True
        )
        # Add an empty cell per month so that months without usable rows also get a model version.
        empty_cells_df = create_local_df(
            spark,
            [(month, 0.0) for month in pending_months],
            f"{SLICE_COLUMN} date, {CELL_ROWS} double",
        )
        cells_df = cells_df.unionByName(empty_cells_df, allowMissingColumns=True)
        fits_df = solve_expanding_window_cells(
            cells_df.withColumn(SLICE_COLUMN, col(SLICE_COLUMN).cast("timestamp_ntz")),
            recipe.formula,
            "month",
        )
        store.publish_slices(
            fits_df.filter(
                f"rows_used > 0 AND {is_in_months(pending_months, f'date({SLICE_COLUMN})')}"
            ),
            "month",
        )
        run_log.record_months(pending_months, cumulative_arrivals)
    return store.slice_fits()


def score_monthly(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    period: Period = UNBOUNDED_PERIOD,
    recipe: Recipe = TAXI_RECIPE,
    rerun: bool = False,
    months_per_pass: int | None = None,
    own_month: bool = False,
    data_format: str = PARQUET,
) -> DataFrame:
    """Score each arrival month's clean rows with the model version as of month end, and return the full output table.

    `output` is partitioned by month. Months before the first version are not scored and remain pending. Completed
    months are skipped unless `rerun` is set, which overwrites only the months in `period`. Set `own_month` when
    scoring runs after training: it uses the version fitted on the month itself, which is timestamped at month end.
    With `csv`, a row's arrival time is its file's modification time, and the output includes its `file_path`.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)
    storage.require_disjoint_paths(spark, output, data_path)
    passthrough_columns = {"file_path": "string"} if data_format == CSV else {}
    feed = replace(
        recipe.imported, columns=recipe.imported.columns | passthrough_columns
    )
    manifest = Manifest(
        spark,
        resolve_input_table(spark, data_path, recipe.imported, data_format, output),
        feed,
        output,
    )
    store = ModelStore(spark, model_folder, recipe)
    run_log = RunLog(spark, output, "score")
    arrivals = get_monthly_arrivals(manifest)
    pending_months = find_pending_months(
        arrivals, {} if rerun else run_log.coverage(arrivals=arrivals), period
    )
    versions = get_versions_at_month_end(store.timeline(), pending_months, own_month)
    columns = [*VERSION_KEY, *passthrough_columns, *recipe.left_key, PREDICTION]
    for months in split_into_passes(list(versions), months_per_pass):
        clean_df = with_month_start(
            filter_clean_rows(
                manifest.read_months(months).filter(arrived_in(months)), recipe.ranges
            ),
            ARRIVED_AT,
        )
        origin_expr = case_by_month(
            {month: f"'{versions[month].origin}'" for month in months}
        )
        model_id_expr = case_by_month(
            {month: f"{versions[month].model_id}L" for month in months}
        )
        clean_df = clean_df.selectExpr(
            "*", f"{origin_expr} AS origin", f"{model_id_expr} AS model_id"
        )
        scored_df = score_by_version(clean_df, store.terms(), recipe.formula)
        # Sort by key: once cardinality is too high for Parquet dictionary encoding, only adjacent repeats compress.
        counts = overwrite_slices(
            scored_df, output, months, columns, order=recipe.left_key
        )
        run_log.record_months(months, arrivals, counts=counts)
    schema = f"{VERSION_SCHEMA}, file_path string, {recipe.key_schema}, {PREDICTION} double, {SLICE_COLUMN} date"
    return read_table(spark, output, schema, missing_ok=True).select(
        SLICE_COLUMN, *columns
    )


def score_and_retrain_monthly(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    output: str,
    recipe: Recipe = TAXI_RECIPE,
) -> DataFrame:
    """Run both monthly jobs on a folder of joined CSV files: score each month, then retrain on it.

    Files are assigned to months by modification time. Each month is scored with the last version published before it
    ended, which was trained on all earlier months but not the month itself. Every file is parsed once, for both jobs,
    into `output/_intake`, which also holds the `account` and `quarantine` tables. Returns all stored predictions, each
    with the `rows_used` of its model.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder, output=output)
    table_path = resolve_input_table(spark, data_path, recipe.imported, CSV, output)
    if last_arrival := TextIntake.within(spark, output).last_arrival():
        train_monthly(
            spark,
            table_path,
            model_folder,
            Period(end=month_start(last_arrival)),
            recipe,
        )
    scored_df = score_monthly(
        spark, data_path, model_folder, output, recipe=recipe, data_format=CSV
    )
    train_monthly(spark, table_path, model_folder, recipe=recipe)
    return with_rows_used(scored_df, ModelStore(spark, model_folder, recipe))


def with_rows_used(scored_df: DataFrame, store: ModelStore) -> DataFrame:
    """Replace each prediction's model version columns with that model's training row count, `rows_used`."""
    row_counts_df = broadcast_if_small(
        store.versions().select(*VERSION_KEY, "rows_used")
    )
    return scored_df.join(row_counts_df, VERSION_KEY).select(
        *scored_df.drop(*VERSION_KEY, PREDICTION).columns, "rows_used", PREDICTION
    )
