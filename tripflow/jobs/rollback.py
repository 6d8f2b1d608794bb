"""Monitor the current model's daily error and roll back to the previous version when it degrades."""

from collections.abc import Iterator
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.functions import clock
from tripflow.models.cells import compute_cell_moments
from tripflow.models.scoring import pivot_coefficients_by_version
from tripflow.models.store import VERSION_KEY, VERSION_SCHEMA, ModelStore, ModelVersion
from tripflow.models.validation import compute_rmse_from_cells
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Recipe
from tripflow.plans.feed import ARRIVED_AT
from tripflow.plans.period import SLICE_COLUMN
from tripflow.plans.taxi import TAXI_RECIPE
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table
from tripflow.sources.manifest import Manifest

_DECISION_SCHEMA = """arrival_day date, origin string, model_id bigint, fallback_origin string, fallback_id bigint,
                      rows bigint, rmse double, fallback_rmse double, rolled_back boolean"""
_ROUNDING_TOLERANCE = 1e-9


def roll_back_bad_versions(
    spark: SparkSession,
    data_path: str,
    model_folder: str,
    window_days: int = 30,
    min_rows: int = 30,
    max_ratio: float = 1.03,
    recipe: Recipe = TAXI_RECIPE,
    now: datetime | None = None,
) -> DataFrame:
    """Make one rollback decision per completed day with usable rows, and return all decisions.

    A day's model is the latest active version published by the end of that day; the fallback is the previous one.
    Both are evaluated on the rows that arrived in the last `window_days`. Given at least `min_rows` rows, a model whose
    RMSE exceeds `max_ratio` times the fallback's is permanently withdrawn. Versions published later still become current.

    Decisions are logged before any version is withdrawn, and each run starts by replaying the log. The input is scanned
    once and aggregated into daily moments. Files older than the first undecided day's window are skipped.
    """
    storage.require_paths(data_path=data_path, model_folder=model_folder)
    if window_days < 1:
        raise ValueError(f"The window must cover at least one day, not {window_days}")
    store = ModelStore(spark, model_folder, recipe)
    log_path = storage.join_path(model_folder, "rollback_decisions")
    last_decided_day = _apply_rollbacks(store, log_path)

    window_start = (
        f"date_sub(DATE '{last_decided_day}', {window_days - 2})"
        if last_decided_day
        else f"DATE '{date.min}'"
    )
    manifest = Manifest(spark, data_path, recipe.imported, model_folder)
    df = filter_usable_rows(
        manifest.read(
            manifest.files(f"{clock.to_date('last_arrival')} >= {window_start}")
        ),
        recipe,
    )
    df = df.withColumn(SLICE_COLUMN, expr(clock.to_date(ARRIVED_AT)))
    df = df.filter(
        f"{SLICE_COLUMN} >= {window_start} AND {SLICE_COLUMN} < DATE '{(now or clock.utc_now()).date()}'"
    )
    cells_df = storage.materialize(
        compute_cell_moments(df, recipe.formula, [SLICE_COLUMN])
    )
    days = sorted(
        day
        for (day,) in cells_df.select(SLICE_COLUMN).distinct().collect()
        if not last_decided_day or day > last_decided_day
    )

    rmse_cache = _WindowRmseCache(
        cells_df,
        pivot_coefficients_by_version(df, store.terms(), recipe.formula),
        recipe,
        window_days,
    )
    if decisions := list(
        _decide_rollbacks(days, store.timeline(), rmse_cache, min_rows, max_ratio)
    ):
        create_local_df(spark, decisions, _DECISION_SCHEMA).coalesce(1).write.parquet(
            storage.unique_subfolder(log_path)
        )
        _apply_rollbacks(store, log_path)
    return _read_decisions(spark, log_path).withColumn(
        "current_after", expr("if(rolled_back, fallback_id, model_id)")
    )


class _WindowRmseCache:
    """Cache of the row count and RMSE per daily window and model version, prefetched for the likely candidates.

    The versions needed for a day depend on earlier decisions. One Spark job evaluates the latest few active versions
    on all remaining days. If rollbacks go further back, the cache miss triggers another job with twice as many versions.
    """

    def __init__(
        self,
        cells_df: DataFrame,
        coefficients_df: DataFrame,
        recipe: Recipe,
        window_days: int,
    ):
        self._cells = cells_df
        self._coefficients = coefficients_df
        self._formula = recipe.formula
        self._window = window_days
        self._known, self._depth = {}, 3

    def of(
        self,
        version: ModelVersion,
        days: list[date],
        active_versions: list[ModelVersion],
    ) -> tuple[int, float]:
        """Return the row count and the RMSE of `version` for the first of the remaining `days`."""
        if (days[0], version.origin, version.model_id) not in self._known:
            self._depth *= 2
            candidates = [
                (day, v.origin, v.model_id)
                for day in days
                for v in _get_versions_as_of(day, active_versions)[-self._depth :]
            ]
            candidates_df = create_local_df(
                self._cells.sparkSession, candidates, f"day date, {VERSION_SCHEMA}"
            )
            candidates_df = candidates_df.selectExpr(
                "*",
                f"explode(sequence(date_sub(day, {self._window - 1}), day)) AS {SLICE_COLUMN}",
            )
            joined_df = candidates_df.join(self._coefficients, VERSION_KEY).join(
                self._cells, SLICE_COLUMN
            )
            metrics = compute_rmse_from_cells(
                joined_df, self._formula, ["day", *VERSION_KEY]
            ).collect()
            self._known = {
                tuple(key): (row_count, rmse) for *key, row_count, rmse in metrics
            }
        return self._known[days[0], version.origin, version.model_id]


def _decide_rollbacks(
    days: list[date],
    active_versions: list[ModelVersion],
    rmse_cache: _WindowRmseCache,
    min_rows: int,
    max_ratio: float,
) -> Iterator[tuple]:
    for index, day in enumerate(days):
        if not (published := _get_versions_as_of(day, active_versions)):
            continue
        current = published[-1]
        row_count, rmse = rmse_cache.of(current, days[index:], active_versions)
        if len(published) == 1:
            yield day, current.origin, current.model_id, None, None, row_count, rmse, None, False
            continue
        fallback = published[-2]
        _, fallback_rmse = rmse_cache.of(fallback, days[index:], active_versions)
        should_roll_back = (
            row_count >= min_rows
            and rmse > max_ratio * fallback_rmse + _ROUNDING_TOLERANCE
        )
        version_keys = (
            current.origin,
            current.model_id,
            fallback.origin,
            fallback.model_id,
        )
        yield day, *version_keys, row_count, rmse, fallback_rmse, should_roll_back
        if should_roll_back:
            active_versions = [
                version for version in active_versions if version != current
            ]


def _get_versions_as_of(
    day: date, active_versions: list[ModelVersion]
) -> list[ModelVersion]:
    return [
        version for version in active_versions if version.published_at.date() <= day
    ]


def _read_decisions(spark: SparkSession, log_path: str) -> DataFrame:
    return read_table(
        spark, log_path, _DECISION_SCHEMA, missing_ok=True, recursive=True
    )


def _apply_rollbacks(store: ModelStore, log_path: str) -> date | None:
    """Apply the logged rollbacks in chronological order and return the last day with a decision."""
    decisions = sorted(
        _read_decisions(store.spark, log_path)
        .select("arrival_day", *VERSION_KEY, "rolled_back")
        .collect()
    )
    for decision in decisions:
        if decision.rolled_back:
            store.withdraw(decision.origin, decision.model_id)
    return decisions[-1].arrival_day if decisions else None
