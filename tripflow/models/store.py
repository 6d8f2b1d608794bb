"""File-based registry of published linear model versions."""

import random
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from tripflow.functions import clock
from tripflow.models.least_squares import FIT_SCHEMA
from tripflow.models.linear import LinearModel, Term
from tripflow.plans import Recipe
from tripflow.plans.period import SLICE_COLUMN
from tripflow.sources import storage
from tripflow.sources.columnar import create_local_df, read_table

OWN, DELIVERED = "own", "delivered"
VERSION_KEY = ["origin", "model_id"]
VERSION_SCHEMA = "origin string, model_id bigint"

_PUBLISHED_SCHEMA = f"model_id bigint, published_at timestamp_ntz, formula string, {SLICE_COLUMN} timestamp_ntz, {FIT_SCHEMA}"
_FIT_COLUMNS = (SLICE_COLUMN, "rows_used", "rmse", "terms")
_IMPORTED_MODELS_SCHEMA = (
    "model_id bigint, published_at timestamp_ntz, intercept double"
)
_IMPORTED_TERMS_SCHEMA = (
    "model_id bigint, predictor string, factor_level string, estimate double"
)
_MAX_BACKOFF_SECONDS = 0.5
_SAME_FIT_CONDITION = f"""
    new.{SLICE_COLUMN} = old.{SLICE_COLUMN} AND new.rows_used = old.rows_used AND abs(new.rmse - old.rmse) <= 1e-9 * (1 + old.rmse)
    AND forall(
        zip_with(new.terms, old.terms, (a, b) -> a.predictor <=> b.predictor AND a.factor_level <=> b.factor_level
                                                 AND abs(a.estimate - b.estimate) <= 1e-9 * (1 + abs(b.estimate))),
        same -> same
    )"""


class ModelNotFound(FileNotFoundError):
    def __init__(self, folder: str):
        super().__init__(f"No published model in {folder}")


class ModelVersion(NamedTuple):
    """A version identifier, ordered by publication time and then id. Later versions supersede earlier ones."""

    published_at: datetime
    model_id: int
    origin: str


class ModelStore:
    """Stores all versions of one recipe's model. The current version is the latest one that is not future-dated.

    A fit dated years ahead because of a clock reset in the source data is therefore stored but not used. If the folder
    contains only imported versions, the external trainer's ordering is used without this date check.

    Each locally published version is one row in the `versions` table, and each publication writes a single file, so
    readers never see a partial write. An external trainer may add imported versions to the same folder as two tables,
    `<recipe name>_models.parquet` and `<recipe name>_model_terms.parquet`; terms take effect once their model is
    listed. The folder listing is refreshed on every call.

    Versions are keyed by `origin` (`own` for local, `delivered` for imported) and `model_id`, so the external trainer
    may use any ids. Local ids are reserved before use, so concurrent publishers are safe.
    """

    def __init__(self, spark: SparkSession, folder: str, recipe: Recipe):
        self.spark = spark
        self.folder = folder
        self.formula = recipe.formula
        self._published = storage.join_path(folder, "versions")
        self._claims = storage.join_path(folder, "claimed_ids")
        self._withdrawals = storage.join_path(folder, "withdrawn")
        self._delivered_models = storage.join_path(
            folder, f"{recipe.name}_models.parquet"
        )
        self._delivered_terms = storage.join_path(
            folder, f"{recipe.name}_model_terms.parquet"
        )

    @property
    def listing_pattern(self) -> str:
        """Glob pattern matching the files whose creation publishes a version."""
        names = (
            storage.literal_pattern(path.rpartition("/")[2])
            for path in (self._published, self._delivered_models)
        )
        return storage.join_path(
            storage.literal_pattern(self.folder), f"{{{','.join(names)}}}"
        )

    def versions(self) -> DataFrame:
        """Return one row per `ModelVersion` with `withdrawn` and, if local, `formula`, `rows_used` and `rmse`."""
        versions_df = self._own_versions().select(
            *ModelVersion._fields, "formula", "rows_used", "rmse"
        )
        if storage.exists(self.spark, self._delivered_models):
            versions_df = versions_df.unionByName(
                self._delivered_versions().drop("intercept"), allowMissingColumns=True
            )
        withdrawn_keys = storage.list_folder(self.spark, self._withdrawals)
        return versions_df.withColumn(
            "withdrawn", concat_ws("-", *VERSION_KEY).isin(withdrawn_keys)
        )

    def timeline(self) -> list[ModelVersion]:
        """Return non-withdrawn versions, oldest first. The list grows with publications, not with data volume."""
        rows = self.versions().collect()
        self._require_own_formula(row.formula for row in rows)
        return sorted(
            ModelVersion(row.published_at, row.model_id, row.origin)
            for row in rows
            if not row.withdrawn
        )

    def has_current(self) -> bool:
        return self._summary().current is not None

    def current(self) -> LinearModel:
        return self.current_with_id()[1]

    def current_with_id(self) -> tuple[int, LinearModel]:
        current_version = self._summary().current
        if not current_version:
            raise ModelNotFound(self.folder)
        return current_version.model_id, self._load([current_version])[0]

    def current_rows(self) -> int | None:
        """Return the current version's training row count, or None if there is no version or no recorded count."""
        current_version = self._summary().current
        return current_version and current_version.rows_used

    def load(self, versions: Sequence[ModelVersion]) -> list[LinearModel]:
        """Load the given versions, including any that have been withdrawn."""
        requested_df = self.versions().filter(
            col("model_id").isin([version.model_id for version in versions])
        )
        rows_by_key = {
            (row.origin, row.model_id): row for row in requested_df.collect()
        }
        return self._load(
            [rows_by_key[version.origin, version.model_id] for version in versions]
        )

    def terms(self) -> DataFrame:
        """Return one row per `origin`, `model_id` and `Term`, including the intercepts of imported versions."""
        term_dfs = [self._own_versions().selectExpr(*VERSION_KEY, "inline(terms)")]
        if storage.exists(self.spark, self._delivered_models):
            flags = ["false AS aliased", "false AS baseline"]
            imported_terms_df = read_table(
                self.spark, self._delivered_terms, _IMPORTED_TERMS_SCHEMA
            )
            term_dfs.append(
                self._delivered_versions().selectExpr(
                    *VERSION_KEY, "NULL", "NULL", "intercept", *flags
                )
            )
            term_dfs.append(imported_terms_df.selectExpr(f"'{DELIVERED}'", "*", *flags))
        return reduce(DataFrame.union, term_dfs)

    def withdraw(self, origin: str, model_id: int) -> None:
        """Withdraw a version atomically with an empty marker file. It stays stored but is never current again."""
        storage.write_note(
            self.spark, storage.join_path(self._withdrawals, f"{origin}-{model_id}"), ""
        )

    def copy_delivered(self, target: "ModelStore") -> None:
        """Copy the imported versions to a store that has none yet, writing the terms first."""
        read_table(
            self.spark, self._delivered_terms, _IMPORTED_TERMS_SCHEMA
        ).write.parquet(target._delivered_terms)
        self._delivered_versions().drop("origin").write.parquet(
            target._delivered_models
        )

    def publish(self, model: LinearModel) -> ModelVersion:
        """Publish the model as a new version, effective immediately."""
        if model.formula != self.formula:
            raise ValueError(
                f"{self.folder} holds models of {self.formula}, not of {model.formula}"
            )
        model_id = self._claim(self._summary().next_id, 1)
        version = ModelVersion(clock.utc_now(), model_id, OWN)
        terms = [term._asdict() for term in model.terms]
        row = (
            version.model_id,
            version.published_at,
            str(self.formula),
            None,
            model.rows_used,
            model.rmse,
            terms,
        )
        self._write(create_local_df(self.spark, [row], _PUBLISHED_SCHEMA).coalesce(1))
        return version

    def publish_slices(self, fits: DataFrame, grain: str) -> None:
        """Publish each slice's fit as a version effective from the end of the slice.

        Reruns are idempotent: a fit is skipped if it matches the slice's latest stored fit within rounding error.
        """
        summary = self._summary()
        if summary.own:
            fits = fits.alias("new").join(
                self.slice_fits().alias("old"), expr(_SAME_FIT_CONDITION), "left_anti"
            )
        fits = storage.materialize(fits.select(*_FIT_COLUMNS))
        if not (count := fits.count()):
            return
        # There is at most one fit per calendar slice. A single partition gives consecutive ids and an atomic write.
        versions_df = (
            fits.coalesce(1)
            .sortWithinPartitions(SLICE_COLUMN)
            .select(
                expr(
                    f"{self._claim(summary.next_id, count)} + monotonically_increasing_id() AS model_id"
                ),
                expr(f"{clock.slice_end(SLICE_COLUMN, grain)} AS published_at"),
                lit(str(self.formula)).alias("formula"),
                *_FIT_COLUMNS,
            )
        )
        self._write(versions_df)

    def slice_fits(self) -> DataFrame:
        """Return the latest stored fit for each slice."""
        is_latest = f"row_number() OVER (PARTITION BY {SLICE_COLUMN} ORDER BY model_id DESC) = 1 AS latest"
        versions_df = (
            self._own_versions()
            .filter(f"{SLICE_COLUMN} IS NOT NULL")
            .selectExpr("*", is_latest)
        )
        return versions_df.filter("latest").select(*_FIT_COLUMNS)

    def _write(self, versions_df: DataFrame) -> None:
        versions_df.write.parquet(storage.unique_subfolder(self._published))

    def _claim(self, min_id: int, count: int) -> int:
        """Exclusively reserve `count` consecutive ids at or above `min_id` and return the first.

        A claim is an empty marker file named after its id range, which any file system creates atomically. It succeeds
        if a subsequent listing shows no overlapping claim: in a conflict, at least the later writer sees the other.
        """
        while True:
            first_id = max([min_id, 1, *(stop for _, stop in self._claimed().values())])
            claim_name = f"{first_id}-{first_id + count}-{uuid.uuid4().hex}"
            storage.write_note(
                self.spark, storage.join_path(self._claims, claim_name), ""
            )
            other_ranges = (
                id_range
                for name, id_range in self._claimed().items()
                if name != claim_name
            )
            if not any(
                start < first_id + count and first_id < stop
                for start, stop in other_ranges
            ):
                return first_id
            time.sleep(random.uniform(0, _MAX_BACKOFF_SECONDS))

    def _claimed(self) -> dict[str, tuple[int, ...]]:
        names = (
            name
            for name in storage.list_folder(self.spark, self._claims)
            if name[0].isdigit()
        )
        return {name: tuple(map(int, name.split("-")[:2])) for name in names}

    def _own_versions(self) -> DataFrame:
        versions_df = read_table(
            self.spark,
            self._published,
            _PUBLISHED_SCHEMA,
            missing_ok=True,
            recursive=True,
        )
        return versions_df.withColumn("origin", lit(OWN))

    def _delivered_versions(self) -> DataFrame:
        versions_df = read_table(
            self.spark, self._delivered_models, _IMPORTED_MODELS_SCHEMA
        )
        return versions_df.withColumn("origin", lit(DELIVERED))

    def _summary(self) -> Row:
        """Return a row with the `current` version, the `next_id` and the number of local versions (`own`)."""
        latest = "max(if(withdrawn, NULL, struct(published_at, model_id, origin, rows_used, rmse)))"
        latest_effective = f"{latest} FILTER (WHERE published_at <= {clock.timestamp_literal(clock.utc_now())})"
        summary = (
            self.versions()
            .selectExpr(
                f"if(count(formula) = 0, {latest}, {latest_effective}) AS current",
                "coalesce(max(model_id), 0) + 1 AS next_id",
                "count(formula) AS own",
                "array(min(formula), max(formula)) AS formulas",
            )
            .first()
        )
        self._require_own_formula(summary.formulas)
        return summary

    def _require_own_formula(self, formulas: Iterable[str | None]) -> None:
        if mismatched := set(formulas) - {None, str(self.formula)}:
            raise ValueError(
                f"{self.folder} holds models of {mismatched.pop()}, not of {self.formula}"
            )

    def _load(self, version_rows: list) -> list[LinearModel]:
        terms = defaultdict(list)
        id_filter = col("model_id").isin([row.model_id for row in version_rows])
        for origin, model_id, *term in self.terms().filter(id_filter).collect():
            terms[origin, model_id].append(Term(*term))
        models = [
            LinearModel(
                self.formula, tuple(terms[r.origin, r.model_id]), r.rows_used, r.rmse
            )
            for r in version_rows
        ]
        for row, model in zip(version_rows, models):
            if sum(term.predictor is None for term in model.terms) > 1:
                raise ValueError(
                    f"{self.folder} lists the {row.origin} version {row.model_id} more than once"
                )
        return models
