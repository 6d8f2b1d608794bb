"""Model scoring with column expressions, which needs no shuffle, feature vectors or Python UDFs.

Categorical levels are matched by exact value. Predictions are neither rounded nor clamped, and are null if any of
the formula's predictors is missing.
"""

import json
import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    format_string,
    from_json,
    get,
    lit,
    raise_error,
    when,
)

from tripflow.functions import clock
from tripflow.functions.values import double, double_array, is_present, quoted
from tripflow.models.cells import level_sql_type, level_value_sql
from tripflow.models.linear import LinearModel
from tripflow.models.store import VERSION_KEY, VERSION_SCHEMA, ModelStore, ModelVersion
from tripflow.operators.cleaning import is_complete
from tripflow.operators.joining import timestamp_sql
from tripflow.operators.sizing import MAX_BROADCAST_ROWS, broadcast_if_small
from tripflow.plans import Formula
from tripflow.plans.period import month_end
from tripflow.sources.columnar import create_local_df

PREDICTION = "prediction"
POSITION = "_position"
_LEVELS_PER_BUCKET = 32

UnseenPolicy = Literal["baseline", "null", "error"]
UNSEEN_POLICIES = ("baseline", "null", "error")


def score(
    rows: DataFrame, model: LinearModel, unseen: UnseenPolicy = "baseline"
) -> DataFrame:
    return rows.withColumn(PREDICTION, predict(rows, model, unseen))


def predict(
    rows: DataFrame, model: LinearModel, unseen: UnseenPolicy = "baseline"
) -> Column:
    """Return a column with the model's prediction for each row.

    `unseen` controls how categorical levels not seen in training are handled: `baseline` gives them a zero effect,
    `null` gives a null prediction, and `error` fails the job, reporting the column and the value.
    """
    if unseen not in UNSEEN_POLICIES:
        raise ValueError(
            f"Unknown policy {unseen!r}; expected one of {', '.join(UNSEEN_POLICIES)}"
        )
    prediction = linear_predictor(rows, model, unseen)
    return when(expr(is_complete(rows, model.formula.predictors)), prediction)


def linear_predictor(
    rows: DataFrame, model: LinearModel, unseen: UnseenPolicy = "baseline"
) -> Column:
    """Like `predict`, but assumes that no predictors are missing."""
    numeric_terms = (
        f"{double(model.slope(name))} * {quoted(name)}"
        for name in model.formula.numeric
    )
    prediction = expr(" + ".join([double(model.intercept), *numeric_terms]))
    for factor in model.formula.factors:
        effect = _lookup_by_level(rows, factor, model.effects(factor))
        if unseen == "baseline":
            effect = coalesce(effect, lit(0.0))
        elif unseen == "error":
            message = format_string(
                "The model has not seen %s = '%s'",
                lit(factor),
                rows[factor].cast("string"),
            )
            effect = coalesce(effect, raise_error(message))
        prediction += effect
    return prediction


class ModelBank:
    """A small set of candidate models with the same formula. Rows select a model by index and must have all predictors.

    Coefficients are stored in arrays, so all models share the same generated code and a row's levels are looked up
    once instead of once per model. Stored versions are unbounded in number, so they are scored with a join instead.
    """

    def __init__(self, models: Sequence[LinearModel]):
        self._models = models
        self._formula = models[0].formula
        self._known = {
            factor: sorted(
                {level for model in models for level in model.effects(factor)}
            )
            for factor in self._formula.factors
        }

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Add the columns required by `value`: each level's 1-based index among the known levels, or 0 if unseen."""
        index_columns = {}
        for index, (factor, known_levels) in enumerate(self._known.items()):
            level_index = _lookup_by_level(
                rows,
                factor,
                {level: i for i, level in enumerate(known_levels, start=1)},
            )
            index_columns[f"_place_{index}"] = coalesce(level_index, lit(0.0))
        return rows.withColumns(index_columns)

    def each_row_per_model(self, rows: DataFrame) -> DataFrame:
        """Apply `prepare` and explode each row into one per model `POSITION`. Aggregate the result before shuffling."""
        return self.prepare(rows).selectExpr(
            "*", f"explode(sequence(0, {len(self._models) - 1})) AS {POSITION}"
        )

    def value(self, position: str = POSITION) -> str:
        """Return SQL for the prediction of the model at `position`. It evaluates to null if there is no such model."""

        def slope_sql(name: str | None) -> str:
            return f"get({double_array(model.slope(name) for model in self._models)}, {position})"

        term_exprs = [
            slope_sql(None),
            *(f"{slope_sql(name)} * {quoted(name)}" for name in self._formula.numeric),
        ]
        for index, (factor, levels) in enumerate(self._known.items()):
            by_model = (model.effects(factor) for model in self._models)
            # A single string parses much faster than thousands of per-level literals.
            encoded = ",".join(
                repr(float(effects.get(level, 0)))
                for effects in by_model
                for level in (None, *levels)
            )
            effects_array = f"cast(split('{encoded}', ',') AS array<double>)"
            term_exprs.append(
                f"get({effects_array}, int(({position}) * {len(levels) + 1} + _place_{index}))"
            )
        return f"({' + '.join(term_exprs)})"


def has_unseen_level(rows: DataFrame, model: LinearModel) -> Column:
    """Flag rows with a non-missing categorical level that the model has not seen. The flag is never null."""
    dtypes = dict(rows.dtypes)
    has_unseen = lit(False)
    for factor in model.formula.factors:
        effect = _lookup_by_level(rows, factor, model.effects(factor))
        has_unseen |= expr(is_present(quoted(factor), dtypes[factor])) & effect.isNull()
    return coalesce(has_unseen, lit(False))


def score_as_of(rows: DataFrame, store: ModelStore, time_column: str) -> DataFrame:
    """Add the model version current at each row's timestamp and its prediction, or nulls if there was none."""
    return score_by_version(
        with_version_as_of(rows, store.timeline(), time_column),
        store.terms(),
        store.formula,
    )


def with_version_as_of(
    rows: DataFrame, timeline: Sequence[ModelVersion], time_column: str
) -> DataFrame:
    """Add the `origin` and `model_id` of the latest version published at or before each row's timestamp.

    Each version is exploded to one row per day it was current, turning the as-of join into an equi-join on the date.
    Rows after the last publication use that publication's date as their join key.
    """
    if not timeline:
        return rows.selectExpr(
            "*", "string(NULL) AS origin", "bigint(NULL) AS model_id"
        )
    last_day = timeline[-1].published_at.date()
    ends = [version.published_at for version in timeline[1:]] + [None]
    spans = [
        (origin, model_id, start, end)
        for (start, model_id, origin), end in zip(timeline, ends)
        if end != start
    ]
    days = f"sequence({clock.to_date('_valid_from')}, coalesce({clock.to_date('_valid_until')}, DATE '{last_day}'))"
    schema = f"{VERSION_SCHEMA}, _valid_from timestamp_ntz, _valid_until timestamp_ntz"
    validity_df = create_local_df(rows.sparkSession, spans, schema).selectExpr(
        "*", f"explode({days}) AS _valid_day"
    )
    estimated_rows = len(timeline) + (last_day - timeline[0].published_at.date()).days
    validity_df = validity_df.hint(
        "broadcast" if estimated_rows <= MAX_BROADCAST_ROWS else "merge"
    )

    timestamped_df = rows.selectExpr(
        "*", f"{timestamp_sql(rows, time_column)} AS _as_of"
    )
    join_condition = f"""_valid_day = least({clock.to_date("_as_of")}, DATE '{last_day}')
                  AND _as_of >= _valid_from AND (_valid_until IS NULL OR _as_of < _valid_until)"""
    return timestamped_df.join(validity_df, expr(join_condition), "left").drop(
        "_as_of", "_valid_day", "_valid_from", "_valid_until"
    )


def get_versions_at_month_end(
    timeline: Sequence[ModelVersion], months: Sequence[date], inclusive: bool = False
) -> dict[date, ModelVersion]:
    """Return the version current at the end of each month, omitting months before the first version.

    If `inclusive`, a version published exactly at month end also counts. That version was fitted on the month's data.
    """
    search = bisect_right if inclusive else bisect_left
    published_counts = {
        month: search(
            timeline, month_end(month), key=lambda version: version.published_at
        )
        for month in months
    }
    return {
        month: timeline[count - 1] for month, count in published_counts.items() if count
    }


def score_by_version(rows: DataFrame, terms: DataFrame, formula: Formula) -> DataFrame:
    """Score each row with the version given by its `origin` and `model_id`, using a table like `ModelStore.terms`.

    The terms are pivoted to one row per version first to avoid join fan-out.
    """
    prediction_sql = f"if({is_complete(rows, formula.predictors)}, {version_prediction_sql(rows, formula)}, NULL)"
    joined_df = rows.join(
        broadcast_if_small(pivot_coefficients_by_version(rows, terms, formula)),
        VERSION_KEY,
        "left",
    )
    return joined_df.selectExpr(
        *map(quoted, rows.columns), f"{prediction_sql} AS {PREDICTION}"
    )


def pivot_coefficients_by_version(
    rows: DataFrame,
    terms: DataFrame,
    formula: Formula,
    key_columns: Sequence[str] = VERSION_KEY,
) -> DataFrame:
    """Pivot each version's coefficients into a `_version` struct, casting levels to match the columns of `rows`."""
    slopes = [
        f"sum(if(predictor = '{name}', estimate, 0)) AS slope_{i}"
        for i, name in enumerate(formula.numeric)
    ]

    def effects_map_sql(index: int, factor: str) -> str:
        level = f"try_cast(factor_level AS {level_sql_type(rows, factor)})"
        entry = f"if(predictor = '{factor}' AND {level} IS NOT NULL, struct({level}, estimate), NULL)"
        return f"map_from_entries(collect_list({entry})) AS effects_{index}"

    duplicate_error = f"raise_error(concat_ws(' ', 'The version', {', '.join(key_columns)}, 'is listed more than once'))"
    fields = [
        f"if(count_if(predictor IS NULL) > 1, {duplicate_error}, sum(if(predictor IS NULL, estimate, 0))) AS intercept"
    ]
    fields += slopes
    fields += [
        effects_map_sql(index, factor) for index, factor in enumerate(formula.factors)
    ]
    return terms.groupBy(*key_columns).agg(
        expr(f"struct({', '.join(fields)}) AS _version")
    )


def version_prediction_sql(
    rows: DataFrame, formula: Formula, version_column: str = "_version"
) -> str:
    """Return SQL for the prediction using the coefficients in `version_column`. Assumes no predictors are missing."""
    term_exprs = [
        f"{version_column}.slope_{index} * {quoted(name)}"
        for index, name in enumerate(formula.numeric)
    ]
    term_exprs += [
        f"coalesce(try_element_at({version_column}.effects_{index}, {level_value_sql(rows, factor)}), 0)"
        for index, factor in enumerate(formula.factors)
    ]
    return f"({' + '.join([f'{version_column}.intercept', *term_exprs])})"


def _lookup_by_level(
    rows: DataFrame, factor: str, values_by_level: Mapping[str, float]
) -> Column:
    """Look up the value for each row's level, giving null if there is no match.

    Spark map lookups are linear scans, so the levels are hashed into small buckets.
    """
    level_sql = level_value_sql(rows, factor)
    sql_type = level_sql_type(rows, factor)
    buckets = [[] for _ in range(len(values_by_level) // _LEVELS_PER_BUCKET + 1)]
    for level, value in values_by_level.items():
        level_hash = (
            zlib.crc32(level.encode())
            if sql_type == "string"
            else math.fmod(abs(float(level)), len(buckets))
        )
        buckets[int(level_hash) % len(buckets)].append((level, repr(float(value))))
    levels, values = (
        from_json(
            lit(json.dumps([[entry[i] for entry in bucket] for bucket in buckets])),
            "array<array<string>>",
        )
        for i in (0, 1)
    )
    bucket_id = expr(
        f"int({f'crc32({level_sql})' if sql_type == 'string' else f'abs({level_sql})'} % {len(buckets)})"
    )
    bucket_id = lit(0) if len(buckets) == 1 else bucket_id
    position = array_position(
        get(levels.cast(f"array<array<{sql_type}>>"), bucket_id), expr(level_sql)
    )
    return get(
        get(values.cast("array<array<double>>"), bucket_id), position.cast("int") - 1
    )
