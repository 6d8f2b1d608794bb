"""Encode a formula's terms as one feature array per row, for estimators that train on rows instead of aggregates."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, concat, expr, from_json, lit, transform

from tripflow.functions.values import quoted
from tripflow.models.cells import level_sql_type, level_value_sql
from tripflow.models.least_squares import level_text
from tripflow.models.linear import Term, term_name
from tripflow.operators.cleaning import filter_usable_rows
from tripflow.plans import Formula, Recipe


@dataclass(frozen=True)
class Design:
    """A formula with the sorted levels of each categorical predictor and their string labels."""

    formula: Formula
    levels: Mapping[str, Sequence[str | float]]
    labels: Mapping[str, Sequence[str]]

    @classmethod
    def discover(cls, df: DataFrame, formula: Formula) -> "Design":
        """Find the levels of all categorical predictors in one pass. `df` must have no missing values."""
        levels = {factor: {} for factor in formula.factors}
        if levels:
            pairs = ", ".join(
                f"'{factor}', string({level_value_sql(df, factor)})"
                for factor in levels
            )
            rows = (
                df.selectExpr(f"stack({len(levels)}, {pairs})")
                .distinct()
                .limit(formula.max_levels + 1)
                .collect()
            )
            if len(rows) > formula.max_levels:
                raise ValueError(
                    f"{formula} has more values than max_levels; is an identifier used as a category?"
                )
            for factor, level in rows:
                levels[factor][
                    float(level) if level_sql_type(df, factor) == "double" else level
                ] = level
        ordered = {
            factor: sorted(label_by_level) for factor, label_by_level in levels.items()
        }
        return cls(
            formula,
            ordered,
            {
                factor: [levels[factor][level] for level in ordered[factor]]
                for factor in levels
            },
        )

    def is_empty(self, df: DataFrame) -> bool:
        """Check whether the design's source `df` is empty, using the discovered levels if it has any factors."""
        return not any(self.levels.values()) if self.levels else df.isEmpty()

    @property
    def terms(self) -> list[tuple[str, str | None]]:
        """The (predictor, level) of each feature after the intercept: numeric predictors and non-baseline levels."""
        return [
            (predictor, level)
            for predictor in self.formula.predictors
            for level in (
                map(level_text, self.levels[predictor][1:])
                if predictor in self.levels
                else [None]
            )
        ]

    def baselines(self) -> list[Term]:
        """Return the baseline (first) level of each categorical predictor, which is omitted from the features."""
        return [
            Term(factor, level_text(values[0]), 0.0, baseline=True)
            for factor, values in self.levels.items()
        ]

    def dense_features(self, df: DataFrame) -> Column:
        """Build an array of 1.0 then one double per term, using one expression per predictor at any cardinality."""
        arrays = [array(lit(1.0))]
        for predictor in self.formula.predictors:
            if predictor not in self.levels:
                arrays.append(expr(f"array(double({quoted(predictor)}))"))
            elif non_baseline_labels := self.labels[predictor][1:]:
                value = expr(level_value_sql(df, predictor))
                level_array = from_json(
                    lit(json.dumps(non_baseline_labels)), "array<string>"
                ).cast(f"array<{level_sql_type(df, predictor)}>")
                arrays.append(
                    transform(
                        level_array, lambda level: (level == value).cast("double")
                    )
                )
        return concat(*arrays)


def build_level_indexers(
    labels: Mapping[str, Sequence[str]],
) -> list[StringIndexerModel]:
    """Build indexers that add `<factor>_code`, the value's index in `labels`, to the output of `with_text_levels`."""
    return [
        StringIndexerModel.from_labels(list(vals), f"{name}_text", f"{name}_code")
        for name, vals in labels.items()
    ]


def with_text_levels(df: DataFrame, formula: Formula) -> DataFrame:
    """Add `<factor>_text`, each categorical value as a string in the format of `Design.labels`."""
    return df.withColumns(
        {
            f"{factor}_text": expr(f"string({level_value_sql(df, factor)})")
            for factor in formula.factors
        }
    )


def design_matrix(
    table: DataFrame, recipe: Recipe, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `label` and `features` (intercept first) for each usable row. See `get_feature_names` for the names."""
    usable_df = filter_usable_rows(table, recipe)
    design = Design.discover(usable_df, recipe.formula)
    feature_names = [
        term_name(None, None),
        *(term_name(*term) for term in design.terms),
    ]
    features = design.dense_features(usable_df).alias(
        "features", metadata={"terms": feature_names}
    )
    return usable_df.select(
        *keep, expr(f"double({quoted(recipe.formula.label)}) AS label"), features
    )


def get_feature_names(matrix_df: DataFrame) -> list[str]:
    """Return a design matrix's feature names, in order, from column metadata that is preserved in Parquet."""
    return matrix_df.schema["features"].metadata["terms"]
