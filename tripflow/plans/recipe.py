"""Dataset-specific configuration for the prepare, train and score stages."""

import tomllib
from dataclasses import dataclass, replace

from tripflow.plans.feed import Feed, is_numeric, validate_column_names
from tripflow.plans.formula import Formula
from tripflow.plans.ranges import Range


@dataclass(frozen=True)
class Recipe:
    """Configuration for joining two feeds, validating the joined rows and training a model on them.

    `joined_columns` lists the output columns in order. It may name columns of either feed (the left takes precedence
    on a name collision) and the three calendar columns `<calendar_prefix>_hour`, `_week` and `_weekday`, which are
    derived from `time_column`. A setting that names an unknown column is rejected on construction.
    """

    name: str
    left: Feed
    right: Feed
    left_key: tuple[str, ...]
    right_key: tuple[str, ...]
    time_column: str
    calendar_prefix: str
    joined_columns: tuple[str, ...]
    ranges: tuple[Range, ...]
    formula: Formula
    categorical: tuple[str, ...] = ()
    dropped: tuple[str, ...] = ()

    def __post_init__(self):
        if not self.left_key or len(self.left_key) != len(self.right_key):
            raise ValueError(
                "left_key and right_key must name the same number of columns, and at least one"
            )
        if self.left.name == self.right.name:
            raise ValueError(
                "The two feeds need different names, which are also those of their folders"
            )
        validate_column_names(self.left_key, self.left.columns, "left_key")
        validate_column_names(self.right_key, self.right.columns, "right_key")
        validate_column_names(
            self.joined_columns, self._available_columns, "joined_columns"
        )
        validate_column_names(
            [self.time_column], [*self.left.columns, *self.right.columns], "time_column"
        )
        validate_column_names(
            self.left_key, self.joined_columns, "left_key, which identifies joined rows"
        )
        validate_column_names(self.categorical, self.joined_columns, "categorical")
        validate_column_names(self.dropped, self.joined_columns, "dropped")
        numeric_columns = self.imported.numeric
        validate_column_names(
            [rule.column for rule in self.ranges],
            numeric_columns,
            "ranges, which need numbers",
        )
        validate_column_names(
            self.formula.columns,
            [c for c in self.joined_columns if c not in self.dropped],
            "formula",
        )
        validate_column_names(
            [self.formula.label, *self.formula.numeric],
            numeric_columns,
            "numeric terms of the formula",
        )

    @property
    def calendar_columns(self) -> list[str]:
        return [
            f"{self.calendar_prefix}_{part}" for part in ("hour", "week", "weekday")
        ]

    @property
    def _available_columns(self) -> dict[str, str]:
        return {
            **self.right.columns,
            **self.left.columns,
            **dict.fromkeys(self.calendar_columns, "int"),
        }

    @property
    def joined(self) -> Feed:
        """The schema of the joined table as written by the prepare stage."""
        column_types = self._available_columns
        return Feed(
            "joined",
            {name: column_types[name] for name in self.joined_columns},
            self.categorical,
        )

    @property
    def imported(self) -> Feed:
        """The schema of the joined table as read for training and scoring, with all numeric columns as doubles."""
        column_types = {
            name: "double" if is_numeric(sql_type) else sql_type
            for name, sql_type in self.joined.columns.items()
        }
        return Feed("joined", column_types, self.categorical)

    @property
    def key_schema(self) -> str:
        """The DDL schema of the imported table's key columns."""
        return Feed(
            "key", {name: self.imported.columns[name] for name in self.left_key}
        ).schema

    @property
    def time_is_text_key(self) -> bool:
        """Whether the time column is a string join key in both feeds, so rows only match within the same day."""
        time_column = self.time_column
        is_join_key = (time_column, time_column) in zip(self.left_key, self.right_key)
        return (
            is_join_key
            and self.left.columns[time_column]
            == self.right.columns[time_column]
            == "string"
        )

    def with_formula(
        self, formula: Formula, extra_ranges: tuple[Range, ...] = ()
    ) -> "Recipe":
        """Return a copy with the given formula and extra ranges. Columns the formula needs are no longer dropped."""
        dropped = tuple(name for name in self.dropped if name not in formula.columns)
        return replace(
            self, formula=formula, dropped=dropped, ranges=self.ranges + extra_ranges
        )

    def for_unlabelled_rows(self) -> "Recipe":
        """Return a copy that validates only predictors, so rows can be scored before their other values are known."""
        return replace(
            self,
            ranges=tuple(
                rule for rule in self.ranges if rule.column in self.formula.predictors
            ),
        )

    @classmethod
    def from_toml(cls, text: str) -> "Recipe":
        """Parse a TOML config whose keys are the field names. See `order_lines.toml` for an example."""
        config = _lists_to_tuples(tomllib.loads(text))
        nested_fields = {
            "left": Feed(**config["left"]),
            "right": Feed(**config["right"]),
            "ranges": tuple(Range(**rule) for rule in config.get("ranges", ())),
            "formula": Formula(**config["formula"]),
        }
        return cls(**(config | nested_fields))


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
