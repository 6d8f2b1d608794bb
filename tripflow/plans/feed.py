"""Schema definition for a file feed."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from tripflow.functions.values import quoted

ARRIVED_AT = "arrived_at"


@dataclass(frozen=True)
class Feed:
    """A feed's name, which is also its top-level landing folder, and its columns' SQL types in file order."""

    name: str
    columns: Mapping[str, str]
    categorical: tuple[str, ...] = ()

    def __post_init__(self):
        validate_column_names(
            self.categorical, self.columns, f"categorical columns of {self.name}"
        )

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def numeric(self) -> list[str]:
        return [name for name, sql_type in self.columns.items() if is_numeric(sql_type)]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def delivered_schema(self) -> str:
        """The declared schema plus the arrival timestamp of each row's source file."""
        return f"{self.schema}, {ARRIVED_AT} timestamp_ntz"


def is_numeric(sql_type: str) -> bool:
    return sql_type in (
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "float",
        "double",
    ) or sql_type.startswith("decimal")


def validate_column_names(
    names: Iterable[str], known: Iterable[str], setting: str
) -> None:
    """Raise ValueError for unknown column names, which calls such as `DataFrame.drop` would silently ignore."""
    known = list(known)
    unknown = [name for name in names if name not in known]
    if unknown:
        raise ValueError(
            f"Unknown column in {setting}: {', '.join(map(repr, unknown))}. Known: {', '.join(known)}"
        )
