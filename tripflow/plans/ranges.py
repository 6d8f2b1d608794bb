"""Range validation rules for numeric columns."""

from dataclasses import dataclass

from tripflow.functions.values import all_of, double, quoted


@dataclass(frozen=True)
class Range:
    """The valid range of a column, `low < value <= high` by default.

    Predicates are SQL strings of plain comparisons, so they are pushed down to the Parquet scan. NaN, which Spark
    orders above every number, fails the upper bound; null fails both bounds.
    """

    column: str
    low: float
    high: float
    include_low: bool = False
    include_high: bool = True
    whole_numbers: bool = False

    def __post_init__(self):
        if not self.low <= self.high:
            raise ValueError(
                f"The range of {self.column} is empty: {self.low} to {self.high}"
            )

    @property
    def keeps_low(self) -> str:
        return f"({quoted(self.column)} {'>=' if self.include_low else '>'} {double(self.low)})"

    @property
    def keeps_high(self) -> str:
        return f"({quoted(self.column)} {'<=' if self.include_high else '<'} {double(self.high)})"

    @property
    def holds(self) -> str:
        integer_check = (
            [f"{quoted(self.column)} = rint({quoted(self.column)})"]
            if self.whole_numbers
            else []
        )
        return all_of([self.keeps_low, self.keeps_high, *integer_check])
