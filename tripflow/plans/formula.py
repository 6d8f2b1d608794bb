"""Model formula definition."""

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Formula:
    """A regression formula with a label, an intercept and ordered predictors.

    Predictors listed in `categorical` are one-hot encoded, dropping the first level in ascending order; all others
    are numeric. Order matters: if two terms are linearly dependent, the later one gets a zero coefficient.

    The `max_*` settings limit memory use: exceeding one fails the job, and they never change a result. A least-squares
    solve holds a few `max_terms` x `max_terms` matrices of doubles, plus a few hundred bytes per pair of categorical
    levels. The levels of the two highest-cardinality predictors cost only one row each in those matrices, so they do
    not count as terms. Row-based learners hold only the list of levels.
    """

    label: str
    predictors: tuple[str, ...]
    categorical: tuple[str, ...] = ()
    max_terms: int = field(default=4_000, compare=False, repr=False)
    max_cells: int = field(default=1_000_000, compare=False, repr=False)
    max_levels: int = field(default=1_000_000, compare=False, repr=False)

    def __post_init__(self):
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"A column occurs twice in {self}")
        non_predictors = [
            name for name in self.categorical if name not in self.predictors
        ]
        if non_predictors:
            raise ValueError(
                f"Categorical columns that are not predictors: {', '.join(non_predictors)}"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.predictors, self.label)

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(name for name in self.predictors if name not in self.categorical)

    @property
    def factors(self) -> tuple[str, ...]:
        """The categorical predictors, in formula order."""
        return tuple(name for name in self.predictors if name in self.categorical)

    def __str__(self) -> str:
        terms = (
            f"factor({name})" if name in self.categorical else name
            for name in self.predictors
        )
        return f"{self.label} ~ {' + '.join(terms) or 1}"
