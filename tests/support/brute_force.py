"""Reference least squares using an in-memory design matrix and Gram-Schmidt instead of aggregated sums."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.support.awkward import random_rides
from tests.support.compare import Rows, collect_rows, run_sql
from tests.support.rows import TABLE_SCHEMAS, create_arrow_table
from tripflow.plans import Formula
from tripflow.plans.taxi import TIP_FORMULA
from tripflow.queries.common_sql import ARRIVAL_MONTH, IS_CLEAN, PICKUP_TS, IS_USABLE
from tripflow.queries.deliveries_sql import JOINED_FILE_ROWS, RIDES_JOINED_FROM_LINES


def select(data_dir: str, sql: str) -> pd.DataFrame:
    return run_sql(data_dir, sql).to_pandas()


def load_usable_rides(data_dir: str, table: str = "train_rides") -> pd.DataFrame:
    """Load the usable rides, adding the parsed `pickup` timestamp and `arrival_month`."""
    columns = f"*, {PICKUP_TS} AS pickup, {ARRIVAL_MONTH} AS arrival_month"
    return select(data_dir, f"SELECT {columns} FROM {table} WHERE {IS_USABLE}")


@dataclass
class ReferenceFit:
    formula: Formula
    levels: dict[str, list]
    rows: int
    names: list[str] = None
    independent: np.ndarray = None
    estimates: np.ndarray = None

    def design(self, rides: pd.DataFrame) -> np.ndarray:
        columns = {"intercept": np.ones(len(rides))}
        for name in self.formula.predictors:
            values = rides[name].to_numpy()
            if name in self.levels:
                for level in self.levels[name][1:]:
                    columns[
                        f"{name}={level if isinstance(level, str) else int(level)}"
                    ] = (values == level)
            else:
                columns[name] = values
        self.names = list(columns)
        return np.column_stack(list(columns.values())).astype(float)

    def predict(self, rides: pd.DataFrame) -> np.ndarray:
        return self.design(rides) @ self.estimates

    def predict_or_null(self, rides: pd.DataFrame) -> list[float | None]:
        complete_mask = is_complete(rides, self.formula)
        predictions = iter(self.predict(rides[complete_mask]).tolist())
        return [next(predictions) if complete else None for complete in complete_mask]

    def errors(self, rides: pd.DataFrame) -> np.ndarray:
        return self.predict(rides) - rides[self.formula.label].to_numpy()

    def rmse(self, rides: pd.DataFrame) -> float:
        return float(np.sqrt(np.mean(self.errors(rides) ** 2)))

    def terms(self) -> list[tuple[str, float, bool, int]]:
        """Return a (term, estimate, aliased, rows_used) tuple for each term."""
        return [
            (n, float(e), not independent, self.rows)
            for n, e, independent in zip(self.names, self.estimates, self.independent)
        ]


def is_complete(rides: pd.DataFrame, formula: Formula) -> np.ndarray:
    present = [
        (
            rides[name].fillna("").ne("")
            if rides[name].dtype == object
            else np.isfinite(rides[name])
        )
        for name in formula.predictors
    ]
    return np.all(present, axis=0)


def fit(rides: pd.DataFrame, formula: Formula = TIP_FORMULA) -> ReferenceFit | None:
    if rides.empty:
        return None
    result = ReferenceFit(
        formula,
        {name: sorted(set(rides[name])) for name in formula.factors},
        len(rides),
    )
    design = result.design(rides)
    basis, independent = np.empty((len(rides), 0)), []
    for column in design.T:
        residual = column - basis @ (basis.T @ column)
        residual -= basis @ (basis.T @ residual)
        independent.append(np.linalg.norm(residual) > 1e-9 * np.linalg.norm(column))
        if independent[-1]:
            basis = np.column_stack([basis, residual / np.linalg.norm(residual)])
    result.independent = np.array(independent)
    result.estimates = np.zeros(design.shape[1])
    label = rides[formula.label].to_numpy()
    result.estimates[result.independent] = np.linalg.solve(
        basis.T @ design[:, result.independent], basis.T @ label
    )
    return result


def terms(
    rides: pd.DataFrame, formula: Formula = TIP_FORMULA
) -> list[tuple[str, float, bool, int]]:
    return fit(rides, formula).terms() if len(rides) else []


def get_slope_terms(coefficients: Rows) -> list[tuple]:
    """Return all terms except the intercept, which changes when a predictor is centred."""
    rows = (
        collect_rows(coefficients)
        if isinstance(coefficients, DataFrame)
        else coefficients
    )
    return [row for row in rows if row[0] != "intercept"]


def make_large_offset_rides() -> tuple[list[dict], pd.DataFrame]:
    """Return rides with large predictor offsets, and the same rides centred.

    `pickup_week` has mean 1e9 and standard deviation 1, and `pickup_weekday` is twice `pickup_week`.
    """
    deviations = (np.random.default_rng(1).normal(size=600) * 2**20).round() / 2**20
    centred = [
        row | {"pickup_week": x, "pickup_weekday": 2 * x}
        for row, x in zip(random_rides(600, seed=9), deviations.tolist())
    ]
    shifted = [
        row
        | {
            "pickup_week": row["pickup_week"] + 1e9,
            "pickup_weekday": row["pickup_weekday"] + 2e9,
        }
        for row in centred
    ]
    return (
        shifted,
        create_arrow_table(centred, TABLE_SCHEMAS["train_rides"]).to_pandas(),
    )


def predict_from_lines(data_dir: str) -> list[tuple]:
    """Fit on the trip and fare files, then return the keys and prediction for each clean ride in the joined files."""
    train_rides = select(
        data_dir, f"FROM ({RIDES_JOINED_FROM_LINES}) WHERE {IS_USABLE}"
    )
    rides = select(data_dir, f"FROM ({JOINED_FILE_ROWS}) WHERE {IS_CLEAN}")
    model = fit(train_rides)
    keys = rides[["medallion", "hack_license", "pickup_datetime"]].itertuples(
        index=False, name=None
    )
    return (
        [
            (*key, prediction)
            for key, prediction in zip(keys, model.predict_or_null(rides))
        ]
        if model
        else []
    )
