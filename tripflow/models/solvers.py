"""From tables of cells to fits: many narrow ones side by side, and a wide one by a solver that keeps it sparse.

Tasks receive this module by value, together with those that do the algebra.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.models.crossed_factors import solve_crossed
from tripflow.models.least_squares import (
    FitBatch,
    Moments,
    restrict_to_predictors,
    build_term_index,
)
from tripflow.models.wide_factor import solve_wide
from tripflow.plans.formula import Formula

_MAX_CHUNK_ENTRIES = 1 << 21
_DENSE_TERMS = 512


def solve_cells(cells: pa.Table, formula: Formula) -> FitBatch:
    """The one fit of all these cells."""
    terms, term_of_cell = build_term_index(cells, formula)
    if _is_wide(len(terms), formula):
        levels = sorted(len(np.unique(term[term >= 0])) for term in term_of_cell)
        return (
            solve_crossed if _is_crossed(len(terms), levels, formula) else solve_wide
        )(cells, formula)
    return Moments.pooled(cells, formula).solve()


def compute_subset_rmse(
    cells: pa.Table, formula: Formula, subsets: Sequence[Collection[str]]
) -> np.ndarray:
    """For each subset of the predictors, the root mean squared residual of the fit on those alone."""
    terms, _ = build_term_index(cells, formula)
    if _is_wide(len(terms), formula):
        return np.array(
            [
                solve_cells(
                    restrict_to_predictors(cells, formula, subset), formula
                ).rmse[0]
                for subset in subsets
            ]
        )
    allowed = np.array(
        [[predictor in subset for predictor, _ in terms] for subset in subsets]
    )
    return Moments.pooled(cells, formula).take([0] * len(subsets)).solve(allowed).rmse


def solve_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str], formula: Formula
) -> Iterator[pa.RecordBatch]:
    """One fit per group of cells, which arrive sorted by their key. Only one unfinished group is held back."""
    pending = None
    for batch in batches:
        cells = pa.concat_tables(
            [table for table in (pending, pa.table(batch)) if table is not None]
        )
        starts = _find_group_starts(cells, key)
        sizes = np.diff(starts, append=cells.num_rows)
        if sizes.max() > formula.max_cells:
            group = cells.select(key).take([starts[sizes.argmax()]]).to_pylist()[0]
            raise ValueError(
                f"The group {group} has more combinations of categorical values than max_cells"
            )
        pending = cells.slice(starts[-1])
        yield from _solve_chunk(cells.slice(0, starts[-1]), key, formula)
    if pending is not None:
        yield from _solve_chunk(pending, key, formula)


def solve_expanding_window(cells: pa.Table, time: str, formula: Formula) -> pa.Table:
    """For each time among the cells, the fit on all cells up to and including it."""
    times, moment = np.unique(cells[time].to_numpy(), return_inverse=True)
    terms = len(build_term_index(cells, formula)[0])
    step = 1 if _is_wide(terms, formula) else max(_MAX_CHUNK_ENTRIES // terms**2, 1)
    chunks = []
    for first in range(0, len(times), step):
        so_far = moment < first + step
        sets = min(step, len(times) - first)
        if sets == 1:
            chunks.append(solve_cells(cells.filter(so_far), formula).to_arrow())
            continue
        # Cells from before the chunk count toward its first time.
        moments = Moments.from_cells(
            cells.filter(so_far), formula, np.maximum(moment[so_far] - first, 0), sets
        )
        chunks.append(moments.running_total().solve().to_arrow())
    return pa.concat_tables(chunks).add_column(0, time, pa.array(times))


def _solve_chunk(
    cells: pa.Table, key: Sequence[str], formula: Formula
) -> Iterator[pa.RecordBatch]:
    """Solve whole groups together, halving the chunk while the union of their levels makes the stack too large."""
    if not cells.num_rows:
        return
    starts = _find_group_starts(cells, key)
    terms = len(build_term_index(cells, formula)[0])
    if len(starts) == 1:
        fits = solve_cells(cells, formula).to_arrow()
    elif _is_wide(terms, formula) or len(starts) * terms**2 > _MAX_CHUNK_ENTRIES:
        middle = starts[len(starts) // 2]
        yield from _solve_chunk(cells.slice(0, middle), key, formula)
        yield from _solve_chunk(cells.slice(middle), key, formula)
        return
    else:
        set_of_cell = (
            np.searchsorted(starts, np.arange(cells.num_rows), side="right") - 1
        )
        fits = (
            Moments.from_cells(cells, formula, set_of_cell, len(starts))
            .solve()
            .to_arrow()
        )
    keys = cells.select(key).take(starts)
    yield from pa.table(
        keys.columns + fits.columns, keys.column_names + fits.column_names
    ).to_batches()


def _is_wide(terms: int, formula: Formula) -> bool:
    return bool(formula.factors) and terms > min(_DENSE_TERMS, formula.max_terms)


def _is_crossed(terms: int, levels: Sequence[int], formula: Formula) -> bool:
    """Whether a second categorical predictor leaves too many terms beside the widest, whose `levels` come last."""
    others = terms - levels[-1]
    return len(levels) > 1 and others * max(others, levels[-1]) > formula.max_terms**2


def _find_group_starts(cells: pa.Table, key: Sequence[str]) -> np.ndarray:
    changes = [
        pc.not_equal(cells[name][1:], cells[name][:-1]).to_numpy() for name in key
    ]
    return np.flatnonzero(np.concatenate([[True], np.any(changes, axis=0)]))
