"""Key salting for skewed joins, where one key may account for a large share of the input or output rows.

Spark splits skewed partitions based on their size in bytes. That misses a key with millions of identical rows, which
compress to almost nothing, and a key with a few thousand rows on each side, which fans out to millions of output rows.
This module therefore detects hot keys by row count and salts them.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from math import ceil, sqrt

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, explode, expr, lit

from tripflow.functions.values import quoted
from tripflow.operators.sizing import MAX_BROADCAST_ROWS
from tripflow.sources.columnar import create_local_df

SALT_COLUMN = "_salt"
MIN_HOT_ROWS = 100_000
PAIRS_PER_TASK = 2_000_000
_MIN_SAMPLE_COUNT = 1_000
_LISTED_KEYS = 2_000
_SLOTS = 1 << 18


@dataclass(frozen=True)
class Salting:
    """A salting plan that maps each hot key's hash to the number of splits for its left and right rows.

    The splits form a grid with one salt per cell. Each row is replicated to every cell of its split, so each pair of
    left and right rows joins exactly once.

    The hottest keys have dedicated `grids`. The remaining hot keys are hashed into a fixed number of `slots`, which
    bounds the data collected and broadcast. Non-skewed keys that hash to one of those slots are salted too.

    `sized` is the partition count required by the row count when both sides are large, and 0 otherwise.
    """

    grids: Mapping[int, tuple[int, int]] = field(default_factory=dict)
    slots: Mapping[int, tuple[int, int]] = field(default_factory=dict)
    sized: int = 0

    @classmethod
    def measure(
        cls,
        left_keys: DataFrame,
        right_keys: DataFrame | None = None,
        rows_per_task: int | None = None,
    ) -> "Salting":
        """Detect hot keys: those that exceed `PAIRS_PER_TASK`, fill half a shuffle partition, or hold 5% of all rows.

        Key counts are estimated from a sample, which affects only the join's partitioning, never its result. With
        `rows_per_task`, also compute the partition count, unless one side is small enough to broadcast.
        """
        fraction = min(_MIN_SAMPLE_COUNT / MIN_HOT_ROWS, 1.0)
        samples = (
            keys.sample(fraction, seed=1).selectExpr(
                f"{_key_hash_sql(keys.columns)} AS key", f"{is_left} AS is_left"
            )
            for keys, is_left in ((left_keys, "true"), (right_keys, "false"))
            if keys is not None
        )
        counts = (
            reduce(DataFrame.union, samples)
            .rollup("key")
            .agg(
                expr(f"count_if(is_left) / {fraction}D AS left"),
                expr(f"count_if(NOT is_left) / {fraction}D AS right"),
            )
        )
        # A key missing from one side's sample may still have rows there, so smooth each count by half a sampled row.
        estimated_pairs = (col("left") + 0.5 / fraction) * (
            col("right") + 0.5 / fraction
        )
        counts = counts.withColumn("tasks", estimated_pairs / PAIRS_PER_TASK)
        skew_score = expr(f"greatest(tasks, (left + right) / {MIN_HOT_ROWS})")
        hot_keys = counts.filter(skew_score >= 1)
        # The rollup's grand total sorts first.
        total, *top_keys = hot_keys.orderBy(skew_score.desc(), "key").limit(
            _LISTED_KEYS + 1
        ).collect() or [None]
        slot_counts = []
        if len(top_keys) == _LISTED_KEYS:
            overflow_keys = hot_keys.filter(
                f"key NOT IN {_hash_list_sql(row.key for row in top_keys)}"
            )
            slot_counts = (
                overflow_keys.groupBy(expr(f"pmod(key, {_SLOTS})"))
                .max("left", "right", "tasks")
                .collect()
            )
        both_large = (
            rows_per_task
            and total
            and min(total.left, total.right) > MAX_BROADCAST_ROWS
        )
        required_partitions = (
            ceil((total.left + total.right) / rows_per_task) if both_large else 0
        )
        num_partitions = max(_get_shuffle_partitions(left_keys), required_partitions)
        return cls(
            _plan_salt_grids(top_keys, total, num_partitions),
            _plan_salt_grids(slot_counts, total, num_partitions),
            required_partitions,
        )

    def left(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._salted(
            rows,
            key,
            "left",
            "sequence(_part * _grid.right, (_part + 1) * _grid.right - 1)",
        )

    def right(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        return self._salted(
            rows,
            key,
            "right",
            "sequence(_part, _grid.left * _grid.right - 1, _grid.right)",
        )

    def _salted(
        self, rows: DataFrame, key: Sequence[str], side: str, salts_sql: str
    ) -> DataFrame:
        """Add the salt column. Without hot keys it is a constant, which Spark optimizes out of the join.

        Rows are assigned to splits by position, since duplicates cannot be distinguished by value. The input should
        be read from files with no intervening shuffle, so the assignment is deterministic across task retries. The
        partition count is explicit to stop AQE from coalescing the small salted partitions.
        """
        num_partitions = max(_get_shuffle_partitions(rows), self.sized)
        if not self.grids and not self.slots:
            if num_partitions > _get_shuffle_partitions(rows):
                rows = rows.repartition(num_partitions, *map(quoted, key))
            return rows.withColumn(SALT_COLUMN, lit(0))
        grid_sql = _salt_grid_sql(1, 1)
        if self.slots:
            slots = [(slot, *splits) for slot, splits in self.slots.items()]
            slots = create_local_df(
                rows.sparkSession,
                slots,
                "_slot bigint, _left_parts int, _right_parts int",
            )
            rows = rows.join(
                broadcast(slots),
                expr(f"_slot = pmod({_key_hash_sql(key)}, {_SLOTS})"),
                "left",
            )
            grid_sql = _salt_grid_sql(
                "coalesce(_left_parts, 1)", "coalesce(_right_parts, 1)"
            )
        if self.grids:
            entries = ", ".join(
                f"{key_hash}L, {_salt_grid_sql(*splits)}"
                for key_hash, splits in self.grids.items()
            )
            grid_sql = f"if({_key_hash_sql(key)} IN {_hash_list_sql(self.grids)}, map({entries})[{_key_hash_sql(key)}], {grid_sql})"
        salted_df = (
            rows.withColumn("_grid", expr(grid_sql))
            .withColumn(
                "_part",
                expr(
                    f"int(pmod(xxhash64(monotonically_increasing_id()), _grid.{side}))"
                ),
            )
            .withColumn(SALT_COLUMN, explode(expr(salts_sql)))
            .drop("_slot", "_left_parts", "_right_parts", "_grid", "_part")
        )
        return salted_df.repartition(num_partitions, *map(quoted, key), SALT_COLUMN)


def _plan_salt_grids(
    counts: Iterable[Row], total: Row | None, num_partitions: int
) -> dict[int, tuple[int, int]]:
    grids = {}
    for key, left_rows, right_rows, tasks in counts:
        row_fraction = (left_rows + right_rows) / (total.left + total.right)
        is_large = (
            left_rows + right_rows >= MIN_HOT_ROWS
            and row_fraction * max(2 * num_partitions, 20) >= 1
        )
        if is_large or tasks > 1:
            grids[key] = _grid(
                left_rows,
                right_rows,
                (
                    4 * num_partitions
                    if is_large
                    else min(ceil(tasks), 4 * num_partitions)
                ),
            )
    return grids


def _grid(left_rows: float, right_rows: float, cells: int) -> tuple[int, int]:
    """Choose split counts proportional to each side's row count to minimize row replication."""
    left_splits = (
        min(max(round(sqrt(cells * left_rows / right_rows)), 1), cells)
        if right_rows
        else cells
    )
    return left_splits, ceil(cells / left_splits)


def _salt_grid_sql(left_splits: int | str, right_splits: int | str) -> str:
    return f"named_struct('left', {left_splits}, 'right', {right_splits})"


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _hash_list_sql(hashes: Iterable[int]) -> str:
    return f"({', '.join(f'{value}L' for value in hashes)})"


def _key_hash_sql(key: Sequence[str]) -> str:
    """Build SQL that hashes the key columns as strings, so equal keys of different integer types hash the same.

    Collisions are harmless: they only cause an extra key to be salted.
    """
    return f"xxhash64({', '.join(f'string({quoted(name)})' for name in key)})"
