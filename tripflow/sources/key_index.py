"""Index of the join keys in each feed's files, used to skip files that cannot match new rows in an incremental join.

The index stores a 64-bit hash of each distinct key in each file. A Bloom filter per file would be smaller, but a
batch of a million keys would get a hit in nearly every filter. If the key includes a timestamp, entries are sorted by
its day, so a lookup skips the row groups of all other days.
"""

from collections.abc import Callable, Collection
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.functions.paths import decode_uri
from tripflow.functions.values import quoted
from tripflow.operators.joining import has_join_key, joined_columns, match_rows
from tripflow.plans import Recipe
from tripflow.plans.feed import is_numeric
from tripflow.sources import storage
from tripflow.sources.columnar import read_table, overwrite_table
from tripflow.sources.manifest import URI

LEFT, RIGHT = SIDES = (0, 1)
# One task can hash and sort this many keys, each with its file path, in a few hundred MB.
KEYS_PER_TASK = 1_000_000
_ZONES = 1 << 14


class KeyIndex:
    """Join key index for a recipe's two feeds, in a hidden folder of the job's target. `side` is `LEFT` or `RIGHT`."""

    def __init__(self, spark: SparkSession, target: str, recipe: Recipe):
        self._spark, self._recipe = spark, recipe
        self._feeds = (recipe.left, recipe.right)
        self._keys = (recipe.left_key, recipe.right_key)
        self._folders = [
            storage.join_path(target, "_keys", feed.name) for feed in self._feeds
        ]

    def add(self, side: int, rows: DataFrame, part: int) -> None:
        """Index the join keys of `rows`, overwriting any existing `part`. Rows must include their file's `URI`."""
        entries_df = _deduplicate_entries(
            self._fingerprints(side, rows, URI), rows.count()
        ).sortWithinPartitions("zone", URI)
        overwrite_table(entries_df, storage.join_path(self._folders[side], str(part)))

    def new_pairs(
        self,
        read_files: Callable[[int, Collection[str]], DataFrame],
        new_files: list[set[str]],
        filter_old_files: Callable[[int, DataFrame], DataFrame] | None,
        condition: str = "true",
        extra: Collection[str] = (),
    ) -> DataFrame:
        """Return all joined pairs with at least one row from either side's `new_files`; see `joined_columns`.

        `read_files(side, files)` loads rows. `filter_old_files(side, files_df)` filters a DataFrame with a `file`
        column to the old files eligible for matching; it is None if there are none. Eligible files are read only if
        they share a join key with a new row.
        """
        new_dfs = [read_files(side, new_files[side]) for side in SIDES]
        old_left_df, old_right_df = (
            (
                self._partners(
                    side,
                    new_dfs[1 - side],
                    new_files[side],
                    read_files,
                    filter_old_files,
                )
                if filter_old_files and new_files[1 - side]
                else None
            )
            for side in SIDES
        )
        join_inputs = [
            (
                new_dfs[LEFT],
                (
                    new_dfs[RIGHT]
                    if old_right_df is None
                    else new_dfs[RIGHT].union(old_right_df)
                ),
            )
        ]
        join_inputs += [] if old_left_df is None else [(old_left_df, new_dfs[RIGHT])]
        matched_dfs = (
            match_rows(left, right, self._recipe, condition=condition)
            for left, right in join_inputs
        )
        return reduce(
            DataFrame.union,
            (joined_columns(df, self._recipe, extra) for df in matched_dfs),
        )

    def _partners(
        self,
        side: int,
        probe_df: DataFrame,
        new_files: set[str],
        read_files: Callable,
        filter_old_files: Callable,
    ):
        """Return this side's old rows that may match the other side's `probe_df`, or None if no files match."""
        probe_keys_df = self._fingerprints(1 - side, probe_df).distinct()
        zones_sql = ", ".join(
            [
                "-1",
                *(
                    str(zone)
                    for (zone,) in probe_keys_df.select("zone").distinct().collect()
                ),
            ]
        )
        schema = f"zone int, key bigint, {URI} string"
        entries_df = read_table(
            self._spark, self._folders[side], schema, missing_ok=True, recursive=True
        )
        matched_uris_df = (
            entries_df.filter(f"zone IN ({zones_sql})")
            .join(probe_keys_df, "key", "left_semi")
            .select(URI)
            .distinct()
        )
        files = {
            file
            for (file,) in filter_old_files(
                side, matched_uris_df.selectExpr(f"{decode_uri(URI)} AS file")
            ).collect()
        } - new_files
        return (
            read_files(side, files).filter(f"{self._zone(side)} IN ({zones_sql})")
            if files
            else None
        )

    def _fingerprints(
        self, side: int, rows: DataFrame, *extra_columns: str
    ) -> DataFrame:
        keyed_df = rows.filter(has_join_key(self._feeds[side], self._keys[side]))
        return keyed_df.selectExpr(
            f"{self._zone(side)} AS zone",
            f"{self._fingerprint(side)} AS key",
            *extra_columns,
        )

    def _fingerprint(self, side: int) -> str:
        """Build the SQL join key hash. Omit columns the join would coerce, so matching rows always hash equally."""
        hash_inputs = ["0"]
        for column_names in zip(*self._keys):
            left_type, right_type = (
                feed.columns[name] for feed, name in zip(self._feeds, column_names)
            )
            if is_numeric(left_type) and is_numeric(right_type):
                hash_inputs.append(f"double({quoted(column_names[side])}) + 0D")
            elif left_type == right_type:
                hash_inputs.append(quoted(column_names[side]))
        return f"xxhash64({', '.join(hash_inputs)})"

    def _zone(self, side: int) -> str:
        """Build the SQL for a row's zone (bucket). A fixed count bounds the zone list even with bad timestamps."""
        if not self._recipe.time_is_text_key:
            return f"int(pmod({self._fingerprint(side)}, {_ZONES}))"
        epoch_day = (
            f"unix_date(try_cast(left({quoted(self._recipe.time_column)}, 10) AS date))"
        )
        return f"coalesce(pmod({epoch_day}, {_ZONES}), 0)"


def _deduplicate_entries(entries_df: DataFrame, rows: int) -> DataFrame:
    """Deduplicate index entries, scaling the number of partitions to the row count `rows`.

    Spark would size partitions by shuffle bytes, which are a small fraction of the entries' in-memory size. Above
    `KEYS_PER_TASK` rows, entries are deduplicated within chunks of that size, which also spreads a hot key across
    tasks. Such a key then has one entry per chunk, which does not affect lookup results.
    """
    if rows <= KEYS_PER_TASK:
        return entries_df.distinct()
    num_partitions = max(
        ceil(rows / KEYS_PER_TASK),
        entries_df.sparkSession.sparkContext.defaultParallelism,
    )
    salted_df = entries_df.withColumn(
        "stretch", expr(f"monotonically_increasing_id() DIV {KEYS_PER_TASK}")
    )
    return (
        salted_df.repartition(num_partitions, "key", "stretch")
        .distinct()
        .drop("stretch")
    )
