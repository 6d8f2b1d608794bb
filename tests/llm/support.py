"""Test data helpers for the corpus operators. All texts, pages and vectors in these tests are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripflow.sources.columnar import create_local_df

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """anchor block bucket content count digest draw family host html id kept label language n_tokens name path
    payload position rank route row score selected shard size slot source spans start token_ids turn vector""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "A",
    "é   \U0001f695",
    "nul\x00byte",
    "x" * 5000,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
            if name not in df.columns
        }
    )


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    return with_conflicting_columns(create_local_df(spark, rows, schema))


def random_words(count: int, seed: int, vocab_size: int = 10_000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def split_words(text: str | None) -> list[str]:
    """Split text into words using `bytes.split`, which splits only on the six ASCII whitespace characters."""
    return [word.decode() for word in (text or "").encode().split()]


def deduplicate_by_max_value(rows: Iterable[tuple]) -> dict:
    """Drop null ids and keep the greatest text per id, matching the operators that compare rows."""
    return dict(sorted((key, text or "") for key, text in rows if key is not None))
