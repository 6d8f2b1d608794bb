"""Choose a join strategy based on table size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20


def broadcast_if_small(
    lookup_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Measure the lookup table, then hint a broadcast join if it is small and a sort-merge join otherwise.

    Spark overestimates the size of a table derived from a large one, and would shuffle the other side of the join
    before runtime statistics correct the estimate.
    """
    head = lookup_df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows or head.nbytes > MAX_BROADCAST_BYTES:
        return lookup_df.hint("merge")
    return broadcast(lookup_df.sparkSession.createDataFrame(head, lookup_df.schema))
