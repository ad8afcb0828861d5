"""Convert record updates into incremental deltas for the cells of a count table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.internal import InternalFunction

# Spark rejects chained aggregations in update mode, as a watermark could drop rows between them. None is used here.
MOVE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}

_MAX_BIGINT = 2**63 - 1


def compute_cell_deltas(
    versions_df: DataFrame, key: str, order_cols: Sequence[str], cell_col: str
) -> DataFrame:
    """For a stream of record versions, emit a ``change`` of +1 for a record's new cell and -1 for its previous one.

    A record's cell is the ``cell_col`` value (a non-null string) of its latest version by ``order_cols``, which are
    integer columns sorted nulls last. The state stores only these columns for three versions per key and is looked
    up by key, so batch cost is independent of history length. Duplicate and stale versions produce no deltas.

    Start the stream in update mode, with ``MOVE_SETTINGS``.
    """
    version = F.struct(
        *[F.coalesce(name, F.lit(_MAX_BIGINT)).alias(name) for name in order_cols],
        cell_col
    )
    # Partial aggregation keeps one version per key in each task, so a hot key does not skew the shuffle.
    latest_df = versions_df.groupBy(key).agg(
        _collect_top_n(version, 1)[0].alias("latest")
    )
    # Each batch emits one row per affected key, and a key's version never decreases. Its top two versions are
    # therefore its version after this batch and its version before it.
    cells_df = latest_df.groupBy(key).agg(
        _collect_top_n(F.col("latest"), 2)[cell_col].alias("cells")
    )
    new_cell = F.get("cells", 0)
    old_cell = F.get("cells", 1)
    deltas = F.stack(
        F.lit(2), new_cell, F.lit(1).cast("bigint"), old_cell, F.lit(-1).cast("bigint")
    )
    return (
        cells_df.where(~new_cell.eqNullSafe(old_cell))
        .select(deltas.alias(cell_col, "change"))
        .dropna()
    )


def _collect_top_n(column: Column, n: int) -> Column:
    """Collect a group's top ``n`` values, descending, with duplicates. Unlike ``collect_list``, state is bounded."""
    return InternalFunction.collect_top_k(column, n, reverse=False)
