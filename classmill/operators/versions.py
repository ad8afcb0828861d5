"""Select the latest version of each record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.lookup import Lookup


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by``, plus any aggregates over all rows for that key.

    Using an aggregation lets each task reduce hot keys before the shuffle, and also works on streaming DataFrames.
    """
    record = F.struct(*[name for name in df.columns if name not in keys])
    latest = F.max_by(record, F.struct(*order_by)).alias("_latest")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )


def get_newer_versions(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    previous_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest update per key, if the key is new or the update is newer than the existing row by ``order_by``.

    ``existing`` must have one row per key, and nulls sort first. The ``previous`` struct holds the existing row's
    ``order_by`` and ``previous_columns`` values. Only those columns and the keys are read, and for a small batch
    only the matching rows are shuffled.
    """
    updated_keys = Lookup.of(updates.select(*keys).distinct(), keys)
    previous = updated_keys.keep_matching(existing).select(
        *keys, F.struct(*order_by, *previous_columns).alias("previous")
    )
    previous_order = F.struct(
        *[F.col("previous")[name].alias(name) for name in order_by]
    )
    return (
        latest_per_key(updates, keys, order_by)
        .join(previous, list(keys), "left")
        .where(F.col("previous").isNull() | (F.struct(*order_by) > previous_order))
    )
