"""Approximate quantiles and distinct counts using fixed-size sketches, for groups of any size.

``values`` are SQL expressions, all sketched in a single pass. ``value_no`` is the 0-based index into ``values``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The KLL sketch is exact up to this many values. Above that, the rank error is at most 0.0005 with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
# The theta sketch retains the 63-bit hash of every value up to 2**14 entries. Above that, its standard error is 0.8%.
_DISTINCT_SKETCH_BITS = 14
_TASKS_PER_MERGE = 512


def approx_quantile_boundaries(
    rows: DataFrame, by: Sequence[str], values: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return ``cuts`` per group and ``value_no``: an array of observed values that bound roughly equal-count buckets."""
    sketch_exprs = [
        f"kll_sketch_agg_double({value}, {_QUANTILE_SKETCH_SIZE})" for value in values
    ]
    merged = _merge_sketches(
        rows, by, sketch_exprs, F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    )
    ranks = F.expr(
        f"array({', '.join(f'{i / n_buckets!r}D' for i in range(1, n_buckets))})"
    )
    return merged.select(
        *by, "value_no", F.kll_sketch_get_quantile_double("sketch", ranks).alias("cuts")
    )


def approx_distinct_counts(
    rows: DataFrame, by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """Return ``approx_distinct`` per group and ``value_no``. Counts are exact up to 16,384 and estimated above that."""
    sketch_exprs = [
        f"theta_sketch_agg({value}, {_DISTINCT_SKETCH_BITS})" for value in values
    ]
    merged = _merge_sketches(
        rows, by, sketch_exprs, F.theta_union_agg("sketch", _DISTINCT_SKETCH_BITS)
    )
    return merged.select(
        *by, "value_no", F.theta_sketch_estimate("sketch").alias("approx_distinct")
    )


def with_bucket_index(rows: DataFrame, value: str, max_boundaries: int) -> DataFrame:
    """Add ``n_reached``, the number of the row's sorted ``cuts`` at or below ``value``, using binary search."""
    rows = rows.withColumn("n_reached", F.lit(0))
    for bit in reversed(range(max_boundaries.bit_length())):
        probe = f"n_reached + {1 << bit}"
        rows = rows.withColumn(
            "n_reached",
            F.expr(f"if(get(cuts, {probe} - 1) <= `{value}`, {probe}, n_reached)"),
        )
    return rows


def _merge_sketches(
    rows: DataFrame, by: Sequence[str], sketch_exprs: Sequence[str], merge_expr: Column
) -> DataFrame:
    """Merge per-task sketches in two stages, so no single task has to read a sketch from every input split."""
    return (
        rows.withColumn(
            "_merge_group", F.floor(F.spark_partition_id() / _TASKS_PER_MERGE)
        )
        .groupBy(*by, "_merge_group")
        .agg(F.expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .select(*by, F.posexplode("sketches").alias("value_no", "sketch"))
        .groupBy(*by, "value_no")
        .agg(merge_expr.alias("sketch"))
    )
