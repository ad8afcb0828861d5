"""Row numbers, running totals and medians over groups that are too large for one task.

A window function sorts each group in a single task. These operators instead range-partition the data, process
the ranges in parallel, and offset each range by the totals of the preceding ones.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.numbers import without_negative_zero
from classmill.runtime.scratch import materialize
from classmill.runtime.session import get_shuffle_partitions

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_ROW_INDEX_BITS = 33
_RANGES_PER_TASK = 8
_MAX_RANGES = 20_000


def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, which should have no ties."""
    sorted_df = materialize(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    partition_offset = F.get(
        F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return sorted_df.withColumn(
        output_col, partition_offset + F.col("_place") % (1 << _ROW_INDEX_BITS)
    ).drop("_place")


def running_totals(
    rows: DataFrame,
    by: Sequence[str],
    value: str,
    descending: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Compute running totals of additive aggregates per group and distinct ``value``, which must be a finite number.

    Each aggregate ``x`` produces three columns: ``x`` for the current value, ``x_running`` for the inclusive
    cumulative sum, and ``x_total`` for the group total. Equal values are pre-aggregated before any shuffle, so
    skewed groups or values do not overload a task.
    """
    bucketed = _with_value_range(
        rows.withColumn(value, without_negative_zero(F.col(value))), value
    )
    per_value = bucketed.groupBy(*by, "_range", value).agg(
        *[agg.alias(name) for name, agg in aggregates.items()]
    )
    per_range = per_value.groupBy(*by, "_range").agg(
        *[F.sum(name).alias(name) for name in aggregates]
    )

    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first
    group_window = Window.partitionBy(*by).orderBy(sort_order("_range"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each range gets a null-valued sentinel row that sorts first and holds the range's offsets and the group totals.
    range_offsets = per_range.select(
        *by,
        "_range",
        *[F.sum(name).over(preceding_window).alias(name) for name in aggregates],
        *[F.sum(name).over(total_window).alias(f"{name}_total") for name in aggregates],
    )
    running_window = (
        Window.partitionBy(*by, "_range")
        .orderBy(sort_order(value))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        per_value.unionByName(range_offsets, allowMissingColumns=True)
        .select(
            *by,
            value,
            *aggregates,
            *[
                F.sum(name).over(running_window).alias(f"{name}_running")
                for name in aggregates
            ],
            *[
                F.max(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in aggregates
            ],
        )
        .where(F.col(value).isNotNull())
    )


def summarize_values(rows: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Compute ``count``, ``mean``, exact ``median``, sample ``std``, ``min`` and ``max`` of finite values per group.

    Unlike Spark's ``median``, this never shuffles all of a group's distinct values to one task. ``rows`` is scanned
    three times, so materialize it first if it is expensive to compute.
    """
    stats = rows.groupBy(*by).agg(
        F.count(value).alias("count"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    lower_median = F.min(F.when(F.expr("2 * n_running >= n_total"), F.col(value)))
    upper_median = F.min(F.when(F.expr("2 * n_running > n_total"), F.col(value)))
    medians = (
        running_totals(rows, by, value, n=F.count("*"))
        .groupBy(F.struct(*by).alias("_group"))
        .agg((lower_median / 2 + upper_median / 2).alias("median"))
    )
    return stats.join(medians, F.struct(*by) == F.col("_group")).drop("_group")


def _with_value_range(rows: DataFrame, value: str) -> DataFrame:
    """Add ``_range``, the index of the approximate quantile bucket that contains the value.

    Boundaries are computed up front, so bucket assignment is deterministic across task retries.
    """
    n_partitions = get_shuffle_partitions(rows.sparkSession)
    n_ranges = min(_RANGES_PER_TASK * n_partitions, _MAX_RANGES)
    boundaries = rows.approxQuantile(
        value, [i / n_ranges for i in range(1, n_ranges)], 0.5 / n_ranges
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    return Bucketizer(splits=splits, inputCol=value, outputCol="_range").transform(rows)
