"""Per-feature statistics, keyed by ``slot``, the index into the ``features`` array."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.numbers import is_finite, without_negative_zero
from classmill.operators.curves import concordant_pairs, threshold_counts
from classmill.operators.ordering import running_totals
from classmill.operators.sketches import (
    approx_distinct_counts,
    approx_quantile_boundaries,
)
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import materialize


def slot_values(
    examples: DataFrame, *keep_cols: str, slots: Sequence[int] | None = None
) -> DataFrame:
    """Explode ``features`` into (``slot``, ``value``) rows, optionally limited to ``slots``; -0.0 becomes 0.0."""
    if slots is None:
        exploded = examples.select(
            *keep_cols, F.posexplode("features").alias("slot", "value")
        )
    else:
        stack_args = ", ".join(f"{slot}, features[{slot}]" for slot in slots)
        generator = (
            f"stack({len(slots)}, {stack_args})"
            if slots
            else "posexplode(slice(features, 1, 0))"
        )
        exploded = examples.selectExpr(*keep_cols, f"{generator} AS (slot, value)")
    return exploded.withColumn("value", without_negative_zero(F.col("value")))


def summarize_slots(examples: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, mean, sample stddev and range per slot and group. Non-finite values only count in ``n_bad``."""
    value = F.col("value")
    return (
        slot_values(examples, *by)
        .withColumn("value", F.when(is_finite(value), value))
        .groupBy("slot", *by)
        .agg(
            F.count(value).alias("n_finite"),
            F.count_if(value.isNull()).alias("n_bad"),
            F.count_if(value != 0).alias("n_nonzero"),
            F.avg(value).alias("mean_value"),
            F.stddev_samp(value).alias("std_value"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )


def rank_slots_by_auc(examples: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of each finite feature against ``label`` and rank by distance from 0.5."""
    counts = materialize(
        slot_values(examples, "label")
        .groupBy("slot", "label", F.col("value").alias("score"))
        .count()
    )
    # Compare pair counts so that AUCs symmetric about 0.5 tie exactly. The global window has only one row per slot.
    rank_window = Window.orderBy(F.expr("abs(2 * n_ordered - n_pairs)").desc(), "slot")
    return (
        threshold_counts(counts, ["slot"], weight="count")
        .groupBy("slot", F.expr("double(n_positive) * n_negative AS n_pairs"))
        .agg(concordant_pairs().alias("n_ordered"))
        .where("n_pairs > 0")
        .select(
            "slot",
            F.expr("n_ordered / n_pairs AS auc"),
            F.row_number().over(rank_window).alias("strength_rank"),
        )
    )


def compare_slots(train_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute ``max_gap``, the exact Kolmogorov-Smirnov distance per slot between two datasets with finite features.

    ``n_below`` and ``n_above`` count new values outside the training range. The result is empty if either input
    is empty.
    """
    combined = train_df.selectExpr("0 AS is_new", "features").union(
        new_df.selectExpr("1 AS is_new", "features")
    )
    counts = materialize(
        slot_values(combined, "is_new").groupBy("slot", "is_new", "value").count()
    )
    aggregates = {
        "train": F.expr("sum(count * (1 - is_new))"),
        "new": F.expr("sum(count * is_new)"),
    }
    return (
        running_totals(counts, ["slot"], "value", **aggregates)
        .where("train_total > 0 AND new_total > 0")
        .groupBy(
            "slot",
            F.col("train_total").alias("n_train"),
            F.col("new_total").alias("n_new"),
        )
        .agg(
            F.expr(
                "max(abs(train_running / train_total - new_running / new_total)) AS max_gap"
            ),
            F.expr("sum(if(train_running = 0, new, 0)) AS n_below"),
            F.expr("sum(if(train_running - train = train_total, new, 0)) AS n_above"),
        )
    )


def estimate_slot_cardinality(examples: DataFrame, n_features: int) -> DataFrame:
    """Compute ``approx_distinct`` per slot in one pass with bounded memory. Counts up to 16,384 are exact."""
    counts = approx_distinct_counts(
        examples, [], _slot_expressions(n_features)
    ).withColumnRenamed("value_no", "slot")
    slots = create_local_dataframe(
        examples.sparkSession, zip(range(n_features)), "slot int"
    )
    return slots.join(counts, "slot", "left").fillna(0)


def equal_frequency_cuts(
    examples: DataFrame, n_features: int, n_bins: int
) -> DataFrame:
    """Return approximate equal-frequency bin boundaries per slot as ``cut_value``, with a 1-based ``cut_no``."""
    return (
        approx_quantile_boundaries(examples, [], _slot_expressions(n_features), n_bins)
        .selectExpr("value_no AS slot", "posexplode(cuts) AS (position, cut_value)")
        .selectExpr("slot", "position + 1 AS cut_no", "cut_value")
    )


def _slot_expressions(n_features: int) -> list[str]:
    return [f"features[{slot}]" for slot in range(n_features)]
