"""ROC and F1 curves for a binary ``label`` (0 or 1) and a finite ``score``.

All curves are computed from exact or sketched *threshold counts*, which have one row per group and ``threshold``:

* ``point_no`` is the 1-based index of the threshold, in descending order;
* ``n_true_positive`` and ``n_false_positive`` count the rows at or above the threshold, by label;
* ``new_positive`` and ``new_negative`` are the increments in those counts since the previous threshold;
* ``n_positive`` and ``n_negative`` are the group totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.numbers import without_negative_zero
from classmill.operators.lookup import Lookup
from classmill.operators.ordering import running_totals
from classmill.operators.sketches import approx_quantile_boundaries, with_bucket_index
from classmill.runtime.scratch import materialize

_F1 = "2 * n_true_positive / (n_true_positive + n_false_positive + n_positive)"


def threshold_counts(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute threshold counts at every distinct score. ``weight`` names an optional frequency weight column."""
    row_weight = F.col(weight) if weight else F.lit(1)
    totals = running_totals(
        scored,
        by,
        "score",
        descending=True,
        positive=F.sum(F.col("label") * row_weight),
        negative=F.sum((1 - F.col("label")) * row_weight),
        point=F.lit(1),
    )
    return _as_threshold_counts(totals, by)


def sketched_threshold_counts(
    scored: DataFrame, by: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute exact threshold counts at fewer than ``4 * n_bins`` thresholds per group, without shuffling the scores.

    Thresholds are based on per-label quantiles, so they adapt to skewed score distributions. A score equal to a
    quantile boundary gets its own bucket. Every other bucket holds at most about ``1 / n_bins`` of each label's rows.
    """
    scored = scored.select(
        *by, "label", without_negative_zero(F.col("score")).alias("score")
    )
    boundaries = (
        approx_quantile_boundaries(scored, [*by, "label"], ["score"], n_bins)
        .groupBy(*by)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("cuts")))).alias(
                "cuts"
            )
        )
    )
    bucketed = with_bucket_index(
        Lookup.of(materialize(boundaries), by).attach(scored), "score", 2 * n_bins
    )
    bucket_counts = bucketed.groupBy(
        *by, "n_reached", F.expr("score <=> get(cuts, n_reached - 1)")
    ).agg(
        F.min("score").alias("score"),
        F.sum("label").alias("positive"),
        F.expr("sum(1 - label) AS negative"),
    )
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = bucket_counts.select(
        "*",
        F.count("*").over(running_window).alias("point_running"),
        *[
            F.sum(name).over(running_window).alias(f"{name}_running")
            for name in ("positive", "negative")
        ],
        *[
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in ("positive", "negative")
        ],
    )
    return _as_threshold_counts(totals, by)


def roc_points(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``fpr`` and ``tpr`` at each threshold, plus the endpoints (0, 0) and (1, 1) with a null threshold.

    Groups missing either class are omitted.
    """
    points = F.expr("""stack(3,
            point_no = 1, 0L, double(NULL), 0D, 0D,
            true, point_no, threshold, n_false_positive / n_negative, n_true_positive / n_positive,
            n_true_positive + n_false_positive = n_positive + n_negative, point_no + 1, double(NULL), 1D, 1D
        ) AS (belongs, point_no, threshold, fpr, tpr)""")
    return (
        counts.where("n_positive > 0 AND n_negative > 0")
        .select(*by, points)
        .where("belongs")
        .drop("belongs")
    )


def f_measure_by_threshold(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``f1`` for the positive class at each threshold, with the true and false positive counts."""
    return counts.select(
        *by,
        "point_no",
        "threshold",
        "n_true_positive",
        "n_false_positive",
        F.expr(f"{_F1} AS f1"),
    )


def concordant_pairs() -> Column:
    """Aggregate threshold counts into the number of concordant positive-negative pairs, counting ties as half."""
    return F.expr("sum(new_negative * (n_true_positive - new_positive / 2))")


def curve_summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the class totals, ROC ``auc``, and best ``f1`` with its ``threshold`` for each group.

    AUC is null if either class is missing. F1 ties resolve to the highest threshold.
    """
    return (
        counts.groupBy(*by, "n_positive", "n_negative")
        .agg(
            concordant_pairs().alias("n_ordered"),
            F.expr(f"max(struct({_F1} AS f1, threshold)) AS best"),
        )
        .select(
            *by,
            "n_positive",
            "n_negative",
            F.expr("try_divide(n_ordered, double(n_positive) * n_negative) AS auc"),
            "best.threshold",
            "best.f1",
        )
    )


def area_under_precision_recall(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``average_precision`` per group: precision at each threshold, weighted by the increase in recall.

    ``positive_share`` is the no-skill baseline. Average precision is null for groups with no positives.
    """
    return (
        counts.groupBy(*by, "n_positive", "n_negative")
        .agg(
            F.expr(
                "sum(n_true_positive / (n_true_positive + n_false_positive) * new_positive) AS precision_sum"
            )
        )
        .select(
            *by,
            F.expr("n_positive / (n_positive + n_negative) AS positive_share"),
            F.try_divide("precision_sum", "n_positive").alias("average_precision"),
        )
    )


def _as_threshold_counts(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    column_mapping = {
        "point_running": "point_no",
        "score": "threshold",
        "positive": "new_positive",
        "negative": "new_negative",
        "positive_running": "n_true_positive",
        "negative_running": "n_false_positive",
        "positive_total": "n_positive",
        "negative_total": "n_negative",
    }
    return totals.select(*by, *column_mapping).toDF(*by, *column_mapping.values())
