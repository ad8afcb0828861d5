"""Classification metrics derived from a single confusion matrix aggregation, for any number of runs at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from classmill.functions.numbers import ratio_or_zero
from classmill.operators.profile import group_counts


def confusion_counts(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "predicted_label",
) -> DataFrame:
    """Compute ``n_rows`` per group, ``label`` and ``predicted_label``, excluding rows missing any of them."""
    predictions = scored.select(
        *by, F.col(label).alias("label"), F.col(prediction).alias("predicted_label")
    )
    return group_counts(predictions, predictions.columns)


def with_label_share(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``label_share``, each confusion matrix count normalized by the total for its true class."""
    return counts.withColumn(
        "label_share",
        F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by, "label")),
    )


def class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, precision, recall and F1 for each true or predicted class. Undefined metrics are 0."""
    class_counts = F.expr("""stack(2,
            label, n_rows, 0L, if(label = predicted_label, n_rows, 0L),
            predicted_label, 0L, n_rows, 0L
        ) AS (class_index, n_true, n_predicted, n_correct)""")
    return (
        counts.select(*by, class_counts)
        .groupBy(*by, "class_index")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("n_true", "n_predicted", "n_correct")
            ]
        )
        .withColumns(
            {
                "class_precision": ratio_or_zero("n_correct", "n_predicted"),
                "class_recall": ratio_or_zero("n_correct", "n_true"),
                "class_f1": F.expr("2 * n_correct / (n_true + n_predicted)"),
            }
        )
    )


def overall_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``error_rate``, ``weighted_precision`` and ``weighted_recall`` per group.

    Classes are weighted by support, so weighted recall equals accuracy.
    """
    return (
        class_metrics(counts, by)
        .groupBy(*by)
        .agg(
            F.expr("sum(n_true) AS n_rows"),
            F.expr("sum(n_correct) / sum(n_true) AS accuracy"),
            F.expr("1 - sum(n_correct) / sum(n_true) AS error_rate"),
            F.expr("sum(n_true * class_precision) / sum(n_true) AS weighted_precision"),
        )
        .withColumn("weighted_recall", F.col("accuracy"))
    )


def collect_metrics(scored: DataFrame, by: Sequence[str] = ()) -> list[Row]:
    """Collect ``overall_metrics`` for one model. Its confusion matrix is small enough to aggregate in one task."""
    return overall_metrics(confusion_counts(scored, by).coalesce(1), by).collect()


def calibration_bins(scored: DataFrame, by: Sequence[str], n_bins: int) -> DataFrame:
    """Compute ``mean_score`` and the observed ``positive_share`` per group and equal-width score bin (``bin_no``).

    Scores outside [0, 1] are assigned to the first or last bin.
    """
    bin_no = F.expr(
        f"int(least(greatest(score, 0) * {n_bins}, {n_bins - 1})) AS bin_no"
    )
    return scored.groupBy(*by, bin_no).agg(
        F.count("*").alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.avg("label").alias("positive_share"),
    )
