"""Evaluate past training runs from their logged scores and predictions.

A *score log* has a binary ``true_label`` and a ``score``. A *prediction log* has a ``label_index`` and a
``predicted_index``. Both include ``run_id`` and ``split_name``. Rows are not deduplicated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.labels import predict_at_threshold
from classmill.functions.numbers import is_finite
from classmill.operators.curves import curve_summary, threshold_counts
from classmill.operators.lookup import Lookup
from classmill.operators.metrics import confusion_counts, overall_metrics
from classmill.operators.splits import TEST, TRAIN, side
from classmill.runtime.scratch import materialize
from classmill.sources.reports import format_run_report

RUN_KEY = ("run_id",)
RUN_SPLIT_KEY = ("run_id", "split_name")

# Maps each report metric to its column in ``overall_metrics``.
_REPORTED_METRICS = {
    "accuracy": "accuracy",
    "error": "error_rate",
    "recall": "weighted_recall",
    "precision": "weighted_precision",
}


def filter_valid_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a 0/1 ``label`` and a finite score, and add ``predicted_label`` using a 0.5 threshold."""
    score = F.col("score")
    return (
        score_log.where(F.col("true_label").isin(0, 1) & is_finite(score))
        .withColumnRenamed("true_label", "label")
        .withColumn("predicted_label", predict_at_threshold(score))
    )


def score_confusion_counts(score_log: DataFrame) -> DataFrame:
    """Compute confusion matrix counts per run and split from a score log."""
    return confusion_counts(filter_valid_scores(score_log), RUN_SPLIT_KEY)


def prediction_confusion_counts(prediction_log: DataFrame) -> DataFrame:
    """Compute confusion matrix counts per run and split from a prediction log."""
    return confusion_counts(
        prediction_log, RUN_SPLIT_KEY, "label_index", "predicted_index"
    )


def tune_thresholds(score_log: DataFrame) -> Lookup:
    """Return a per-run lookup of the ``threshold`` that maximizes F1 on the train split, with its ``train_f1``."""
    curves = curve_summary(
        threshold_counts(side(filter_valid_scores(score_log), TRAIN), RUN_KEY), RUN_KEY
    )
    return Lookup.of(
        materialize(curves.selectExpr(*RUN_KEY, "threshold", "f1 AS train_f1")), RUN_KEY
    )


def render_run_reports(
    runs: DataFrame, score_log: DataFrame, prediction_log: DataFrame
) -> DataFrame:
    """Return ``run_id`` and ``report_text`` for each finished tree or forest run with both train and test logs."""
    confusion_df = score_confusion_counts(score_log).withColumn(
        "model_kind", F.lit("tree")
    )
    confusion_df = confusion_df.unionByName(
        prediction_confusion_counts(prediction_log).withColumn(
            "model_kind", F.lit("forest")
        )
    )
    pivot_exprs = [
        F.expr(
            f"max({column}) FILTER (WHERE split_name = '{split_name}') AS {split_name}_{metric}"
        )
        for split_name in (TRAIN, TEST)
        for metric, column in _REPORTED_METRICS.items()
    ]
    report_text = F.when(
        F.col("model_kind") == "tree", format_run_report("tree")
    ).otherwise(format_run_report("forest"))
    return (
        overall_metrics(confusion_df, ["model_kind", *RUN_SPLIT_KEY])
        .groupBy("run_id", "model_kind")
        .agg(*pivot_exprs)
        .join(
            runs.selectExpr(
                "run_id", "model_kind", "random_state AS seed", "elapsed_ms"
            ),
            ["run_id", "model_kind"],
        )
        .dropna(subset=["elapsed_ms", "train_accuracy", "test_accuracy"])
        .select("run_id", report_text.alias("report_text"))
    )
