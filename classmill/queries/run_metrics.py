"""Classification metrics computed from the logged predictions of past runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators.lookup import Lookup
from classmill.operators.metrics import class_metrics, overall_metrics, with_label_share
from classmill.operators.splits import TEST, side
from classmill.plans.accident_features import with_calendar_features
from classmill.plans.run_logs import (
    RUN_KEY,
    RUN_SPLIT_KEY,
    prediction_confusion_counts,
    score_confusion_counts,
    filter_valid_scores,
)
from classmill.sources.tables import read_table


def decode_predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map logged class indexes to labels so that runs with different label encodings can be compared.

    A label is null if the index is null or out of range, or if the run or its label list is missing.
    """
    label_lookup = Lookup.of(
        read_table(spark, data_dir, "model_runs").select(*RUN_KEY, "class_labels"),
        RUN_KEY,
    )
    return label_lookup.attach(
        read_table(spark, data_dir, "severity_predictions")
    ).select(
        "accident_id",
        *RUN_SPLIT_KEY,
        F.get("class_labels", "label_index").alias("true_label"),
        F.get("class_labels", "predicted_index").alias("predicted_label"),
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per run and split.

    Returns one row per nonzero cell, with its share of the true class. Rows with a null index are excluded.
    """
    cells = with_label_share(
        prediction_confusion_counts(
            read_table(spark, data_dir, "severity_predictions")
        ),
        RUN_SPLIT_KEY,
    )
    return cells.withColumnsRenamed(
        {"label": "label_index", "predicted_label": "predicted_index"}
    )


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class metrics for each run and split, since high overall accuracy can hide a class with zero recall.

    Precision and recall are 0 when their denominator is zero.
    """
    return class_metrics(
        prediction_confusion_counts(
            read_table(spark, data_dir, "severity_predictions")
        ),
        RUN_SPLIT_KEY,
    )


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest report metrics per run and split: accuracy, error rate, precision and recall.

    Precision and recall are averaged over the classes, weighted by support.
    """
    return overall_metrics(
        prediction_confusion_counts(
            read_table(spark, data_dir, "severity_predictions")
        ),
        RUN_SPLIT_KEY,
    )


def holdout_accuracy_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize accuracy per model kind and split, to compare differences between kinds with run-to-run variation.

    Registered runs are weighted equally, regardless of row count. Binary scores use a threshold of 0.5.
    """
    binary_counts = score_confusion_counts(read_table(spark, data_dir, "binary_scores"))
    multiclass_counts = prediction_confusion_counts(
        read_table(spark, data_dir, "severity_predictions")
    )
    # The median aggregates only one value per registered run, regardless of log size.
    return (
        binary_counts.unionByName(multiclass_counts)
        .groupBy(*RUN_SPLIT_KEY)
        .agg(
            F.expr(
                "sum(if(label = predicted_label, n_rows, 0)) / sum(n_rows) AS accuracy"
            )
        )
        .join(read_table(spark, data_dir, "model_runs"), "run_id")
        .groupBy("model_kind", "split_name")
        .agg(
            F.count("*").alias("n_runs"),
            *[
                F.expr(f"{stat}(accuracy) AS {stat}_accuracy")
                for stat in ("mean", "median", "std", "min", "max")
            ],
        )
    )


def accuracy_by_state_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute random forest test accuracy by accident state and start year, pooled across all runs.

    Predictions with no matching accident or no valid start time are grouped under null keys.
    """
    # Pre-aggregate to one row per accident so that frequently scored accidents cannot skew the join.
    counts_by_accident = (
        side(read_table(spark, data_dir, "severity_predictions"), TEST)
        .where("label_index IS NOT NULL AND predicted_index IS NOT NULL")
        .groupBy("accident_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(label_index = predicted_index) AS n_correct"),
        )
    )
    accidents = with_calendar_features(read_table(spark, data_dir, "accidents")).select(
        "accident_id", "state_code", "start_year"
    )
    return (
        counts_by_accident.join(accidents, "accident_id", "left")
        .groupBy("state_code", "start_year")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_accidents"),
            F.sum("n_correct").alias("n_correct"),
        )
        .withColumn("accuracy", F.expr("n_correct / n_rows"))
    )


def often_misclassified_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently misclassified connections, which may be mislabeled.

    A connection qualifies if at least two runs, and more than half of the runs that scored it, misclassified it at
    a threshold of 0.5. Each run counts once, even if it logged the connection multiple times.
    """
    return (
        filter_valid_scores(read_table(spark, data_dir, "binary_scores"))
        .groupBy("connection_id", "run_id")
        .agg(F.expr("bool_or(label != predicted_label) AS is_wrong"))
        .groupBy("connection_id")
        .agg(F.count("*").alias("n_runs"), F.count_if("is_wrong").alias("n_wrong_runs"))
        .where("n_wrong_runs >= 2 AND 2 * n_wrong_runs > n_runs")
        .join(read_table(spark, data_dir, "connections"), "connection_id", "left")
        .select("connection_id", "label_text", "n_runs", "n_wrong_runs")
    )


def detection_by_attack_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the positive prediction rate on test rows by model kind and traffic type, rather than binary label."""
    model_kind_lookup = Lookup.of(
        read_table(spark, data_dir, "model_runs").select(*RUN_KEY, "model_kind"),
        RUN_KEY,
    )
    return (
        model_kind_lookup.attach(
            side(
                filter_valid_scores(read_table(spark, data_dir, "binary_scores")), TEST
            )
        )
        .groupBy("connection_id", "model_kind")
        .agg(F.count("*").alias("n_rows"), F.sum("predicted_label").alias("n_flagged"))
        .join(read_table(spark, data_dir, "connections"), "connection_id", "left")
        .groupBy("model_kind", "label_text")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_flagged").alias("n_flagged"))
        .withColumn("flagged_share", F.expr("n_flagged / n_rows"))
    )
