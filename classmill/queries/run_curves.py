"""ROC curves and decision thresholds computed from the logged scores of binary classification runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.labels import DEFAULT_THRESHOLD, predict_at_threshold
from classmill.operators.curves import (
    area_under_precision_recall,
    curve_summary,
    f_measure_by_threshold,
    roc_points,
    sketched_threshold_counts,
    threshold_counts,
)
from classmill.operators.metrics import calibration_bins
from classmill.operators.splits import TEST, TRAIN, side
from classmill.plans.run_logs import (
    RUN_KEY,
    RUN_SPLIT_KEY,
    tune_thresholds,
    filter_valid_scores,
)
from classmill.sources.tables import read_table

# Per-class quantile steps of 1/400 keep a plotted curve within 0.005 of the exact one, with fewer than 1,600 points.
PLOT_PARTS = 400
# Per-class quantile steps of 1/4000 keep the ROC AUC within 0.001 and the best F1 within 0.002.
ESTIMATE_PARTS = 4000

CALIBRATION_BINS = 10


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each run's train split, with one point per distinct score.

    The endpoints (0, 0) and (1, 1) are added. Runs with only one class are excluded.
    """
    return roc_points(
        threshold_counts(_read_train_scores(spark, data_dir), RUN_KEY), RUN_KEY
    )


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC per run and split, without binning.

    AUC is the probability that an attack scores above a normal connection, with ties counted as half. It is null
    if either class is missing.
    """
    counts = threshold_counts(
        filter_valid_scores(read_table(spark, data_dir, "binary_scores")), RUN_SPLIT_KEY
    )
    return curve_summary(counts, RUN_SPLIT_KEY).select(
        *RUN_SPLIT_KEY, "n_positive", "n_negative", "auc"
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact PR AUC per run and split, which is more informative than ROC AUC when attacks are rare."""
    counts = threshold_counts(
        filter_valid_scores(read_table(spark, data_dir, "binary_scores")), RUN_SPLIT_KEY
    )
    return area_under_precision_recall(counts, RUN_SPLIT_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bin probability calibration curve for each run's test split."""
    test_scores = side(
        filter_valid_scores(read_table(spark, data_dir, "binary_scores")), TEST
    )
    return calibration_bins(test_scores, RUN_KEY, CALIBRATION_BINS)


def f1_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute true positives, false positives and F1 at every threshold for each run's train split.

    Every distinct score is a threshold, and rows scoring at or above it are predicted positive.
    """
    return f_measure_by_threshold(
        threshold_counts(_read_train_scores(spark, data_dir), RUN_KEY), RUN_KEY
    )


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune each run's threshold for F1 on the train split and compare it with the 0.5 default on the test split.

    Ties resolve to the highest threshold. Both accuracies are null for a run without test rows.
    """
    score_log = read_table(spark, data_dir, "binary_scores")
    thresholds = tune_thresholds(score_log)
    test_metrics = (
        thresholds.attach(side(filter_valid_scores(score_log), TEST))
        .withColumn(
            "tuned_label", predict_at_threshold(F.col("score"), F.col("threshold"))
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_test"),
            F.expr("avg(int(tuned_label = label)) AS tuned_accuracy"),
            F.expr("avg(int(predicted_label = label)) AS default_accuracy"),
        )
    )
    return thresholds.table.join(test_metrics, "run_id", "left").fillna({"n_test": 0})


def predict_at_tuned_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the thresholds from ``best_threshold`` to every logged test row, including unlabeled rows.

    Runs without train rows default to 0.5. The prediction is null for rows without a finite score.
    """
    score_log = read_table(spark, data_dir, "binary_scores")
    predicted_label = predict_at_threshold(F.col("score"), F.col("threshold")).alias(
        "predicted_label"
    )
    return (
        tune_thresholds(score_log)
        .attach(side(score_log, TEST))
        .fillna({"threshold": DEFAULT_THRESHOLD})
        .select("run_id", "connection_id", "true_label", "threshold", predicted_label)
    )


def approx_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each run's ``roc_curve`` for plotting, without sorting its scores.

    Retained points are exact, and every omitted point is within 0.005 of a retained one.
    """
    points = roc_points(
        sketched_threshold_counts(
            _read_train_scores(spark, data_dir), RUN_KEY, PLOT_PARTS
        ),
        RUN_KEY,
    )
    return points.withColumn("point_no", F.col("point_no").cast("int"))


def approx_auc_and_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's train ROC AUC and best threshold in two scans, for when the exact curve is too expensive.

    AUC is accurate to within 0.001. ``f1`` is exact for the returned ``threshold`` and within 0.002 of the optimum.
    """
    counts = sketched_threshold_counts(
        _read_train_scores(spark, data_dir), RUN_KEY, ESTIMATE_PARTS
    )
    return (
        curve_summary(counts, RUN_KEY)
        .where("auc IS NOT NULL")
        .selectExpr(
            "run_id", "n_positive + n_negative AS n_rows", "auc", "threshold", "f1"
        )
    )


def _read_train_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return side(
        filter_valid_scores(read_table(spark, data_dir, "binary_scores")), TRAIN
    )
