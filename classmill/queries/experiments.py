"""End-to-end training jobs with evaluation reports, and model selection experiments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.training_set import training_set
from classmill.plans import selection
from classmill.plans.accident_features import (
    COVERED_YEARS,
    AccidentEncoder,
    to_examples,
)
from classmill.plans.experiments import (
    ForestExperiment,
    LogisticExperiment,
    TreeExperiment,
)
from classmill.plans.holdout import (
    preview_predictions,
    repeated_holdout,
    run_holdout,
    run_severity_pipeline,
)
from classmill.queries.inputs import (
    SEED,
    connection_examples,
    connection_line_examples,
    severity_examples,
)
from classmill.runtime.scratch import scratch_path
from classmill.sources.tables import read_table
from classmill.sources.training_files import SEVERITY_LAYOUT

REPEAT_SEEDS = tuple(range(1, 11))
SWEEP_PENALTIES = (0.3, 0.1, 0.03, 0.01)
CANDIDATE_DEPTHS = (3, 5, 7)
N_FOLDS = 5


def decision_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``TreeExperiment`` on the connection files: quarantine, split, fit, preview and report.

    Returns one row with line counts and the accuracy and error for each split.
    """
    lines = read_table(spark, data_dir, "connection_lines")
    return run_holdout(
        spark, TreeExperiment(), lines, scratch_path(spark, "tree-run"), SEED
    )


def logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``LogisticExperiment`` on the connection files: quarantine, split, fit, tune, preview and report.

    Returns one row with the model, its training ROC AUC and tuned threshold, and the accuracy and error per split.
    """
    lines = read_table(spark, data_dir, "connection_lines")
    return run_holdout(
        spark, LogisticExperiment(), lines, scratch_path(spark, "logistic-run"), SEED
    )


def preview_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five test predictions from each of the tree and logistic jobs, with details for tracing them.

    ``features`` holds the line's raw values, ``probability`` is the attack probability, and ``threshold`` is the
    model's decision threshold.
    """
    lines = read_table(spark, data_dir, "connection_lines")
    tree_preview, logistic_preview = (
        preview_predictions(spark, experiment, lines, SEED).select(
            F.lit(experiment.report_layout).alias("model_kind"), "*"
        )
        for experiment in (TreeExperiment(), LogisticExperiment())
    )
    previews = tree_preview.union(logistic_preview).withColumnRenamed(
        "probabilities", "probability"
    )
    return previews.withColumn("probability", F.col("probability")[1])


def random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``ForestExperiment`` on the severity files, using the first principal component as the only feature.

    Returns one row with the metrics for each split and ``majority_share``, the majority-class baseline accuracy.
    """
    lines = read_table(spark, data_dir, "severity_lines")
    return run_holdout(
        spark, ForestExperiment(), lines, scratch_path(spark, "forest-run"), SEED
    )


def accidents_to_severity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw accidents to the forest report, writing training files for reuse on restart.

    Prepared rows with an infinite feature are quarantined. Returns the ``random_forest_job`` row, with the accident
    count before cleaning.
    """
    return run_severity_pipeline(
        read_table(spark, data_dir, "accidents"),
        scratch_path(spark, "severity-chain"),
        SEED,
    )


def repeated_holdout_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how decision tree accuracy varies across train/test splits, with one run and report per seed.

    Returns one ``decision_tree_job`` row for each seed from 1 to 10.
    """
    lines = read_table(spark, data_dir, "connection_lines")
    return repeated_holdout(
        spark, TreeExperiment(), lines, scratch_path(spark, "tree-runs"), REPEAT_SEEDS
    )


def repeated_holdout_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the logistic model varies across train/test splits, with one run and report per seed.

    Returns one ``logistic_job`` row for each seed from 1 to 10.
    """
    lines = read_table(spark, data_dir, "connection_lines")
    return repeated_holdout(
        spark,
        LogisticExperiment(),
        lines,
        scratch_path(spark, "logistic-runs"),
        REPEAT_SEEDS,
    )


def forest_feature_set_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare random forest performance using one principal component versus all features.

    Returns one row each for ``pca``, ``scaled`` and ``indexed`` input, all on the same split of the severity files.
    """
    with training_set(severity_examples(spark, data_dir), "line_id") as examples:
        return selection.compare_feature_sets(
            examples, SEVERITY_LAYOUT, "line_id", SEED
        )


def logistic_penalty_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's sparsity and performance, with one row per penalty in ``SWEEP_PENALTIES``.

    Models are trained on the connections table, and ``holdout_auc`` is evaluated on the connection files.
    """
    with training_set(
        connection_examples(spark, data_dir), "connection_id"
    ) as examples:
        return selection.sweep_penalties(
            examples, connection_line_examples(spark, data_dir), SWEEP_PENALTIES
        )


def tree_depth_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the connection tree's depth from ``CANDIDATE_DEPTHS`` using five-fold cross-validation.

    ``is_best`` marks the depth with the highest mean accuracy. Ties go to the smaller depth.
    """
    with training_set(
        connection_examples(spark, data_dir), "connection_id"
    ) as examples:
        return selection.cross_validate_depth(
            examples, "connection_id", CANDIDATE_DEPTHS, N_FOLDS, SEED
        )


def severity_year_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest yearly retraining: for each year from 2017 to 2021, evaluate a forest trained on the earlier years.

    Unlike a random split, this keeps future rows out of the training set.
    """
    accidents = read_table(spark, data_dir, "accidents")
    prepared = AccidentEncoder.fit(accidents).prepare(accidents, "accident_id")
    passthrough_columns = ("accident_id", "start_year")
    with training_set(
        to_examples(prepared, *passthrough_columns), *passthrough_columns
    ) as examples:
        return selection.backtest_by_year(examples, "start_year", COVERED_YEARS, SEED)
