"""Model selection and hyperparameter tuning. All fits in a comparison share one cached training set."""

import logging
from collections import Counter
from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.models.logistic import LogisticModel, fit_logistic
from classmill.models.structure import export_trees
from classmill.models.training_set import TrainingSet
from classmill.models.transforms import (
    FEATURE_SETS,
    TREE_MAX_CATEGORIES,
    fit_category_indexer,
)
from classmill.models.trees import TreeClassifier, fit_decision_tree, fit_random_forest
from classmill.operators.curves import curve_summary, threshold_counts
from classmill.operators.metrics import collect_metrics
from classmill.operators.splits import TEST, assign_fold, side, with_split
from classmill.plans.experiments import ForestExperiment, SplitDataset
from classmill.runtime.frames import create_local_dataframe, persisted
from classmill.runtime.parallel import map_concurrently
from classmill.sources.training_files import TrainingLayout

logger = logging.getLogger(__name__)

# Weakly regularized fits converge more slowly than those with the default penalty. Fits stop early on convergence.
SWEEP_ITERATIONS = 1000


def compare_feature_sets(
    examples: TrainingSet, layout: TrainingLayout, key: str, seed: int
) -> DataFrame:
    """Return random forest accuracy and the majority-class baseline per feature set, using one shared split."""
    spark = examples.rows.sparkSession
    split_df = with_split(examples.rows, key, seed)
    test_counts = Counter(dict(side(split_df, TEST).groupBy("label").count().collect()))
    n_test = test_counts.total()
    shared_stats = {
        "n_rows": examples.n_rows,
        "n_test": n_test,
        "baseline_accuracy": max(test_counts.values()) / n_test if n_test else None,
    }

    def evaluate_feature_set(feature_set: str) -> dict:
        experiment = ForestExperiment(layout, feature_set)
        dataset = SplitDataset(
            split_df, examples.labels, seed, experiment.fit_transform(examples.rows)
        )
        metrics = experiment.measure(
            examples.rows, key, {seed: experiment.fit(dataset)}
        )[seed]
        return {"feature_set": feature_set, **shared_stats, **metrics}

    schema = """feature_set string, n_rows bigint, n_train bigint, n_test bigint, baseline_accuracy double,
        train_accuracy double, test_accuracy double, test_precision double"""
    return create_local_dataframe(
        spark,
        map_concurrently(
            spark, evaluate_feature_set, FEATURE_SETS, examples.max_overlap
        ),
        schema,
    )


def sweep_penalties(
    train: TrainingSet,
    holdout: DataFrame,
    penalties: Sequence[float],
    max_iterations: int = SWEEP_ITERATIONS,
) -> DataFrame:
    """Fit a logistic model on ``train`` per penalty, and return its parameters and exact ROC AUC on ``holdout``.

    Logs a non-convergence warning for any fit that reaches ``max_iterations``.
    """
    spark = train.rows.sparkSession

    def fit_with_penalty(penalty: float) -> LogisticModel:
        model = fit_logistic(train.rows, penalty, max_iterations=max_iterations)
        if len(model.loss_history) > max_iterations:
            logger.warning(
                "The fit with penalty %g has not converged after %d iterations",
                penalty,
                max_iterations,
            )
        return model

    models = map_concurrently(spark, fit_with_penalty, penalties, train.max_overlap)
    margins = holdout.select(
        "label", F.array(*[model.margin() for model in models]).alias("margins")
    )
    with persisted(margins):
        scores = margins.select(
            "label", F.posexplode("margins").alias("position", "score")
        )
        curves = curve_summary(threshold_counts(scores, ["position"]), ["position"])
        auc_by_position = dict(curves.select("position", "auc").collect())
    results = [
        {
            "fit_no": position + 1,
            "penalty": penalty,
            "coefficients": model.weights,
            "intercept": model.intercept,
            "objective": model.loss_history[-1],
            "n_nonzero": sum(weight != 0 for weight in model.weights),
            "holdout_auc": auc_by_position.get(position),
        }
        for position, (penalty, model) in enumerate(zip(penalties, models))
    ]
    schema = """fit_no int, penalty double, coefficients array<double>, intercept double, objective double,
        n_nonzero int, holdout_auc double"""
    return create_local_dataframe(spark, results, schema)


def cross_validate_depth(
    examples: TrainingSet, key: str, depths: Sequence[int], n_folds: int, seed: int
) -> DataFrame:
    """Run k-fold cross-validation over tree depths, returning the held-out accuracy per depth and fold.

    Trees are grown greedily, so a shallow tree is a truncation of a deeper one. Each fold therefore fits only the
    maximum depth, and evaluates every depth from a single aggregation of held-out rows by leaf and label.
    """
    spark = examples.rows.sparkSession
    indexer = fit_category_indexer(examples.rows, TREE_MAX_CATEGORIES)
    with examples.transformed(indexer) as indexed:

        def evaluate_fold(fold: int) -> tuple[int, dict[int, float]]:
            in_fold = assign_fold(key, seed, n_folds) == fold
            tree = fit_decision_tree(
                indexed.rows.where(~in_fold),
                examples.labels,
                seed,
                indexer,
                max(depths),
            )
            return _accuracy_by_depth(tree, indexed.rows.where(in_fold), depths)

        fold_results = map_concurrently(
            spark, evaluate_fold, range(n_folds), examples.max_overlap
        )
    mean_accuracy = {
        depth: fmean(accuracy[depth] for n_test, accuracy in fold_results if n_test)
        for depth in depths
    }
    best_depth = max(sorted(depths), key=mean_accuracy.get)
    results = [
        (
            depth,
            fold,
            examples.n_rows,
            n_test,
            accuracy.get(depth),
            mean_accuracy[depth],
            depth == best_depth,
        )
        for depth in depths
        for fold, (n_test, accuracy) in enumerate(fold_results)
    ]
    schema = """max_depth int, fold int, n_rows bigint, n_test bigint,
        accuracy double, mean_accuracy double, is_best boolean"""
    return create_local_dataframe(spark, results, schema)


def backtest_by_year(
    examples: TrainingSet, year_column: str, years: Sequence[int], seed: int
) -> DataFrame:
    """Run an expanding-window backtest, evaluating each year with a random forest trained on the preceding years.

    Returns one row per test year. The baseline predicts the majority class of the training years. Years with no
    test rows or no training rows, including the first year, are skipped.
    """
    spark = examples.rows.sparkSession
    year_col = F.col(year_column)
    df = examples.rows.where(year_col.isin(*years))
    label_counts = {year: Counter() for year in sorted(years)}
    for year, label, n_rows in df.groupBy(year_col, "label").count().collect():
        label_counts[year][label] = n_rows
    prior_counts = {
        year: sum(
            (label_counts[train_year] for train_year in years if train_year < year),
            Counter(),
        )
        for year in years
    }

    def evaluate_year(test_year: int) -> tuple:
        train_counts = prior_counts[test_year]
        test_counts = label_counts[test_year]
        labels = sorted(train_counts, key=lambda label: (-train_counts[label], label))
        forest = fit_random_forest(df.where(year_col < test_year), labels, seed)
        predictions = forest.predict(df.where(year_col == test_year), max(labels) + 1)
        [metrics] = collect_metrics(predictions)
        n_train = train_counts.total()
        n_test = test_counts.total()
        baseline_accuracy = test_counts[labels[0]] / n_test
        return (
            test_year,
            n_train,
            n_test,
            baseline_accuracy,
            metrics.accuracy,
            metrics.weighted_precision,
        )

    test_years = [
        year for year in label_counts if label_counts[year] and prior_counts[year]
    ]
    schema = """test_year int, n_train bigint, n_test bigint,
        baseline_accuracy double, accuracy double, weighted_precision double"""
    return create_local_dataframe(
        spark,
        map_concurrently(spark, evaluate_year, test_years, examples.max_overlap),
        schema,
    )


def _accuracy_by_depth(
    classifier: TreeClassifier, indexed_df: DataFrame, depths: Sequence[int]
) -> tuple[int, dict[int, float]]:
    """Return the row count and the accuracy of the tree truncated at each depth."""
    [tree] = export_trees(indexed_df.sparkSession, classifier)
    leaf_assignments = classifier.model.copy().setLeafCol("leaf").transform(indexed_df)
    leaves, n_test, n_correct = tree.leaves, 0, Counter()
    for leaf, label, n_rows in (
        leaf_assignments.groupBy("leaf", "label").count().collect()
    ):
        n_test += n_rows
        for depth in depths:
            n_correct[depth] += n_rows * (
                tree.ancestor(leaves[int(leaf)], depth).predicted_label == label
            )
    return n_test, {depth: count / n_test for depth, count in n_correct.items()}
