"""Queries that train, apply and inspect decision tree, random forest and logistic regression models.

Connections with a NaN or infinite feature are excluded, and all train/test splits use the same seed.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.logistic import LogisticModel, fit_logistic
from classmill.models.structure import Tree, export_trees
from classmill.models.training_set import TrainingSet, training_set, with_vector
from classmill.models.transforms import (
    FOREST_MAX_CATEGORIES,
    TREE_MAX_CATEGORIES,
    fit_category_indexer,
)
from classmill.models.trees import TreeClassifier, fit_decision_tree, fit_random_forest
from classmill.operators.splits import TRAIN, side, with_split
from classmill.plans.accident_features import FEATURES
from classmill.plans.scoring import LineModel, score_files
from classmill.queries.inputs import SEED, connection_examples, severity_examples
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.parallel import map_concurrently
from classmill.runtime.scratch import scratch_path
from classmill.sources.schemas import CONNECTION_FEATURES
from classmill.sources.tables import read_table
from classmill.sources.training_files import CONNECTION_LAYOUT, SEVERITY_LAYOUT

logger = logging.getLogger(__name__)


def tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every connection with a decision tree fitted on the training split only.

    ``probability`` is the fraction of training rows in the connection's leaf that are attacks.
    """
    examples = connection_examples(spark, data_dir)
    with training_set(examples, "connection_id") as cached:
        tree = _fit_holdout_tree(cached)
    return _tree_scores(tree, examples).selectExpr(
        "connection_id",
        "split_name",
        "label",
        "predicted_label",
        "probabilities[1] AS probability",
    )


def tree_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a decision tree fitted on all connections as a human-readable table of split rules.

    Node ``k`` routes a row to ``2k`` if its value at ``slot`` is at most ``threshold`` or in ``left_values``, and
    otherwise to ``2k + 1``. Values are the original feature values and counts are exact. Logs the tree's size.
    """
    with training_set(connection_examples(spark, data_dir), "connection_id") as cached:
        indexer = fit_category_indexer(cached.rows, TREE_MAX_CATEGORIES)
        [tree] = _export_trees(
            spark, fit_decision_tree(cached.rows, cached.labels, SEED, indexer)
        )
    nodes = [
        {
            "node_no": node.number,
            "node_depth": node.depth,
            "slot": node.slot,
            "threshold": node.threshold,
            "left_values": node.left_values,
            "n_rows": int(node.n_rows),
            "n_positive": int(node.label_counts.get(1, 0)),
            "predicted_label": node.predicted_label,
        }
        for node in tree.nodes.values()
    ]
    schema = """node_no int, node_depth int, slot int, threshold double, left_values array<double>,
        n_rows bigint, n_positive bigint, predicted_label int"""
    return create_local_dataframe(spark, nodes, schema)


def saved_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a decision tree on all connections, save and reload it, then score the connection files.

    All valid lines are scored, including those with unseen categories. Invalid lines are quarantined.
    """
    scored = _score_connection_files(
        spark, data_dir, _save_connection_model(spark, data_dir, "tree")
    )
    return scored.selectExpr(
        "line_id", "label", "predicted_label", "probabilities[1] AS probability"
    )


def saved_logistic_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and tune a logistic model on all connections, save and reload it, then return its predictions.

    Returns one row per connection and per valid line of the connection files, distinguished by ``source_table``.
    The ``threshold`` is saved with the weights, and neither is fitted on the files.
    """
    model_path = _save_connection_model(spark, data_dir, "logistic")
    model = LineModel.load(spark, model_path)

    def select_predictions(
        source_table: str, id_column: str, scored: DataFrame
    ) -> DataFrame:
        id_exprs = (f"'{source_table}' AS source_table", f"{id_column} AS row_id")
        return scored.selectExpr(
            *id_exprs, "label", "predicted_label", "probabilities[1] AS probability"
        )

    table_predictions = select_predictions(
        "connections",
        "connection_id",
        model.classify(connection_examples(spark, data_dir)),
    )
    file_predictions = select_predictions(
        "connection_lines",
        "line_id",
        _score_connection_files(spark, data_dir, model_path),
    )
    return table_predictions.union(file_predictions).withColumn(
        "threshold", F.lit(model.classifier.threshold)
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid severity line with a random forest fitted on the training split using all features.

    ``probabilities`` holds the leaf class proportions for labels 0 to 3, averaged over the trees.
    """
    examples = severity_examples(spark, data_dir)
    with training_set(examples, "line_id") as cached:
        indexer = fit_category_indexer(cached.rows, FOREST_MAX_CATEGORIES)
        forest = fit_random_forest(
            side(with_split(cached.rows, "line_id", SEED), TRAIN),
            cached.labels,
            SEED,
            indexer,
        )
    scored = forest.predict(
        with_vector(with_split(examples, "line_id", SEED)), SEVERITY_LAYOUT.n_labels
    )
    return scored.select(
        "line_id", "split_name", "label", "predicted_label", "probabilities"
    )


def forest_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the 20 trees of a random forest fitted on all severity lines, for inference without Spark.

    Node ``k`` routes a row to ``2k`` if its value at ``slot`` is at most ``threshold``, and otherwise to ``2k + 1``.
    The predicted label has the highest mean ``class_shares`` across the leaves reached. Logs each tree's size.
    """
    nodes = [
        (
            tree_no,
            node.number,
            node.depth,
            node.slot,
            node.threshold,
            node.shares(SEVERITY_LAYOUT.n_labels),
        )
        for tree_no, tree in enumerate(
            _export_trees(spark, _fit_severity_forest(spark, data_dir))
        )
        for node in tree.nodes.values()
    ]
    schema = "tree_no int, node_no int, node_depth int, slot int, threshold double, class_shares array<double>"
    return create_local_dataframe(spark, nodes, schema)


def tree_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and root split feature of each tree in the severity forest."""
    summaries = []
    for tree_no, tree in enumerate(
        export_trees(spark, _fit_severity_forest(spark, data_dir))
    ):
        root_feature = None if tree.depth == 0 else FEATURES[tree.nodes[1].slot]
        summaries.append(
            (tree_no, tree.depth, len(tree.nodes), len(tree.leaves), root_feature)
        )
    return create_local_dataframe(
        spark,
        summaries,
        "tree_no int, tree_depth int, n_nodes int, n_leaves int, root_feature string",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accident features by importance in a random forest fitted on all severity lines.

    ``importance`` is a feature's share of the Gini impurity decrease, averaged over the trees. Rank 1 is the highest.
    """
    importances = (
        _fit_severity_forest(spark, data_dir)
        .model.featureImportances.toArray()
        .tolist()
    )
    ranked_slots = sorted(
        range(len(FEATURES)), key=lambda slot: (-importances[slot], slot)
    )
    features = [
        (slot, FEATURES[slot], importances[slot], rank)
        for rank, slot in enumerate(ranked_slots, start=1)
    ]
    return create_local_dataframe(
        spark,
        features,
        "slot int, feature_name string, importance double, importance_rank int",
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 41 weights, in original units, and the intercept of a logistic model fitted on all connections.

    Strong regularization shrinks most weights to exactly 0.
    """
    model = _fit_logistic_on_all_connections(spark, data_dir)
    terms = [*zip(CONNECTION_FEATURES, model.weights), ("intercept", model.intercept)]
    return create_local_dataframe(spark, terms, "term string, weight double")


def logistic_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss per iteration of the ``logistic_coefficients`` model, to check convergence.

    Iteration 0 is the intercept-only model. The history ends early if training converges.
    """
    model = _fit_logistic_on_all_connections(spark, data_dir)
    return create_local_dataframe(
        spark, enumerate(model.loss_history), "iteration int, loss double"
    )


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every connection with a logistic model fitted and tuned on the training split only.

    ``threshold`` maximizes F1 on the training rows. A ``probability`` at or above it is classified as an attack.
    """
    examples = connection_examples(spark, data_dir)
    with training_set(examples, "connection_id") as cached:
        model = _fit_holdout_logistic(cached)
    scored = model.classify(with_split(examples, "connection_id", SEED)).withColumn(
        "threshold", F.lit(model.threshold)
    )
    return scored.select(
        "connection_id",
        "split_name",
        "label",
        "predicted_label",
        "probability",
        "threshold",
    )


def tree_versus_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate ``tree_predictions`` and ``logistic_predictions`` to check whether their errors overlap.

    Returns one row per observed combination of split, true label and the two predicted labels.
    """
    examples = connection_examples(spark, data_dir)
    with training_set(examples, "connection_id") as cached:
        fit_fns = [_fit_holdout_tree, _fit_holdout_logistic]
        tree, logistic = map_concurrently(
            spark, lambda fit_fn: fit_fn(cached), fit_fns, cached.max_overlap
        )
    return (
        logistic.classify(
            _tree_scores(tree, examples).withColumnRenamed(
                "predicted_label", "tree_label"
            )
        )
        .groupBy(
            "split_name",
            "label",
            "tree_label",
            F.col("predicted_label").alias("logistic_label"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def _save_connection_model(spark: SparkSession, data_dir: str, kind: str) -> str:
    path = scratch_path(spark, f"{kind}-model")
    with training_set(connection_examples(spark, data_dir), "connection_id") as cached:
        LineModel.fit(cached, CONNECTION_LAYOUT, kind, SEED).save(spark, path)
    return path


def _score_connection_files(
    spark: SparkSession, data_dir: str, model_path: str
) -> DataFrame:
    lines = read_table(spark, data_dir, "connection_lines")
    return score_files(spark, model_path, lines, scratch_path(spark, "scored"))


def _train_connections(cached: TrainingSet) -> DataFrame:
    return side(with_split(cached.rows, "connection_id", SEED), TRAIN)


def _fit_holdout_tree(cached: TrainingSet) -> TreeClassifier:
    indexer = fit_category_indexer(cached.rows, TREE_MAX_CATEGORIES)
    return fit_decision_tree(_train_connections(cached), cached.labels, SEED, indexer)


def _fit_holdout_logistic(cached: TrainingSet) -> LogisticModel:
    return fit_logistic(_train_connections(cached)).tuned(_train_connections(cached))


def _tree_scores(tree: TreeClassifier, examples: DataFrame) -> DataFrame:
    features_df = with_vector(with_split(examples, "connection_id", SEED))
    return tree.predict(features_df, CONNECTION_LAYOUT.n_labels)


def _fit_severity_forest(spark: SparkSession, data_dir: str) -> TreeClassifier:
    with training_set(severity_examples(spark, data_dir), "line_id") as cached:
        return fit_random_forest(cached.rows, cached.labels, SEED)


def _fit_logistic_on_all_connections(
    spark: SparkSession, data_dir: str
) -> LogisticModel:
    with training_set(connection_examples(spark, data_dir), "connection_id") as cached:
        return fit_logistic(cached.rows)


def _export_trees(spark: SparkSession, classifier: TreeClassifier) -> list[Tree]:
    trees = export_trees(spark, classifier)
    for tree_no, tree in enumerate(trees):
        logger.info(
            "Tree %d has depth %d and %d nodes", tree_no, tree.depth, len(tree.nodes)
        )
    return trees
