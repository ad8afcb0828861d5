"""Test fitted models against NumPy reference implementations and expected holdout performance."""

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array

from classmill.models.components import feature_covariance
from classmill.models.structure import export_trees
from classmill.models.training_set import OVERLAP_SETTING, training_set, with_vector
from classmill.models.transforms import fit_category_indexer, fit_projection
from classmill.models.trees import fit_decision_tree, fit_random_forest
from classmill.operators.splits import assign_fold
from classmill.plans.selection import sweep_penalties
from classmill.queries import classifiers, experiments, features, inputs_sql
from classmill.queries.accident_cleaning_sql import PREPARE_ACCIDENTS
from classmill.queries.inputs import SEED, connection_examples, severity_examples
from tests import brute_force
from tests.awkward_tables import make_line_rows, write_tables
from tests.brute_force import Examples
from tests.helpers import assert_same_rows, run_duckdb, spark_settings


def to_sorted_pandas(df):
    return df.toArrow().to_pandas().sort_values(df.columns[0], ignore_index=True)


def accuracy_on_test_rows(predictions, prediction_col="predicted_label") -> float:
    test_rows = predictions[predictions.split_name == "test"]
    return (test_rows.label == test_rows[prediction_col]).mean()


@pytest.fixture(scope="module")
def tree_scores(spark, data_dir):
    return to_sorted_pandas(classifiers.tree_predictions(spark, data_dir))


@pytest.fixture(scope="module")
def logistic_scores(spark, data_dir):
    return to_sorted_pandas(classifiers.logistic_predictions(spark, data_dir))


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_pca_matches_numpy(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    values = Examples.load(tables_dir, inputs_sql.SEVERITY_EXAMPLES, "line_id").features
    has_variance = np.ptp(values, axis=0) > 0
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(values.T))
    component = eigenvectors[:, -1] * np.sign(
        max(eigenvectors[:, -1].round(10), key=abs)
    )

    loadings = to_sorted_pandas(features.pca_loadings(spark, tables_dir))
    assert (
        loadings.loading.tolist() == pytest.approx(component, abs=1e-9)
        and not loadings.loading[~has_variance].any()
    )
    assert loadings.explained_share.tolist() == pytest.approx(
        [eigenvalues[-1] / eigenvalues.sum()] * 36
    )
    assert to_sorted_pandas(
        features.pca_scores(spark, tables_dir)
    ).component_score.tolist() == pytest.approx(values @ component)

    top_eigenvalues = np.linalg.eigvalsh(np.corrcoef(values[:, has_variance].T))[::-1][
        :10
    ]
    variances = to_sorted_pandas(features.scaled_pca_variance(spark, tables_dir))
    assert variances.eigenvalue.tolist() == pytest.approx(top_eigenvalues)
    assert variances.cumulative_share.tolist() == pytest.approx(
        top_eigenvalues.cumsum() / has_variance.sum()
    )


def test_covariance_is_numerically_stable_with_large_mean(spark):
    examples_df = spark.range(1000).selectExpr(
        "array(1e9 + id % 7 / 8, double(id % 5), 0.1D) AS features"
    )
    expected = np.cov([[i % 7 / 8, i % 5, 0] for i in range(1000)], rowvar=False)
    assert feature_covariance(examples_df) == pytest.approx(expected, rel=1e-9, abs=0)


@pytest.mark.parametrize("n_lines", [0, 1, 7])
def test_pca_returns_no_components_for_zero_variance(spark, tmp_path, n_lines):
    tables_dir = write_tables(
        tmp_path,
        n_files=3,
        severity_lines=make_line_rows(["0.1," * 36 + "Major"] * n_lines),
    )
    assert (
        features.pca_loadings(spark, tables_dir).isEmpty()
        and features.scaled_pca_variance(spark, tables_dir).isEmpty()
    )
    assert [
        row.component_score for row in features.pca_scores(spark, tables_dir).collect()
    ] == [None] * n_lines


def test_tree_probabilities_match_training_class_proportions(tree_scores, connections):
    assert (tree_scores.connection_id == connections.ids).all() and (
        tree_scores.label == connections.labels
    ).all()
    positive_rates = (
        tree_scores[tree_scores.split_name == "train"]
        .groupby("probability")
        .label.mean()
    )
    assert len(positive_rates) <= 32 and positive_rates.tolist() == pytest.approx(
        positive_rates.index.tolist()
    )
    untied_scores = tree_scores[tree_scores.probability != 0.5]
    assert (untied_scores.predicted_label == (untied_scores.probability > 0.5)).all()
    assert 0.88 < accuracy_on_test_rows(tree_scores) < 0.98


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_exported_tree_rules_reproduce_node_counts(spark, request, folder, caplog):
    tables_dir = request.getfixturevalue(folder)
    examples = Examples.load(tables_dir, inputs_sql.FINITE_CONNECTIONS, "connection_id")
    with caplog.at_level("INFO", "classmill"):
        nodes = {
            node.node_no: node
            for node in classifiers.tree_structure(spark, tables_dir).collect()
        }
    assert f"and {len(nodes)} nodes" in caplog.text

    def weighted_impurity(node) -> float:
        return node.n_positive * (1 - node.n_positive / node.n_rows)

    node_masks = brute_force.compute_node_masks(nodes.values(), examples.features)
    assert node_masks.keys() == nodes.keys()
    for node_no, node in nodes.items():
        assert (node.n_rows, node.n_positive) == (
            node_masks[node_no].sum(),
            examples.labels[node_masks[node_no]].sum(),
        )
        assert (
            examples.labels[node_masks[node_no]] == node.predicted_label
        ).mean() >= 0.5
        assert node.node_depth == int(np.log2(node_no)) <= 5
        if node.slot is not None:
            assert (node.threshold is None) == (
                len(np.unique(examples.features[:, node.slot])) <= 15
            )
            assert weighted_impurity(nodes[2 * node_no]) + weighted_impurity(
                nodes[2 * node_no + 1]
            ) < weighted_impurity(node)


def test_reloaded_tree_scores_every_valid_line(spark, data_dir, connection_lines):
    predictions = to_sorted_pandas(classifiers.saved_model_scoring(spark, data_dir))
    assert (
        predictions.line_id == connection_lines.ids
    ).all() and predictions.probability.nunique() <= 32
    assert 0.88 < (predictions.predicted_label == connection_lines.labels).mean() < 0.98


def test_forest_probabilities_are_indexed_by_original_label(
    spark, data_dir, severity_lines
):
    predictions = to_sorted_pandas(classifiers.forest_predictions(spark, data_dir))
    probabilities = np.stack(predictions.probabilities)
    assert (predictions.line_id == severity_lines.ids).all() and probabilities.sum(
        axis=1
    ) == pytest.approx(1)
    assert (
        probabilities[predictions.index, predictions.predicted_label]
        == probabilities.max(axis=1)
    ).all()
    assert probabilities.mean(axis=0) == pytest.approx(
        np.bincount(severity_lines.labels) / len(predictions), abs=0.03
    )
    baseline = (
        predictions[predictions.split_name == "test"]
        .label.value_counts(normalize=True)
        .max()
    )
    assert baseline + 0.06 <= accuracy_on_test_rows(predictions) < 0.95


def test_filtering_predictions_does_not_score_invalid_lines(spark, awkward_dir):
    predictions_df = classifiers.forest_predictions(spark, awkward_dir)
    assert (
        predictions_df.where("predicted_label >= 0").count() == predictions_df.count()
    )


def test_exported_forest_supports_inference_outside_spark(
    spark, data_dir, severity_lines
):
    nodes = classifiers.forest_structure(spark, data_dir).collect()
    votes = np.zeros((len(severity_lines.ids), 4))
    for tree_no in range(20):
        tree = [node for node in nodes if node.tree_no == tree_no]
        node_masks = brute_force.compute_node_masks(tree, severity_lines.features)
        for leaf in (node for node in tree if node.slot is None):
            votes[node_masks[leaf.node_no]] += leaf.class_shares
    assert (
        votes.sum(axis=1) == pytest.approx(20)
        and len({node.slot for node in nodes if node.node_no == 1}) > 1
    )
    baseline = np.bincount(severity_lines.labels).max() / len(votes)
    assert (votes.argmax(axis=1) == severity_lines.labels).mean() >= baseline + 0.06


def test_tree_summary_matches_exported_forest(spark, awkward_dir):
    nodes_by_tree = to_sorted_pandas(
        classifiers.forest_structure(spark, awkward_dir)
    ).groupby("tree_no")
    summary = to_sorted_pandas(classifiers.tree_model_summary(spark, awkward_dir))
    assert summary.tree_depth.tolist() == nodes_by_tree.node_depth.max().tolist()
    assert (
        summary.n_nodes.tolist()
        == nodes_by_tree.size().tolist()
        == (2 * summary.n_leaves - 1).tolist()
    )


def test_feature_importance_ranks_predictive_feature_first(spark, tmp_path):
    values = np.random.default_rng(5).random((600, 36))
    lines = [
        ",".join(map(str, row)) + (",Major" if row[3] > 0.5 else ",Minor")
        for row in values
    ]
    tables_dir = write_tables(tmp_path, severity_lines=make_line_rows(lines))
    ranking = to_sorted_pandas(classifiers.forest_feature_importance(spark, tables_dir))
    assert ranking.importance.sum() == pytest.approx(1) and sorted(
        ranking.importance_rank
    ) == list(range(1, 37))
    assert ranking[ranking.importance_rank == 1].feature_name.item() == "temperature_f"


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_logistic_fit_converges_to_minimum(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    examples = Examples.load(tables_dir, inputs_sql.FINITE_CONNECTIONS, "connection_id")
    coefficients = dict(classifiers.logistic_coefficients(spark, tables_dir).collect())
    weights = np.array([coefficients[f"f{i}"] for i in range(41)])
    objective = brute_force.logistic_objective(
        examples, weights, coefficients["intercept"], 0.3
    )
    assert objective == pytest.approx(
        brute_force.min_logistic_objective(examples, 0.3), abs=1e-5
    )
    assert (
        1 <= np.count_nonzero(weights) <= 10
        and not weights[np.ptp(examples.features, axis=0) == 0].any()
    )

    history = to_sorted_pandas(classifiers.logistic_loss_history(spark, tables_dir))
    class_priors = np.bincount(examples.labels) / len(examples.labels)
    assert (
        history.iteration.tolist() == list(range(len(history))) and len(history) <= 26
    )
    assert history.loss.is_monotonic_decreasing
    assert (history.loss.iloc[0], history.loss.iloc[-1]) == pytest.approx(
        (-class_priors @ np.log(class_priors), objective)
    )


def test_logistic_threshold_maximizes_training_f1(logistic_scores):
    [threshold] = set(logistic_scores.threshold)
    train = logistic_scores[logistic_scores.split_name == "train"]
    labels = train.label.to_numpy()
    scores = train.probability.to_numpy()
    assert (
        brute_force.f1_at_thresholds(labels, scores, threshold)
        == brute_force.f1_at_thresholds(labels, scores, scores).max()
    )
    assert (
        logistic_scores.predicted_label == (logistic_scores.probability >= threshold)
    ).all()
    assert accuracy_on_test_rows(logistic_scores) > 0.83


def test_model_comparison_counts_match_individual_predictions(
    spark, data_dir, tree_scores, logistic_scores
):
    predictions = tree_scores.assign(logistic_label=logistic_scores.predicted_label)
    expected = (
        predictions.groupby(
            ["split_name", "label", "predicted_label", "logistic_label"]
        )
        .size()
        .to_dict()
    )
    assert {
        row[:4]: row.n_rows
        for row in classifiers.tree_versus_logistic(spark, data_dir).collect()
    } == expected


def test_penalty_sweep(spark, data_dir, connections, connection_lines):
    fits = experiments.logistic_penalty_sweep(spark, data_dir).collect()
    assert [fit[:2] for fit in fits] == [(1, 0.3), (2, 0.1), (3, 0.03), (4, 0.01)]
    for fit in fits:
        objective = brute_force.logistic_objective(
            connections, fit.coefficients, fit.intercept, fit.penalty
        )
        assert fit.objective == pytest.approx(
            objective
        ) and fit.n_nonzero == np.count_nonzero(fit.coefficients)
        assert objective == pytest.approx(
            brute_force.min_logistic_objective(connections, fit.penalty), abs=1e-4
        )
        margins = connection_lines.features @ fit.coefficients
        assert fit.holdout_auc == pytest.approx(
            brute_force.area_under_roc(connection_lines.labels, margins), abs=1e-5
        )


def test_cross_validation_matches_independent_fit_per_depth(spark, data_dir):
    results = to_sorted_pandas(experiments.tree_depth_cross_validation(spark, data_dir))
    by_depth = results.groupby("max_depth")
    assert len(results) == 15 and (by_depth.n_test.sum() == results.n_rows[0]).all()
    assert results.mean_accuracy.tolist() == pytest.approx(
        by_depth.accuracy.transform("mean").tolist()
    )
    assert set(results[results.is_best].max_depth) == {
        by_depth.accuracy.mean().idxmax()
    }
    assert results.mean_accuracy.between(0.87, 0.98).all()

    with training_set(
        connection_examples(spark, data_dir), "connection_id"
    ) as examples:
        indexer = fit_category_indexer(examples.rows, 15)
        is_test_fold = assign_fold("connection_id", SEED, 5) == 2
        for result in results[results.fold == 2].itertuples():
            tree = fit_decision_tree(
                examples.rows.where(~is_test_fold),
                examples.labels,
                SEED,
                indexer,
                result.max_depth,
            )
            predictions_df = tree.predict(examples.rows.where(is_test_fold), 2)
            assert predictions_df.selectExpr(
                "avg(int(label = predicted_label))"
            ).first()[0] == pytest.approx(result.accuracy)


def test_feature_sets_share_split_and_beat_baseline(spark, data_dir, severity_lines):
    results = {
        row.feature_set: row
        for row in experiments.forest_feature_set_comparison(spark, data_dir).collect()
    }
    [(n_rows, n_train, n_test, baseline)] = {row[1:5] for row in results.values()}
    assert n_rows == n_train + n_test == len(severity_lines.ids)
    assert 0.04 <= results["pca"].test_accuracy - baseline <= 0.2
    assert (
        min(results["scaled"].test_accuracy, results["indexed"].test_accuracy)
        >= baseline + 0.06
    )


def test_backtest_trains_on_earlier_years_only(spark, data_dir):
    prepared = run_duckdb(data_dir, PREPARE_ACCIDENTS).to_pandas()
    results = experiments.severity_year_backtest(spark, data_dir).collect()
    assert [row.test_year for row in results] == list(range(2017, 2022))
    for row in results:
        train = prepared[
            prepared.start_year.between(2016, row.test_year - 1)
        ].severity_band
        test = prepared[prepared.start_year == row.test_year].severity_band
        assert row[1:4] == (
            len(train),
            len(test),
            pytest.approx((test == train.mode()[0]).mean()),
        )
        assert row.baseline_accuracy + 0.04 <= row.accuracy < 0.95


@pytest.mark.parametrize("n_rows", [1, 6, 20, 31, 32])
def test_tree_counts_each_row_once_on_small_input(spark, tmp_path, n_rows):
    rows = [
        (key, key % 2, key % 15, *[key] * 39, "flood" if key % 2 else "normal")
        for key in range(n_rows)
    ]
    nodes = classifiers.tree_structure(
        spark, write_tables(tmp_path, connections=rows)
    ).collect()
    child_counts = (
        {(n_rows // 2, n_rows // 2), (n_rows - n_rows // 2, 0)} if n_rows > 1 else set()
    )
    assert {(node.n_rows, node.n_positive) for node in nodes} == {
        (n_rows, n_rows // 2)
    } | child_counts


def test_small_forest_uses_bootstrap_samples_and_scores_unseen_categories(spark):
    examples_df = with_vector(
        spark.range(15).selectExpr(
            "id", "int(id % 2) AS label", "array(double(id)) AS features"
        )
    )
    indexer = fit_category_indexer(examples_df.where("id < 14"), 15)
    forest = fit_random_forest(examples_df.where("id < 10"), [0, 1], SEED, indexer)
    sample_sizes = [tree.nodes[1].n_rows for tree in export_trees(spark, forest)]
    assert min(sample_sizes) < 10 < max(sample_sizes) < 25
    predictions = forest.predict(examples_df, 2).collect()
    assert len(predictions) == 15 and any(
        row.probabilities[row.label] < 1 for row in predictions[:10]
    )


def test_seeded_forest_is_reproducible_across_file_counts(spark, tmp_path):
    values = np.random.default_rng(5).random((5000, 36)).round(3)
    lines = make_line_rows(
        [
            ",".join(map(str, row)) + (",Major" if row[:9].sum() > 4.5 else ",Minor")
            for row in values
        ]
    )
    single_file_dir, multi_file_dir = (
        write_tables(tmp_path / str(n_files), n_files, severity_lines=lines)
        for n_files in (1, 7)
    )
    assert (
        classifiers.forest_structure(spark, single_file_dir).collect()
        == classifiers.forest_structure(spark, multi_file_dir).collect()
    )


def test_forest_projection_matches_pca_scores_query(spark, data_dir):
    examples_df = with_vector(severity_examples(spark, data_dir))
    projected_df = (
        fit_projection(examples_df)
        .transform(examples_df)
        .select("line_id", "label", vector_to_array("pca")[0])
    )
    assert_same_rows(projected_df, features.pca_scores(spark, data_dir))


def test_reloaded_logistic_model_uses_tuned_threshold(
    spark, data_dir, connections, connection_lines
):
    predictions = to_sorted_pandas(classifiers.saved_logistic_scoring(spark, data_dir))
    train, unseen = (
        predictions[predictions.source_table == name]
        for name in ("connections", "connection_lines")
    )
    assert (sorted(train.row_id), sorted(unseen.row_id)) == (
        connections.ids.tolist(),
        connection_lines.ids.tolist(),
    )
    [threshold], labels, scores = (
        set(predictions.threshold),
        train.label.to_numpy(),
        train.probability.to_numpy(),
    )
    assert (
        brute_force.f1_at_thresholds(labels, scores, threshold)
        == brute_force.f1_at_thresholds(labels, scores, scores).max()
    )
    assert (predictions.predicted_label == (predictions.probability >= threshold)).all()
    assert (unseen.predicted_label == unseen.label).mean() > 0.83


def test_penalty_sweep_logs_non_convergence(spark, awkward_dir, caplog):
    examples_df = connection_examples(spark, awkward_dir)
    with training_set(examples_df, "connection_id") as cached:
        sweep_penalties(cached, examples_df, [0.001], max_iterations=2)
    assert "penalty 0.001 has not converged" in caplog.text


def test_training_set_is_cached_once_and_large_sets_are_fitted_sequentially(spark):
    def count_cached_rdds() -> int:
        return len(spark.sparkContext._jsc.getPersistentRDDs())

    examples_df = spark.range(40_000).selectExpr(
        "id", "int(id % 4 > 0) AS label", "array(double(id)) AS features"
    )
    n_before = count_cached_rdds()
    with training_set(examples_df, "id") as cached:
        assert (cached.labels, cached.majority_share, count_cached_rdds()) == (
            [1, 0],
            0.75,
            n_before + 1,
        )
        assert cached.max_overlap > 1
        with spark_settings(spark, {OVERLAP_SETTING: "100000"}):
            assert cached.max_overlap == 1
    assert count_cached_rdds() == n_before
