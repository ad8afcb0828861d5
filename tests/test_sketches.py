"""Test that approximate queries stay within their error bounds on inputs far larger than their sketches."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator

from classmill.operators import sketches
from classmill.queries import features, run_curves
from classmill.sources.schemas import CONNECTION_FEATURES
from classmill.sources.tables import read_table
from tests import brute_force

N_ROWS = 120_000


@pytest.fixture(autouse=True)
def merge_in_small_groups(monkeypatch):
    """Exercise the second merge stage, which would otherwise require hundreds of input splits."""
    monkeypatch.setattr(sketches, "_TASKS_PER_MERGE", 2)


@pytest.fixture(scope="module")
def runs() -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return labels and scores by run ID: dispersed, tightly clustered, heavily tied, constant and class-imbalanced."""
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, N_ROWS)
    imbalanced_labels = (rng.random(N_ROWS) < 0.002).astype(int)
    noise = rng.normal(size=N_ROWS)
    return {
        1: (labels, labels + noise),
        2: (labels, 0.5 + 1e-11 * (labels + noise)),
        3: (labels, np.where(rng.random(N_ROWS) < 0.4, 0.25, labels + noise)),
        4: (labels[:500], np.full(500, 0.3)),
        5: (imbalanced_labels, 3 * imbalanced_labels + noise),
    }


@pytest.fixture(scope="module")
def values() -> np.ndarray:
    """Return features of cardinality 1 to 39, each with its maximum in one row only, plus two of high cardinality."""
    rng = np.random.default_rng(4)
    columns = [
        np.append(rng.integers(0, max(slot, 1), N_ROWS - 1), slot) for slot in range(39)
    ]
    matrix = np.column_stack(
        [*columns, rng.lognormal(0, 5, N_ROWS), rng.integers(0, 40_000, N_ROWS)]
    )
    matrix[0, 14] = -0.0
    return matrix


@pytest.fixture(scope="module")
def folder(tmp_path_factory, runs, values) -> str:
    path = tmp_path_factory.mktemp("sketches")
    scores = pd.concat(
        pd.DataFrame(
            {
                "run_id": run_id,
                "split_name": "train",
                "true_label": labels.astype("int32"),
                "score": scores,
            }
        )
        for run_id, (labels, scores) in {
            **runs,
            6: (np.zeros(9), np.arange(9.0)),
        }.items()
    )
    connections = pd.DataFrame(values, columns=CONNECTION_FEATURES).assign(
        connection_id=range(N_ROWS), label_text="x"
    )
    for name, table in {"binary_scores": scores, "connections": connections}.items():
        (path / f"{name}.parquet").mkdir()
        for part in range(6):
            table[part::6].to_parquet(
                path / f"{name}.parquet" / f"{part}.parquet", index=False
            )
    return str(path)


def test_exact_auc_matches_brute_force_and_mllib(spark, folder, runs):
    auc_by_run = {
        row.run_id: row.auc
        for row in run_curves.area_under_roc(spark, folder).collect()
    }
    assert auc_by_run.pop(6) is None
    assert auc_by_run == pytest.approx(
        {run_id: brute_force.area_under_roc(*run) for run_id, run in runs.items()}
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="true_label", numBins=0
    )
    assert auc_by_run[3] == pytest.approx(
        evaluator.evaluate(
            read_table(spark, folder, "binary_scores").where("run_id = 3")
        )
    )


def test_approx_auc_and_threshold_are_within_tolerance(spark, folder, runs):
    estimates = {
        row.run_id: row
        for row in run_curves.approx_auc_and_threshold(spark, folder).collect()
    }
    assert estimates.keys() == runs.keys()
    for run_id, (labels, scores) in runs.items():
        estimate = estimates[run_id]
        assert estimate.n_rows == len(labels)
        assert estimate.auc == pytest.approx(
            brute_force.area_under_roc(labels, scores), abs=0.001
        )
        assert estimate.f1 == pytest.approx(
            brute_force.f1_at_thresholds(labels, scores, estimate.threshold)
        )
        assert (
            estimate.f1
            >= brute_force.f1_at_thresholds(labels, scores, scores).max() - 0.002
        )


def test_approx_roc_curve_is_exact_at_points_and_within_tolerance_between_them(
    spark, folder, runs
):
    curves = (
        run_curves.approx_roc_curve(spark, folder)
        .toArrow()
        .to_pandas()
        .sort_values("point_no")
    )
    assert set(curves.run_id) == set(runs)
    for run_id, curve in curves.groupby("run_id"):
        labels, scores = runs[run_id]
        assert list(curve.point_no) == list(range(len(curve))) and len(curve) <= 2002
        thresholds = curve.threshold.to_numpy()[1:-1]
        assert (np.diff(thresholds) < 0).all() and curve.threshold.isna().sum() == 2
        point_idx = brute_force.count_at_or_above(thresholds, scores)
        for label, rates in ((0, curve.fpr.to_numpy()), (1, curve.tpr.to_numpy())):
            class_scores = scores[labels == label]
            assert rates == pytest.approx(
                [
                    0,
                    *brute_force.count_at_or_above(class_scores, thresholds)
                    / len(class_scores),
                    1,
                ]
            )
            assert (
                np.abs(
                    brute_force.count_at_or_above(class_scores, scores)
                    / len(class_scores)
                    - rates[point_idx]
                ).max()
                <= 0.005
            )


def test_approx_cardinality_is_exact_near_categorical_thresholds(spark, folder, values):
    estimates = sorted(features.approx_slot_cardinality(spark, folder).collect())
    assert [row.slot for row in estimates] == list(range(41))
    for row in estimates:
        n_distinct = len(np.unique(values[:, row.slot]))
        assert row.approx_distinct == pytest.approx(
            n_distinct, rel=0.05 if n_distinct > 100 else 0
        )
        assert (row.categorical_at_15, row.categorical_at_20) == (
            n_distinct <= 15,
            n_distinct <= 20,
        )


def test_bin_edges_are_observed_values_within_rank_error(spark, folder, values):
    bin_edges = sorted(features.approx_feature_bins(spark, folder).collect())
    assert [row[:2] for row in bin_edges] == [
        (slot, cut_no) for slot in range(41) for cut_no in range(1, 32)
    ]
    sorted_values = np.sort(values, axis=0).T.copy()
    for slot, cut_no, cut_value in bin_edges:
        lower_rank, upper_rank = (
            np.searchsorted(sorted_values[slot], cut_value, side)
            for side in ("left", "right")
        )
        assert lower_rank < upper_rank
        assert (
            lower_rank <= (cut_no / 32 + 0.001) * N_ROWS
            and upper_rank >= (cut_no / 32 - 0.001) * N_ROWS
        )


def test_empty_input(spark, empty_dir):
    for query in (
        features.approx_feature_bins,
        run_curves.approx_roc_curve,
        run_curves.approx_auc_and_threshold,
    ):
        assert query(spark, empty_dir).collect() == []
    assert {
        row[1:] for row in features.approx_slot_cardinality(spark, empty_dir).collect()
    } == {(0, True, True)}
