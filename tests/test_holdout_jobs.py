"""End-to-end tests for the training jobs: metrics, reports, validation errors and restarts."""

import json
import math
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from classmill.operators.curves import curve_summary
from classmill.operators.splits import with_split
from classmill.plans import holdout
from classmill.plans.experiments import (
    ForestExperiment,
    LogisticExperiment,
    TreeExperiment,
)
from classmill.queries import experiments
from classmill.queries.accident_cleaning_sql import PREPARE_ACCIDENTS
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.reports import parse_reports, read_report_files, with_weights
from classmill.sources.tables import read_table
from classmill.sources.training_files import InvalidLinesError, TrainingLayout
from tests import brute_force
from tests.helpers import run_duckdb, snapshot, stopping_at

NARROW_LAYOUT = TrainingLayout(2, ("normal",))


@pytest.fixture
def narrow_file(tmp_path) -> str:
    """Write a CSV of mostly attack rows whose first feature determines the label, plus one deliberately malformed line."""
    lines = [f"{i % 3},{i % 50},{'flood' if i % 3 else 'normal'}" for i in range(200)]
    path = tmp_path / "narrow.csv"
    path.write_text("\n".join([*lines, "1,?,normal"]))
    return str(path)


def compute_train_mask(spark, examples, seed: int) -> np.ndarray:
    ids_df = create_local_dataframe(spark, zip(examples.ids.tolist()), "line_id bigint")
    return np.array(
        [
            row.split_name == "train"
            for row in with_split(ids_df, "line_id", seed).collect()
        ]
    )


def assert_tree_run_is_sound(spark, run, lines):
    assert (run.n_rows, run.n_train) == (
        len(lines.ids),
        compute_train_mask(spark, lines, run.seed).sum(),
    )
    assert run.n_train + run.n_test == run.n_rows
    for split in ("train", "test"):
        assert (
            0.88 < run[f"{split}_accuracy"] < 0.98
            and run[f"{split}_error"] == 1 - run[f"{split}_accuracy"]
        )


def assert_logistic_run_is_sound(spark, run, lines):
    train_mask = compute_train_mask(spark, lines, run.seed)
    scores = brute_force.probabilities(lines.features, run.coefficients, run.intercept)
    train = lines.labels[train_mask], scores[train_mask]
    threshold = run.threshold - 1e-12
    assert (run.n_rows, run.n_train, run.n_test) == (
        len(train_mask),
        train_mask.sum(),
        (~train_mask).sum(),
    )
    assert run.train_auc == pytest.approx(brute_force.area_under_roc(*train), abs=1e-6)
    assert brute_force.f1_at_thresholds(*train, threshold) == pytest.approx(
        brute_force.f1_at_thresholds(*train, scores).max()
    )
    assert run.train_accuracy == pytest.approx(
        ((scores >= 0.5) == lines.labels)[train_mask].mean()
    )
    assert run.test_accuracy == pytest.approx(
        ((scores >= threshold) == lines.labels)[~train_mask].mean()
    )
    assert run.train_auc > 0.91 and min(run.train_accuracy, run.test_accuracy) > 0.83
    assert 1 <= np.count_nonzero(run.coefficients) <= 10


def assert_forest_beats_baseline(run):
    assert run.n_train + run.n_test == run.n_rows
    for split in ("train", "test"):
        assert 0.04 <= run[f"{split}_accuracy"] - run.majority_share <= 0.2
        assert (
            run[f"{split}_recall"] == run[f"{split}_accuracy"]
            and 0 < run[f"{split}_precision"] < 1
        )


def test_tree_job(spark, data_dir, connection_lines):
    [run] = experiments.decision_tree_job(spark, data_dir).collect()
    assert (
        run.seed == 42
        and run.n_rows + run.n_rejected
        == read_table(spark, data_dir, "connection_lines").count()
    )
    assert_tree_run_is_sound(spark, run, connection_lines)


def test_logistic_job(spark, data_dir, connection_lines):
    [run] = experiments.logistic_job(spark, data_dir).collect()
    assert_logistic_run_is_sound(spark, run, connection_lines)
    train = connection_lines.where(compute_train_mask(spark, connection_lines, 42))
    objective = brute_force.logistic_objective(
        train, run.coefficients, run.intercept, 0.3
    )
    assert objective == pytest.approx(
        brute_force.min_logistic_objective(train, 0.3), abs=1e-6
    )


def test_forest_job(spark, data_dir, severity_lines):
    [run] = experiments.random_forest_job(spark, data_dir).collect()
    assert run.majority_share == np.bincount(severity_lines.labels).max() / len(
        severity_lines.ids
    )
    assert_forest_beats_baseline(run)


def test_severity_pipeline_from_raw_accidents(spark, data_dir):
    [run] = experiments.accidents_to_severity_report(spark, data_dir).collect()
    assert run.n_accidents == read_table(spark, data_dir, "accidents").count()
    assert run.n_rows == len(run_duckdb(data_dir, PREPARE_ACCIDENTS))
    assert_forest_beats_baseline(run)


@pytest.mark.parametrize(
    "query, assert_sound",
    [
        (experiments.repeated_holdout_tree, assert_tree_run_is_sound),
        (experiments.repeated_holdout_logistic, assert_logistic_run_is_sound),
    ],
)
def test_repeated_holdout_returns_valid_run_per_seed(
    spark, data_dir, connection_lines, query, assert_sound
):
    runs = query(spark, data_dir).collect()
    assert [run.seed for run in runs] == list(range(1, 11)) and len(
        {run.train_accuracy for run in runs}
    ) == 10
    for run in runs:
        assert_sound(spark, run, connection_lines)


@pytest.mark.parametrize(
    "experiment, titles",
    [
        (TreeExperiment(NARROW_LAYOUT), ["Test predictions"]),
        (ForestExperiment(NARROW_LAYOUT, "scaled"), ["Test predictions"]),
        (
            LogisticExperiment(NARROW_LAYOUT),
            ["Loss per iteration", "First ROC points", "Test predictions"],
        ),
    ],
)
def test_report_matches_returned_metrics(
    spark, tmp_path, narrow_file, experiment, titles
):
    [run] = holdout.run_holdout(
        spark, experiment, narrow_file, f"{tmp_path}/run", 7, fit_on_train=True
    ).collect()
    assert (run.n_rows, run.test_accuracy) == (200, 1.0)
    quarantine_df = spark.read.parquet(f"{tmp_path}/run/quarantine")
    assert quarantine_df.select("line_no", "fault").collect() == [(201, "bad_number")]

    previews = [
        block.splitlines()
        for block in (tmp_path / "run/preview.txt").read_text().split("\n\n")
    ]
    assert [lines[0] for lines in previews] == titles and len(previews[-1]) == 2 + 5

    parsed_df = parse_reports(read_report_files(spark, f"{tmp_path}/run/report.txt"))
    report = parsed_df.drop("coefficients").first().asDict()
    assert report["layout"] == experiment.report_layout and report["elapsed_ms"] > 0
    assert all(
        report[name] == value for name, value in run.asDict().items() if name in report
    )
    if experiment.report_layout == "logistic":
        assert with_weights(parsed_df, 2).first().weights == run.coefficients


def test_generated_seed_reproduces_run_and_output_is_not_overwritten(
    spark, tmp_path, narrow_file
):
    def run_job(run_name, seed=None):
        return holdout.run_holdout(
            spark,
            TreeExperiment(NARROW_LAYOUT),
            narrow_file,
            f"{tmp_path}/{run_name}",
            seed,
        ).first()

    first_run = run_job("first")
    assert run_job("second", first_run.seed) == first_run
    with pytest.raises(FileExistsError):
        run_job("first")


def test_strict_mode_fails_on_invalid_line(spark, tmp_path, narrow_file):
    with pytest.raises(InvalidLinesError, match="1 invalid"):
        holdout.run_holdout(
            spark,
            TreeExperiment(NARROW_LAYOUT),
            narrow_file,
            f"{tmp_path}/run",
            strict=True,
        )
    assert not (tmp_path / "run").exists()


def test_interrupted_run_can_be_retried(spark, tmp_path, narrow_file):
    with stopping_at(holdout, "write_run_report"):
        holdout.run_holdout(
            spark, TreeExperiment(NARROW_LAYOUT), narrow_file, f"{tmp_path}/run"
        )
    assert (
        holdout.run_holdout(
            spark, TreeExperiment(NARROW_LAYOUT), narrow_file, f"{tmp_path}/run"
        )
        .first()
        .n_rows
        == 200
    )


def test_previews_show_first_test_rows(spark, data_dir, connection_lines):
    rows = experiments.preview_test_predictions(spark, data_dir).collect()
    test_examples = connection_lines.where(
        ~compute_train_mask(spark, connection_lines, 42)
    )
    first_five = list(
        zip(
            range(1, 6),
            test_examples.ids,
            test_examples.labels,
            test_examples.features.tolist(),
        )
    )
    assert [
        (row.row_no, row.line_id, row.label, row.features) for row in rows
    ] == 2 * first_five
    assert all(
        row.predicted_label == (row.probability >= row.threshold) for row in rows
    )
    assert [(row.model_kind, row.threshold == 0.5) for row in rows[4:6]] == [
        ("tree", True),
        ("logistic", False),
    ]


@pytest.mark.parametrize(
    "experiment",
    [
        TreeExperiment(NARROW_LAYOUT),
        LogisticExperiment(NARROW_LAYOUT),
        ForestExperiment(NARROW_LAYOUT),
    ],
)
@pytest.mark.parametrize("n_lines", [0, 1, 6])
def test_holdout_handles_tiny_single_class_input(spark, tmp_path, experiment, n_lines):
    (tmp_path / "few.csv").write_text(
        "".join(f"{i},1,flood\n" for i in range(n_lines)) + "header\n"
    )
    [run] = holdout.run_holdout(
        spark, experiment, f"{tmp_path}/few.csv", f"{tmp_path}/run", 42
    ).collect()
    assert run.n_train + run.n_test == run.n_rows == n_lines
    assert run.train_accuracy == (1.0 if run.n_train else None)
    assert run.test_accuracy == (1.0 if run.n_train and run.n_test else None)


def test_repeated_holdout_resumes_pending_seeds(spark, tmp_path, narrow_file):
    def run_seeds(seeds):
        return holdout.repeated_holdout(
            spark, TreeExperiment(NARROW_LAYOUT), narrow_file, f"{tmp_path}/runs", seeds
        ).collect()

    [first_run] = run_seeds([1])
    snapshot_before = snapshot(tmp_path / "runs/seed=1")
    with stopping_at(holdout, "write_run_report"):
        run_seeds([1, -2])
    resumed_runs = run_seeds([1, -2])
    assert [run.seed for run in resumed_runs] == [1, -2] and resumed_runs[
        0
    ] == first_run
    assert snapshot(tmp_path / "runs/seed=1") == snapshot_before
    assert (
        (tmp_path / "runs/seed=-2/report.txt")
        .read_text()
        .startswith("Seed used: -2\nTest Accuracy = 1.0\n")
    )
    with pytest.raises(FileExistsError, match="other settings"):
        holdout.repeated_holdout(
            spark,
            TreeExperiment(NARROW_LAYOUT, max_depth=2),
            narrow_file,
            f"{tmp_path}/runs",
            [1],
        )
    Path(narrow_file).write_text(Path(narrow_file).read_text().replace("1,1,", "1,2,"))
    with pytest.raises(FileExistsError, match="other input"):
        run_seeds([1])


def test_curve_summary_runs_once_for_all_pending_logistic_seeds(
    spark, tmp_path, narrow_file
):
    def run_seeds(seeds):
        return holdout.repeated_holdout(
            spark,
            LogisticExperiment(NARROW_LAYOUT),
            narrow_file,
            f"{tmp_path}/runs",
            seeds,
        )

    single_run = run_seeds([2]).first()
    with mock.patch(
        "classmill.plans.experiments.curve_summary", wraps=curve_summary
    ) as summary_spy:
        runs = run_seeds([1, 2, 3, 2**40]).collect()
    assert (
        summary_spy.call_count == 1
        and runs[1] == single_run
        and len({run.intercept for run in runs}) == 4
    )


def test_concurrent_runs_fit_independent_projections(spark, tmp_path, narrow_file):
    forest = ForestExperiment(NARROW_LAYOUT)
    seeds = [1, 2, 3, 4]
    runs = holdout.repeated_holdout(
        spark, forest, narrow_file, f"{tmp_path}/runs", seeds, fit_on_train=True
    ).collect()
    [single_run] = holdout.run_holdout(
        spark, forest, narrow_file, f"{tmp_path}/alone", 3, fit_on_train=True
    ).collect()
    assert tuple(runs[2]) == pytest.approx(tuple(single_run))


def test_severity_pipeline_rewrites_partial_training_files_and_reuses_complete_ones(
    spark, tmp_path, awkward_dir
):
    accidents_df = read_table(spark, awkward_dir, "accidents")
    with stopping_at(holdout, "write_training_csv", after=True):
        holdout.run_severity_pipeline(accidents_df, str(tmp_path), 1)
    assert not (tmp_path / "training").exists()

    with stopping_at(holdout, "training_set"):
        holdout.run_severity_pipeline(accidents_df, str(tmp_path), 1)
    snapshot_before = snapshot(tmp_path / "training")
    [run] = holdout.run_severity_pipeline(accidents_df, str(tmp_path), 1).collect()
    assert snapshot_before and snapshot(tmp_path / "training") == snapshot_before
    assert run.n_rows == len(run_duckdb(awkward_dir, PREPARE_ACCIDENTS))
    assert (
        json.loads((tmp_path / "runs/version=0/metrics.json").read_text())["n_rejected"]
        == 0
    )


def test_severity_pipeline_quarantines_infinite_value_until_corrected(
    spark, tmp_path, awkward_dir
):
    accidents_df = read_table(spark, awkward_dir, "accidents")
    prepared = run_duckdb(awkward_dir, PREPARE_ACCIDENTS)
    corrupt_id = prepared["accident_id"][0].as_py()
    distance = F.when(F.col("accident_id") == corrupt_id, math.inf).otherwise(
        F.col("distance_mi")
    )
    for df, quarantined_ids in (
        (accidents_df.withColumn("distance_mi", distance), [corrupt_id]),
        (accidents_df, []),
    ):
        assert holdout.run_severity_pipeline(
            df, str(tmp_path), 1
        ).first().n_rows == len(prepared) - len(quarantined_ids)
        assert [
            row.accident_id
            for row in spark.read.parquet(f"{tmp_path}/quarantine").collect()
        ] == quarantined_ids
