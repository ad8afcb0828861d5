"""Test queries on small synthetic inputs against hand-calculated results."""

import math

import pytest

from classmill.queries.catalog import all_queries
from classmill.sources.schemas import ACCIDENT_HEADER
from tests.awkward_tables import make_accident, csv_line, make_line_rows, write_tables
from tests.helpers import assert_same_rows


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def connections(*rows: tuple) -> list[tuple]:
    """Build connection rows from (label, *leading features) tuples, padding the remaining features with 0."""
    return [
        (row_id, *features, *[0] * (41 - len(features)), label)
        for row_id, (label, *features) in enumerate(rows)
    ]


def make_score_rows(
    run_id: int, split_name: str, *labelled_scores: tuple
) -> list[tuple]:
    return [
        (row_id, run_id, split_name, label, score, None)
        for row_id, (label, score) in enumerate(labelled_scores)
    ]


def runs(*model_kinds: str) -> list[tuple]:
    return [
        (run_id, model_kind, 0, None, 1, None)
        for run_id, model_kind in enumerate(model_kinds)
    ]


def test_feature_auc_gives_ties_half_credit_and_ranks_by_distance_from_chance(run):
    rows = connections(
        ("flood", 1, 0, 5), ("flood", 2, 0, 6), ("normal", 1, 3, 1), ("normal", 0, 4, 2)
    )
    rows.append((9, math.nan, *[0] * 40, "flood"))
    result_df = run("feature_auc_ranking", connections=rows).where("slot < 4")
    assert_same_rows(
        result_df, [(0, 3.5 / 4, 3), (1, 0.0, 1), (2, 1.0, 2), (3, 0.5, 4)]
    )


def test_labels_are_indexed_by_frequency_then_name(run):
    lines = make_line_rows(
        ["0," * 36 + label for label in ("Severe", "other", "Major", "Minor")]
    )
    expected = [(0, "3.0", 0), (1, "3.0", 0), (2, "2.0", 2), (3, "0.0", 1)]
    assert_same_rows(run("index_labels", severity_lines=lines), expected)


def test_scaling_uses_sample_stddev_without_centering(run):
    result_df = run(
        "scale_features",
        connections=connections(("a", 2, 7, -3), ("a", 4, 7, 0), ("a", 6, 7, 3)),
    )
    expected = [(0, [1.0, 0.0, -1.0]), (1, [2.0, 0.0, 0.0]), (2, [3.0, 0.0, 1.0])]
    assert_same_rows(
        result_df.selectExpr("connection_id", "slice(scaled, 1, 3)"), expected
    )


def test_zero_maps_to_first_category_index(run):
    rows = connections(("a", -1, 7), ("a", 0.0, 3), ("a", -0.0, 3), ("a", 5, 3))
    result_df = run("categorical_slot_maps", connections=rows).where(
        "max_categories = 15 AND slot < 2"
    )
    expected = [
        (0, 1, -1.0, 1),
        (0, 0, 0.0, 2),
        (0, 2, 5.0, 1),
        (1, 0, 3.0, 3),
        (1, 1, 7.0, 1),
    ]
    assert_same_rows(result_df.drop("max_categories"), expected)


def test_best_threshold_selects_highest_on_f1_tie(run):
    # F1 is 2/3 at both 0.9 and 0.6.
    train = make_score_rows(
        0, "train", (1, 0.9), (0, 0.8), (0, 0.7), (1, 0.6), (None, 0.95), (1, math.nan)
    )
    test = make_score_rows(0, "test", (1, 0.9), (0, 0.85), (0, 0.5), (1, 0.1))
    assert_same_rows(
        run("best_threshold", binary_scores=train + test),
        [(0, 0.9, 2 / 3, 4, 0.75, 0.25)],
    )


def test_coefficients_are_counted_by_sign_over_distinct_valid_reports(run):
    weights = ["(41,[0,1],[2.0,-1.0])"] * 2 + [
        "(41,[0],[-4.0])",
        "(41,[],[])",
        "(41,[1,0],[1.0,1.0])",
    ]
    report = "Seed used: 1\nCoefficients: {}\nIntercept: 0\nArea Under ROC: 1\nTime taken(ms): 1"
    result_df = run(
        "coefficient_stability",
        run_reports=list(enumerate(map(report.format, weights))),
    ).where("slot < 3")
    assert_same_rows(
        result_df, [(0, 3, 1, 1, 1, 2.0), (1, 3, 0, 1, 2, 1 / 3), (2, 3, 0, 0, 3, 0.0)]
    )


def test_single_mismatched_value_widens_inferred_column_type(run):
    records = [
        ["1", "1", "true", "1", "1"],
        ["-2", "2e3", "FALSE", "True", " 2"],
        ["", "", "", "", "3"],
    ]
    lines = [
        csv_line(ACCIDENT_HEADER),
        *(csv_line(record + [""] * 42) for record in records),
        "too,short",
    ]
    rows = [
        (line_no, "a.csv", line_no, line) for line_no, line in enumerate(lines, start=1)
    ]
    result_df = (
        run("infer_accident_csv_types", accident_csv_lines=rows)
        .where("column_no <= 6")
        .drop("header_name")
    )
    expected = [
        (1, "integer", 1, 2, 0, 0, 0),
        (2, "double", 1, 1, 1, 0, 0),
        (3, "boolean", 1, 0, 0, 2, 0),
        (4, "string", 1, 1, 0, 1, 0),
        (5, "string", 0, 2, 0, 0, 1),
        (6, "string", 3, 0, 0, 0, 0),
    ]
    assert_same_rows(result_df, expected)


def test_overall_shares_include_accidents_with_invalid_or_out_of_range_year(run):
    rows = [
        make_accident("A-1", severity=3),
        make_accident("A-2", severity=2),
        make_accident("A-3", severity=None),
    ]
    rows += [
        make_accident("A-4", start_time="junk"),
        make_accident("A-5", start_time="2015-12-31 23:59:59"),
    ]
    expected = [(2019, 2, 1, 0.5, 0.75, 0), (2019, 3, 1, 0.5, 0.25, 1)]
    assert_same_rows(run("severity_mix_by_year", accidents=rows), expected)


def test_accuracy_spread_weights_runs_equally(run):
    correct, incorrect = (1, 0.5), (0, 0.5)
    scores = (
        make_score_rows(0, "test", correct)
        + make_score_rows(1, "test", correct, incorrect, incorrect, incorrect)
        + make_score_rows(2, "test", *[correct] * 9)
    )
    scores += make_score_rows(3, "test", incorrect) + make_score_rows(
        99, "test", incorrect
    )
    predictions = [("A-1", 4, "test", 1, 1, None), ("A-2", 4, "test", 1, None, None)]
    result_df = run(
        "holdout_accuracy_spread",
        binary_scores=scores,
        severity_predictions=predictions,
        model_runs=runs("tree", "tree", "tree", "tree", "forest"),
    )
    expected_tree_row = (
        "tree",
        "test",
        4,
        0.5625,
        0.625,
        math.sqrt(0.796875 / 3),
        0.0,
        1.0,
    )
    assert_same_rows(
        result_df, [expected_tree_row, ("forest", "test", 1, 1.0, 1.0, None, 1.0, 1.0)]
    )


def test_average_precision_treats_tied_scores_as_one_threshold(run):
    scores = make_score_rows(
        0, "test", (1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)
    ) + make_score_rows(1, "test", (0, 0.3))
    expected = [(0, "test", 0.5, (1 + 2 / 3) / 2), (1, "test", 0.0, None)]
    assert_same_rows(run("average_precision", binary_scores=scores), expected)


def test_calibration_bins_include_their_lower_edge_and_clamp_outliers(run):
    scores = make_score_rows(
        0, "test", (0, -1.0), (0, 0.5), (1, 0.58), (1, 1.0), (0, 2.0)
    ) + make_score_rows(0, "train", (1, 0.5))
    expected = [(0, 0, 1, -1.0, 0.0), (0, 5, 2, 0.54, 0.5), (0, 9, 2, 1.5, 0.5)]
    assert_same_rows(run("score_calibration", binary_scores=scores), expected)


def test_detection_keeps_scores_without_matching_connection(run):
    result_df = run(
        "detection_by_attack_type",
        connections=connections(("flood",), ("flood",), ("normal",)),
        binary_scores=make_score_rows(0, "test", (1, 0.5), (1, 0.4), (0, 0.1), (1, 0.9))
        + make_score_rows(0, "train", (1, 0.9)),
        model_runs=runs("tree"),
    )
    assert_same_rows(
        result_df,
        [
            ("tree", "flood", 2, 1, 0.5),
            ("tree", "normal", 1, 0, 0.0),
            ("tree", None, 1, 1, 1.0),
        ],
    )
