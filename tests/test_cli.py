"""End-to-end CLI tests using real input and output files."""

import pytest

from classmill import cli
from classmill.sources.schemas import ACCIDENT_HEADER
from tests.awkward_tables import make_accident, csv_line


@pytest.fixture
def run(spark):
    return lambda *args: cli.main(list(map(str, args)))


def test_pipeline_from_csv_export_to_parsed_forest_report(spark, run, tmp_path, capsys):
    records = [
        make_accident(
            f"A-{n}", severity=2 + n % 2, zipcode=f"{10 + 80 * (n % 2)}{n:03}"
        )
        for n in range(120)
    ]
    export_path = tmp_path / "export.csv"
    export_path.write_text(
        "\n".join(
            map(csv_line, [ACCIDENT_HEADER, *(record.values() for record in records)])
        )
    )
    training_dir = tmp_path / "clean/training"

    assert run("profile", export_path) == 0
    assert "Humidity(%)" in capsys.readouterr().out
    assert run("prepare", export_path, tmp_path / "clean") == 0
    assert run("forest", training_dir, tmp_path / "run", "--seed", "-3") == 0
    assert run("forest", training_dir, tmp_path / "run") == 1
    assert run("parse-reports", tmp_path / "*/report.txt", tmp_path / "parsed") == 0
    [metrics] = spark.read.parquet(f"{tmp_path}/parsed/metrics").collect()
    assert (metrics.layout, metrics.seed, metrics.test_accuracy) == ("forest", -3, 1.0)


def test_train_and_score_handle_any_column_count_and_unseen_categories(
    spark, run, tmp_path
):
    (tmp_path / "old.csv").write_text(
        "".join(f"{n % 3},{n},{n % 2},{'ok' if n % 2 else 'bad'}\n" for n in range(90))
    )
    (tmp_path / "new.csv").write_text("77,5,1,ok\n77,5,0,ok\nshort\n")
    assert run("validate", tmp_path / "*.csv") == 0
    assert (
        run("train", tmp_path / "old.csv", tmp_path / "model", "--classes", "ok") == 0
    )
    assert (
        run(
            "score",
            tmp_path / "model",
            tmp_path / "new.csv",
            tmp_path / "strict",
            "--strict",
        )
        == 1
    )
    assert (
        run("score", tmp_path / "nothing", tmp_path / "new.csv", tmp_path / "scored")
        == 1
    )
    assert (
        run("score", tmp_path / "model", tmp_path / "new.csv", tmp_path / "scored") == 0
    )
    predictions_df = spark.read.parquet(f"{tmp_path}/scored/predictions").orderBy(
        "line_no"
    )
    assert predictions_df.select("label", "predicted_label").collect() == [
        (0, 0),
        (0, 1),
    ]


def test_saved_model_preserves_class_labels(spark, run, tmp_path):
    bands = ["Minor", "Moderate", "Major", "Severe"]
    (tmp_path / "lines.csv").write_text(
        "".join(f"{n % 4},{n},{bands[n % 4]}\n" for n in range(80))
    )
    assert (
        run(
            "train", tmp_path / "lines.csv", tmp_path / "model", "--classes", *bands[:3]
        )
        == 0
    )
    assert (
        run("score", tmp_path / "model", tmp_path / "lines.csv", tmp_path / "scored")
        == 0
    )
    for row in spark.read.parquet(f"{tmp_path}/scored/predictions").collect():
        assert row.label == row.predicted_label == (row.line_no - 1) % 4
        assert row.probabilities == [label == row.label for label in range(4)]


def test_saved_logistic_model_uses_tuned_threshold(spark, run, tmp_path):
    (tmp_path / "lines.csv").write_text("1,flood\n" * 15 + "0,normal\n" * 85)
    assert (
        run("train", tmp_path / "lines.csv", tmp_path / "model", "--kind", "logistic")
        == 0
    )
    assert (
        run("score", tmp_path / "model", tmp_path / "lines.csv", tmp_path / "scored")
        == 0
    )
    rows = spark.read.parquet(f"{tmp_path}/scored/predictions").collect()
    assert all(
        row.predicted_label == row.label and row.probabilities[1] < 0.5 for row in rows
    )


def test_validate_and_profile_save_all_rows(spark, run, tmp_path):
    for i in range(120):
        (tmp_path / f"{i}.txt").write_text("1,ok\n")
    (tmp_path / "wide.csv").write_text(
        f"{csv_line(f'c{i}' for i in range(110))}\n{csv_line(range(110))}"
    )
    assert run("validate", tmp_path / "*.txt", "--save", tmp_path / "faults") == 0
    assert run("profile", tmp_path / "wide.csv", "--save", tmp_path / "profile") == 0
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("faults", "profile")
    ] == [120, 110]


def test_missing_input_path_is_logged_and_writes_no_output(run, tmp_path, caplog):
    assert run("tree", tmp_path / "nowhere", tmp_path / "run") == 1
    assert "does not exist" in caplog.text and not (tmp_path / "run").exists()


def test_named_query_saves_all_rows(spark, run, tmp_path, awkward_dir):
    assert (
        run("query", "calendar_features", awkward_dir, "--save", tmp_path / "out") == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 600


def test_trains_on_split_output_with_multiple_seeds(run, tmp_path, awkward_dir):
    table_path = f"{awkward_dir}/connections.parquet"
    assert (
        run("split", table_path, "connection_id", "label_text", tmp_path / "split") == 0
    )
    training_dir = tmp_path / "split/split_name=train"
    assert (
        run(
            "tree",
            training_dir,
            tmp_path / "runs",
            "--seeds",
            "1",
            "2",
            "--max-depth",
            "2",
        )
        == 0
    )
    assert sorted(path.parent.name for path in tmp_path.glob("runs/*/report.txt")) == [
        "seed=1",
        "seed=2",
    ]


def test_writes_reports_for_logged_runs(run, tmp_path, awkward_dir):
    assert run("write-reports", awkward_dir, tmp_path) == 0
    assert sorted(path.parent.name for path in tmp_path.glob("*/*.txt")) == [
        "run_id=1",
        "run_id=3",
    ]


@pytest.mark.parametrize(
    "command, tables, written",
    [
        ("slice-years", ["accidents"], "start_year=2016"),
        ("merge", ["accidents", "accident_updates"], "changes/version=1"),
        ("refresh-means", ["accidents", "accident_updates"], "means/version=1"),
        ("stream-latest", ["accident_updates"], "accidents/changes/version=0"),
        ("stream-prepare", ["accidents", "accident_updates"], "rows"),
        ("stream-counts", ["accident_updates"], "counts/version=0"),
        ("stream-accuracy", ["binary_scores"], "hours/changes/version=0"),
    ],
)
def test_table_commands_write_non_empty_output(
    spark, run, tmp_path, awkward_dir, command, tables, written
):
    assert (
        run(command, *[f"{awkward_dir}/{name}.parquet" for name in tables], tmp_path)
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/{written}").isEmpty()
