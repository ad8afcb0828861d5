"""File I/O integration tests for line numbering, ingestion, training files, year partitions and reports."""

import csv
import gzip
import io
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from classmill.operators.columns import MissingColumnsError
from classmill.plans import training_data
from classmill.plans.accident_features import SEVERITY_BAND_COLUMN, to_examples
from classmill.plans.year_slices import read_year_partitions, overwrite_year_partitions
from classmill.queries import training_files
from classmill.queries.accident_cleaning_sql import (
    PREPARE_ACCIDENT_FILES,
    REFRESH_TRAINING_FILE,
)
from classmill.queries.accident_loading_sql import (
    ACCIDENT_CSV_REJECTS,
    INGEST_ACCIDENT_CSV,
)
from classmill.runtime import files
from classmill.runtime.frames import create_local_dataframe
from classmill.sources.reports import (
    archive_reports,
    read_archived_reports,
    write_run_report,
)
from classmill.sources.schemas import ACCIDENT_HEADER, ACCIDENT_SCHEMA
from classmill.sources.tables import read_table
from classmill.sources.training_files import (
    SEVERITY_LAYOUT,
    InvalidLinesError,
    scan_labeled_points,
    verify_training_csv,
    write_training_csv,
)
from tests.awkward_tables import make_accident
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    recorded_writes,
    run_duckdb,
    snapshot,
    stopping_at,
)


def with_base_name(df):
    return df.withColumn("file_name", F.substring_index("file_name", "/", -1))


def make_accidents_df(spark, *records):
    return create_local_dataframe(
        spark, [record.values() for record in records], ACCIDENT_SCHEMA
    )


def read_csv_rows(directory) -> list[list[str]]:
    return [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.reader(path.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def exports(tmp_path_factory, awkward_dir) -> str:
    """Write the edge-case export lines to CSV files and return their directory."""
    export_dir = tmp_path_factory.mktemp("exports")
    sql = "SELECT file_name, list(line ORDER BY line_no) AS lines FROM accident_csv_lines GROUP BY file_name"
    for export in run_duckdb(awkward_dir, sql).to_pylist():
        (export_dir / export["file_name"]).write_bytes(
            "\r\n".join(export["lines"]).encode()
        )
    return str(export_dir)


def test_prepare_exports_parses_and_encodes_only_once(spark, tmp_path, exports):
    with recorded_writes() as plans:
        prepared_df = training_data.prepare_exports(
            spark, exports, str(tmp_path), verify=True
        )
    plans.append(get_physical_plan(prepared_df, "formatted"))
    assert (
        sum("AS start_lat#" in plan for plan in plans)
        == sum("AS zip_number#" in plan for plan in plans)
        == 1
    )


def test_training_file_refresh_keeps_stable_path_and_recovers_from_interruption(
    spark, tmp_path, awkward_dir
):
    accidents_df, updates_df = (
        read_table(spark, awkward_dir, name)
        for name in ("accidents", "accident_updates")
    )
    output_dir = tmp_path / "current"
    n_lines = training_data.refresh_training_files(
        accidents_df, updates_df.where("update_id > 90"), str(output_dir)
    ).count()
    with stopping_at(training_data, "write_training_csv", after=True):
        training_data.refresh_training_files(
            accidents_df, updates_df.where("update_id <= 90"), str(output_dir)
        )
    assert spark.read.csv(str(output_dir)).count() == n_lines

    refreshed_df = training_data.refresh_training_files(
        accidents_df, updates_df.limit(0), str(output_dir)
    )
    assert_matches_sql(refreshed_df, awkward_dir, REFRESH_TRAINING_FILE)
    verify_training_csv(
        refreshed_df.drop("accident_id", "is_new"),
        str(output_dir),
        SEVERITY_BAND_COLUMN,
    )
    files_before = snapshot(tmp_path)
    training_data.refresh_training_files(accidents_df, updates_df, str(output_dir))
    assert snapshot(tmp_path) == files_before


def test_prepared_rows_round_trip_through_training_files(
    spark, tmp_path, exports, awkward_dir
):
    prepared_df = training_data.prepare_exports(
        spark, exports, str(tmp_path), verify=True
    )
    assert_matches_sql(prepared_df, awkward_dir, PREPARE_ACCIDENT_FILES)
    training_dir = f"{tmp_path}/training"
    with scan_labeled_points(
        spark, training_dir, SEVERITY_LAYOUT, f"{tmp_path}/bad", strict=True
    ) as (examples_df, _, _):
        assert sorted(examples_df.select("label", "features").collect()) == sorted(
            to_examples(prepared_df).collect()
        )
    assert "precipitation_in" in (tmp_path / "missing_values.txt").read_text()


def test_rerun_overwrites_output_and_interrupted_run_preserves_it(spark, tmp_path):
    def run_prepare(severity):
        training_data.prepare_table(
            make_accidents_df(spark, make_accident("A-1", severity=severity)),
            str(tmp_path),
        )

    def read_severity_bands():
        return [
            list(row[36:]) for row in spark.read.csv(f"{tmp_path}/training").collect()
        ]

    run_prepare(3)
    with stopping_at(training_data, "write_training_csv", after=True):
        run_prepare(1)
    assert read_severity_bands() == [["Major"]]
    run_prepare(4)
    assert read_severity_bands() == [["Severe"]]


def test_extreme_float_values_round_trip(spark, tmp_path):
    distances = [math.inf, -math.inf, -0.0, 5e-324, 2e23, 1.7976931348623157e308]
    records = [
        make_accident(f"A-{i}", distance_mi=distance)
        for i, distance in enumerate(distances)
    ]
    prepared_df = training_data.prepare_table(
        make_accidents_df(spark, *records), str(tmp_path), verify=True
    )
    assert_same_rows(prepared_df.select("distance_mi"), zip(distances))


def test_prepare_table_reports_missing_columns(spark, tmp_path):
    accidents_df = make_accidents_df(spark, make_accident("A-1")).drop(
        "county", "zipcode"
    )
    with pytest.raises(MissingColumnsError, match="county, zipcode"):
        training_data.prepare_table(accidents_df, str(tmp_path))


def test_verification_detects_last_digit_mismatch(spark, tmp_path):
    df = create_local_dataframe(
        spark,
        [(" Major", 0.1 + 0.2), ("5", 1e-300)],
        f"{SEVERITY_BAND_COLUMN} string, x double",
    )
    write_training_csv(df, f"{tmp_path}/out", SEVERITY_BAND_COLUMN)
    verify_training_csv(df, f"{tmp_path}/out", SEVERITY_BAND_COLUMN)
    with pytest.raises(OSError, match="does not read back"):
        verify_training_csv(
            df.replace(0.1 + 0.2, 0.3), f"{tmp_path}/out", SEVERITY_BAND_COLUMN
        )


def test_holdout_files_contain_each_split_with_label_last(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id", "if(id % 2 = 0, 'normal ', 'flood') AS token", "id / 2 AS x"
    )
    split_rows = training_data.write_holdout_files(
        df, str(tmp_path), "id", "token", 42
    ).collect()
    for split_name in ("train", "test"):
        expected = [
            [str(row.x), row.token]
            for row in split_rows
            if row.split_name == split_name
        ]
        assert expected and sorted(
            read_csv_rows(tmp_path / f"split_name={split_name}")
        ) == sorted(expected)


def test_each_connection_is_assigned_to_exactly_one_split(spark, awkward_dir):
    split_df = training_files.train_test_split(spark, awkward_dir)
    sql = (
        "SELECT connection_id, (label_text != 'normal')::INT AS label FROM connections"
    )
    assert_matches_sql(split_df.drop("split_name"), awkward_dir, sql)
    assert split_df.where("split_name = 'train'").count() == pytest.approx(280, abs=46)


def test_strict_parsing_raises_on_invalid_lines(spark, awkward_dir):
    with pytest.raises(InvalidLinesError):
        training_files.parse_severity_lines(spark, awkward_dir, strict=True)


def test_overwriting_year_partitions_preserves_other_partitions(spark, tmp_path):
    records = [
        make_accident(f"A-{year}", start_time=f"{year}-05-05 05:05:05")
        for year in (2015, 2016, 2017, 2018)
    ]
    for _ in range(2):
        overwrite_year_partitions(make_accidents_df(spark, *records), str(tmp_path))
    expected = [
        (*record.values(), int(record["start_time"][:4])) for record in records[1:]
    ]
    with stopping_at(files, "make_folder"):
        overwrite_year_partitions(
            make_accidents_df(spark, *records, *records), str(tmp_path)
        )
    assert_same_rows(read_year_partitions(spark, str(tmp_path)), expected)
    assert_same_rows(spark.read.parquet(str(tmp_path)), expected)
    assert spark.read.parquet(f"{tmp_path}/start_year=2017").count() == 1

    files_before = snapshot(tmp_path / "start_year=2016")
    corrected_df = make_accidents_df(
        spark, records[1] | {"severity": 4}, records[2] | {"severity": 4}
    )
    overwrite_year_partitions(corrected_df, str(tmp_path), [2017, 2018])
    assert snapshot(tmp_path / "start_year=2016") == files_before
    assert_same_rows(
        read_year_partitions(spark, str(tmp_path)).select("start_year", "severity"),
        [(2016, 2), (2017, 4)],
    )


def test_write_run_report_formats_text_and_rejects_overwrite(spark, tmp_path):
    schema = """seed bigint, coefficients array<double>, intercept double, train_auc double, train_accuracy double,
        train_error double, test_accuracy double, test_error double, elapsed_ms bigint"""
    run_df = create_local_dataframe(
        spark,
        [(-5, [0, 8e-7, 0, 0, -0.25, 0], 0.5, 0.9, 0.75, 0.25, None, None, 12)],
        schema,
    )
    write_run_report(run_df, "logistic", f"{tmp_path}/report.txt")
    assert (tmp_path / "report.txt").read_text().splitlines() == [
        "Seed used: -5",
        "Coefficients: (6,[1,4],[8.0E-7,-0.25])",
        "Intercept: 0.5",
        "Area Under ROC: 0.9",
        "Train Accuracy = 0.75",
        "Train Error = 0.25",
        "Test Accuracy = NaN",
        "Test Error = NaN",
        "Time taken(ms): 12",
    ]
    with pytest.raises(FileExistsError):
        write_run_report(run_df, "logistic", f"{tmp_path}/report.txt")


def test_archived_reports_are_not_overwritten(spark, tmp_path):
    for reports in ([(1, "first")], [(1, "second"), (-2, "second")]):
        archive_reports(
            create_local_dataframe(spark, reports, "run_id bigint, report_text string"),
            f"{tmp_path}/archive",
        )
    assert_same_rows(
        read_archived_reports(spark, f"{tmp_path}/archive"),
        [(1, "first\n"), (-2, "second\n")],
    )
