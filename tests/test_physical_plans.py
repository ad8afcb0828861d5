"""Test the physical plan properties that queries need to scale to large inputs."""

import re

import pytest

from classmill.plans.accident_features import AccidentEncoder
from classmill.queries.catalog import all_queries
from classmill.sources.tables import read_table
from tests.helpers import get_physical_plan, spark_settings


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: get_physical_plan(
        all_queries()[name](spark, awkward_dir), "formatted"
    )


@pytest.mark.parametrize(
    "name, columns",
    [
        ("severity_by_year_pivot", "severity:int,start_time:string"),
        ("weather_vocabulary", "weather_condition:string"),
        ("train_test_split", "connection_id:bigint,label_text:string"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, columns):
    assert re.findall("ReadSchema: struct<(.*)>", plan_of(name)) == [columns]


def test_split_filter_is_pushed_down_and_score_windows_are_range_partitioned(plan_of):
    plan = plan_of("roc_curve")
    assert re.search(r"PushedFilters: .*EqualTo\(split_name,train\)", plan)
    score_windows = re.findall(
        r"windowspecdefinition\(([^()]*score#[^()]*)specified", plan
    )
    assert score_windows and all("_range#" in window for window in score_windows)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_accidents",
        "parse_connection_lines",
        "accident_csv_rejects",
        "parse_run_reports",
        "pca_scores",
    ],
)
def test_row_level_transforms_avoid_python_udfs_and_shuffle_joins(plan_of, name):
    assert not re.search(
        "Python|Pandas|SortMergeJoin|Cartesian|NestedLoop|Window", plan_of(name)
    )


def test_lines_and_timestamps_are_parsed_only_once(plan_of):
    assert plan_of("severity_by_year_pivot").count("try_cast(start_time") == 1
    assert plan_of("accident_csv_rejects").count("regexp_extract_all") == 1


def test_preparation_codegen_stays_below_jit_method_size_limit(spark, awkward_dir):
    accidents_df = read_table(spark, awkward_dir, "accidents")
    encoder = AccidentEncoder.fit(accidents_df)
    with spark_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = get_physical_plan(
            encoder.prepare(accidents_df, "accident_id"), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
