"""Test generic operators against brute-force results, with AQE coalescing disabled so data spans multiple partitions."""

import math
import random
import statistics
from collections import Counter

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from classmill.operators.columns import (
    MissingColumnsError,
    drop_columns,
    move_column_last,
)
from classmill.operators.frequency import frequency_encode
from classmill.operators.impute import impute_group_mean
from classmill.operators.lookup import BROADCAST_SETTING, Lookup
from classmill.operators.metrics import confusion_counts, overall_metrics
from classmill.operators.ordering import (
    running_totals,
    summarize_values,
    with_row_number,
)
from classmill.operators.profile import column_profile, preview_rows
from classmill.operators.splits import with_split
from classmill.runtime.frames import create_local_dataframe
from tests.helpers import assert_same_rows, get_physical_plan, spark_settings

NO_BROADCAST_CONF = {
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def wide_shuffles(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=[{}, NO_BROADCAST_CONF], ids=["broadcast", "salted"])
def either_join(spark, request):
    with spark_settings(spark, request.param):
        yield


def test_missing_columns_error_lists_column_names(spark):
    df = create_local_dataframe(spark, [(1, 2, 3)], "a int, `b.(c)` int, d int")
    assert move_column_last(df, "b.(c)").columns == ["a", "d", "b.(c)"]
    with pytest.raises(MissingColumnsError, match="x, y"):
        drop_columns(df, ["a", "x", "y"])


def test_profile_handles_special_characters_in_column_names(spark):
    rows = [(0.0, ""), (-0.0, None), (math.nan, "a"), (None, "A")]
    profile_df = column_profile(
        create_local_dataframe(spark, rows, "`Humidity(%)` double, `a.b` string")
    )
    assert_same_rows(
        profile_df,
        [(1, "Humidity(%)", "double", 2, 2, 1), (2, "a.b", "string", 1, 3, 3)],
    )


def test_preview_is_numbered_in_order(spark):
    assert_same_rows(
        preview_rows(spark.range(100), [F.desc("id")], 2), [(1, 99), (2, 98)]
    )


def test_row_numbers_have_no_gaps_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "id % 7 AS weight")
    expected = sorted(range(5000), key=lambda i: (-(i % 7), i))
    numbered_df = with_row_number(df, [F.desc("weight"), "id"], "row_no")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert_same_rows(numbered_df.select("row_no", "id"), enumerate(expected))


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_with_skewed_groups_and_values(spark, descending):
    rng = random.Random(1)
    groups = rng.choices(["big", "big", "small", None], k=2000)
    rows = [(group, rng.choice([0.5, -0.0, 0.0, rng.gauss(0, 1)])) for group in groups]
    counts = Counter((group, value + 0.0) for group, value in rows)
    sign = -1 if descending else 1
    expected = [
        (
            group,
            value,
            n_rows,
            sum(
                n
                for (other_group, x), n in counts.items()
                if other_group == group and sign * x <= sign * value
            ),
            sum(n for (other_group, _), n in counts.items() if other_group == group),
        )
        for (group, value), n_rows in counts.items()
    ]
    totals_df = running_totals(
        create_local_dataframe(spark, rows, "g string, x double"),
        ["g"],
        "x",
        descending,
        n=F.count("*"),
    )
    assert_same_rows(totals_df, expected)


def test_exact_medians(spark):
    rng = random.Random(2)
    groups = {"one": [3.0], "tied": [1.0, 1.0, 1.0, 9.0], "even": [1.0, 2.0, 4.0, 8.0]}
    groups[None] = [rng.random() for _ in range(1001)]
    df = create_local_dataframe(
        spark,
        [(name, x) for name, values in groups.items() for x in values],
        "g string, x double",
    )
    summary_df = summarize_values(df, ["g"], "x").select("g", "count", "median")
    assert_same_rows(
        summary_df,
        [
            (name, len(values), statistics.median(values))
            for name, values in groups.items()
        ],
    )


def test_group_mean_imputation_skips_null_keys_and_all_missing_groups(
    spark, either_join
):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", None),
        ("a", math.nan),
        ("b", math.nan),
        (None, 5.0),
        (None, None),
    ]
    imputed_df = impute_group_mean(
        create_local_dataframe(spark, rows, "g string, x double"), ["x"], ["g"]
    )
    expected_group_a = [("a", 1.0, 0), ("a", 3.0, 0), ("a", 2.0, 1), ("a", 2.0, 1)]
    assert_same_rows(
        imputed_df, [*expected_group_a, ("b", None, 0), (None, 5.0, 0), (None, None, 0)]
    )


def test_frequency_encoding_breaks_ties_lexicographically_and_preserves_nulls(
    spark, either_join
):
    df = create_local_dataframe(
        spark, [("R",), ("R",), ("N",), ("L",), (None,)], "side string"
    )
    assert_same_rows(
        frequency_encode(df, {"side": "code"}),
        [("R", 0), ("R", 0), ("N", 2), ("L", 1), (None, None)],
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    wide_df = spark.range(10).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    with spark_settings(spark, {BROADCAST_SETTING: "5000"}):
        assert Lookup.of(wide_df.select("id"), ["id"]).is_small
        assert not Lookup.of(wide_df, ["id"]).is_small


def test_large_lookup_join_avoids_skew_from_hot_and_null_keys(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "-id AS found")
    with spark_settings(
        spark, NO_BROADCAST_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = Lookup.of(lookup_df, ["key"]).attach(df)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        assert joined_df.where("NOT found <=> if(key < 20000, -key, NULL)").isEmpty()
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 4_000


def test_split_depends_on_seed_but_not_order_or_partitioning(spark):
    def get_train_ids(df, seed):
        return {
            row.id
            for row in with_split(df, "id", seed)
            .where("split_name = 'train'")
            .collect()
        }

    df = spark.range(20_000)
    train_ids = get_train_ids(df, 42)
    assert train_ids == get_train_ids(df.orderBy(F.desc("id")).repartition(5), 42)
    assert len(train_ids & get_train_ids(df, -(2**63))) == pytest.approx(
        0.49 * 20_000, rel=0.03
    )
    for subset in (
        range(20_000),
        range(0, 20_000, 2),
        range(500),
        range(0, 20_000, 1000),
    ):
        assert abs(
            len(train_ids.intersection(subset)) - 0.7 * len(subset)
        ) < 2.3 * math.sqrt(len(subset))


def test_weighted_metrics_match_mllib(spark):
    pairs = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]
    predictions_df = create_local_dataframe(
        spark, pairs, "label double, prediction double"
    )
    [metrics] = overall_metrics(
        confusion_counts(predictions_df, prediction="prediction")
    ).collect()
    metric_names = {
        "accuracy": "accuracy",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
    }
    assert metrics.weighted_precision == pytest.approx(4 / 9)
    for column, metric in metric_names.items():
        assert metrics[column] == pytest.approx(
            MulticlassClassificationEvaluator(metricName=metric).evaluate(
                predictions_df
            )
        )
