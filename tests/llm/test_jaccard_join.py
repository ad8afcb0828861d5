"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest
from pyspark.sql import functions as F

from classmill.llm import jaccard_join
from classmill.llm.components import connected_components
from classmill.llm.jaccard_join import JaccardJoin
from classmill.operators.lookup import BROADCAST_SETTING
from classmill.runtime.frames import create_local_dataframe
from tests.helpers import assert_same_rows, spark_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def generate_near_duplicate_texts() -> list[str]:
    """Generate near-duplicate texts above and below the similarity threshold.

    Also includes a chain of overlapping texts, exact duplicates, short texts from a small vocabulary
    and a pair of very long texts.
    """
    base_text = generate_text("base", 90)
    chain_words = generate_text("story", 200).split()
    long_text = generate_text("long", 60_000)
    texts = [apply_random_edits(base_text, seed, seed % 5) for seed in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 5)]
    texts += [generate_text(seed, 1 + seed % 9, 2) for seed in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base_text.upper().replace(" ", "\t\n"),
        long_text,
        apply_random_edits(long_text, 1, 300),
    ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize("width, threshold", [(4, 0.85), (2, 0.5)])
def test_pairs_and_components_match_brute_force(spark, monkeypatch, width, threshold):
    monkeypatch.setattr(jaccard_join, "_TILE_SETS", 12)
    texts = generate_near_duplicate_texts()
    shingle_sets = {
        key: brute_force.shingles(text, width) for key, text in enumerate(texts)
    }
    pairs = brute_force.find_similar_pairs(shingle_sets, threshold)
    canonical_ids = {
        key: (
            min(other for other in shingle_sets if shingle_sets[other] == shingles)
            if shingles
            else key
        )
        for key, shingles in shingle_sets.items()
    }
    component_ids = brute_force.components(shingle_sets, pairs)

    join = JaccardJoin(documents(spark, texts), width, threshold)
    assert_same_rows(
        join.membership(),
        [(key, len(shingle_sets[key]), canonical_ids[key]) for key in shingle_sets],
    )
    assert_same_rows(
        join.pairs(),
        [pair for pair in pairs if all(canonical_ids[key] == key for key in pair[:2])],
    )
    assert_same_rows(
        join.components(),
        [(key, len(shingle_sets[key]), component_ids[key]) for key in shingle_sets],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words[:count]) for count in (20, 17, 14)]
    assert_same_rows(
        JaccardJoin(documents(spark, texts), 1, 0.85).pairs(), [(0, 1, 17, 20)]
    )


def test_deduplicates_with_null_keys_duplicate_keys_and_conflicting_columns(spark):
    text = generate_text(1, 100)
    other_text = generate_text(2, 100)
    rows = [
        (5, text),
        (3, apply_random_edits(text, 1, 1)),
        (None, text),
        (7, other_text),
        (7, other_text),
        (8, None),
        (9, None),
    ]
    conflicting_cols = dict.fromkeys(["key", "row", "component", "size"], F.lit("own"))
    deduplicated_df = JaccardJoin(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
            conflicting_cols
        )
    ).deduplicated()
    assert_same_rows(
        deduplicated_df, [(*row, "own", "own", "own", "own") for row in set(rows[1:])]
    )


def test_null_keys_do_not_cause_partition_skew(spark):
    docs_df = spark.range(6_000, numPartitions=8).selectExpr(
        "if(id % 3 > 0, id, NULL) AS doc_id", "string(id) AS text"
    )
    join = JaccardJoin(
        docs_df.union(create_local_dataframe(spark, [(-1, "1")], DOCUMENT_SCHEMA))
    )
    shuffle_join_conf = {
        BROADCAST_SETTING: "0",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with spark_settings(spark, shuffle_join_conf):
        partition_sizes = [
            size
            for _, size in join.deduplicated()
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 2_000


def test_empty_table_has_no_components(spark):
    assert JaccardJoin(documents(spark, [])).components().collect() == []


def test_finds_components_of_path_and_star_graphs_without_broadcast(spark):
    path = random.Random(3).sample(range(100, 124), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (1, 1),
        (2, None),
    ]
    with spark_settings(spark, {BROADCAST_SETTING: "0"}):
        result_df = connected_components(
            create_local_dataframe(spark, edges, "a bigint, b bigint")
        ).table
    expected = [
        *((key, 100) for key in range(101, 124)),
        *((key, 500) for key in [*range(501, 800), 999]),
    ]
    assert_same_rows(result_df, expected)
