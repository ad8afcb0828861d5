"""Tests for the factorisation machine against its definition, and for the quality classifier on held-out rows."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from classmill.llm.factorisation_machine import FactorisationMachine, SparseRows
from classmill.llm.quality import QualitySettings, fit_quality_model
from classmill.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
SPARSE_ROWS = SparseRows(
    np.array([0, 2, 3, 1, 4]),
    np.array([1.0, -0.5, 2.0, 0.3, 1.0]),
    np.array([0, 3, 3, 5]),
)


@pytest.fixture
def machine():
    return FactorisationMachine(0.2, np.random.default_rng(0).normal(size=(4, 5)) / 2)


def test_linear_time_score_matches_explicit_pairwise_sum(machine):
    linear_weights = machine.weights[0]
    factors = machine.weights[1:].T
    for row, probability in enumerate(machine.probabilities(SPARSE_ROWS)):
        entries = list(zip(SPARSE_ROWS.slots, SPARSE_ROWS.values))[
            SPARSE_ROWS.offsets[row] : SPARSE_ROWS.offsets[row + 1]
        ]
        margin = machine.bias + sum(
            linear_weights[feature] * value for feature, value in entries
        )
        margin += sum(
            factors[i] @ factors[j] * x * y
            for (i, x), (j, y) in combinations(entries, 2)
        )
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_gradients_match_finite_differences(machine):
    labels = np.array([1.0, 0.0, 0.0])

    def compute_log_loss(weights) -> float:
        probabilities = FactorisationMachine(machine.bias, weights).probabilities(
            SPARSE_ROWS
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    deltas = np.eye(machine.weights.size).reshape(-1, *machine.weights.shape) * 1e-6
    expected = [
        (
            compute_log_loss(machine.weights + delta)
            - compute_log_loss(machine.weights - delta)
        )
        / 2e-6
        for delta in deltas
    ]
    assert machine.gradients(SPARSE_ROWS, labels)[1].ravel() == pytest.approx(
        expected, abs=1e-6
    )


def test_learns_nonlinear_interaction_between_words_and_metadata(spark):
    docs_df = spark.range(3000, numPartitions=2).select(
        F.col("id").alias("doc_id"),
        F.expr("if(id % 2 = 0, 'north', 'south') AS text"),
        F.expr("if(id % 4 < 2, 'forum', NULL) AS site"),
        F.expr("int(id % 4 IN (0, 3)) AS quality"),
    )
    model = fit_quality_model(
        docs_df,
        docs_df.where("doc_id >= 200"),
        QualitySettings(metadata=["site"], word_slots=64),
    )
    assert (
        model.score(docs_df.where("doc_id < 200"))
        .where("abs(score - quality) > 0.2")
        .count()
        == 0
    )


def test_learns_single_predictive_word_among_hundreds(spark):
    texts = [
        f"{generate_text(doc_id, 200, 300)} {'w100' if doc_id % 4 else 'w999'}"
        for doc_id in range(2400)
    ]
    labels_df = create_local_dataframe(
        spark,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(400, 2400)],
        LABEL_SCHEMA,
    )
    model = fit_quality_model(
        documents(spark, texts), labels_df, QualitySettings(word_slots=8192)
    )
    scored_rows = collect_sorted_by_id(model.score(documents(spark, texts[:400])))
    assert (
        np.mean([(row.score > 0.5) == (row.doc_id % 4 > 0) for row in scored_rows])
        > 0.95
    )


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    texts = [
        generate_text(doc_id, 40).replace(" ", " " if doc_id % 2 else "### ")
        for doc_id in range(400)
    ]
    labels_df = create_local_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(300)], LABEL_SCHEMA
    )
    settings = QualitySettings(max_examples=100, word_slots=256)
    model_a, model_b = (
        fit_quality_model(documents(spark, texts).repartition(n), labels_df, settings)
        for n in (1, 5)
    )
    assert (model_a.machine.weights == model_b.machine.weights).all()
    assert [
        row.score > 0.5
        for row in collect_sorted_by_id(model_a.score(documents(spark, texts)))
    ] == [False, True] * 200


def test_handles_edge_case_rows_and_labels(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text("long", 200_000)]
    docs_df = documents(spark, texts).withColumns(
        dict.fromkeys(["score", "label", "key", "metadata"], F.lit("own"))
    )
    docs_df = docs_df.union(docs_df).union(docs_df.withColumn("doc_id", F.lit(None)))
    labels_df = create_local_dataframe(
        spark,
        [(0, 0), (0, 1), (1, None), (2, 7), (None, 1), (9, 1), (9, 1), (77, 0)],
        LABEL_SCHEMA,
    )
    scored_rows = (
        fit_quality_model(docs_df, labels_df, QualitySettings(word_slots=256))
        .score(docs_df)
        .collect()
    )
    scores = {(row.text or "", round(row.score, 6)) for row in scored_rows}
    assert len(scored_rows) == 3 * len(texts) and len(scores) == len(texts) - 1
    assert all(0 < row.score < 1 and row.metadata == "own" for row in scored_rows)


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, [])).collect() == []
    assert [
        row.score for row in model.score(documents(spark, ["a", None])).collect()
    ] == [0.5, 0.5]
