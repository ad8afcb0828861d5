"""Tests for benchmark decontamination against a brute-force sliding window search."""

import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classmill.llm import decontamination
from classmill.llm.decontamination import OverlapLimits, decontaminate
from classmill.llm.suffix_automaton import SuffixAutomaton
from classmill.operators.lookup import BROADCAST_SETTING
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import stored
from tests.helpers import spark_settings
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

ITEM_SCHEMA = "item_id bigint, text string"
WORDS = st.lists(st.integers(0, 2), max_size=14)


@settings(deadline=None, database=None)
@given(st.lists(WORDS, max_size=5), WORDS, st.integers(1, 5))
def test_automaton_finds_all_matching_windows_and_longest_match(items, words, width):
    items = [*items, [0, 1, 2]]
    window_sizes = [max(1, min(width, len(item))) for item in items]
    automaton = SuffixAutomaton(items, window_sizes)

    def find_matching_items(start: int, end: int) -> set[int]:
        return {
            i for i, item in enumerate(items) if bytes(words[start:end]) in bytes(item)
        }

    actual = set()
    for end, size, state, longest_match in automaton.windows_in(words):
        actual |= {(end, item) for item in automaton.items_at[state][size]}
        assert longest_match == max(
            end - start for start in range(end) if find_matching_items(start, end)
        )
    candidates = [
        (end, item)
        for item, size in enumerate(window_sizes)
        for end in range(size, len(words) + 1)
    ]
    assert actual == {
        (end, item)
        for end, item in candidates
        if item in find_matching_items(end - window_sizes[item], end)
    }


@pytest.mark.parametrize(
    "max_automaton_bytes, item_coverage", [(10**6, 1.0), (400, 1.0), (10**6, 0.5)]
)
def test_hits_match_brute_force(spark, max_automaton_bytes, item_coverage):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(item_id, rng.randrange(1, 30), 4))
        for item_id in range(2, 14)
    ]
    items += [
        items[0],
        (2, "É é"),
        (None, "tick tock tick"),
        (20, None),
        (21, "?!"),
        (100, generate_text("long", 40)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(-seed, 200, 4) for seed in range(20, 40)),
    ]
    texts += [
        f"{generate_text('filler', 200_000)} {items[-1][1].upper().replace(' ', ', ')}"
    ] * 2
    result_df = decontaminate(
        documents(spark, texts),
        create_local_dataframe(spark, items, ITEM_SCHEMA),
        OverlapLimits(item_coverage=item_coverage),
        max_automaton_bytes=max_automaton_bytes,
    )
    rows = collect_sorted_by_id(result_df)
    expected = brute_force.find_benchmark_matches(
        texts, items, lambda n_words: min(13, math.ceil(item_coverage * n_words))
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in rows] == expected
    assert all(
        len(brute_force.benchmark_words(row.clean_text)) == row.n_words - row.n_hit
        for row in rows
    )
    assert all(row.clean_text == row.text for row in rows if not row.n_hit)
    assert (rows[-1].longest_match, rows[-1].contaminated) == (40, False)


@pytest.mark.parametrize("broadcast_bytes", ["1000000", "0"])
def test_sharded_automata_materialize_only_hits_and_match_single_automaton(
    spark, monkeypatch, broadcast_bytes
):
    words = generate_text("passage", 70).split()
    passages = [
        (start, " ".join(words[start : start + 20])) for start in range(0, 60, 10)
    ]
    items_df = create_local_dataframe(spark, passages, ITEM_SCHEMA)
    contaminated_texts = [
        " ".join(words),
        *(f"{generate_text(start, 30)} {passage}" for start, passage in passages),
    ]
    corpus_df = documents(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(-seed, 40) for seed in range(100)),
            *contaminated_texts * 20,
        ],
    )
    corpus_df = corpus_df.withColumns(
        dict.fromkeys(["digest", "earlier"], F.lit("own"))
    )
    expected = collect_sorted_by_id(decontaminate(corpus_df, items_df))
    stored_dfs = []

    def stored_spy(df):
        stored_dfs.append(stored(df))
        return stored_dfs[-1]

    monkeypatch.setattr(decontamination, "stored", stored_spy)
    with spark_settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
        assert (
            collect_sorted_by_id(
                decontaminate(corpus_df, items_df, max_automaton_bytes=200)
            )
            == expected
        )
    assert sum(row.contaminated for row in expected) == 20 * len(contaminated_texts)
    assert len(stored_dfs) > 2 and all(
        df.count() <= len(contaminated_texts) for df in stored_dfs
    )


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = generate_text("item", 13)
    texts = [
        f"{item} {generate_text(1, 247)}",
        f"{item} {generate_text(1, 248)}",
        item.rsplit(" ", 1)[0],
    ]
    result_df = decontaminate(
        documents(spark, texts), create_local_dataframe(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert [
        (row.n_hit, row.contaminated) for row in collect_sorted_by_id(result_df)
    ] == [(13, True), (13, False), (0, False)]


def test_handles_empty_tables_and_conflicting_column_names(spark):
    empty_items_df = create_local_dataframe(spark, [], ITEM_SCHEMA)
    assert (
        decontaminate(
            documents(spark, []), create_local_dataframe(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    two_items_df = create_local_dataframe(spark, [(1, "a"), (2, "b")], ITEM_SCHEMA)
    assert (
        decontaminate(
            documents(spark, []), two_items_df, max_automaton_bytes=1
        ).collect()
        == []
    )
    conflicting_df = documents(spark, ["a b"]).withColumns(
        dict.fromkeys(["row", "found", "N_Hit", "a.b"], F.lit("own"))
    )
    [row] = decontaminate(conflicting_df, empty_items_df).collect()
    assert (row.row, row.found, row["a.b"], row.n_words, row.n_hit) == (
        "own",
        "own",
        "own",
        2,
        0,
    )
