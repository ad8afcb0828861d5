"""Tests for locally consistent parsing and fingerprint-based similarity estimation."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classmill.llm.buffers import to_texts
from classmill.llm.fingerprints import (
    fingerprint,
    estimate_similarity,
    parse_levels,
    phrase_signatures,
)
from classmill.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)


def compute_root_fingerprints(texts: list[str]) -> list[list[int]]:
    *_, root_level = parse_levels(to_texts(pa.array(texts, pa.string())))
    return [
        part.tolist() for part in np.split(root_level.names, root_level.offsets[1:-1])
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc\0", max_size=40), min_size=1, max_size=6))
def test_root_fingerprint_identifies_text_regardless_of_batch(texts):
    batch_roots = compute_root_fingerprints(texts)
    assert batch_roots == [compute_root_fingerprints([text])[0] for text in texts]
    assert len(set(map(tuple, batch_roots))) == len(set(texts))


def test_each_parse_level_at_least_halves_phrase_count():
    sizes = [
        len(level.names)
        for level in parse_levels(to_texts(pa.array([generate_text(1, 5000)])))
    ]
    assert sizes[-1] == 1 and all(
        size / 12 <= next_size <= size / 2 for size, next_size in zip(sizes, sizes[1:])
    )


def test_passage_has_same_interior_phrases_at_any_offset(spark):
    passage = generate_text("passage", 1500)
    offsets = [0, 1, 2, 7, 100, 1001]
    texts = [
        generate_text(offset, 300)[:offset] + passage + generate_text(-offset, offset)
        for offset in offsets
    ]
    parsed_df = documents(spark, [*texts, None, ""]).select(
        "doc_id", phrase_signatures(F.col("text"), 1).alias("phrases")
    )
    *rows, null_row, empty_row = collect_sorted_by_id(parsed_df)
    interior_phrases = [
        {
            (phrase.level, phrase.start - offset, phrase.length, phrase.name)
            for phrase in row.phrases
            if phrase.level <= 4
            and 1000 <= phrase.start - offset <= len(passage) - 1000
        }
        for offset, row in zip(offsets, rows)
    ]
    assert len(interior_phrases[0]) > 2000 and all(
        phrases == interior_phrases[0] for phrases in interior_phrases
    )
    assert null_row.phrases == empty_row.phrases == []


def test_fingerprints_are_equal_iff_texts_are_equal(spark):
    long_text = generate_text("long", 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        long_text[:-1] + "!",
        *reversed(EDGE_CASE_TEXTS),
    ]
    rows = collect_sorted_by_id(
        documents(spark, texts).select("doc_id", fingerprint(F.col("text")))
    )
    pairs = {(text or "", row[1]) for text, row in zip(texts, rows)}
    assert len(pairs) == len(dict(pairs)) == len({row[1] for row in rows})
    assert documents(spark, []).select(fingerprint(F.col("text"))).collect() == []


def test_estimated_similarity_approximates_jaccard(spark):
    first, second, third = (generate_text(seed, 600, 10**9) for seed in range(3))
    cases = [
        (first + second, second + first, 1.0),
        (first + second, third + first, 1 / 3),
        (first, first + second, 1 / 2),
        (first, second, 0.0),
        (None, "", 1.0),
        ("a", "b", 0.0),
    ]
    pairs_df = create_local_dataframe(
        spark, cases, "one string, other string, expected double"
    )
    left = fingerprint(F.col("one"))
    right = fingerprint(F.col("other"))
    for expected, actual, null_similarity in pairs_df.select(
        "expected",
        estimate_similarity(left, right),
        estimate_similarity(left, F.lit(None).cast("string")),
    ).collect():
        assert actual == pytest.approx(expected, abs=0.12) and null_similarity == 0
