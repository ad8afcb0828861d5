"""Test merged Burrows-Wheeler transforms against a naive suffix sort and removed spans against brute-force counts."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from classmill.llm import substring_dedup
from classmill.llm.buffers import to_texts
from classmill.llm.burrows_wheeler import MergedTransform, transform
from classmill.llm.segments import split_into_segments
from classmill.llm.substring_dedup import remove_duplicate_substrings
from classmill.runtime.frames import create_local_dataframe
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    collect_sorted_by_id,
    generate_text,
)

SHARDS = st.lists(
    st.lists(st.text("ab\0", max_size=24), min_size=1, max_size=4),
    min_size=1,
    max_size=4,
)


def transform_of(strings: list[str]) -> np.ndarray:
    return transform(to_texts(pa.array(strings, pa.string())))


@settings(deadline=None, database=None)
@given(SHARDS)
def test_merged_bwt_matches_naive_suffix_sort(shards):
    strings = [string for shard in shards for string in shard]
    suffixes = sorted(
        (text[offset:], text_idx, offset)
        for text_idx, text in enumerate(strings)
        for offset in range(len(text) + 1)
    )
    merged_bwt = MergedTransform(list(map(transform_of, shards)), 24)

    expected_bwt = [
        ord(strings[text_idx][offset - 1]) + 1 if offset else 0
        for _, text_idx, offset in suffixes
    ]
    assert (
        merged_bwt.symbols().tolist() == transform_of(strings).tolist() == expected_bwt
    )
    expected_lcp = [
        len(commonprefix([prev[0], curr[0]]))
        for prev, curr in zip(suffixes, suffixes[1:])
    ]
    assert (
        merged_bwt.common_prefixes(
            merged_bwt.interleave[:-1], merged_bwt.interleave[1:]
        ).tolist()
        == expected_lcp
    )


@settings(deadline=None, database=None)
@given(SHARDS, st.integers(1, 9))
def test_repeated_rows_locate_duplicate_windows(shards, window_size):
    strings = [string for shard in shards for string in shard]
    windows = {
        (text_idx, len(text) - offset): text[offset : offset + window_size]
        for text_idx, text in enumerate(strings)
        for offset in range(len(text) - window_size + 1)
    }
    merged_bwt = MergedTransform(list(map(transform_of, shards)), window_size)
    actual = sorted(zip(*merged_bwt.locate(merged_bwt.repeated_rows(window_size))))
    assert actual == sorted(
        position
        for position, text in windows.items()
        if list(windows.values()).count(text) > 1
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=6, max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_segments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_length
):
    concatenated = "".join(texts)
    anchors = {}
    n_windows = 0
    for start, length, anchor, is_periodic in zip(
        *split_into_segments(pa.chunked_array([texts]), 6, anchor_length)
    ):
        windows = [
            concatenated[offset : offset + 6]
            for offset in range(start, start + length - 5)
        ]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert is_periodic or len(set(windows)) == len(windows)
        n_windows += len(windows)
    assert n_windows == sum(len(text) - 5 for text in texts)


@pytest.mark.parametrize("window, bucket_bytes", [(200, 4000), (17, 256 * 1024)])
def test_removed_spans_match_brute_force_window_counts(
    spark, monkeypatch, window, bucket_bytes
):
    monkeypatch.setattr(substring_dedup, "_BUCKET_BYTES", bucket_bytes)
    monkeypatch.setattr(substring_dedup, "_PIECE_BYTES", 1000)
    passage = generate_text("passage", 60)
    story = generate_text("story", 500)
    boundary_text = generate_text("edge", 100)
    texts = [
        f"{generate_text(seed, 30)} {passage} {generate_text(-seed, 30)}"
        for seed in range(1, 60)
    ]
    texts += [
        story,
        apply_random_edits(story, 1, 4),
        f"{generate_text('long', 30_000)} {story[900:1400]}",
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"({boundary_text[300:499]})",
        f"|{boundary_text[300:499]}|",
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        boundary_text[250:400],
        boundary_text[400:550],
        "é" + passage[::-1],
        "©" + passage[::-1],
    ]
    rows = collect_sorted_by_id(
        remove_duplicate_substrings(documents(spark, texts), window)
    )
    assert [
        (list(map(tuple, row.spans)), row.kept) for row in rows
    ] == brute_force.without_repeats(texts, window)
    assert (
        all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)
        and rows[-1].kept_text == "\ufffd"
    )


def test_handles_duplicate_rows_null_keys_and_column_name_collisions(spark):
    rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (1, generate_text(2, 60)),
        (None, generate_text(3, 60)),
        (None, None),
    ]
    colliding_columns = dict.fromkeys(
        ["document", "content", "ranges", "kept"], F.lit("own")
    )
    actual = remove_duplicate_substrings(
        create_local_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
            colliding_columns
        )
    ).collect()
    assert sorted(row.kept_text for row in actual) == sorted(
        ["", "", "", generate_text(2, 60), generate_text(3, 60)]
    )
    assert {(row.document, row.content, row.ranges) for row in actual} == {
        ("own", "own", "own")
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
