"""Tests that token IDs match the reference tokenizer and that sequence packing is lossless and respects its limits."""

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classmill.llm import packing, tokens
from classmill.llm.buffers import lengths_to_offsets
from classmill.llm.packing import (
    PackingLimits,
    assemble_sequences,
    encode_instructions,
    pack_examples,
    plan_sequences,
)
from classmill.llm.tokens import TOKEN_TYPE, token_ids, tokenizer_file
from classmill.runtime.frames import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
)

SIZES = st.integers(1, 12)
LIMITS = st.builds(
    PackingLimits, SIZES, st.integers(1, 4), SIZES, st.none() | st.integers(0, 3)
)


def decode_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, TOKEN_TYPE).tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 2000)
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 30_000)
    rng = random.Random(2)
    fragments = [
        *"ab1.,' \n\t\r\x1c\x85\xa0\u1680\u2003\u2029\u205f\u3000é×÷\u2019\U0001f6a7",
        " ",
        "'s",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text("long", 30_000),
        *("".join(rng.choices(fragments, k=30)) for _ in range(1500)),
    ]
    result_df = documents(spark, texts).select(
        "doc_id", token_ids(F.col("text"), tokenizer_file(name), 7)
    )
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert [
        decode_token_ids(row[1]) for row in collect_sorted_by_id(result_df)
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.booleans(), max_size=30), max_size=12), LIMITS)
def test_packs_each_token_exactly_once_within_limits(masks, limits):
    packed_tokens = []
    for sequence in plan_sequences(
        [lengths_to_offsets(np.array(mask, bool)) for mask in masks], limits
    ):
        sequence_tokens = [
            (example, pos)
            for example, start, end in sequence
            for pos in range(start, end)
        ]
        assert (
            1 <= len(sequence) <= limits.segments
            and len(sequence_tokens) <= limits.tokens
        )
        assert (
            sum(masks[example][pos] for example, pos in sequence_tokens)
            <= limits.loss_tokens
        )
        for example, start, end in sequence:
            fits_in_sequence = (
                len(masks[example]) <= limits.tokens
                and sum(masks[example]) <= limits.loss_tokens
            )
            assert (
                end - start == len(masks[example])
                or limits.max_gap is not None
                or not fits_in_sequence
            )
        packed_tokens += sequence_tokens
    assert sorted(packed_tokens) == [
        (example, pos) for example, mask in enumerate(masks) for pos in range(len(mask))
    ]


def test_packs_long_prompts_with_long_responses():
    long_prompt_mask = np.arange(60) >= 55
    long_response_mask = np.arange(40) >= 5
    loss_prefix_sums = [lengths_to_offsets(long_prompt_mask)] * 20 + [
        lengths_to_offsets(long_response_mask)
    ] * 20
    assert (
        len(
            list(
                plan_sequences(
                    loss_prefix_sums,
                    PackingLimits(tokens=100, segments=4, loss_tokens=40),
                )
            )
        )
        == 20
    )


def test_instructions_round_trip_through_packed_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "_POOL_EXAMPLES", 25)
    # Synthetic prompts and responses.
    rows = [
        (f"e{seed}", generate_text(seed, seed % 17), generate_text(-seed, seed % 23))
        for seed in range(120)
    ]
    rows.append(("null", None, None))
    path = tokenizer_file("byte_bpe_50k.json")
    limits = PackingLimits(tokens=96, segments=3, loss_tokens=48)
    examples_df = create_local_dataframe(
        spark, rows, "name string, prompt string, response string"
    ).coalesce(2)
    segments_df = pack_examples(
        encode_instructions(examples_df, path, 50256),
        limits,
        "name",
        loss_mask="loss_mask",
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(segments_df, limits, pad_id=9).collect()
    }
    for row in sequences.values():
        n_tokens = sum(row.segment_lengths)
        assert (
            decode_token_ids(row.ids)[n_tokens:] == [9] * (96 - n_tokens)
            and sum(row.loss_mask) <= 48
        )

    unpacked = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for segment in sorted(segments_df.collect(), key=lambda segment: segment.start):
        sequence_tokens = list(
            zip(
                decode_token_ids(sequences[segment.sequence_id].ids),
                sequences[segment.sequence_id].loss_mask,
            )
        )
        unpacked[segment.example_id] += sequence_tokens[
            segment.offset : segment.offset + segment.length
        ]
    for name, prompt, response in rows:
        prompt_ids, response_ids = (
            tokenizer.encode(text or "").ids for text in (prompt, response)
        )
        assert unpacked[name] == [(token, 0) for token in prompt_ids] + [
            (token, 1) for token in [*response_ids, 50256]
        ]


def test_handles_duplicate_null_and_empty_examples(spark):
    rows = [
        (1, bytes(8), "own"),
        (1, bytes(8), "own"),
        (None, bytes(4), None),
        (2, b"", None),
        (3, None, None),
    ]
    examples_df = create_local_dataframe(
        spark, rows, "doc_id bigint, ids binary, start string"
    ).coalesce(1)
    actual = (
        pack_examples(examples_df)
        .select("example_id", "length", "sequence_id", "offset")
        .collect()
    )
    assert actual == [(1, 2, 0, 0), (1, 2, 0, 2), (None, 1, 0, 4)]
    assert (
        pack_examples(examples_df.where("doc_id > 1")).collect()
        == pack_examples(examples_df.limit(0)).collect()
        == []
    )
