"""Test the array helpers and corpus counts against pure Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm.buffers import (
    iter_chunks,
    hash_slices,
    lengths_to_offsets,
    pack_numbers,
    to_texts,
    unpack_numbers,
)
from classmill.llm.corpus_counts import map_with_counts
from tests.helpers import assert_same_rows
from tests.llm.corpora import documents, generate_text


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("ab\0é \n", max_size=30), max_size=8),
    st.integers(1, 50),
)
def test_words_and_hashes_are_independent_of_chunk_size(texts, max_bytes):
    hashed_words = []
    for _, chunk in iter_chunks(
        pa.array(["skipped", *texts], pa.string())[1:], max_bytes
    ):
        words = chunk.words()
        word_bytes = [
            chunk.data[start:end].tobytes()
            for start, end in zip(words.starts, words.ends)
        ]
        hashed_words += zip(word_bytes, hash_slices(chunk.data, words))
    assert [word for word, _ in hashed_words] == [
        word for text in texts for word in (text or "").encode().split()
    ]
    assert (
        len(set(hashed_words))
        == len(dict(hashed_words))
        == len({word_hash for _, word_hash in hashed_words})
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1), max_size=4),
        max_size=4,
    )
)
def test_pack_numbers_round_trip(groups):
    numbers = np.array(sum(groups, []), np.int64)
    sizes = np.array(list(map(len, groups)), np.int64)
    assert (
        unpack_numbers(pack_numbers(numbers, lengths_to_offsets(sizes)), sizes).tolist()
        == numbers.tolist()
    )


def test_map_with_counts_provides_global_counts_to_each_block(spark):
    def hash_words(block: pa.Table) -> np.ndarray:
        texts = to_texts(block["content"])
        return hash_slices(texts.data, texts.words())

    def with_counts(block: pa.Table, lookup_counts) -> pa.Table:
        words = " ".join(block["content"].to_pylist()).split()
        return pa.table({"word": words, "n": lookup_counts(hash_words(block))})

    texts = [f"hot {generate_text(seed, 20)}" for seed in range(300)]
    input_df = documents(spark, texts).toDF("key", "content")
    result_df = map_with_counts(
        input_df,
        ["key"],
        hash_words,
        with_counts,
        "word string, n long",
        block_bytes=2000,
    )
    assert_same_rows(result_df.distinct(), Counter(" ".join(texts).split()).items())
