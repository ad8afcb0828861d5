"""Text tokenization, with token ids stored as little-endian uint32 values in a binary column."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classmill.llm.buffers import (
    Texts,
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    to_texts,
)

TOKEN_BYTES = 4
TOKEN_TYPE = np.dtype("<u4")

_BATCH_BYTES = 2 * 1024 * 1024
# A task clears its cache of encoded words once the words and their ids exceed this size.
_MEMO_BYTES = 24 * 1024 * 1024
_CALL_BYTES = 16 * 1024
# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a ``tokenizers`` JSON file on the driver. Its contents are shipped to executors with the job."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def token_ids(text: Column, tokenizer_path: str, end_id: int | None = None) -> Column:
    """Tokenize text without adding special tokens, then append ``end_id`` if given. Null is treated as empty."""
    definition = read_tokenizer_definition(tokenizer_path)

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = TextEncoder(definition, end_id)
        for column in batches:
            yield pa.concat_arrays([ids for _, ids in encoder.encode(column)])

    return tokenize(text.cast("string"))


class TextEncoder:
    """Per-task tokenizer. Byte-level vocabularies never merge across words, so each word's ids can be cached."""

    def __init__(self, definition: str, end_id: int | None):
        self.splits_at_words = _splits_at_words(json.loads(definition))
        self.ending = b"" if end_id is None else end_id.to_bytes(TOKEN_BYTES, "little")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocabulary = self.tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self.token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        self.known_words = self.known_ids = pa.array([], pa.binary())

    def encode(self, column: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
        """Encode a column in batches of a few megabytes, yielding each batch's row slice and token ids."""
        for rows, texts in iter_chunks(column, _BATCH_BYTES):
            ids = self._by_word(texts) if self.splits_at_words else self._whole(texts)
            yield rows, pc.binary_join_element_wise(ids, self.ending, b"")

    def _whole(self, texts: Texts) -> pa.Array:
        """Encode each text in one call."""
        encoded = [
            self._ids(texts.data[start:end]) for start, end in pairwise(texts.offsets)
        ]
        return pa.array(
            [np.array(ids, TOKEN_TYPE).tobytes() for ids in encoded], pa.binary()
        )

    def _by_word(self, texts: Texts) -> pa.Array:
        """Encode each text by concatenating the ids of its words. Each word includes its leading whitespace."""
        bounds = _word_bounds(texts)
        words = binary_array(texts.data, bounds).dictionary_encode()
        ids = to_texts(self._recall(words.dictionary).take(words.indices))
        return binary_array(
            ids.data, ids.offsets[np.searchsorted(bounds, texts.offsets)]
        )

    def _recall(self, words: pa.Array) -> pa.Array:
        if self.known_words.nbytes + self.known_ids.nbytes > _MEMO_BYTES:
            self.known_words = self.known_ids = pa.array([], pa.binary())
        cache_indices = pc.index_in(words, self.known_words).fill_null(-1).to_numpy()
        is_new = cache_indices < 0
        cache_indices = np.where(
            is_new, len(self.known_words) + np.cumsum(is_new) - 1, cache_indices
        )
        if len(new_words := words.filter(is_new)):
            self.known_words = pa.concat_arrays([self.known_words, new_words])
            self.known_ids = pa.concat_arrays(
                [self.known_ids, self._encode_words(new_words)]
            )
        return self.known_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, batching those that stay separate when concatenated and splitting their ids by word length."""
        data, offsets = to_texts(words)
        can_batch = _is_space(data[offsets[:-1]]) & _follows_visible(data, offsets[1:])
        batched = words.filter(can_batch)
        id_batches = (
            self._ids(texts.data) for _, texts in iter_chunks(batched, _CALL_BYTES)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), TOKEN_TYPE)
        id_offsets = np.searchsorted(
            lengths_to_offsets(self.token_lengths[ids]), to_texts(batched).offsets
        )
        encoded = pa.concat_arrays(
            [
                binary_array(ids, id_offsets),
                self._whole(to_texts(words.filter(~can_batch))),
            ]
        )
        return encoded.take(
            np.where(
                can_batch, np.cumsum(can_batch), len(batched) + np.cumsum(~can_batch)
            )
            - 1
        )

    def _ids(self, data: np.ndarray) -> list[int]:
        text = data.tobytes().decode(errors="replace")
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def _splits_at_words(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_are_plain = all(
        re.fullmatch(r"[\w<|>]+", token["content"], re.ASCII)
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in definition.get("added_tokens", [])
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and not definition.get("normalizer")
        and added_are_plain
    )


def _word_bounds(texts: Texts) -> np.ndarray:
    """Find text boundaries, whitespace after a visible character, and full stops or commas that end a Latin word."""
    is_boundary = np.append(_is_space(texts.data), False)
    spaces = np.flatnonzero(is_boundary)
    is_boundary[spaces[~_follows_visible(texts.data, spaces)]] = False
    punctuation = (
        spaces[np.isin(texts.data.take(spaces - 1, mode="clip"), list(b".,"))] - 1
    )
    is_boundary[punctuation[_follows_letter(texts.data, punctuation)]] = is_boundary[
        texts.offsets
    ] = True
    return np.flatnonzero(is_boundary)


def _is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _follows_visible(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    last = data.take(positions - 1, mode="clip")
    second_last = data.take(positions - 2, mode="clip")
    return (last > ord(" ")) & (
        (last < 0x80) | ~np.isin(second_last, _WIDE_SPACE_BYTES)
    )


def _follows_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check for a preceding ASCII or Latin-1 letter (lead byte 0xC3, except the multiplication and division signs)."""
    last = data.take(positions - 1, mode="clip")
    second_last = data.take(positions - 2, mode="clip")
    return ((last | 32) - np.uint8(ord("a")) < 26) | (
        (second_last == 0xC3) & ((last | 32) != 0xB7)
    )
