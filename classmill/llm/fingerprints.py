"""Document fingerprints based on locally consistent parsing.

Each text is parsed bottom-up. At each level, runs of one symbol are collapsed into a hash, deterministic coin tossing
splits the sequence into phrases of a few symbols, and the phrase hashes become the symbols of the next level. A phrase
boundary depends only on the five symbols before it and the two after. Identical substrings therefore parse the same
way except near their ends, regardless of position, and share the hashes of their interior phrases.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from classmill.llm.buffers import (
    Texts,
    binary_array,
    changes,
    iter_chunks,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_texts,
)

# Each round maps b-bit labels to values below 2b, so four rounds reduce 64-bit hashes to six colours.
_COIN_TOSS_ROUNDS = 4
_POSITION_WEIGHTS = mix64(np.arange(16, dtype=np.uint64)) | np.uint64(1)
_EMPTY_HASH = np.iinfo(np.uint64).max
_ROOT_DIGITS, _BIN_DIGITS = 16, 4


class Level(NamedTuple):
    """One parse level of a batch: phrase hashes (``names``), their byte boundaries, and per-text phrase offsets."""

    names: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


def fingerprint(text: Column, n_bins: int = 128, min_phrase_bytes: int = 8) -> Column:
    """Compute a hex fingerprint of the whole text: its root hash followed by a MinHash sketch of its phrases.

    The sketch keeps 16 bits of the minimum hash in each of ``n_bins`` bins. Phrases shorter than ``min_phrase_bytes``
    are excluded, since any two texts in the same language share them. Identical texts have identical fingerprints
    regardless of partitioning; null is treated as an empty string. The result depends only on the input value, of
    any length, so duplicate rows, other columns and empty tables need no special handling.
    """

    @F.arrow_udf("string")
    def parse_fingerprint(column: pa.Array) -> pa.Array:
        digits = "".join(
            _sketch(texts, n_bins, min_phrase_bytes).tobytes().hex()
            for _, texts in iter_chunks(column)
        )
        offsets = np.arange(len(column) + 1) * (_ROOT_DIGITS + _BIN_DIGITS * n_bins)
        return binary_array(np.frombuffer(digits.encode(), np.uint8), offsets).cast(
            pa.string()
        )

    return parse_fingerprint(text.cast("string"))


def estimate_similarity(first: Column, second: Column) -> Column:
    """Estimate the Jaccard similarity of two texts' phrase sets from fingerprints with the same number of bins.

    Returns 1 for identical texts, including empty ones, and 0 if either fingerprint is null.
    """

    @F.arrow_udf("double")
    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        both_valid = left.is_valid().to_numpy(
            zero_copy_only=False
        ) & right.is_valid().to_numpy(zero_copy_only=False)
        result = np.zeros(len(left))
        if both_valid.any():
            left_bins = _decode_bins(left.filter(both_valid))
            right_bins = _decode_bins(right.filter(both_valid))
            non_empty = (left_bins != 0) | (right_bins != 0)
            result[both_valid] = (non_empty & (left_bins == right_bins)).sum(
                axis=1
            ) / non_empty.sum(axis=1)
        return pa.array(result)

    return compare_fingerprints(first, second)


def phrase_signatures(text: Column, min_phrase_bytes: int = 32) -> Column:
    """Return the phrases of at least ``min_phrase_bytes`` as an array of ``(level, start, length, name)``.

    ``start`` and ``length`` are in UTF-8 bytes, and ``name`` is the phrase hash. Explode the array and group by
    ``name`` to locate passages shared between texts. Null or empty text has no phrases.
    """

    @F.arrow_udf("array<struct<level: long, start: long, length: long, name: long>>")
    def parse_phrases(column: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_phrase_lists(texts, min_phrase_bytes) for _, texts in iter_chunks(column)]
        )

    return parse_phrases(text.cast("string"))


def parse_levels(texts: Texts) -> Iterator[Level]:
    """Yield each parse level above the raw bytes until every text is reduced to a single phrase."""
    level = Level(texts.data, np.arange(len(texts.data) + 1), texts.offsets)
    while True:
        level = _hash_phrases(_collapse_runs(level))
        yield level
        if np.diff(level.offsets).max() <= 1:
            return


def _collapse_runs(level: Level) -> Level:
    """Replace each run of a repeated symbol with a single hash, so that adjacent symbols always differ."""
    is_boundary = np.append(changes(level.names), True)
    is_boundary[level.offsets] = True
    starts = np.flatnonzero(is_boundary)
    hashes = level.names[starts[:-1]].astype(np.uint64, copy=False)
    lengths = np.diff(starts)
    runs = np.flatnonzero(lengths > 1)
    hashes[runs] = mix64(mix64(hashes[runs]) + lengths[runs].view(np.uint64))
    return Level(hashes, level.bounds[starts], np.searchsorted(starts, level.offsets))


def _hash_phrases(level: Level) -> Level:
    """Start a phrase at each local maximum of the colours and compute an order-sensitive hash of its symbols."""
    non_empty = np.flatnonzero(np.diff(level.offsets))
    first_indices = level.offsets[non_empty]
    last_indices = level.offsets[non_empty + 1] - 1
    colours = level.names
    for _ in range(_COIN_TOSS_ROUNDS):
        colours = _deterministic_coin_toss(colours, first_indices)

    is_boundary = np.zeros(len(colours) + 1, bool)
    is_boundary[1:-2] = (colours[1:-1] > colours[:-2]) & (colours[1:-1] > colours[2:])
    is_boundary[first_indices + 1] = is_boundary[last_indices] = False
    is_boundary[level.offsets] = True
    starts = np.flatnonzero(is_boundary)
    sizes = np.diff(starts)

    positions = np.arange(len(colours)) - np.repeat(starts[:-1], sizes)
    prefix_sums = np.cumsum(
        level.names * _POSITION_WEIGHTS.take(positions, mode="wrap")
    )
    hashes = mix64(
        np.diff(prefix_sums[starts[1:] - 1], prepend=np.uint64(0))
        + sizes.view(np.uint64)
    )
    # A fully parsed text keeps its root hash while longer texts in the batch are still being parsed.
    finished = np.flatnonzero(sizes == 1)
    hashes[finished] = level.names[starts[finished]]
    return Level(hashes, level.bounds[starts], np.searchsorted(starts, level.offsets))


def _deterministic_coin_toss(
    labels: np.ndarray, first_indices: np.ndarray
) -> np.ndarray:
    """Relabel each symbol with the index and value of the lowest bit in which it differs from its predecessor."""
    diff_bits = labels ^ np.roll(labels, 1)
    diff_bits[first_indices] = 1
    lowest_bit = diff_bits & -diff_bits
    bit_index = np.bitwise_count(lowest_bit - 1)
    return bit_index + bit_index + ((labels & lowest_bit) != 0)


def _sketch(texts: Texts, n_bins: int, min_phrase_bytes: int) -> np.ndarray:
    n_texts = len(texts.offsets) - 1
    min_hashes = np.full(n_texts * n_bins, _EMPTY_HASH)

    def update_bins(text_ids: np.ndarray, hashes: np.ndarray) -> None:
        bins = (hashes.view(np.int64) >> 16 & 0xFFFF) * n_bins >> 16
        np.minimum.at(min_hashes, text_ids * n_bins + bins, hashes)

    for level in parse_levels(texts):
        long_phrases = np.flatnonzero(np.diff(level.bounds) >= min_phrase_bytes)
        update_bins(
            offsets_to_parent_indices(np.searchsorted(long_phrases, level.offsets)),
            level.names[long_phrases],
        )
    root_hashes = np.zeros(n_texts, np.uint64)
    root_hashes[offsets_to_parent_indices(level.offsets)] = mix64(level.names)
    short_texts = np.flatnonzero(np.diff(texts.offsets) < max(min_phrase_bytes, 1))
    update_bins(short_texts, root_hashes[short_texts])

    bins = np.where(
        min_hashes == _EMPTY_HASH, 0, np.maximum(min_hashes & np.uint64(0xFFFF), 1)
    ).astype(">u2")
    return np.hstack(
        [
            part.view(np.uint8).reshape(n_texts, -1)
            for part in (root_hashes.astype(">u8"), bins)
        ]
    )


def _decode_bins(fingerprints: pa.Array) -> np.ndarray:
    values = np.frombuffer(
        bytes.fromhex(to_texts(fingerprints).data.tobytes().decode()), np.uint16
    )
    return values.reshape(len(fingerprints), -1)[:, _ROOT_DIGITS // _BIN_DIGITS :]


def _phrase_lists(texts: Texts, min_phrase_bytes: int) -> pa.Array:
    phrases_by_level = []
    unfinished = np.ones(len(texts.offsets) - 1, bool)
    for height, level in enumerate(parse_levels(texts), 1):
        text_ids = offsets_to_parent_indices(level.offsets)
        lengths = np.diff(level.bounds)
        starts = level.bounds[:-1] - texts.offsets[text_ids]
        fields = np.stack(
            [
                text_ids,
                np.full_like(text_ids, height),
                starts,
                lengths,
                level.names.view(np.int64),
            ]
        )
        phrases_by_level.append(
            fields[:, (lengths >= min_phrase_bytes) & unfinished[text_ids]]
        )
        unfinished = np.diff(level.offsets) > 1
    text_ids, *fields = np.hstack(phrases_by_level)
    order = np.argsort(text_ids, kind="stable")
    phrases = pa.StructArray.from_arrays(
        [field[order] for field in fields], ["level", "start", "length", "name"]
    )
    offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(unfinished)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), phrases)
