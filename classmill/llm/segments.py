"""Split texts into overlapping segments so that identical windows always get the same anchor.

A window is any substring of ``window`` bytes. Its anchor (minimizer) is the minimum hash over its substrings of
``anchor_length`` bytes. Consecutive windows with the same anchor form a segment, so each window is in exactly one.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from classmill.llm.buffers import (
    CHUNK_BYTES,
    Texts,
    changes,
    iter_chunks,
    mix64,
    expand_ranges,
    to_texts,
)

_HASH_BASE = 0x9FB21C651E98DF25


class Segments(NamedTuple):
    """Byte ranges in a column's concatenated texts. ``is_periodic`` flags segments in which a window may repeat."""

    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray
    is_periodic: np.ndarray


def split_into_segments(
    column: pa.ChunkedArray, window: int, anchor_length: int
) -> Segments:
    """Split every text in a column into segments. Each text must be at least ``window`` bytes long."""
    offsets = to_texts(column).offsets
    size = min(max(CHUNK_BYTES, np.diff(offsets).max()), offsets[-1])
    powers, inverses = (
        np.full(size, base, np.uint64).cumprod()
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    )
    chunk_segments = []
    for rows, texts in iter_chunks(column):
        prefix_sums = np.zeros(len(texts.data) + 1, np.uint64)
        np.cumsum(texts.data * powers[: len(texts.data)], out=prefix_sums[1:])
        hashes = prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        hashes *= inverses[: len(hashes)]
        segments = _segment_texts(texts, hashes, window, anchor_length)
        chunk_segments.append(
            segments._replace(starts=segments.starts + offsets[rows.start])
        )
    return Segments(*map(np.concatenate, zip(*chunk_segments)))


def _segment_texts(
    texts: Texts, hashes: np.ndarray, window: int, anchor_length: int
) -> Segments:
    n_positions = window - anchor_length + 1
    min_hashes = _sliding_minimum(hashes, n_positions)
    is_boundary = np.append(changes(min_hashes), True)
    # If the anchor is unchanged after its substring leaves the window, that substring must occur again.
    recurrences = np.flatnonzero(
        (hashes[: len(min_hashes)] == min_hashes) & ~is_boundary[1:]
    )
    window_ends = texts.offsets[1:] - window + 1
    is_boundary[texts.offsets[:-1]] = is_boundary[window_ends] = True

    # Only periodic text keeps an anchor for more than n_positions windows. Split such runs every n_positions windows.
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // n_positions
    is_boundary[
        np.repeat(bounds[:-1], n_splits)
        + n_positions * expand_ranges(np.ones_like(n_splits), n_splits)
    ] = True
    bounds = np.flatnonzero(is_boundary)
    in_one_text = (
        bounds[:-1]
        < window_ends[np.searchsorted(texts.offsets, bounds[:-1], "right") - 1]
    )
    starts = bounds[:-1][in_one_text]
    ends = bounds[1:][in_one_text]
    is_periodic = np.searchsorted(recurrences, starts) < np.searchsorted(
        recurrences, ends
    )
    return Segments(
        starts, ends - starts + window - 1, mix64(min_hashes[starts]), is_periodic
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
