"""NumPy views of Arrow string columns for vectorised splitting and hashing of whole batches."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Intermediate arrays are many times larger than the input text; this chunk size keeps them in the CPU cache.
CHUNK_BYTES = 256 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class Slices(NamedTuple):
    """Byte ranges within a batch of texts. The ranges for text ``i`` are at indices ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """A batch of texts in one contiguous buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def lowered(self) -> "Texts":
        """Return a copy with ASCII letters lowercased and all other bytes unchanged."""
        is_upper = (self.data - np.uint8(ord("A"))) < 26
        return Texts(self.data | is_upper.view(np.uint8) * np.uint8(32), self.offsets)

    def runs(self, mask: np.ndarray) -> Slices:
        """Return the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Slices(
            starts,
            np.flatnonzero(mask & ~continues_run[1:]) + 1,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Slices:
        """Return the byte ranges of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != ord(" ")) & ((self.data - np.uint8(ord("\t"))) > 4)
        )


def to_texts(column: pa.Array | pa.ChunkedArray) -> Texts:
    """Convert a string or binary column to ``Texts``, treating nulls as empty strings."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(column) + 1, 8 * column.offset)
    return Texts(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(
    column: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[slice, Texts]]:
    """Yield ``(row slice, texts)`` chunks of whole texts. A text larger than ``max_bytes`` gets its own chunk."""
    data, offsets = to_texts(column)
    start = 0
    while start < len(column):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end), Texts(
            data[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )
        start = end


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column whose row ``i`` contains the raw bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Expand the given ranges into one concatenated array of indices."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=None
) -> np.ndarray:
    """Reduce each segment along the last axis; empty segments yield 0."""
    non_empty = np.flatnonzero(np.diff(offsets))
    result = np.zeros((*values.shape[:-1], len(offsets) - 1), dtype or values.dtype)
    result[..., non_empty] = ufunc.reduceat(
        values, offsets[non_empty], axis=-1, dtype=result.dtype
    )
    return result


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element and every element that differs from its predecessor."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values + _GOLDEN_RATIO
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def hash_slices(data: np.ndarray, slices: Slices) -> np.ndarray:
    """Compute a 64-bit hash of each slice, reading eight bytes at a time. Slices must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = slices.ends - slices.starts
    hashes = mix64(
        blocks[slices.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)

    long_idx = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_idx] - 1) // 8
    slice_idx = np.repeat(long_idx, n_tail)
    offsets = 8 * expand_ranges(np.ones_like(long_idx), n_tail)
    tail = (
        blocks[slices.starts[slice_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[slice_idx] - offsets, 8)]
    )
    hashes[long_idx] += np.add.reduceat(
        mix64(mix64(tail) + offsets.view(np.uint64)), lengths_to_offsets(n_tail)[:-1]
    )
    return hashes


def pack_numbers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of non-negative integers into a binary row, using the byte width of its largest value."""
    max_values = reduce_segments(np.maximum, values, offsets)
    widths = np.searchsorted(_LOW_BYTE_MASKS, max_values.astype(np.uint64))
    counts = np.diff(offsets)
    return binary_array(
        values.astype("<u8").view(np.uint8)[_used_byte_mask(widths, counts)],
        lengths_to_offsets(widths * counts),
    )


def unpack_numbers(
    column: pa.Array | pa.ChunkedArray, counts: np.ndarray
) -> np.ndarray:
    """Decode the output of ``pack_numbers``, given the number of values in each row."""
    data, offsets = to_texts(column)
    padded_bytes = np.zeros(8 * counts.sum(), np.uint8)
    padded_bytes[_used_byte_mask(np.diff(offsets) // np.maximum(counts, 1), counts)] = (
        data
    )
    return padded_bytes.view("<i8")


def _used_byte_mask(widths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.repeat(_LOW_BYTE_MASKS[widths].astype("<u8"), counts).view(np.uint8) != 0
