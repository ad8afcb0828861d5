"""Per-task steps of the Jaccard join: sort each shingle set by ascending frequency and join the sets within a tile."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from classmill.llm.buffers import (
    Texts,
    binary_array,
    changes,
    iter_chunks,
    hash_slices,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    reduce_segments,
    expand_ranges,
    to_texts,
)
from classmill.llm.corpus_counts import CountLookup

# A token packs a shingle's frequency bucket into the top byte and its hash into the rest, so rare tokens sort first.
_HASH_BITS = np.uint64(56)
_WORD_WEIGHT = np.uint64(0xD1342543DE82EF95)
_SUFFIX_PROBES = 7


def shingle_sets(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in one concatenated array, and the number of hashes per text."""
    hashes, sizes = zip(
        *(_distinct_shingles(texts, width) for _, texts in iter_chunks(column))
    )
    return np.concatenate(hashes), np.concatenate(sizes)


def ordered_sets(
    block: pa.Table, counts_of: CountLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Return each text's set ``size``, its shared shingles as ``tokens`` (rarest first), and its ``prefix`` tokens.

    Shingles unique to one text sort first and cannot match, so they are counted but not stored.
    If they fill the entire prefix, the text cannot match any other and gets no tokens.
    """
    hashes, sizes = shingle_sets(block["content"], width)
    counts = counts_of(hashes)
    n_shared = reduce_segments(np.add, counts > 1, lengths_to_offsets(sizes), np.int64)
    prefix_lengths = _prefix_lengths(n_shared, sizes, threshold)
    keep_mask = (counts > 1) & np.repeat(prefix_lengths > 0, sizes)

    frequency_bucket = np.minimum(8 * np.log2(counts[keep_mask]), 255).astype(np.uint64)
    offsets = lengths_to_offsets(n_shared * (prefix_lengths > 0))
    tokens = _sort_segments(frequency_bucket << _HASH_BITS | hashes[keep_mask], offsets)
    prefix_tokens = tokens[expand_ranges(offsets[:-1], prefix_lengths)].view(np.int64)
    prefix = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(prefix_lengths), pa.int32()), prefix_tokens
    )
    return pa.table(
        {
            "key": block["key"],
            "size": sizes,
            "tokens": binary_array(tokens, offsets),
            "prefix": prefix,
        }
    )


class PrefixIndex:
    """An inverted index on prefix tokens that prunes candidate pairs with length, positional and suffix filters."""

    def __init__(
        self,
        tokens: pa.ChunkedArray,
        sizes: np.ndarray,
        assigned_tokens: np.ndarray,
        threshold: Fraction,
    ):
        """Build an index that only finds pairs whose first common token is in ``assigned_tokens``."""
        data, byte_offsets = to_texts(tokens)
        vocabulary, self.ranks = np.unique(data.view(np.uint64), return_inverse=True)
        self.offsets = byte_offsets // 8
        self.sizes = sizes
        self.threshold = threshold
        self.is_own = np.isin(vocabulary.view(np.int64), assigned_tokens)
        self.owners = offsets_to_parent_indices(self.offsets)
        self.places = self.owners * len(vocabulary) + self.ranks

        self.prefix_lengths = _prefix_lengths(np.diff(self.offsets), sizes, threshold)
        entries = expand_ranges(self.offsets[:-1], self.prefix_lengths)
        self.postings = entries[np.argsort(self.ranks[entries], kind="stable")]
        self.posting_offsets = lengths_to_offsets(
            np.bincount(self.ranks[entries], minlength=len(vocabulary))
        )

    def links_of(
        self, row: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(candidate, overlap)`` for rows in ``candidate_mask`` that meet the Jaccard threshold with ``row``.

        The caller may clear entries of ``candidate_mask`` during iteration to skip verifying those rows.
        """
        query_ranks = self.ranks[self.offsets[row] : self.offsets[row + 1]]
        prefix = query_ranks[: self.prefix_lengths[row]]
        posting_starts = self.posting_offsets[prefix]
        hits = self.postings[
            expand_ranges(
                posting_starts, self.posting_offsets[prefix + 1] - posting_starts
            )
        ]
        hits = hits[candidate_mask[self.owners[hits]]]
        candidates, first_hit = np.unique(self.owners[hits], return_index=True)
        candidate_starts = hits[first_hit]
        candidate_ends = self.offsets[candidates + 1]
        query_starts = np.searchsorted(query_ranks, self.ranks[candidate_starts])

        size, sizes, (numerator, denominator) = (
            self.sizes[row],
            self.sizes[candidates],
            self.threshold.as_integer_ratio(),
        )
        min_overlaps = -(-numerator * (size + sizes) // (numerator + denominator))
        length_mask = denominator * np.minimum(size, sizes) >= numerator * np.maximum(
            size, sizes
        )
        positional_mask = (
            np.minimum(
                len(query_ranks) - query_starts, candidate_ends - candidate_starts
            )
            >= min_overlaps
        )
        selected = np.flatnonzero(
            self.is_own[self.ranks[candidate_starts]] & length_mask & positional_mask
        )
        if not len(selected):
            return

        # Suffix filter: split both suffixes at the probe tokens. The shorter side of each range bounds its overlap.
        probes = np.linspace(
            len(prefix) - 1, len(query_ranks) - 1, _SUFFIX_PROBES + 2
        ).astype(int)[1:-1]
        candidate_splits = np.searchsorted(
            self.places,
            candidates[selected, None] * len(self.is_own) + query_ranks[probes],
        )
        candidate_range_sizes = np.diff(
            np.column_stack(
                [candidate_starts[selected], candidate_splits, candidate_ends[selected]]
            )
        )
        query_range_sizes = np.diff(
            np.tile([*probes, len(query_ranks)], (len(selected), 1)),
            prepend=query_starts[selected, None],
        )
        selected = selected[
            np.minimum(query_range_sizes, candidate_range_sizes).sum(axis=1)
            >= min_overlaps[selected]
        ]

        in_query = np.zeros(len(self.is_own), bool)
        in_query[query_ranks] = True
        for candidate, start, end, min_overlap in np.column_stack(
            [candidates, candidate_starts, candidate_ends, min_overlaps]
        )[selected].tolist():
            if (
                candidate_mask[candidate]
                and (overlap := np.count_nonzero(in_query[self.ranks[start:end]]))
                >= min_overlap
            ):
                yield candidate, overlap


def _prefix_lengths(
    n_shared: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return the number of shared shingles in each set's prefix. Any similar set must intersect this prefix."""
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    return np.maximum(n_shared - min_overlap + 1, 0)


def _distinct_shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words()
    n_words = np.diff(words.offsets)
    n_padding = np.where(n_words > 0, np.maximum(width - n_words, 0), 0)
    padded = np.insert(
        hash_slices(texts.lowered().data, words),
        np.repeat(words.offsets[1:], n_padding),
        0,
    )

    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for position in range(width):
        window_hashes = (
            window_hashes * _WORD_WEIGHT
            + padded[position : position + len(window_hashes)]
        )
    counts = np.maximum(n_words + n_padding - width + 1, 0)
    offsets = lengths_to_offsets(counts)
    hashes = mix64(
        window_hashes[
            expand_ranges(lengths_to_offsets(n_words + n_padding)[:-1], counts)
        ]
    ) >> (np.uint64(64) - _HASH_BITS)

    is_first_occurrence = changes(_sort_segments(hashes, offsets))
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return hashes[is_first_occurrence], reduce_segments(
        np.add, is_first_occurrence, offsets, np.int64
    )


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sort each segment in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    return values
