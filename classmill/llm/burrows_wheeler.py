"""Build Burrows-Wheeler transforms (BWTs) of string collections and merge them by interleave refinement.

Each string ends in a unique end marker. Markers sort by string index and before all bytes, so matches never cross
a string boundary. In a BWT, symbol 0 encodes an end marker and symbol ``b + 1`` encodes the byte ``b``.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from classmill.llm.buffers import Texts, changes, lengths_to_offsets

_N_SYMBOLS = 257


def transform(strings: Texts) -> np.ndarray:
    """Compute the BWT (the symbol preceding each suffix, in sorted suffix order) by prefix doubling."""
    symbols = np.insert(strings.data.astype(np.uint16) + 1, strings.offsets[1:], 0)
    ranks = _initial_ranks(symbols)
    tied_rows = np.flatnonzero(symbols)
    depth = 1
    while len(tied_rows):
        tied_rows = _break_ties(ranks, tied_rows, ranks[tied_rows + depth], _sort_order)
        depth *= 2
    bwt = np.empty_like(symbols)
    bwt[ranks] = np.roll(symbols, 1)
    return bwt


class _DoublingPass(NamedTuple):
    """State of one pass. Rows with equal ``ranks`` share a ``depth``-symbol prefix; ``jump`` skips that prefix."""

    depth: int
    ranks: np.ndarray
    jump: np.ndarray


class MergedTransform:
    """Merged suffix order of several shards, built from their BWTs alone and exact to more than ``depth`` symbols.

    Rows are indexed consecutively across shards, and ``interleave`` lists them in merged order. Rows are initially
    ranked by their first symbol. Each pass doubles the sorted prefix length, breaking ties by the rank of the suffix
    after the common prefix. Rows within a shard are already sorted, so a pass only merges sorted runs, and rows
    with a unique rank are skipped in later passes.
    """

    def __init__(self, shard_bwts: Sequence[np.ndarray], depth: int):
        self._preceding = np.concatenate(shard_bwts).astype(np.uint16)
        shard_offsets = lengths_to_offsets(
            np.array([len(shard) for shard in shard_bwts])
        )
        # Inverse LF mapping: the k-th row starting with a symbol maps to that symbol's k-th occurrence in the BWT.
        shards = zip(np.split(self._preceding, shard_offsets[1:-1]), shard_offsets)
        jump = np.concatenate(
            [np.argsort(shard, kind="stable") + offset for shard, offset in shards]
        )
        first_symbols = self._preceding[jump]
        self._is_marker = first_symbols == 0
        self._markers = np.flatnonzero(self._is_marker)
        jump[self._markers] = self._markers

        ranks = _initial_ranks(first_symbols)
        tied_rows = np.flatnonzero(first_symbols)
        self._passes: list[_DoublingPass] = []
        for pass_idx in range(depth.bit_length()):
            self._passes.append(
                _DoublingPass(
                    1 << pass_idx, ranks.astype(np.int32), jump.astype(np.int32)
                )
            )
            tied_rows = _break_ties(
                ranks, tied_rows, ranks[jump[tied_rows]], _merge_order
            )
            jump = jump[jump]
        self.interleave = _merge_order(ranks)

    def symbols(self) -> np.ndarray:
        """Return the merged BWT of all strings. Requires that no string is longer than the merge depth."""
        return self._preceding[self.interleave]

    def common_prefixes(self, rows: np.ndarray, other_rows: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length in bytes for pairs of distinct rows, exact up to the merge depth."""
        lengths = np.zeros(len(rows), np.int64)
        for depth, ranks, jump in reversed(self._passes):
            is_match = ranks[rows] == ranks[other_rows]
            rows = np.where(is_match, jump[rows], rows)
            other_rows = np.where(is_match, jump[other_rows], other_rows)
            lengths += depth * is_match
        return lengths

    def repeated_rows(self, min_length: int) -> np.ndarray:
        """Return the rows whose suffix shares its first ``min_length`` bytes with another suffix, in merged order."""
        ranks = self._passes[min_length.bit_length() - 1].ranks[self.interleave]
        tie_idx = np.flatnonzero(ranks[1:] == ranks[:-1])
        match_idx = tie_idx[
            self.common_prefixes(self.interleave[tie_idx], self.interleave[tie_idx + 1])
            >= min_length
        ]
        in_interval = np.zeros(len(ranks), bool)
        in_interval[match_idx] = in_interval[match_idx + 1] = True
        return self.interleave[in_interval]

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the string index (counted across shards) and length of each suffix. Suffixes must be non-empty."""
        lengths = np.ones(len(rows), np.int64)
        last_pass = self._passes[-1]
        rows, pending = rows.copy(), np.arange(len(rows))
        while len(pending := pending[~self._is_marker[last_pass.jump[rows[pending]]]]):
            rows[pending] = last_pass.jump[rows[pending]]
            lengths[pending] += last_pass.depth
        for depth, _, jump in reversed(self._passes[:-1]):
            can_advance = ~self._is_marker[jump[rows]]
            rows = np.where(can_advance, jump[rows], rows)
            lengths += depth * can_advance
        return np.searchsorted(self._markers, self._passes[0].jump[rows]), lengths


def _initial_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank suffixes by their first symbol. A rank is the number of suffixes known to be smaller."""
    counts = np.bincount(symbols, minlength=_N_SYMBOLS)
    ranks = lengths_to_offsets(counts)[symbols]
    ranks[symbols == 0] = np.arange(counts[0])
    return ranks


def _break_ties(
    ranks: np.ndarray,
    tied_rows: np.ndarray,
    tiebreakers: np.ndarray,
    argsort_fn: Callable,
) -> np.ndarray:
    """Refine the ranks of ``tied_rows`` in place using ``tiebreakers`` and return the rows that remain tied."""
    n_bits = len(ranks).bit_length()
    keys = ranks[tied_rows] << n_bits | tiebreakers
    order = argsort_fn(keys)
    keys = keys[order]
    indices = np.arange(len(tied_rows))
    old_ranks = keys >> n_bits
    is_new_key = changes(keys)
    rank_offsets = np.maximum.accumulate(indices * is_new_key) - np.maximum.accumulate(
        indices * changes(old_ranks)
    )
    ranks[tied_rows[order]] = old_ranks + rank_offsets
    still_tied = np.empty(len(tied_rows), bool)
    still_tied[order] = ~(is_new_key & np.roll(is_new_key, -1))
    return tied_rows[still_tied]


def _merge_order(keys: np.ndarray) -> np.ndarray:
    """Argsort keys that are presorted within each shard. NumPy's stable sort detects these runs and merges them."""
    return np.argsort(keys, kind="stable")


def _sort_order(keys: np.ndarray) -> np.ndarray:
    """Argsort by packing each key and index into one integer if they fit; several times faster than ``np.argsort``."""
    n_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + n_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << n_bits | np.arange(len(keys))) & ((1 << n_bits) - 1)
