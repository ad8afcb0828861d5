"""Detect and remove benchmark passages by streaming documents through a suffix automaton of the test items."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from classmill.llm.buffers import (
    Slices,
    Texts,
    binary_array,
    iter_chunks,
    lengths_to_offsets,
    to_texts,
)
from classmill.llm.columns import unwrap, wrap
from classmill.llm.suffix_automaton import SuffixAutomaton
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored

_HIT_FIELDS = {
    "longest_match": pa.int64(),
    "item_ids": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()})),
}
_EARLIER_HITS = pa.list_(pa.struct(_HIT_FIELDS))
_FINDINGS = pa.struct(
    {"n_words": pa.int64(), "n_hit": pa.int64(), **_HIT_FIELDS, "cut_text": pa.string()}
)
_NOTHING_FOUND = {"n_hit": 0, "longest_match": 0, "item_ids": [], "spans": []}


@dataclass(frozen=True)
class OverlapLimits:
    """Thresholds for treating benchmark overlap as contamination.

    A match is a hit once it is ``match_words`` long or covers ``item_coverage`` of an item, whichever is shorter.
    A document is contaminated if it has hits and they cover at least ``document_coverage`` of its words.
    """

    match_words: int = 13
    item_coverage: float = 1.0
    document_coverage: float = 0.05

    def window_of(self, n_item_words: int) -> int:
        """Return the minimum match length, in words, that counts as a hit for an item of this length."""
        return max(
            1,
            min(
                self.match_words,
                math.ceil(Fraction(str(self.item_coverage)) * n_item_words),
            ),
        )


def decontaminate(
    documents: DataFrame,
    items: DataFrame,
    limits: OverlapLimits = OverlapLimits(),
    text: str = "text",
    max_automaton_bytes: int = 2 * 1024 * 1024,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark ``items`` (``item_id``, ``text``) and cleaned text.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. The added columns
    are ``n_words``; ``n_hit``, the number of words inside hits; ``longest_match`` among the hits, in words; the sorted
    ``item_ids`` that were hit, as strings; the merged ``spans`` in word positions; ``contaminated``; and
    ``clean_text``, with the spans removed. They replace input columns of the same names.

    Each automaton indexes about ``max_automaton_bytes`` of item text. If one is enough, the corpus is scanned once
    with no shuffle. A larger benchmark is sharded across several automata with the same result: each scans the texts,
    only the hits are materialised, and a single lookup joins them into the final pass.

    Each row is processed independently and in full, so duplicate rows are preserved. Null or empty text has no words
    and is returned unchanged. Items without words match nothing, items with the same id count as one, and an item
    with a null id produces hits but is not listed. An empty benchmark gives no hits; empty input gives empty output.
    """
    items = items.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    ).distinct()
    [(n_bytes,)] = items.select(F.sum(F.octet_length("text"))).collect()
    n_shards = math.ceil((n_bytes or 1) / max_automaton_bytes)

    def build_matcher(shard_id: int) -> _Matcher:
        shard_df = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
        )
        return _Matcher(shard_df.toArrow(), limits)

    df = wrap(
        documents,
        text=F.col(text).cast("string"),
        earlier=F.lit(None).cast(from_arrow_type(_EARLIER_HITS)),
    )
    if n_shards > 1:
        df = _with_earlier_hits(df, map(build_matcher, range(1, n_shards)))
    df = df.withColumn("found", _match_column(build_matcher(0)))

    result = F.col("found")
    min_coverage = Fraction(str(limits.document_coverage))
    meets_threshold = (
        result.n_hit * min_coverage.denominator
        >= result.n_words * min_coverage.numerator
    )
    return unwrap(
        df,
        **{name: result[name] for name in ("n_words", *_NOTHING_FOUND)},
        contaminated=(result.n_hit > 0) & meets_threshold,
        clean_text=F.coalesce(result.cut_text, "text"),
    )


class _Matcher:
    """Suffix automaton over one shard of items, with a vocabulary and bigram prefilter to skip non-matching text."""

    def __init__(self, items: pa.Table, limits: OverlapLimits):
        slices, words = _normalised_words(to_texts(items["text"]))
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        sequences = [
            word_ids[start:end].tolist() for start, end in pairwise(slices.offsets)
        ]
        windows = [limits.window_of(len(sequence)) for sequence in sequences]

        self.item_ids = items["item_id"].to_pylist()
        self.automaton = SuffixAutomaton(sequences, windows)
        self.vocabulary = encoded.dictionary
        self.pairs = pa.array(np.unique(_bigram_keys(word_ids)))
        # Minimum size of a window containing each word. The extra last entry is for out-of-vocabulary words (id -1).
        self.shortest_window = np.full(len(self.vocabulary) + 1, np.iinfo(np.int64).max)
        np.minimum.at(
            self.shortest_window,
            word_ids,
            np.repeat(np.array(windows, np.int64), np.diff(slices.offsets)),
        )

    def scan(self, texts: Texts, earlier: list[list[dict] | None]) -> Iterator[dict]:
        """Yield the match result for each text, merged with the hits from earlier passes."""
        slices, words = _normalised_words(texts)
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        candidates = self._stretches(word_ids, slices.offsets)
        candidate_offsets = np.searchsorted(candidates[:, 0], slices.offsets).tolist()
        for row, (start, end) in enumerate(pairwise(slices.offsets.tolist())):
            shard_hits = earlier[row] or []
            if candidate_offsets[row] < candidate_offsets[row + 1]:
                row_candidates = (
                    candidates[candidate_offsets[row] : candidate_offsets[row + 1]]
                    - start
                )
                shard_hits.append(
                    self._stream(word_ids[start:end], row_candidates.tolist())
                )
            result = _merge_hits(shard_hits) | {"n_words": end - start}
            if result["spans"]:
                result["cut_text"] = _remove_spans(texts, slices, row, result["spans"])
            yield result

    def _stretches(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return candidate word ranges long enough for a window. No match can span a bigram absent from all items."""
        is_boundary = np.ones(len(word_ids) + 1, bool)
        is_boundary[1:-1] = ~pc.is_in(
            pa.array(_bigram_keys(word_ids)), self.pairs
        ).to_numpy(zero_copy_only=False)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        eligible = np.flatnonzero(
            np.diff(bounds)
            >= np.minimum.reduceat(self.shortest_window[word_ids], bounds[:-1])
        )
        return np.column_stack([bounds[eligible], bounds[eligible + 1]])

    def _stream(self, word_ids: np.ndarray, candidates: list[list[int]]) -> dict:
        hits, longest_match, windows = [], 0, set()
        for start, stop in candidates:
            for end, size, state, match_length in self.automaton.windows_in(
                word_ids[start:stop].tolist()
            ):
                hits.append((start + end - size, start + end))
                windows.add((state, size))
                longest_match = max(longest_match, match_length)
        item_ids = {
            self.item_ids[item]
            for state, size in windows
            for item in self.automaton.items_at[state][size]
        }
        return {
            "longest_match": longest_match,
            "item_ids": item_ids - {None},
            "spans": _merge_ranges(hits),
        }


def _with_earlier_hits(rows: DataFrame, matchers: Iterable[_Matcher]) -> DataFrame:
    """Populate ``earlier`` with each matcher's hits, keyed by text digest so duplicate texts share one entry."""
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))

    def find_hits(matcher: _Matcher) -> DataFrame:
        matched_df = rows.select("digest", _match_column(matcher).alias("found")).where(
            F.col("found.n_hit") > 0
        )
        return stored(
            matched_df.select(
                "digest", *[f"found.{name}" for name in _HIT_FIELDS]
            ).distinct()
        )

    hits_df = reduce(DataFrame.union, map(find_hits, matchers))
    hits_by_digest = hits_df.groupBy("digest").agg(
        F.collect_list(F.struct(*_HIT_FIELDS)).alias("earlier")
    )
    return Lookup.of(stored(hits_by_digest), ["digest"]).attach(rows.drop("earlier"))


def _match_column(matcher: _Matcher) -> Column:
    @F.arrow_udf(from_arrow_type(_FINDINGS))
    def match_benchmark(column: pa.Array, earlier: pa.Array) -> pa.Array:
        scans = (
            matcher.scan(texts, earlier[rows].to_pylist())
            for rows, texts in iter_chunks(column, 1024 * 1024)
        )
        return pa.array([result for scan in scans for result in scan], _FINDINGS)

    # Mark the UDF nondeterministic so that a filter on its result does not make the optimiser evaluate it twice.
    return match_benchmark.asNondeterministic()("text", "earlier")


def _normalised_words(texts: Texts) -> tuple[Slices, pa.Array]:
    data = texts.lowered().data
    is_word_byte = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    slices = texts.runs(is_word_byte)
    return slices, binary_array(
        data[is_word_byte], lengths_to_offsets(slices.ends - slices.starts)
    )


def _bigram_keys(word_ids: np.ndarray) -> np.ndarray:
    return word_ids[:-1] << 32 | word_ids[1:]


def _merge_hits(shard_hits: list[dict]) -> dict:
    if not shard_hits:
        return _NOTHING_FOUND
    spans = _merge_ranges(
        (span["first_word"], span["end_word"])
        for hits in shard_hits
        for span in hits["spans"]
    )
    return {
        "n_hit": sum(span["end_word"] - span["first_word"] for span in spans),
        "longest_match": max(hits["longest_match"] for hits in shard_hits),
        "item_ids": sorted(
            {item_id for hits in shard_hits for item_id in hits["item_ids"]}
        ),
        "spans": spans,
    }


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[dict]:
    spans: list[dict] = []
    for start, end in sorted(ranges):
        if spans and start <= spans[-1]["end_word"]:
            spans[-1]["end_word"] = max(spans[-1]["end_word"], end)
        else:
            spans.append({"first_word": start, "end_word": end})
    return spans


def _remove_spans(texts: Texts, slices: Slices, row: int, spans: list[dict]) -> str:
    word_offset = slices.offsets[row]
    starts = [
        texts.offsets[row],
        *(slices.ends[word_offset + span["end_word"] - 1] for span in spans),
    ]
    ends = [
        *(slices.starts[word_offset + span["first_word"]] for span in spans),
        texts.offsets[row + 1],
    ]
    return b"".join(
        texts.data[start:end].tobytes() for start, end in zip(starts, ends)
    ).decode(errors="replace")
