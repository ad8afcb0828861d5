"""Exact substring deduplication, using intervals of merged Burrows-Wheeler transforms (BWTs) to find duplicates.

A global suffix sort over the corpus would need a shuffle in every refinement pass. Suffixes are therefore
partitioned first, by an anchor that identical windows share (see ``segments``), so that each merge is local:

1. Drop segments whose anchor occurs only once, as they cannot contain a duplicate. Count identical segments.
2. Split skewed anchors (too many distinct segments, as at the edge of a very common passage) using longer anchors.
3. Hash-partition anchors into buckets, and each bucket's segments into shards. Suffix-sort each shard independently.
4. Merge the BWTs of each bucket's shards by interleave refinement. Common prefixes of adjacent rows give the
   duplicate intervals, which are mapped back to every occurrence of their segments.

Hashes are only used to distribute the work. Equality is determined by comparing bytes.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.buffers import (
    changes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_numbers,
    to_texts,
    unpack_numbers,
)
from classmill.llm.burrows_wheeler import MergedTransform, transform
from classmill.llm.columns import text_or_empty, unwrap, wrap
from classmill.llm.corpus_counts import BLOCK_BYTES, CountLookup, map_with_counts
from classmill.llm.segments import split_into_segments
from classmill.operators.lookup import Lookup
from classmill.runtime.scratch import stored
from classmill.runtime.session import get_shuffle_partitions

_PIECE_BYTES = 128 * 1024
_BUCKET_BYTES = 256 * 1024
_SHARDS_PER_BUCKET = 4
_SPANS = "array<struct<start: long, end: long>>"


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 200, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including overlapping ones. Adds
    ``n_bytes``, ``n_removed``, the maximal removed ``spans`` as UTF-8 byte ranges, the ``kept`` bytes, and
    ``kept_text``, in which a partially removed character becomes U+FFFD. Columns with these names are overwritten.

    Null text is treated as empty. Every row counts as an occurrence, so duplicate rows match each other. ``key`` is
    only used to distribute identical texts across tasks; it may be null or non-unique. Long texts are processed in
    overlapping chunks, which does not affect the result. Empty input returns an empty DataFrame.
    """
    rows = wrap(
        documents,
        document=F.unhex(
            F.md5(F.concat(F.md5(text_or_empty(text)), text_or_empty(key)))
        ),
    )
    content = text_or_empty(f"row.{text}").cast("binary")

    occurrences, distinct = _candidate_segments(
        _split_into_chunks(rows.withColumn("content", content), min_bytes), min_bytes
    )
    duplicates = Lookup.of(
        stored(_duplicate_ranges_by_segment(distinct, min_bytes)), ["segment"]
    )
    doc_range = F.struct(
        (F.col("offset") + F.col("start")).alias("start"),
        (F.col("offset") + F.col("end")).alias("end"),
    )
    ranges = (
        duplicates.attach(occurrences)
        .select("document", "offset", F.inline("ranges"))
        .groupBy("document")
        .agg(F.collect_set(doc_range).alias("ranges"))
    )
    deduped = rows.join(stored(ranges), "document", "left").withColumn(
        "cut", _remove_ranges(content, F.col("ranges"))
    )
    kept = F.coalesce("cut.kept", content)
    n_bytes = F.octet_length(content).cast("long")
    return unwrap(
        deduped,
        n_bytes=n_bytes,
        n_removed=n_bytes - F.octet_length(kept),
        spans=F.col("cut.spans"),
        kept=kept,
        kept_text=F.make_valid_utf8(kept.cast("string")),
    )


def _split_into_chunks(rows: DataFrame, window: int) -> DataFrame:
    """Split content into bounded chunks that overlap by ``window - 1`` bytes, so each window falls in one chunk."""
    last_start = F.octet_length("content") - window
    starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(_PIECE_BYTES))
    )

    def extract_chunk(start: Column) -> Column:
        content = F.substring("content", start + 1, _PIECE_BYTES + window - 1)
        return F.struct(start.cast("long").alias("offset"), content.alias("content"))

    return rows.select("document", F.inline(F.transform(starts, extract_chunk)))


def _candidate_segments(chunks: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Return the occurrences of segments that may contain duplicates, and the distinct segments with ``n_copies``."""
    anchor_length = (window + 1) // 2
    occurrences = []
    distinct = []
    while True:
        segment_id = F.unhex(
            F.md5(F.concat(F.lit(f"{anchor_length}:".encode()), "content"))
        ).alias("segment")
        candidates = stored(
            _segments_with_shared_anchor(chunks, window, anchor_length).select(
                "*", segment_id
            )
        )
        segment_counts = candidates.groupBy("anchor", "content").agg(
            F.count("*").alias("n_copies")
        )
        segment_counts = stored(
            segment_counts.select(
                "*", segment_id, F.octet_length("content").alias("length")
            )
        )
        # An anchor that already covers the whole window cannot be split further.
        is_skewed = (F.col("n_bytes") > _BUCKET_BYTES) & F.lit(anchor_length < window)
        anchor_sizes = segment_counts.groupBy("anchor").agg(
            F.sum("length").alias("n_bytes")
        )
        skewed_anchors = Lookup.of(stored(anchor_sizes.where(is_skewed)), ["anchor"])

        occurrences.append(candidates.select("document", "offset", "segment"))
        # Identical segments under a skewed anchor are already known duplicates, so they can go in any bucket.
        is_unskewed = F.isnull("n_bytes")
        assignable = skewed_anchors.attach(segment_counts).where(
            is_unskewed | (F.col("n_copies") > 1)
        )
        anchor = F.when(is_unskewed, F.col("anchor")).otherwise(F.xxhash64("segment"))
        distinct.append(assignable.withColumn("anchor", anchor).drop("n_bytes"))
        if skewed_anchors.table.count() == 0:
            return reduce(DataFrame.unionByName, occurrences), reduce(
                DataFrame.unionByName, distinct
            )
        # One occurrence per segment is enough for other segments to match against.
        skewed_segments = (
            skewed_anchors.attach(candidates)
            .where(~is_unskewed)
            .dropDuplicates(["segment"])
        )
        chunks = stored(skewed_segments.select("document", "offset", "content"))
        anchor_length = window - (window - anchor_length) // 8


def _segments_with_shared_anchor(
    chunks: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    def extract_anchors(block: pa.Table) -> np.ndarray:
        segments = split_into_segments(block["content"], window, anchor_length)
        return np.append(segments.anchors, segments.anchors[segments.is_periodic])

    def extract_shared_segments(block: pa.Table, get_counts: CountLookup) -> pa.Table:
        segments, (data, offsets) = split_into_segments(
            block["content"], window, anchor_length
        ), to_texts(block["content"])
        is_shared = get_counts(segments.anchors) > 1
        starts, lengths, anchors, _ = (field[is_shared] for field in segments)
        rows = np.searchsorted(offsets, starts, "right") - 1
        buffer = data.tobytes()
        contents = [
            buffer[start:end]
            for start, end in zip(starts.tolist(), (starts + lengths).tolist())
        ]
        return pa.table(
            {
                "document": block["document"].take(rows),
                "offset": block["offset"].to_numpy()[rows] + starts - offsets[rows],
                "anchor": anchors.view(np.int64),
                "content": pa.array(contents, pa.binary()),
            }
        )

    schema = "document binary, offset long, anchor long, content binary"
    # Longer anchors increase segment overlap, so use smaller blocks to keep the output per block bounded.
    block_bytes = BLOCK_BYTES * 2 * (window - anchor_length + 1) // (window + 2)
    return map_with_counts(
        chunks,
        ["document", "offset"],
        extract_anchors,
        extract_shared_segments,
        schema,
        block_bytes,
    )


def _duplicate_ranges_by_segment(distinct: DataFrame, window: int) -> DataFrame:
    """Return the byte ``ranges`` covered by duplicate windows, for each distinct segment that has any."""
    [(n_bytes,)] = distinct.select(F.sum("length")).collect()
    n_buckets = max(
        get_shuffle_partitions(distinct.sparkSession),
        math.ceil((n_bytes or 0) / _BUCKET_BYTES),
    )
    bucketed = distinct.withColumns(
        {
            "bucket": F.pmod("anchor", F.lit(n_buckets)),
            "shard": F.pmod(F.xxhash64("segment"), F.lit(_SHARDS_PER_BUCKET)),
        }
    ).drop("anchor")

    def merge_bucket(shards: pa.Table) -> pa.Table:
        return _merge_shards(shards, window)

    shard_schema = "bucket long, transform binary, strings array<struct<segment: binary, length: int, n_copies: long>>"
    shards = bucketed.groupBy("bucket", "shard").applyInArrow(
        _transform_shard, shard_schema
    )
    return shards.groupBy("bucket").applyInArrow(
        merge_bucket, f"segment binary, ranges {_SPANS}"
    )


def _transform_shard(segments: pa.Table) -> pa.Table:
    strings = (
        segments.select(["segment", "length", "n_copies"])
        .to_struct_array()
        .combine_chunks()
    )
    symbols = transform(to_texts(segments["content"]))
    return pa.table(
        {
            "bucket": segments["bucket"][:1],
            "transform": pack_numbers(symbols, np.array([0, len(symbols)])),
            "strings": pa.ListArray.from_arrays([0, len(strings)], strings),
        }
    )


def _merge_shards(shards: pa.Table, window: int) -> pa.Table:
    string_lists = shards["strings"].combine_chunks()
    strings = string_lists.flatten()
    lengths = strings.field("length").to_numpy().astype(np.int64)
    bounds = lengths_to_offsets(lengths + 1)[
        lengths_to_offsets(string_lists.value_lengths().to_numpy())
    ]
    merged = MergedTransform(
        np.split(unpack_numbers(shards["transform"], np.diff(bounds)), bounds[1:-1]),
        window,
    )

    string_ids, suffix_lengths = merged.locate(merged.repeated_rows(window))
    starts = lengths[string_ids] - suffix_lengths
    # If a string has multiple copies, every window in it is a duplicate.
    dup_ids = np.flatnonzero(strings.field("n_copies").to_numpy() > 1)
    ranges = _union_of_ranges(
        np.append(string_ids, dup_ids),
        np.append(starts, 0 * dup_ids),
        np.append(starts + window, lengths[dup_ids]),
        lengths,
    )
    result = pa.table({"segment": strings.field("segment"), "ranges": ranges})
    return result.filter(ranges.value_lengths().to_numpy() > 0)


def _remove_ranges(content: Column, ranges: Column) -> Column:
    """Return merged ``spans`` and ``kept`` bytes. Texts without ranges are not sent to Python and get null ``kept``."""

    @F.arrow_udf(f"spans {_SPANS}, kept binary")
    def remove_spans(column: pa.Array, range_lists: pa.Array) -> pa.Array:
        (data, offsets), flat = to_texts(column), range_lists.flatten()
        row_ids = offsets_to_parent_indices(
            lengths_to_offsets(range_lists.value_lengths().fill_null(0).to_numpy())
        )
        spans = _union_of_ranges(
            row_ids,
            flat.field("start").to_numpy(),
            flat.field("end").to_numpy(),
            np.diff(offsets),
        )
        kept = [None] * len(column)
        for row in row_ids[changes(row_ids)]:
            row_bytes = data[offsets[row] : offsets[row + 1]].tobytes()
            padded_spans = [{"end": 0}, *spans[row].as_py(), {"start": len(row_bytes)}]
            kept[row] = b"".join(
                row_bytes[left["end"] : right["start"]]
                for left, right in pairwise(padded_spans)
            )
        return pa.StructArray.from_arrays(
            [spans, pa.array(kept, pa.binary())], ["spans", "kept"]
        )

    return remove_spans.asNondeterministic()(
        F.when(ranges.isNotNull(), content), ranges
    )


def _union_of_ranges(
    string_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent ranges within each string, given the string ``lengths``."""
    base_offsets = lengths_to_offsets(lengths + 1)
    starts = np.sort(base_offsets[string_ids] + starts)
    ends = np.sort(base_offsets[string_ids] + ends)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] > ends[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    offsets = np.searchsorted(starts, base_offsets)
    shift = base_offsets[offsets_to_parent_indices(offsets)]
    spans = pa.StructArray.from_arrays([starts - shift, ends - shift], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)
