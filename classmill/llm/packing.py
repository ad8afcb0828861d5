"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments and loss tokens. Sequences are filled one at a time with the
dot-product heuristic: among the pieces that fit, select the one whose demand best aligns with the remaining capacity.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.arrays import quoted
from classmill.llm.buffers import lengths_to_offsets
from classmill.llm.columns import unwrap, wrap
from classmill.llm.tokens import (
    TOKEN_BYTES,
    TextEncoder,
    read_tokenizer_definition,
    token_ids,
)

Batches = Iterator[pa.RecordBatch]

_NUMBERS = ("start", "length", "loss_tokens", "example_tokens", "sequence_id", "offset")
# A sequence id holds the partition id in its high bits and a per-partition counter in this many low bits.
_SEQUENCE_BITS = 33
_POOL_EXAMPLES = 2048
_POOL_TOKENS = 1_000_000


@dataclass(frozen=True)
class PackingLimits:
    """Capacity limits for one sequence.

    By default, an example is split only if it exceeds a limit on its own. If ``max_gap`` is set and no piece fits
    a gap of more than ``max_gap`` tokens, a piece is split and its prefix fills the gap.
    """

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024
    max_gap: int | None = None

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def encode_instructions(
    examples: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    prompt: str = "prompt",
    response: str = "response",
) -> DataFrame:
    """Add ``ids`` and a ``loss_mask`` limiting the loss to the response and ``eos_id``. Null text counts as empty."""
    rows = wrap(
        examples,
        prompt=token_ids(F.col(prompt), tokenizer_path),
        response=token_ids(F.col(response), tokenizer_path, eos_id),
    )
    mask = F.concat(
        _repeat_bytes(b"\0", _n_tokens(F.col("prompt"))),
        _repeat_bytes(b"\1", _n_tokens(F.col("response"))),
    )
    return unwrap(rows, ids=F.concat("prompt", "response"), loss_mask=mask)


def pack_examples(
    examples: DataFrame,
    limits: PackingLimits = PackingLimits(),
    key: str = "doc_id",
    ids: str = "ids",
    loss_mask: str | None = None,
) -> DataFrame:
    """Assign every token to exactly one sequence, and return one row per piece of an example.

    ``ids`` names a column in the format produced by ``token_ids``. ``loss_mask`` has one byte per token, where 0
    excludes the token from the loss. Tokens the mask does not cover, including when it is null or omitted, count
    toward the loss. Each piece has its ``example_id`` (the key), its ``start`` and ``length`` in the example,
    ``loss_tokens``, the full example's ``example_tokens``, its ``sequence_id`` and ``offset`` in that sequence, and its
    own ``ids`` and ``loss_mask``. Other input columns are ignored.

    Each task packs its own partition in pools of bounded size, so there is no shuffle and a retried task replaces only
    its own sequences. Sequence ids are unique but not consecutive. Rows are packed as they arrive, including those with
    duplicate or null keys. Rows without ids and empty input produce no pieces. Ties go to the earliest piece.
    """
    rows = examples.select(
        F.col(key).alias("key"),
        F.col(ids).alias("ids"),
        (F.col(loss_mask) if loss_mask else F.lit(None)).cast("binary").alias("mask"),
    )
    return _pack_partitions(rows, limits, iter)


def pack_texts(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: PackingLimits = PackingLimits(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack texts, equivalent to ``token_ids`` followed by ``pack_examples``.

    All tokens count toward the loss. A null or empty text produces only ``eos_id``. Both steps share one Python
    worker, so the ids of a whole batch are never held in memory.
    """
    definition = read_tokenizer_definition(tokenizer_path)

    def tokenize_batches(batches: Batches) -> Batches:
        encoder = TextEncoder(definition, eos_id)
        for batch in batches:
            for rows, ids in encoder.encode(batch["text"]):
                yield pa.record_batch(
                    {
                        "key": batch["key"][rows],
                        "ids": ids,
                        "mask": pa.nulls(len(ids), pa.binary()),
                    }
                )

    rows = documents.select(
        F.col(key).alias("key"), F.col(text).cast("string").alias("text")
    )
    return _pack_partitions(rows, limits, tokenize_batches)


def assemble_sequences(
    pieces: DataFrame, limits: PackingLimits = PackingLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``segment_lengths``, and ``ids`` and ``loss_mask`` padded to the token limit."""
    mask = F.coalesce("loss_mask", _repeat_bytes(b"\1", F.col("length"))).alias(
        "loss_mask"
    )
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "length", "ids", mask))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )

    def concat_and_pad(field: str, padding: bytes) -> Column:
        concatenated = F.aggregate(
            F.col("pieces")[field], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        return F.concat(
            concatenated, _repeat_bytes(padding, limits.tokens - F.col("n_tokens"))
        ).alias(field)

    return sequences.select(
        "sequence_id",
        F.col("pieces.length").alias("segment_lengths"),
        concat_and_pad("ids", pad_id.to_bytes(TOKEN_BYTES, "little")),
        concat_and_pad("loss_mask", b"\0"),
    )


def plan_sequences(
    loss_cumsums: list[np.ndarray], limits: PackingLimits
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each sequence as a list of ``(example, start, end)`` pieces.

    ``loss_cumsums[e][n]`` is the number of loss tokens among the first ``n`` tokens of example ``e``.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    pieces = []
    for example, loss_cumsum in enumerate(loss_cumsums):
        start = 0
        while start < len(loss_cumsum) - 1:
            end = _longest_fit(loss_cumsum, start, limits.tokens, limits.loss_tokens)
            if end - start == limits.tokens:
                yield [(example, start, end)]
            else:
                pieces.append((example, start, end))
            start = end
    if not pieces:
        return

    def compute_demand(example: int, start: int, end: int) -> tuple[int, int, int]:
        return end - start, 1, loss_cumsums[example][end] - loss_cumsums[example][start]

    demands = np.array([compute_demand(*piece) for piece in pieces], float).T.copy()
    # Normalize each dimension by its capacity and give scarcer dimensions more weight.
    weights = demands.mean(axis=1) / capacity.astype(float) ** 3
    pending = np.ones(len(pieces), bool)
    while pending.any():
        remaining, sequence = capacity.copy(), []
        while remaining[0] and remaining[1]:
            scores = (remaining * weights) @ demands * pending
            feasible_scores = scores * (
                (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            )
            if feasible_scores[best := feasible_scores.argmax()] > 0:
                pending[best] = False
                sequence.append(pieces[best])
            elif (
                limits.max_gap is not None
                and remaining[0] > limits.max_gap
                and remaining[2]
                and pending.any()
            ):
                example, start, end = pieces[best := scores.argmax()]
                split_at = _longest_fit(
                    loss_cumsums[example], start, remaining[0], remaining[2]
                )
                sequence.append((example, start, split_at))
                pieces[best] = (example, split_at, end)
                demands[:, best] = compute_demand(*pieces[best])
            else:
                break
            remaining -= compute_demand(*sequence[-1])
        yield sequence


def _pack_partitions(
    rows: DataFrame, limits: PackingLimits, to_examples: Callable[[Batches], Batches]
) -> DataFrame:
    def pack_partition(batches: Batches) -> Batches:
        next_sequence_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
        for pool in _iter_pools(to_examples(batches)):
            pieces = _pack_pool(pool, limits, next_sequence_id)
            next_sequence_id = pieces["sequence_id"][-1].as_py() + 1
            yield pieces

    numeric_fields = ", ".join(f"{quoted(name)} long" for name in _NUMBERS)
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(
        pack_partition,
        f"example_id {key_type}, {numeric_fields}, ids binary, loss_mask binary",
    )


def _longest_fit(
    loss_cumsum: np.ndarray, start: int, max_tokens: int, max_loss_tokens: int
) -> int:
    return int(
        min(
            start + max_tokens,
            loss_cumsum.searchsorted(loss_cumsum[start] + max_loss_tokens, "right") - 1,
        )
    )


def _iter_pools(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows that have tokens into pools, flushing when the example or token limit is reached."""
    buffer = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        has_tokens = pc.greater_equal(pc.binary_length(batch["ids"]), TOKEN_BYTES)
        rows = rows if has_tokens.true_count == len(rows) else rows.filter(has_tokens)
        buffer = rows if buffer is None else pa.concat_tables([buffer, rows])
        while True:
            token_cumsum = (
                np.cumsum(pc.binary_length(buffer["ids"][:_POOL_EXAMPLES]).to_numpy())
                // TOKEN_BYTES
            )
            size = min(
                _POOL_EXAMPLES, int(np.searchsorted(token_cumsum, _POOL_TOKENS)) + 1
            )
            if size > len(buffer):
                break
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _pack_pool(
    pool: pa.Table, limits: PackingLimits, first_sequence_id: int
) -> pa.RecordBatch:
    ids = pool["ids"].to_pylist()
    sizes = [len(example) // TOKEN_BYTES for example in ids]
    masks = [
        mask and mask[:size].ljust(size, b"\1")
        for mask, size in zip(pool["mask"].to_pylist(), sizes)
    ]
    unmasked_cumsum = np.arange(max(sizes) + 1)
    loss_cumsums = [
        (
            lengths_to_offsets(np.frombuffer(mask, np.uint8) != 0)
            if mask
            else unmasked_cumsum[: size + 1]
        )
        for mask, size in zip(masks, sizes)
    ]
    example_indices = []
    numeric_rows = []
    piece_ids = []
    piece_masks = []
    for sequence_id, sequence in enumerate(
        plan_sequences(loss_cumsums, limits), first_sequence_id
    ):
        offset = 0
        for example, start, end in sequence:
            n_loss_tokens = loss_cumsums[example][end] - loss_cumsums[example][start]
            example_indices.append(example)
            numeric_rows.append(
                (start, end - start, n_loss_tokens, sizes[example], sequence_id, offset)
            )
            piece_ids.append(ids[example][start * TOKEN_BYTES : end * TOKEN_BYTES])
            piece_masks.append(masks[example][start:end] if masks[example] else None)
            offset += end - start
    return pa.record_batch(
        {
            "example_id": pool["key"].take(example_indices).combine_chunks(),
            **dict(zip(_NUMBERS, np.array(numeric_rows, np.int64).T)),
            "ids": pa.array(piece_ids, pa.binary()),
            "loss_mask": pa.array(piece_masks, pa.binary()),
        }
    )


def _n_tokens(ids: Column) -> Column:
    return F.octet_length(ids) / TOKEN_BYTES


def _repeat_bytes(value: bytes, times: Column) -> Column:
    return F.unhex(F.repeat(F.lit(value.hex()), times.cast("int")))
