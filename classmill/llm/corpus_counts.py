"""Corpus-wide frequency counts for the hashed keys, such as shingles, of each text.

Exploding to one row per key and text would be many times the size of the corpus. Instead, texts are hash-partitioned
into blocks of a few megabytes. Each block sends its distinct keys, sorted and packed, to range-partitioned reducers,
which return totals for keys that occur more than once. Even for a hot key, the reducer gets only one entry per block.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from classmill.llm.buffers import (
    changes,
    lengths_to_offsets,
    pack_numbers,
    unpack_numbers,
)
from classmill.runtime.session import get_shuffle_partitions

BLOCK_BYTES = 8 * 1024 * 1024

CountLookup = Callable[[np.ndarray], np.ndarray]

_ROW_BYTES = 64
_KEY_BITS = 48
_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int64(),
        "receiver": pa.int32(),
        "size": pa.int64(),
        "first_key": pa.int64(),
        "gaps": pa.binary(),
        "counts": pa.binary(),
    }
)


def map_with_counts(
    df: DataFrame,
    partition_cols: Sequence[str],
    extract_keys: Callable[[pa.Table], np.ndarray],
    map_func: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count ``extract_keys(block)`` across all blocks of ``df``, then apply ``map_func(block, get_counts)`` to each.

    ``df`` must hold its text in ``content``. Keys are uniformly distributed unsigned hashes, truncated to their low
    48 bits. Colliding keys are counted together, so a count may be an overestimate, but it is never an underestimate
    and is consistent across blocks.
    """
    [(n_bytes,)] = df.select(
        F.sum(F.coalesce(F.octet_length("content"), F.lit(0)) + _ROW_BYTES)
    ).collect()
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_blocks = n_partitions * math.ceil((n_bytes or 1) / block_bytes / n_partitions)

    def partition_and_group(input_df: DataFrame, id_col: str) -> GroupedData:
        """Group by ``id_col`` with an equal number of ids per partition. Hashing so few ids would cause heavy skew."""
        return input_df.repartitionById(n_partitions, id_col).groupBy(id_col)

    def count_block_keys(group_key: tuple, block: pa.Table) -> pa.Table:
        keys, counts = np.unique(
            _truncate_keys(extract_keys(block)), return_counts=True
        )
        return _encode_messages(
            group_key[0].as_py(),
            keys // ((1 << _KEY_BITS) // n_blocks + 1),
            keys,
            counts,
        )

    def sum_counts(group_key: tuple, messages: pa.Table) -> pa.Table:
        keys, counts = _decode_messages(messages)
        order = np.argsort(keys)
        run_starts = np.flatnonzero(changes(keys[order]))
        counts[order] = np.repeat(
            np.add.reduceat(counts[order], run_starts),
            np.diff(run_starts, append=len(keys)),
        )
        block_ids = np.repeat(
            messages["sender"].to_numpy(), messages["size"].to_numpy()
        )
        is_repeated = counts > 1
        return _encode_messages(
            group_key[0].as_py(),
            block_ids[is_repeated],
            keys[is_repeated],
            counts[is_repeated],
        )

    def map_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        repeated_keys, counts = _decode_messages(messages)

        def get_counts(keys: np.ndarray) -> np.ndarray:
            indices = pc.index_in(
                pa.array(_truncate_keys(keys)), pa.array(repeated_keys)
            )
            return np.append(counts, 1)[indices.fill_null(-1).to_numpy()]

        return map_func(block, get_counts)

    # The count and map passes reuse the same shuffle output, so the texts are shuffled only once.
    bucketed_df = df.withColumn(
        "block", F.pmod(F.xxhash64(*partition_cols), F.lit(n_blocks)).cast("int")
    )
    blocks = partition_and_group(bucketed_df, "block")
    partials_df = blocks.applyInArrow(
        count_block_keys, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    totals_df = partition_and_group(partials_df, "receiver").applyInArrow(
        sum_counts, from_arrow_schema(_MESSAGE_SCHEMA)
    )
    return blocks.cogroup(partition_and_group(totals_df, "receiver")).applyInArrow(
        map_block, schema
    )


def _truncate_keys(keys: np.ndarray) -> np.ndarray:
    return keys.view(np.int64) & ((1 << _KEY_BITS) - 1)


def _encode_messages(
    sender: int, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Build one delta-encoded message per run of equal receivers. Keys must be ascending within each run."""
    run_starts = np.flatnonzero(changes(receivers))
    offsets = np.append(run_starts, len(keys))
    deltas = np.diff(keys, prepend=0)
    deltas[run_starts] = 0
    header = [
        np.full(len(run_starts), sender),
        receivers[run_starts],
        np.diff(offsets),
        keys[run_starts],
    ]
    return pa.table(
        [*header, pack_numbers(deltas, offsets), pack_numbers(counts - 1, offsets)],
        schema=_MESSAGE_SCHEMA,
    )


def _decode_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes = messages["size"].to_numpy()
    delta_sums = unpack_numbers(messages["gaps"], sizes).cumsum()
    bases = (
        messages["first_key"].to_numpy() - delta_sums[lengths_to_offsets(sizes)[:-1]]
    )
    return (
        delta_sums + np.repeat(bases, sizes),
        unpack_numbers(messages["counts"], sizes) + 1,
    )
