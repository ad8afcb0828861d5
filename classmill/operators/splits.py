"""Deterministic holdout splits and folds.

Rows are assigned by hashing the seed and the row key. Unlike ``randomSplit``, this is independent of row order
and partitioning, is stable across task retries, and requires no sort.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7

_HASH_BUCKETS = 1_000_000


def generate_seed() -> int:
    """Return a random signed 64-bit seed."""
    return secrets.randbits(64) - 2**63


def assign_fold(key: str, seed: int, n_folds: int) -> Column:
    """Return a uniformly distributed fold index from 0 to ``n_folds - 1``."""
    return F.pmod(F.xxhash64(F.lit(seed).cast("bigint"), key), F.lit(n_folds)).cast(
        "int"
    )


def split_name(key: str, seed: int, train_fraction: float = TRAIN_FRACTION) -> Column:
    """Return ``train`` with probability ``train_fraction``, otherwise ``test``."""
    return F.when(
        assign_fold(key, seed, _HASH_BUCKETS) < train_fraction * _HASH_BUCKETS, TRAIN
    ).otherwise(TEST)


def with_split(
    df: DataFrame, key: str, seed: int, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Add a ``split_name`` column that assigns each row to ``train`` or ``test``."""
    return df.withColumn("split_name", split_name(key, seed, train_fraction))


def side(df: DataFrame, name: str) -> DataFrame:
    """Return the rows whose ``split_name`` equals ``name`` (``train`` or ``test``)."""
    return df.where(F.col("split_name") == name)
