"""Lookup joins that choose between broadcast and shuffle based on the measured size of the lookup table."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, NumericType, StructField

from classmill.functions.arrays import quoted
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.classmill.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 24


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per join key, and a flag for whether it is small enough to broadcast."""

    table: DataFrame
    keys: tuple[str, ...]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup, checking the table's size against ``spark.classmill.maxBroadcastBytes``.

        This scans the table, so materialize it first if it is expensive to compute.
        """
        max_bytes = int(
            table.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
        )
        row_bytes_sql = " + ".join(
            [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_bytes_sql, table.schema.fields)]
        )
        [(n_bytes,)] = table.selectExpr(f"coalesce(sum({row_bytes_sql}), 0)").collect()
        return cls(table, tuple(keys), n_bytes <= max_bytes)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left join the lookup table onto ``df``. The added columns are null for null or unmatched join keys."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(self.keys), "left")
        return _salted_left_join(df, self.table, list(self.keys))

    def keep_matching(self, df: DataFrame) -> DataFrame:
        """Return rows whose join key is in the lookup table (left semi join). Assumes ``df`` also has unique keys."""
        return df.join(self._key_list(), list(self.keys), "left_semi")

    def drop_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``keep_matching`` excludes (left anti join)."""
        return df.join(self._key_list(), list(self.keys), "left_anti")

    def _key_list(self) -> DataFrame:
        keys_df = self.table.select(*self.keys)
        return F.broadcast(keys_df) if self.is_small else keys_df


def _field_bytes_sql(field: StructField) -> str:
    name = quoted(field.name)
    data_type = field.dataType
    if isinstance(data_type, (NumericType, BooleanType)):
        return "8"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24 + 8 * coalesce(array_size({name}), 0)"
    return f"16 + coalesce(octet_length(string({name})), 0)"


def _salted_left_join(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Run a shuffle left join, salting skewed keys that exceed one task's share of ``df``.

    Skewed keys appear as repeated quantiles of the key hash, found in one pass without a shuffle. Hashing also
    covers null keys. The broadcast list holds at most two numbers per task, and the lookup table gains at most two
    rows per task. The salt derives from the partition ID, so it also spreads duplicate rows and is stable on retry.
    """
    n_quantiles = 2 * get_shuffle_partitions(df.sparkSession)
    key_hash = F.xxhash64(*keys).cast("double").alias("_key_hash")
    probabilities = [(i + 0.5) / n_quantiles for i in range(n_quantiles)]
    quantile_counts = Counter(
        df.select(key_hash).approxQuantile(
            "_key_hash", probabilities, 0.25 / n_quantiles
        )
    )
    salt_counts = [
        (hash_value, count)
        for hash_value, count in quantile_counts.items()
        if count > 1
    ]
    skewed_keys = create_local_dataframe(
        df.sparkSession, salt_counts, "_key_hash double, _n_salts int"
    )

    def with_salt_count(join_side: DataFrame) -> DataFrame:
        return join_side.select("*", key_hash).join(
            F.broadcast(skewed_keys), "_key_hash", "left"
        )

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted = with_salt_count(df).withColumn(
        "_salt", F.pmod(F.spark_partition_id(), n_salts)
    )
    replicated = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], "left").drop(
        "_key_hash", "_n_salts", "_salt"
    )
