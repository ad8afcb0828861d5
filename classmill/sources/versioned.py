"""Versioned output, stored as numbered directories that are each published atomically.

Versions are immutable, so an interrupted job leaves the previous state readable and concurrent readers of an
older version are unaffected. Deleting old versions is left to a retention policy.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from itertools import count, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from classmill.runtime import files
from classmill.runtime.frames import create_local_dataframe

VERSION_COLUMN = "version"


class VersionedFolder:
    """A directory of ``version=N`` subdirectories, holding full snapshots or, as in a ``BatchLog``, increments."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def versions(self) -> list[int]:
        """List the published versions, oldest first."""
        name_parts = (
            name.partition("=") for name in files.list_names(self.spark, self.path)
        )
        return sorted(
            int(version)
            for prefix, _, version in name_parts
            if prefix == VERSION_COLUMN
        )

    def latest(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(self.versions(), default=-1)

    def path_of(self, version: int) -> str:
        """Return the path of the given version."""
        return f"{self.path}/{VERSION_COLUMN}={version}"

    def current_path(self) -> str:
        """Return the path of the latest version."""
        version = self.latest()
        if version < 0:
            raise FileNotFoundError(f"nothing has been published in {self.path}")
        return self.path_of(version)

    def next_path(self) -> str:
        """Return the path for the next version."""
        return self.path_of(self.latest() + 1)

    def publishing(self) -> AbstractContextManager[str]:
        """Provide a staging directory that is published as the next version if the ``with`` block succeeds."""
        return files.publishing(self.spark, self.next_path())

    def write_once(self, version: int, df: DataFrame) -> bool:
        """Publish ``df`` as the given version unless that version exists. Return whether it was written."""
        if files.exists(self.spark, self.path_of(version)):
            return False
        with files.publishing(self.spark, self.path_of(version)) as staging_dir:
            df.write.parquet(staging_dir)
        return True

    def read(
        self, schema: str | StructType, versions: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given versions, or all by default. Include ``version`` in the schema to get each row's version."""
        struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        paths = [
            self.path_of(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            return create_local_dataframe(self.spark, [], struct)
        return (
            self.spark.read.schema(struct)
            .option("basePath", self.path)
            .parquet(*paths)
            .select(*struct.names)
        )

    def read_latest(self, schema: str | StructType) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if there is none."""
        return self.read(schema, self.versions()[-1:])


class BatchLog:
    """An append-only log with one version per streaming micro-batch. Batch IDs must be consecutive from 0.

    Once ``batches_per_pack`` batches precede the current one, they are compacted into a pack of fewer, larger files,
    versioned by its last batch ID. No row is compacted twice. ``read`` opens only the packs and later batches, so a
    retention policy can delete the compacted batches. Packs are stored under ``_packed``, which Spark's readers skip,
    so reading the directory directly also returns each row exactly once, provided no batch has been deleted.
    """

    def __init__(self, spark: SparkSession, path: str, batches_per_pack: int = 256):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batches = VersionedFolder(spark, self.path)
        self.packs = VersionedFolder(spark, f"{self.path}/_packed")
        self._batches_per_pack = batches_per_pack

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch idempotently, then compact earlier batches if enough have accumulated."""
        self.batches.write_once(batch_id, df)
        uncompacted_ids = range(self.packs.latest() + 1, batch_id)[
            : self._batches_per_pack
        ]
        if len(uncompacted_ids) == self._batches_per_pack:
            self.packs.write_once(
                uncompacted_ids[-1], self.batches.read(df.schema, uncompacted_ids)
            )

    def read(self, schema: str | StructType) -> DataFrame:
        """Read all batches written so far."""
        pack_versions = self.packs.versions()
        uncompacted_ids = takewhile(
            self._is_stored, count(max(pack_versions, default=-1) + 1)
        )
        return self.packs.read(schema, pack_versions).union(
            self.batches.read(schema, list(uncompacted_ids))
        )

    def _is_stored(self, batch_id: int) -> bool:
        return files.exists(self.spark, self.batches.path_of(batch_id))
