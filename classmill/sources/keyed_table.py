"""Merge-on-read upserts on plain Parquet that write only the changed rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from classmill.operators.lookup import Lookup
from classmill.operators.versions import latest_per_key, get_newer_versions
from classmill.runtime import files
from classmill.sources.tables import write_and_read_back
from classmill.sources.versioned import VERSION_COLUMN, VersionedFolder

# Compaction rewrites the whole table only once this fraction of its rows has changed.
_SNAPSHOT_RATIO = 0.25


@dataclass(frozen=True)
class _TableVersions:
    """A table's active versions: at most one snapshot, at most one compacted change set, and later change sets."""

    snapshot: list[int]
    folded: list[int]
    changes: list[int]

    @property
    def version(self) -> int:
        return max(self.snapshot + self.folded + self.changes, default=-1)


class KeyedTable:
    """A Parquet table with one row per non-null key.

    Each upsert writes only its own rows as a change set, and readers merge the change sets with the latest snapshot.
    Once ``max_change_sets`` accumulate, they are compacted into one or, if they are large, into a new snapshot.
    Versions older than the latest snapshot are no longer read and can be deleted.

    An existing immutable table can serve as the initial snapshot, without a copy, by passing it as ``origin``.
    It counts as version 0 and must be passed each time the table is opened.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: str,
        origin: DataFrame | None = None,
        max_change_sets: int = 32,
    ):
        self.key = list(key)
        self.schema = schema
        self.max_change_sets = max_change_sets
        self._origin = origin
        self._snapshots = VersionedFolder(spark, f"{path}/snapshots")
        self._folded = VersionedFolder(spark, f"{path}/folded")
        self._changes = VersionedFolder(spark, f"{path}/changes")

    def version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        return max(self._parts().version, -1 if self._origin is None else 0)

    def read(self) -> DataFrame:
        """Read a consistent version of the table, even during a concurrent write."""
        versions = self._parts()
        base = self._base(versions)
        n_change_sets = len(versions.folded) + len(versions.changes)
        if n_change_sets == 0:
            return base
        changes = self._overlay(versions)
        latest = (
            changes
            if n_change_sets == 1
            else latest_per_key(changes, self.key, [VERSION_COLUMN])
        ).select(*base.columns)
        if not versions.snapshot and self._origin is None:
            return latest
        return latest.unionByName(
            Lookup.of(changes.select(*self.key), self.key).drop_matching(base)
        )

    def upsert(self, df: DataFrame, version: int) -> bool:
        """Upsert rows, which must have unique keys. If ``version`` already exists, skip the write and return False."""
        written = self._changes.write_once(version, df)
        self._compact_if_due()
        return written

    def merge(
        self,
        updates: DataFrame,
        order_by: Sequence[str],
        remember: Sequence[str] = (),
        **derived: Column,
    ) -> None:
        """Upsert each key's latest update if it is newer than the stored row according to ``order_by``.

        Duplicates, arrival order and batch boundaries do not affect the result. The ``remember`` columns of a
        replaced row are saved in the ``previous`` struct, for use by ``derived`` columns and ``changes_since``.
        """
        changes = get_newer_versions(
            self.read(), updates, self.key, order_by, remember
        ).withColumns(derived)
        spark = self._changes.spark
        with files.drafting(spark, self._changes.path) as staging_dir:
            if not write_and_read_back(changes, f"{staging_dir}/rows").isEmpty():
                files.move(
                    spark,
                    f"{staging_dir}/rows",
                    self._changes.path_of(self.version() + 1),
                )
        self._compact_if_due()

    def changes_since(self, version: int) -> DataFrame:
        """Return the rows merged after ``version``, with the values they replaced in ``previous``."""
        newer_versions = [v for v in self._changes.versions() if v > version]
        return self._changes.read(
            f"{self.schema}, previous struct<{self.schema}>", newer_versions
        )

    def _compact_if_due(self) -> None:
        versions = self._parts()
        if len(versions.changes) < self.max_change_sets:
            return
        changes = self._overlay(versions)
        if changes.count() < _SNAPSHOT_RATIO * self._base(versions).count():
            self._folded.write_once(
                versions.version,
                latest_per_key(changes, self.key, [VERSION_COLUMN]).drop(
                    VERSION_COLUMN
                ),
            )
        else:
            self._snapshots.write_once(versions.version, self.read())

    def _parts(self) -> _TableVersions:
        # List compacted change sets first, so that none can depend on a snapshot newer than the one listed.
        latest_compacted = self._folded.versions()[-1:]
        snapshot = self._snapshots.versions()[-1:]
        compacted = latest_compacted if latest_compacted > snapshot else []
        compaction_version = max(snapshot + compacted, default=-1)
        return _TableVersions(
            snapshot,
            compacted,
            [v for v in self._changes.versions() if v > compaction_version],
        )

    def _base(self, versions: _TableVersions) -> DataFrame:
        snapshot_df = self._snapshots.read(self.schema, versions.snapshot)
        if versions.snapshot or self._origin is None:
            return snapshot_df
        return snapshot_df.unionByName(self._origin, allowMissingColumns=True)

    def _overlay(self, versions: _TableVersions) -> DataFrame:
        schema = f"{self.schema}, {VERSION_COLUMN} bigint"
        return self._folded.read(schema, versions.folded).union(
            self._changes.read(schema, versions.changes)
        )
