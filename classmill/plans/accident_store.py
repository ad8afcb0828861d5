"""Tables maintained incrementally from the feed of new and corrected accidents.

Applying updates is idempotent and independent of their order and batching. The means table stores only the columns
it needs from each accident. Each batch scans those columns but writes only the changed rows. The means are derived
from these change sets, so if a call is interrupted, the next call catches up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.numbers import nan_to_null
from classmill.operators.lookup import Lookup
from classmill.plans.accident_features import (
    WEATHER_GROUP_KEYS,
    WEATHER_MEASURES,
    with_calendar_features,
)
from classmill.runtime import files
from classmill.runtime.scratch import materialize
from classmill.sources.digests import file_digest
from classmill.sources.keyed_table import KeyedTable
from classmill.sources.schemas import ACCIDENT_COLUMNS, UPDATE_ORDER, UPDATE_SCHEMA
from classmill.sources.versioned import VersionedFolder

_KEY = ("accident_id",)
_VERSION_SCHEMA = "accident_id string, updated_at timestamp_ntz, update_id bigint"


class AccidentTable:
    """The current version of every accident, with its merge outcome: ``kept``, ``updated`` or ``inserted``.

    ``accidents`` is the base table before any updates. It is left in place, and changes are written to ``path``.
    The changes are only valid for that base table, so opening ``path`` with a different one fails.
    """

    def __init__(self, accidents: DataFrame, path: str):
        _check_source_fingerprint(accidents, path)
        base_df = accidents.select(*ACCIDENT_COLUMNS, F.lit("kept").alias("outcome"))
        self._records = KeyedTable(
            accidents.sparkSession,
            path,
            _KEY,
            f"{UPDATE_SCHEMA}, outcome string",
            base_df,
        )

    def apply(self, updates: DataFrame) -> None:
        """Upsert the latest update for each accident, replacing the whole record even where the update is null."""
        outcome = F.when(
            F.col("previous.outcome").isin("kept", "updated"), "updated"
        ).otherwise("inserted")
        versions = updates.select(*UPDATE_ORDER, *ACCIDENT_COLUMNS)
        self._records.merge(
            versions, UPDATE_ORDER, remember=["outcome"], outcome=outcome
        )

    def version(self) -> int:
        """Return the table version, which increases whenever updates change a record."""
        return self._records.version()

    def read(self) -> DataFrame:
        """Return the accident columns, the ``update_id`` of the applied update (if any) and the ``outcome``."""
        return self._records.read().select(*ACCIDENT_COLUMNS, "update_id", "outcome")


class AirportMonthMeans:
    """The number of accidents and the mean of each weather measure, per airport and calendar month.

    ``accidents`` is the base table before any updates. Opening a new ``path`` writes the initial means there.
    """

    def __init__(self, accidents: DataFrame, path: str):
        _check_source_fingerprint(accidents, path)
        spark = accidents.sparkSession
        group_schema = "airport_code string, start_month int"
        measure_schema = ", ".join(f"{name} double" for name in WEATHER_MEASURES)
        reading_schema = f"{_VERSION_SCHEMA}, {group_schema}, {measure_schema}"
        self._readings = KeyedTable(
            spark,
            f"{path}/readings",
            _KEY,
            reading_schema,
            self._readings_of(accidents),
        )
        self._means = VersionedFolder(spark, f"{path}/means")
        self._schema = f"{group_schema}, n_rows bigint, {measure_schema}"
        self._catch_up()

    def apply(self, updates: DataFrame) -> None:
        """Upsert the updates and recompute both the old and the new group of each changed record.

        Subtracting replaced values from running sums would be cheaper, but a single extreme outlier would then
        permanently degrade its group's floating-point precision, even after being corrected.
        """
        self._readings.merge(
            self._readings_of(updates, *UPDATE_ORDER),
            UPDATE_ORDER,
            remember=WEATHER_GROUP_KEYS,
        )
        self._catch_up()

    def read(self) -> DataFrame:
        """Return the current means."""
        return self._means.read_latest(self._schema)

    def _catch_up(self) -> None:
        means_version = self._means.latest()
        readings_version = self._readings.version()
        if means_version == readings_version:
            return
        if means_version < 0:
            self._means.write_once(
                readings_version, self._means_of(self._readings.read())
            )
            return
        stack_expr = "stack(2, airport_code, start_month, previous.airport_code, previous.start_month)"
        groups = (
            self._readings.changes_since(means_version)
            .selectExpr(stack_expr)
            .toDF(*WEATHER_GROUP_KEYS)
            .distinct()
        )
        affected_groups = Lookup.of(
            materialize(groups.withColumn("is_touched", F.lit(True))),
            WEATHER_GROUP_KEYS,
        )
        recomputed = self._means_of(
            affected_groups.attach(self._readings.read()).where("is_touched")
        )
        unchanged = (
            affected_groups.attach(self.read())
            .where("is_touched IS NULL")
            .drop("is_touched")
        )
        self._means.write_once(readings_version, recomputed.unionByName(unchanged))

    @staticmethod
    def _readings_of(accidents: DataFrame, *passthrough: str) -> DataFrame:
        measures = [nan_to_null(F.col(name)).alias(name) for name in WEATHER_MEASURES]
        return with_calendar_features(accidents).select(
            *_KEY, *passthrough, *WEATHER_GROUP_KEYS, *measures
        )

    @staticmethod
    def _means_of(readings: DataFrame) -> DataFrame:
        means = [F.avg(name).alias(name) for name in WEATHER_MEASURES]
        return (
            readings.dropna(subset=WEATHER_GROUP_KEYS)
            .groupBy(*WEATHER_GROUP_KEYS)
            .agg(F.count("*").alias("n_rows"), *means)
        )


def _check_source_fingerprint(accidents: DataFrame, path: str) -> None:
    files.write_or_verify_marker(
        accidents.sparkSession, f"{path}/origin.txt", f"{file_digest(accidents)}\n"
    )
