"""Streaming jobs for new and corrected accident records. Late-arriving updates are never dropped."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.training_set import training_set, with_vector
from classmill.models.trees import TreeClassifier, fit_random_forest
from classmill.operators.versions import latest_per_key
from classmill.plans.accident_features import (
    INPUT_COLUMNS,
    AccidentEncoder,
    to_examples,
    filter_complete_rows,
    with_calendar_features,
    with_missing_column,
)
from classmill.runtime import files
from classmill.runtime.frames import create_local_dataframe, persisted
from classmill.sources.keyed_table import KeyedTable
from classmill.sources.schemas import UPDATE_ORDER, UPDATE_SCHEMA
from classmill.sources.training_files import SEVERITY_LAYOUT
from classmill.sources.versioned import BatchLog, VersionedFolder
from classmill.streaming.feeds import deduplicate_stream
from classmill.streaming.job import StreamJob, drain_batch
from classmill.streaming.moves import MOVE_SETTINGS, compute_cell_deltas

_ID_COLUMNS = ("update_id", "accident_id")
_KEY = ("accident_id",)
_GROUP_KEY_SCHEMA = "start_year int, severity int"
_COUNT_SCHEMA = f"{_GROUP_KEY_SCHEMA}, n_accidents bigint"


class LatestAccidentsJob(StreamJob):
    """Maintains the latest full record of each accident and its number of distinct updates, ``n_versions``.

    The state store holds only IDs, timestamps and counts. Full records bypass it, and are upserted when the state
    identifies them as the latest version.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(spark, f"{path}/accidents", _KEY, UPDATE_SCHEMA)
        self.tallies = KeyedTable(
            spark, f"{path}/tallies", _KEY, "accident_id string, n_versions bigint"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions = deduplicate_stream(
            stream_df.select(*_KEY, *UPDATE_ORDER), "update_id"
        )
        version_counts = latest_per_key(
            versions, _KEY, UPDATE_ORDER, n_versions=F.count("*")
        )
        return stream_df.unionByName(version_counts, allowMissingColumns=True)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            drain_batch(batch_df)
            version_counts = batch_df.where("n_versions IS NOT NULL")
            records = batch_df.where("n_versions IS NULL")
            latest_df = latest_per_key(records.drop("n_versions"), _KEY, UPDATE_ORDER)
            candidates = latest_df.join(
                version_counts.select(*_KEY, F.struct(*UPDATE_ORDER).alias("best")),
                list(_KEY),
            )
            self.table.upsert(
                candidates.where(F.struct(*UPDATE_ORDER) >= F.col("best")).drop("best"),
                batch_id,
            )
            self.tallies.upsert(version_counts.select(*_KEY, "n_versions"), batch_id)

    def read(self) -> DataFrame:
        records = self.table.read()
        return records.join(self.tallies.read(), list(_KEY)).select(
            *records.columns, "n_versions"
        )


class SeverityByYearJob(StreamJob):
    """Maintains accident counts by start year and severity, using the latest version of each accident.

    A correction decrements the old group's count and increments the new one's. A batch reads only the stored counts.
    """

    output_mode = "update"
    settings = MOVE_SETTINGS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.counts = VersionedFolder(spark, f"{path}/counts")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        versions = with_calendar_features(stream_df).select(
            *_ID_COLUMNS,
            F.expr(
                "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', updated_at) AS updated_at"
            ),
            F.to_json(F.struct("start_year", "severity")).alias("cell"),
        )
        return compute_cell_deltas(versions, "accident_id", UPDATE_ORDER, "cell")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = batch_df.select(
            F.from_json("cell", _GROUP_KEY_SCHEMA).alias("cell"), "change"
        ).select("cell.*", "change")
        previous_counts = self.counts.read(
            _COUNT_SCHEMA, [batch_id - 1] if batch_id else []
        )
        grouped = (
            previous_counts.union(deltas).dropna().groupBy("start_year", "severity")
        )
        counts = grouped.agg(F.sum("n_accidents").alias("n_accidents")).where(
            "n_accidents > 0"
        )
        if not self.counts.write_once(batch_id, counts):
            drain_batch(batch_df)

    def read(self) -> DataFrame:
        return self.counts.read_latest(_COUNT_SCHEMA)


class PrepareUpdatesJob(StreamJob):
    """Appends the features of each distinct update to ``rows``, or to ``quarantine`` if any are missing.

    Weather means and ``side`` encodings are fitted on ``history`` on the first run, saved, and never refitted.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame):
        super().__init__(spark, path)
        self.rows = BatchLog(spark, f"{path}/rows")
        self.quarantine = BatchLog(spark, f"{path}/quarantine")
        encoder_path = self._saved_once(
            "encoder", lambda model_path: AccidentEncoder.fit(history).save(model_path)
        )
        self.encoder = AccidentEncoder.load(spark, encoder_path)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            stream_df.select(*_ID_COLUMNS, *INPUT_COLUMNS), "update_id"
        )

    def finish(self, prepared_df: DataFrame) -> DataFrame:
        """Return the output rows for updates with no missing features. Subclasses can override this hook."""
        return prepared_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with persisted(batch_df):
            drain_batch(batch_df)
            encoded_df = self.encoder.encode(batch_df, *_ID_COLUMNS)
            self.quarantine.append(
                batch_id,
                with_missing_column(encoded_df).where("missing_column IS NOT NULL"),
            )
            self.rows.append(batch_id, self.finish(filter_complete_rows(encoded_df)))

    def read(self) -> DataFrame:
        empty_df = self.finish(
            self.encoder.prepare(
                create_local_dataframe(self.spark, [], UPDATE_SCHEMA), *_ID_COLUMNS
            )
        )
        return self.rows.read(empty_df.schema)

    def _saved_once(self, name: str, fit_and_save: Callable[[str], None]) -> str:
        model_path = f"{self.path}/model/{name}"
        if not files.exists(self.spark, model_path):
            fit_and_save(model_path)
        return model_path


class PredictSeverityJob(PrepareUpdatesJob):
    """Appends the predicted severity of each complete update, using a random forest trained once on ``history``."""

    def __init__(self, spark: SparkSession, path: str, history: DataFrame, seed: int):
        super().__init__(spark, path, history)

        def fit_and_save(model_path: str) -> None:
            examples = to_examples(
                self.encoder.prepare(history, "accident_id"), "accident_id"
            )
            with training_set(examples, "accident_id") as train_set:
                fit_random_forest(train_set.rows, train_set.labels, seed).save(
                    spark, model_path
                )

        self.forest = TreeClassifier.load(
            spark, self._saved_once("forest", fit_and_save)
        )

    def finish(self, prepared_df: DataFrame) -> DataFrame:
        examples = with_vector(to_examples(prepared_df, *_ID_COLUMNS))
        return self.forest.predict(examples, SEVERITY_LAYOUT.n_labels).select(
            *_ID_COLUMNS, "label", "predicted_label"
        )
