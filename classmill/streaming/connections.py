"""Streaming jobs that score incoming connection files and monitor the scores of running models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.models.logistic import LogisticModel
from classmill.plans.report_archive import best_archived_model
from classmill.plans.run_logs import RUN_SPLIT_KEY, filter_valid_scores
from classmill.runtime import files
from classmill.runtime.frames import persisted
from classmill.sources.keyed_table import KeyedTable
from classmill.sources.lines import number_lines
from classmill.sources.training_files import (
    CONNECTION_LAYOUT,
    validate_lines,
    split_valid_invalid,
)
from classmill.sources.versioned import BatchLog
from classmill.streaming.job import StreamJob, drain_batch

SCORED_LINE_SCHEMA = "line_id bigint, file_name string, label int, predicted_label int, probability double"

_HOURLY_SCHEMA = """run_id bigint, split_name string, hour_start timestamp_ntz,
    n_rows bigint, n_flagged bigint, n_correct bigint, accuracy double"""
_LINE_IDS_PER_BATCH = 10**12


class NoArchivedModelError(LookupError):
    """Raised when no archived report contains a usable logistic model."""


class ScoreLinesJob(StreamJob):
    """Appends scores for valid connection lines to ``rows`` and invalid lines to ``quarantine``.

    The best model in ``reports`` is selected on the first run and saved, so scores stay consistent across restarts
    even if the archive has grown. The input comes from ``read_text_stream``, or from a table of lines that already
    has a ``line_id`` column.
    """

    def __init__(self, spark: SparkSession, path: str, reports: DataFrame):
        super().__init__(spark, path)
        self.rows = BatchLog(spark, f"{path}/rows")
        self.quarantine = BatchLog(spark, f"{path}/quarantine")
        model_path = f"{path}/model.json"
        if not files.exists(spark, model_path):
            best_entry = best_archived_model(reports, CONNECTION_LAYOUT.n_features)
            if best_entry is None:
                raise NoArchivedModelError(
                    "no report holds weights, an intercept and a ROC area"
                )
            best_entry[1].save(spark, model_path)
        self.model = LogisticModel.load(spark, model_path)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            batch_df
            if "line_id" in batch_df.columns
            else number_lines(batch_df, batch_id * _LINE_IDS_PER_BATCH + 1)
        )
        with persisted(validate_lines(lines, CONNECTION_LAYOUT)) as validated_df:
            valid_df, invalid_df = split_valid_invalid(validated_df)
            self.quarantine.append(batch_id, invalid_df)
            self.rows.append(
                batch_id,
                self.model.classify(valid_df).drop("label_text", "features", "margin"),
            )

    def read(self) -> DataFrame:
        return self.rows.read(SCORED_LINE_SCHEMA)


class HourlyAccuracyJob(StreamJob):
    """Aggregates a score log into row count, alert count and accuracy per run, split and hourly window.

    No watermark is used: the state is one small row per run, split and hour, and late rows are always counted.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = KeyedTable(
            spark, f"{path}/hours", [*RUN_SPLIT_KEY, "hour_start"], _HOURLY_SCHEMA
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            filter_valid_scores(stream_df)
            .groupBy(*RUN_SPLIT_KEY, F.window("scored_at", "1 hour"))
            .agg(
                F.count("*").alias("n_rows"),
                F.expr("count_if(predicted_label = 1) AS n_flagged"),
                F.expr("count_if(predicted_label = label) AS n_correct"),
            )
            .withColumns(
                {
                    "hour_start": F.col("window.start"),
                    "accuracy": F.expr("n_correct / n_rows"),
                }
            )
            .drop("window")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.table.upsert(batch_df, batch_id):
            drain_batch(batch_df)

    def read(self) -> DataFrame:
        return self.table.read()
