"""Queries that run each streaming job over all available data in its source table."""

from pyspark.sql import DataFrame, SparkSession

from classmill.queries.inputs import SEED
from classmill.runtime.frames import create_local_dataframe
from classmill.runtime.scratch import scratch_path
from classmill.sources.schemas import LINE_SCHEMA, SCORE_LOG_SCHEMA, UPDATE_SCHEMA
from classmill.sources.tables import read_table, table_path
from classmill.streaming.accidents import (
    LatestAccidentsJob,
    PredictSeverityJob,
    PrepareUpdatesJob,
    SeverityByYearJob,
)
from classmill.streaming.connections import (
    SCORED_LINE_SCHEMA,
    HourlyAccuracyJob,
    NoArchivedModelError,
    ScoreLinesJob,
)
from classmill.streaming.feeds import read_parquet_stream


def stream_latest_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update stream into a table of the latest full record per accident and return its main columns.

    A late-arriving older version never overwrites a newer one, and ``n_versions`` ignores duplicate deliveries.
    """
    latest = LatestAccidentsJob(spark, scratch_path(spark, "latest-accidents")).drain(
        _read_update_stream(spark, data_dir)
    )
    return latest.select(
        "accident_id",
        "update_id",
        "updated_at",
        "severity",
        "start_time",
        "airport_code",
        "n_versions",
    )


def stream_severity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the update stream into accident counts by start year and severity.

    Each accident is counted once using its latest version, and is excluded if that version has no severity or no
    valid start time.
    """
    return SeverityByYearJob(spark, scratch_path(spark, "severity-by-year")).drain(
        _read_update_stream(spark, data_dir)
    )


def stream_prepare_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the update stream as in ``prepare_accidents``, returning one row per distinct, complete update.

    Weather means and side encodings come from the static accident table, so each update is processed independently.
    """
    job = PrepareUpdatesJob(
        spark,
        scratch_path(spark, "prepared-updates"),
        read_table(spark, data_dir, "accidents"),
    )
    return job.drain(_read_update_stream(spark, data_dir))


def stream_predict_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict severity for the update stream using a random forest trained on the accident table.

    Returns the true and predicted label for each ``stream_prepare_accidents`` row: Moderate 1, Major 2, otherwise 3.
    """
    historical_accidents = read_table(spark, data_dir, "accidents")
    job = PredictSeverityJob(
        spark, scratch_path(spark, "predicted-severity"), historical_accidents, SEED
    )
    return job.drain(_read_update_stream(spark, data_dir))


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streaming connection lines for attacks using the same archived model as ``rescore_from_report``.

    Invalid lines are quarantined without stopping the stream. The result is empty if no report has a usable model.
    """
    try:
        job = ScoreLinesJob(
            spark,
            scratch_path(spark, "scored-lines"),
            read_table(spark, data_dir, "run_reports"),
        )
    except NoArchivedModelError:
        return create_local_dataframe(spark, [], SCORED_LINE_SCHEMA)
    return job.drain(
        read_parquet_stream(
            spark, table_path(data_dir, "connection_lines"), LINE_SCHEMA
        )
    )


def stream_hourly_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the score stream into hourly metrics per run and split, to detect model degradation early.

    Scores use a threshold of 0.5. Late-arriving rows are still counted in their event-time hour.
    """
    job = HourlyAccuracyJob(spark, scratch_path(spark, "hourly-accuracy"))
    return job.drain(
        read_parquet_stream(
            spark, table_path(data_dir, "binary_scores"), SCORE_LOG_SCHEMA
        )
    )


def _read_update_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark, table_path(data_dir, "accident_updates"), UPDATE_SCHEMA
    )
