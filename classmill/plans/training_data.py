"""Jobs that write training files. Each has a fixed output path, which is overwritten on rerun."""

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.operators.splits import TEST, TRAIN, with_split
from classmill.plans.accident_features import SEVERITY_BAND_COLUMN, AccidentEncoder
from classmill.plans.accident_store import AccidentTable
from classmill.plans.ingest import load_exports, read_exports
from classmill.runtime import files
from classmill.runtime.frames import render_table
from classmill.runtime.parallel import map_concurrently
from classmill.runtime.scratch import stored
from classmill.sources.lines import LineSource
from classmill.sources.tables import write_and_read_back
from classmill.sources.training_files import verify_training_csv, write_training_csv

logger = logging.getLogger(__name__)

TRAINING_FILES = "training"

# Parquet copy of the refreshed training rows, keyed by table version. Readers skip this hidden subdirectory.
_ROWS_OF_VERSION = "_rows/{}"


def prepare_table(
    accidents: DataFrame, output_path: str, verify: bool = True
) -> DataFrame:
    """Write a typed accident table as training files, and return the written rows with their ``accident_id``.

    Writes the ``training`` CSV directory and ``missing_values.txt`` under ``output_path``. With ``verify``, the output
    is published only if the features and severity bands pass a round-trip check.
    """
    with files.replacing(accidents.sparkSession, output_path) as staging_dir:
        return _write_prepared(accidents, staging_dir, verify)


def prepare_exports(
    spark: SparkSession,
    source: LineSource,
    output_path: str,
    verify: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Like ``prepare_table``, for CSV exports with headers. Also writes ``load_exports`` output to ``output_path``."""
    with files.replacing(spark, output_path) as staging_dir:
        return _write_prepared(
            load_exports(read_exports(spark, source, multiline), staging_dir),
            staging_dir,
            verify,
        )


def refresh_training_files(
    accidents: DataFrame, updates: DataFrame, output_path: str
) -> DataFrame:
    """Upsert ``updates`` into the accidents and refresh the training files at ``output_path``.

    The first call publishes an initial snapshot of ``accidents`` before applying updates. Means and side codes are
    refitted on every change, so all rows are rewritten. Updates accumulate across calls in the sibling directory
    ``_<name>-state``, and reapplying them is a no-op. Returns the current rows with their ``accident_id``, and
    ``is_new`` for accidents absent from the initial training files.
    """
    spark, (parent_dir, output_name) = accidents.sparkSession, posixpath.split(
        output_path.rstrip("/")
    )
    state_dir = posixpath.join(parent_dir, f"_{output_name}-state")
    table = AccidentTable(accidents, f"{state_dir}/accidents")

    def publish_if_stale() -> DataFrame:
        snapshot_subdir = _ROWS_OF_VERSION.format(table.version())
        if not files.exists(spark, f"{output_path}/{snapshot_subdir}"):
            with files.replacing(spark, parent_dir) as staging_dir:
                current_df = table.read()
                encoded_df = AccidentEncoder.fit(current_df).prepare(
                    current_df, "accident_id"
                )
                prepared_df = write_and_read_back(
                    encoded_df, f"{staging_dir}/{output_name}.rows"
                )
                write_training_csv(
                    prepared_df.drop("accident_id"),
                    f"{staging_dir}/{output_name}",
                    SEVERITY_BAND_COLUMN,
                )
                files.move(
                    spark,
                    f"{staging_dir}/{output_name}.rows",
                    f"{staging_dir}/{output_name}/{snapshot_subdir}",
                )
        return spark.read.parquet(f"{output_path}/{snapshot_subdir}")

    if not files.exists(spark, f"{state_dir}/first_ids"):
        with files.publishing(spark, f"{state_dir}/first_ids") as ids_staging_dir:
            publish_if_stale().select("accident_id").write.parquet(ids_staging_dir)
    table.apply(updates)
    initial_ids = spark.read.parquet(f"{state_dir}/first_ids").withColumn(
        "is_new", F.lit(False)
    )
    return (
        publish_if_stale()
        .join(initial_ids, "accident_id", "left")
        .fillna({"is_new": True})
    )


def write_holdout_files(
    rows: DataFrame, output_path: str, key: str, label: str, seed: int
) -> DataFrame:
    """Split rows into train and test sets by ``key``, and return them with their ``split_name``.

    Writes the ``split_name=train`` and ``split_name=test`` partitions in a single pass, without the key column.
    """
    split_df = with_split(rows, key, seed)
    with files.replacing(rows.sparkSession, output_path) as staging_dir:
        write_training_csv(
            split_df.drop(key), staging_dir, label, partition_by=["split_name"]
        )
        for split_name in (TRAIN, TEST):
            files.make_folder(
                rows.sparkSession, f"{staging_dir}/split_name={split_name}"
            )
    return split_df


def _write_prepared(accidents: DataFrame, output_dir: str, verify: bool) -> DataFrame:
    """Write the training files and the missing-value report, and return the encoded accidents.

    The encoded rows are materialized once and reused for the write, the verification and the result.
    """
    spark = accidents.sparkSession
    encoder = AccidentEncoder.fit(accidents)

    def report_missing_values() -> None:
        report = render_table(encoder.weather_means.missing_report())
        logger.info("Weather values missing before and after imputation:\n%s", report)
        files.write_text(spark, f"{output_dir}/missing_values.txt", report)

    def write_files() -> DataFrame:
        prepared_df = stored(encoder.prepare(accidents, "accident_id"))
        write_training_csv(
            prepared_df.drop("accident_id"),
            f"{output_dir}/{TRAINING_FILES}",
            SEVERITY_BAND_COLUMN,
        )
        if verify:
            verify_training_csv(
                prepared_df.drop("accident_id"),
                f"{output_dir}/{TRAINING_FILES}",
                SEVERITY_BAND_COLUMN,
            )
        return prepared_df

    return map_concurrently(
        spark, lambda task: task(), [write_files, report_missing_values]
    )[0]
