"""Queries that ingest accident records into tables and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession

from classmill.plans.accident_store import AccidentTable, AirportMonthMeans
from classmill.plans.ingest import ingest_exports
from classmill.plans.year_slices import read_year_partitions, overwrite_year_partitions
from classmill.runtime.scratch import scratch_path
from classmill.sources.headed_csv import infer_column_types, rejected_lines
from classmill.sources.schemas import ACCIDENT_TYPES
from classmill.sources.tables import read_table


def ingest_accident_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid records from the CSV exports into a typed table, and return it with each row's ``file_name``.

    Empty fields become null, strings are not trimmed, and duplicates are kept. Invalid records are quarantined.
    """
    return ingest_exports(
        spark,
        read_table(spark, data_dir, "accident_csv_lines"),
        scratch_path(spark, "ingest"),
    )


def accident_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which CSV lines fail to load and why, for the upstream data owners.

    Returns one row per rejected line: ``bad_shape`` for malformed quoting or a wrong field count, or ``bad_value``
    with the first field that cannot be cast to its type. Headers and empty lines are not reported.
    """
    rejects = rejected_lines(
        read_table(spark, data_dir, "accident_csv_lines"), ACCIDENT_TYPES
    )
    return rejects.select(
        "line_id", "file_name", "line_no", "reason", "bad_column", "bad_value"
    )


def infer_accident_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type, with per-type value counts, for comparison with the declared schema.

    Each field of a well-formed record is classified as empty, integer, decimal, boolean or text. A single text
    value makes the column ``string``; the counts show how closely it matches another type.
    """
    return infer_column_types(
        read_table(spark, data_dir, "accident_csv_lines"), len(ACCIDENT_TYPES)
    )


def write_year_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 2016 to 2021 accidents partitioned by start year, so each year can be read or rebuilt independently.

    Writes full records, then reads them back and returns a subset of the columns. Accidents without a valid start
    time in those years are dropped.
    """
    path = scratch_path(spark, "year-slices")
    overwrite_year_partitions(read_table(spark, data_dir, "accidents"), path)
    return read_year_partitions(spark, path).select(
        "accident_id", "start_year", "start_time", "severity", "airport_code"
    )


def merge_accident_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the update feed into the accident table, and return the current record for each accident.

    The latest update replaces the whole record, with no cleaning applied. ``outcome`` is ``kept``,
    ``updated`` or ``inserted``.
    """
    table = AccidentTable(
        read_table(spark, data_dir, "accidents"), scratch_path(spark, "accidents")
    )
    table.apply(read_table(spark, data_dir, "accident_updates"))
    return table.read()


def refresh_airport_month_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weather means used for imputation, then incrementally refresh those affected by the update feed.

    Returns one row per airport and calendar month in the merged accidents. Superseded record versions are excluded,
    and a mean is null if it has no observations.
    """
    means = AirportMonthMeans(
        read_table(spark, data_dir, "accidents"),
        scratch_path(spark, "airport-month-means"),
    )
    means.apply(read_table(spark, data_dir, "accident_updates"))
    return means.read()
