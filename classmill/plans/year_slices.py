"""Accident storage partitioned by year, so each year can be read or overwritten independently."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.times import parse_timestamp
from classmill.plans.accident_features import COVERED_YEARS
from classmill.runtime import files
from classmill.sources.schemas import ACCIDENT_COLUMNS, ACCIDENT_SCHEMA


def overwrite_year_partitions(
    accidents: DataFrame, path: str, years: Sequence[int] = COVERED_YEARS
) -> None:
    """Overwrite only the partitions for the given years, in a single pass and without a shuffle.

    Accidents without a valid start time are dropped. Each partition is published only once fully written, so
    readers of ``start_year=Y`` or of ``path`` see only the current rows.
    """
    spark = accidents.sparkSession
    start_time = F.col("start_time")
    # Valid timestamps start with the year. Unlike a filter on the parsed year, this string range is pushed down.
    in_year_range = (start_time >= f"{min(years):04}") & (
        start_time < f"{max(years):04}~"
    )
    with_year_df = accidents.where(in_year_range).withColumn(
        "start_year", F.year(parse_timestamp(start_time))
    )
    with files.replacing(spark, path) as staging_dir:
        with_year_df.where(F.col("start_year").isin(*years)).write.partitionBy(
            "start_year"
        ).parquet(staging_dir)
        for year in years:
            files.make_folder(spark, f"{staging_dir}/start_year={year}")


def read_year_partitions(
    spark: SparkSession, path: str, years: Sequence[int] = COVERED_YEARS
) -> DataFrame:
    """Read the accidents for the given years, including the ``start_year`` partition column."""
    partition_paths = [f"{path}/start_year={year}" for year in sorted(set(years))]
    reader = spark.read.schema(f"{ACCIDENT_SCHEMA}, start_year int").option(
        "basePath", path
    )
    return reader.parquet(*partition_paths).select(*ACCIDENT_COLUMNS, "start_year")
