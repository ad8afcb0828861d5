"""Read and write Parquet tables in a data directory, each a file or directory named ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.runtime import files
from classmill.runtime.session import session_defaults

QUARANTINE = "quarantine"

# Concurrent writers let a task keep both output files open, which avoids a sort on the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that a missing column is an error rather than a column of nulls."""
    return spark.read.parquet(table_path(data_dir, name))


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_quarantine(
    df: DataFrame, output_dir: str, name: str, is_rejected: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the new tables ``name`` and ``quarantine`` under ``output_dir`` in one pass, and return both."""
    spark = df.sparkSession
    tables = (name, QUARANTINE)
    with session_defaults(spark, _CONCURRENT_WRITER_SETTINGS), files.drafting(
        spark, output_dir
    ) as staging_dir:
        routed_df = df.withColumn(
            "destination", F.when(is_rejected, QUARANTINE).otherwise(name)
        )
        routed_df.write.partitionBy("destination").parquet(staging_dir)
        for table in tables:
            partition_path = f"{staging_dir}/destination={table}"
            if not files.exists(spark, partition_path):
                df.limit(0).write.parquet(partition_path)
            files.move(spark, partition_path, f"{output_dir}/{table}")
    return tuple(
        spark.read.schema(df.schema).parquet(f"{output_dir}/{table}")
        for table in tables
    )
