"""Streaming file sources."""

import posixpath
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from classmill.sources.lines import with_file_position

# Cap the micro-batch size so that a failure while processing a backlog loses at most this much work.
MAX_BYTES_PER_BATCH = 64 * 1024**3

_DEDUP_SALT_BUCKETS = 256


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet file at ``path``, or all existing and new files if ``path`` is a directory."""
    return (
        _stream_reader(spark, max_bytes).schema(schema).parquet(_to_glob_pattern(path))
    )


def read_text_stream(
    spark: SparkSession, path: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream lines from the text files in a directory, with the file positions that ``number_lines`` needs."""
    return with_file_position(_stream_reader(spark, max_bytes).text(path))


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream from ``read_parquet_stream`` by ``key``, however late the duplicates arrive.

    No watermark is used, so the state retains every key. Streaming deduplication does no partial aggregation before
    the shuffle. To keep a hot key from overloading one task, a first pass deduplicates on the key plus a salt
    derived from each row's file path and row index.
    """
    position_hash = F.xxhash64("_metadata.file_path", "_metadata.row_index")
    salted_df = stream_df.withColumn(
        "_salt", F.pmod(position_hash, F.lit(_DEDUP_SALT_BUCKETS))
    )
    return salted_df.dropDuplicates([key, "_salt"]).drop("_salt").dropDuplicates([key])


def _stream_reader(spark: SparkSession, max_bytes: int) -> DataStreamReader:
    # By default, Spark silently skips files with a timestamp over a week older than the newest file it has seen.
    return spark.readStream.options(maxBytesPerTrigger=max_bytes, maxFileAge="36500d")


def _to_glob_pattern(path: str) -> str:
    """Return a glob matching exactly ``path``. The file source only accepts a single file when given as a glob."""
    parent_dir, name = posixpath.split(
        re.sub(r"([\\*?\[\]{},])", r"\\\1", path.rstrip("/"))
    )
    return posixpath.join(parent_dir, f"{{{name}}}")
