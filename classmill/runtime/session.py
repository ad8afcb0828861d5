"""Spark session configuration. Library functions accept any session and leave its settings unchanged."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen can exceed with dozens of columns.
# With this limit Spark falls back to smaller methods, and such stages run two to three times as fast.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


def build_session(app_name: str = "classmill") -> SparkSession:
    """Build the CLI session. Master, memory and cluster shuffle partitions come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def local_settings(spark: SparkSession) -> dict[str, str]:
    """Return local-only settings: one shuffle partition per core, since the default 200 are mostly overhead."""
    return (
        {SHUFFLE_PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that are not explicitly set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
