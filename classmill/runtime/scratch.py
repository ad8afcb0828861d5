"""Store intermediate results in the cluster's shared directory so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from classmill.runtime import files
from classmill.runtime.session import is_local, session_defaults

SHARED_DIR_SETTING = "spark.checkpoint.dir"

_PROCESS_SCRATCH_DIR = f"classmill-{uuid.uuid4().hex}"
# A table's shuffle files are not reused after it is written, so Spark can delete them immediately.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured by ``spark.checkpoint.dir``.

    Without a checkpoint directory, a local session uses a temporary one that is deleted on exit; a cluster raises.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or checkpoint_dir
    if shared_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="classmill-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's subdirectory of the shared directory."""
    return f"{get_shared_dir(spark)}/{_PROCESS_SCRATCH_DIR}/{prefix}-{uuid.uuid4().hex}"


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directory. Call only when its results are no longer needed."""
    file_system, scratch_dir = files.resolve_path(
        spark, f"{get_shared_dir(spark)}/{_PROCESS_SCRATCH_DIR}"
    )
    file_system.delete(scratch_dir, True)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, so that every later read sees the same rows."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write to Parquet for compression and column pruning."""
    spark = df.sparkSession
    path = scratch_path(spark, "table")
    with session_defaults(spark, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
