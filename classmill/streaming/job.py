"""Base class for streaming jobs: a checkpointed query with exactly-once micro-batch writes."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from classmill.runtime.session import (
    WIDE_ROW_SETTINGS,
    local_settings,
    session_defaults,
)

# State that is never evicted outgrows the heap, so use RocksDB unless the session configures another state store.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job with its output and checkpoint in one directory. Resumes from the checkpoint if one exists.

    On restart Spark replays the in-flight micro-batch, so ``store`` must be idempotent.
    """

    output_mode: ClassVar[str] = "append"
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``. If omitted, stop after the available files."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        defaults = (
            _STATE_SETTINGS
            | WIDE_ROW_SETTINGS
            | local_settings(self.spark)
            | self.settings
        )
        # A streaming query copies the session config when it starts.
        with session_defaults(self.spark, defaults):
            return (
                writer.option("checkpointLocation", f"{self.path}/checkpoint")
                .foreachBatch(self.store)
                .start()
            )

    def drain(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the output."""
        self.start(stream_df).awaitTermination()
        return self.read()


def drain_batch(batch_df: DataFrame) -> None:
    """Send an already written batch to the noop sink. Spark only commits streaming state if the batch is computed."""
    batch_df.write.format("noop").mode("append").save()
