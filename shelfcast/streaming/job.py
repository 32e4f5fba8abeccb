"""Base class and helpers for streaming jobs with exactly-once micro-batch processing.

Spark checkpoints a batch's offsets before running it and replays the same batch after an
interruption. Each job stores its results by batch ID, so replays are idempotent.
"""

import threading
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from shelfcast.runtime.scratch import is_local
from shelfcast.schema import to_ddl

# Approximate micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 2**38

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_start_lock = threading.Lock()


class StreamJob(ABC):
    """A file-source streaming job that stores its output and checkpoint in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch and write its results. Must be idempotent."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job. With no ``interval``, process the available input and stop."""
        reader = self.spark.readStream.option("maxBytesPerTrigger", MAX_BATCH_BYTES)
        stream_df = self.source(reader, input_dir)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            stream_df.writeStream.foreachBatch(self._process_once)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        # A query copies the session config on start, so the config can be restored immediately.
        with _start_lock:
            defaults = _get_state_store_defaults(self.spark)
            for name, value in defaults.items():
                self.spark.conf.set(name, value)
            try:
                return writer.start()
            finally:
                for name in defaults:
                    self.spark.conf.unset(name)

    def catch_up(self, input_dir: str) -> None:
        """Process all input that has arrived since the last run, then stop."""
        self.start(input_dir).awaitTermination()

    def _process_once(self, batch_df: DataFrame, batch_id: int) -> None:
        # Fully consume the batch once to commit its state; the job then reads from the cache.
        batch_df.persist().write.format("noop").mode("overwrite").save()
        try:
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset configs: off-heap RocksDB state and, locally, one store per core."""
    defaults = {_PROVIDER_SETTING: _ROCKSDB_PROVIDER}
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if not spark.conf.get(name, None)
    }


def read_message_stream(
    reader: DataStreamReader, input_dir: str, schema: Mapping[str, str]
) -> DataFrame:
    """Read a stream of Parquet files with an explicit schema."""
    return (
        reader.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(input_dir)
    )


def deduplicate_messages(stream_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate a stream by message ID.

    No watermark is set, because duplicates can arrive arbitrarily late and late messages must not
    be dropped. Seen IDs therefore stay in the state store indefinitely.
    """
    return stream_df.dropDuplicates([id_column])
