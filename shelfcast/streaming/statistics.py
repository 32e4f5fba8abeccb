"""Streaming job that maintains mean visibility per item, the lookup used to impute zeros."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.numeric import finite, safe_divide
from shelfcast.schema import REQUEST_SCHEMA
from shelfcast.sources.batch_tables import create_running_sum_table
from shelfcast.streaming.job import StreamJob, deduplicate_messages, read_message_stream

_KEYS = {"item_identifier": "string", "item_type": "string"}
_SUMS = {"value_count": "bigint", "zero_count": "bigint", "visibility_sum": "double"}


class VisibilityStatistics(StreamJob):
    """Maintains counts and sums per item and type over initial data and deduplicated requests."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._sums = create_running_sum_table(spark, f"{folder}/sums", _KEYS, _SUMS)

    def load_initial(self, df: DataFrame) -> None:
        """Seed the statistics with historical data. No-op once the stream has started."""
        self._sums.append(_to_visibility_increments(df), 0)

    def source(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        requests = read_message_stream(reader, input_path, REQUEST_SCHEMA).select(
            "request_id", *_KEYS, "item_visibility"
        )
        return deduplicate_messages(requests, "request_id")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._sums.append(_to_visibility_increments(batch_df), batch_id + 1)

    def read(self) -> DataFrame:
        """Return the current statistics. The mean includes zeros and is null if no values exist."""
        mean = safe_divide(F.col("visibility_sum"), F.col("value_count"))
        return (
            self._sums.read().withColumn("mean_visibility", mean).drop("visibility_sum")
        )


def _to_visibility_increments(df: DataFrame) -> DataFrame:
    visibility = finite(F.col("item_visibility"))
    return df.dropna(subset=list(_KEYS)).select(
        *_KEYS,
        visibility.isNotNull().cast("bigint").alias("value_count"),
        visibility.eqNullSafe(0).cast("bigint").alias("zero_count"),
        visibility.alias("visibility_sum"),
    )
