"""Streaming jobs that score requests with a fixed model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.operators.latest import latest_per_key
from shelfcast.plans.scoring import SalesModel
from shelfcast.plans.validation import REASON
from shelfcast.schema import PAIR_KEY, REQUEST_SCHEMA, SALES, to_ddl
from shelfcast.sources.batch_tables import AppendTable, KeyedTable
from shelfcast.streaming.job import StreamJob, deduplicate_messages, read_message_stream

_PREDICTION_SCHEMA = {
    "request_id": "bigint",
    **dict.fromkeys(PAIR_KEY, "string"),
    SALES: "double",
}
_TIMESTAMPED_PREDICTION_SCHEMA = {
    **_PREDICTION_SCHEMA,
    "requested_at": REQUEST_SCHEMA["requested_at"],
}


class RequestScoring(StreamJob):
    """Writes exactly one prediction or quarantine record per request, however late it arrives."""

    def __init__(self, spark: SparkSession, folder: str, model: SalesModel):
        super().__init__(spark, folder)
        self.model = model
        self._columns = REQUEST_SCHEMA | model.preparation.extra_types
        self.predictions = AppendTable(
            spark, f"{folder}/predictions", to_ddl(_PREDICTION_SCHEMA)
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", to_ddl(self._columns | {REASON: "string"})
        )

    def source(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return deduplicate_messages(
            read_message_stream(reader, input_path, self._columns), "request_id"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        forecast = self.model.forecast(batch_df.withColumn("as_sent", F.struct("*")))
        raw_request = F.when(F.isnotnull(REASON), F.col("as_sent")).alias("as_sent")
        scored_df = forecast.select(*_PREDICTION_SCHEMA, REASON, raw_request).persist()
        try:
            self.predictions.append(
                scored_df.where(F.isnull(REASON)).select(*_PREDICTION_SCHEMA), batch_id
            )
            self.quarantine.append(
                scored_df.dropna(subset=REASON).select("as_sent.*", REASON), batch_id
            )
        finally:
            scored_df.unpersist()


class LatestPredictions(StreamJob):
    """Upserts the prediction for the latest valid request of each item-outlet pair.

    The table stores each prediction's request timestamp, so the stream is stateless: duplicates
    and older requests are discarded during the merge.
    """

    def __init__(self, spark: SparkSession, folder: str, model: SalesModel):
        super().__init__(spark, folder)
        self.model = model
        keep_latest = partial(
            latest_per_key, keys=PAIR_KEY, order_by=["requested_at", "request_id"]
        )
        self.predictions = KeyedTable(
            spark,
            f"{folder}/predictions",
            to_ddl(_TIMESTAMPED_PREDICTION_SCHEMA),
            PAIR_KEY,
            keep_latest,
        )

    def source(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        schema = REQUEST_SCHEMA | self.model.preparation.extra_types
        return read_message_stream(reader, input_path, schema).dropna(
            subset=list(PAIR_KEY)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions = self.model.forecast(batch_df).where(F.isnull(REASON))
        self.predictions.append(
            predictions.select(*_TIMESTAMPED_PREDICTION_SCHEMA), batch_id
        )
