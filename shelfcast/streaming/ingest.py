"""Streaming ingestion of CSV exports into the training and scoring tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import SALES, SOURCE, TEST, TRAIN, to_ddl
from shelfcast.sources.batch_tables import AppendTable
from shelfcast.sources.csv_lines import FILE_NAME, CsvFiles, read_lines
from shelfcast.sources.csv_scan import REJECTED_COLUMNS, ROW_COLUMNS, parse_files
from shelfcast.streaming.job import StreamJob

_EXPORT_SCHEMA = f"{FILE_NAME} string, {SOURCE} string"


class CsvIngest(StreamJob):
    """Ingests each new file once, using its own header. Files must arrive by atomic rename."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.training = AppendTable(spark, f"{folder}/training", to_ddl(ROW_COLUMNS))
        self.scoring = AppendTable(spark, f"{folder}/scoring", to_ddl(ROW_COLUMNS))
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", to_ddl(REJECTED_COLUMNS)
        )
        self.exports = AppendTable(spark, f"{folder}/exports", _EXPORT_SCHEMA)
        self._inbox: str | None = None

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        self._inbox = input_dir
        return read_lines(reader, input_dir)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scan = parse_files(CsvFiles.of_batch(batch_df, self._inbox))
        appends = [
            (self.training, scan.rows.where(F.col(SOURCE) == TRAIN)),
            (self.scoring, scan.rows.where(F.col(SOURCE) == TEST)),
            (self.quarantine, scan.rejected),
            (self.exports, scan.exports),
        ]
        run_in_parallel(
            self.spark, [partial(table.append, df, batch_id) for table, df in appends]
        )

    def ledger(self) -> DataFrame:
        """Return the loaded row count, quarantined line count and total sales per export."""
        loaded_df = self.training.read().union(self.scoring.read())
        combined_df = self.exports.read()
        for status_df in (
            loaded_df.selectExpr(FILE_NAME, SALES, "true AS loaded"),
            self.quarantine.read().selectExpr(FILE_NAME, "true AS rejected"),
        ):
            combined_df = combined_df.unionByName(status_df, allowMissingColumns=True)
        return combined_df.groupBy(FILE_NAME).agg(
            F.when(F.bool_or(F.col(SOURCE) == TRAIN), TRAIN)
            .otherwise(TEST)
            .alias(SOURCE),
            F.count("loaded").alias("loaded_rows"),
            F.count("rejected").alias("rejected_lines"),
            F.sum(SALES).alias("sales_total"),
        )
