"""Queries that replay recorded input through each streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.linear import Ridge
from shelfcast.plans.scoring import SalesModel
from shelfcast.queries.common import (
    ALL_ROWS_SQL,
    DISTINCT_REQUESTS_SQL,
    read_all_rows,
    build_deterministic_features,
    fit_ridge_model,
)
from shelfcast.queries.loading import CSV_SCAN_SQL
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.schema import PAIR_KEY, SALES
from shelfcast.sources.tables import read_table
from shelfcast.streaming.ingest import CsvIngest
from shelfcast.streaming.replay import replay_exports, replay_messages
from shelfcast.streaming.reports import DailyError, LinearRefit
from shelfcast.streaming.scoring import LatestPredictions, RequestScoring
from shelfcast.streaming.statistics import VisibilityStatistics

STREAM_CSV_INGEST_SQL = f"""
SELECT file_name, if(starts_with(file_name, 'train'), 'train', 'test') AS source,
       coalesce(loaded, 0) AS loaded_rows, data_lines - loaded_rows AS rejected_lines, sales_total
FROM (SELECT file_name, count(*) FILTER (line_text <> '' AND line_id > header_id) AS data_lines
      FROM (SELECT *, min(line_id) OVER (PARTITION BY file_name) AS header_id FROM csv_lines)
      GROUP BY file_name)
LEFT JOIN (SELECT file_name, count(*) AS loaded, sum(item_outlet_sales) AS sales_total
           FROM ({CSV_SCAN_SQL}) GROUP BY file_name) USING (file_name)
"""


def stream_csv_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the loaded row count, rejected line count and total sales per ingested CSV export."""
    job = CsvIngest(spark, new_scratch_path(spark, "ingest"))
    replay_exports(job, read_table(spark, sf_dir, "csv_lines"))
    return job.ledger()


def stream_score_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one prediction per valid request, using a saved ridge model."""
    model_path = new_scratch_path(spark, "model")
    fit_ridge_model(spark, sf_dir).save(model_path)
    job = RequestScoring(
        spark, new_scratch_path(spark, "answers"), SalesModel.load(spark, model_path)
    )
    replay_messages(job, read_table(spark, sf_dir, "score_requests"))
    return job.predictions.read()


def stream_latest_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the prediction for the latest valid request per item and outlet."""
    job = LatestPredictions(
        spark, new_scratch_path(spark, "latest"), fit_ridge_model(spark, sf_dir)
    )
    replay_messages(job, read_table(spark, sf_dir, "score_requests"))
    return job.predictions.read().select(*PAIR_KEY, "request_id", SALES)


STREAM_GROUP_STATISTICS_SQL = f"""
SELECT item_identifier, item_type, count(item_visibility) AS value_count,
       count(*) FILTER (item_visibility = 0) AS zero_count, avg(item_visibility) AS mean_visibility
FROM (({ALL_ROWS_SQL}) UNION ALL BY NAME ({DISTINCT_REQUESTS_SQL}))
WHERE item_identifier IS NOT NULL AND item_type IS NOT NULL
GROUP BY item_identifier, item_type
"""


def stream_group_statistics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return visibility counts and means per item and type, over train, test and request rows."""
    job = VisibilityStatistics(spark, new_scratch_path(spark, "visibility"))
    job.load_initial(read_all_rows(spark, sf_dir))
    replay_messages(job, read_table(spark, sf_dir, "score_requests"))
    return job.read()


def stream_daily_rmse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the RMSE of a fixed ridge model on reported sales, per day and outlet type."""
    job = DailyError(
        spark, new_scratch_path(spark, "daily-error"), fit_ridge_model(spark, sf_dir)
    )
    replay_messages(job, read_table(spark, sf_dir, "sales_reports"))
    return job.read()


def stream_ridge_refit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ridge coefficients after refitting on the training rows and all sales reports."""
    job = LinearRefit(spark, new_scratch_path(spark, "refit"), Ridge())
    job.load_initial(build_deterministic_features(spark, sf_dir))
    replay_messages(job, read_table(spark, sf_dir, "sales_reports"))
    return job.coefficients()
