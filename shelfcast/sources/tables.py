"""Readers for the Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table at ``<folder>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the labelled training rows and the test rows to score."""
    return read_table(spark, folder, "train_rows"), read_table(
        spark, folder, "test_rows"
    )


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Read and deduplicate the scoring requests. Redelivered requests are exact duplicates."""
    return read_table(spark, folder, "score_requests").distinct()
