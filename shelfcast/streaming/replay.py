"""Replay recorded input through a streaming job, as in a backfill.

The data reaches the input directory in several deliveries. The job starts after each one and stops
once it has caught up, so it resumes from its checkpoint as it would in production.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.operators.ranks import with_position
from shelfcast.runtime import files
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.sources.csv_archive import restore_exports
from shelfcast.sources.csv_lines import FILE_NAME
from shelfcast.streaming.job import StreamJob


def replay_messages(
    job: StreamJob, messages_df: DataFrame, num_deliveries: int = 2
) -> None:
    """Replay messages in round-robin deliveries to simulate late arrivals and redelivery."""
    folder = new_scratch_path(job.spark, "replay")
    timestamp_casts = {
        name: F.col(name).cast("timestamp_ntz")
        for name, dtype in messages_df.dtypes
        if dtype == "timestamp"
    }
    delivery_expr = F.monotonically_increasing_id() % num_deliveries
    assigned_df = messages_df.withColumns(
        {**timestamp_casts, "delivery": delivery_expr}
    )
    assigned_df.write.partitionBy("delivery").parquet(f"{folder}/pending")
    for delivery_id in range(num_deliveries):
        delivery_path = f"{folder}/pending/delivery={delivery_id}"
        if files.exists(job.spark, delivery_path):
            files.move(job.spark, delivery_path, f"{folder}/inbox/{delivery_id}")
            job.catch_up(f"{folder}/inbox")


def replay_exports(
    job: StreamJob, archive_df: DataFrame, num_deliveries: int = 2
) -> None:
    """Replay archived CSV exports in round-robin deliveries, without splitting any export."""
    input_dir = new_scratch_path(job.spark, "inbox")
    exports_df = archive_df.groupBy(FILE_NAME).agg(F.count("*").alias(GROUP_ROWS))
    indexed_df = Lookup.of(
        with_position(exports_df, [FILE_NAME], "turn"), [FILE_NAME]
    ).attach(archive_df)
    for delivery_id in range(num_deliveries):
        restore_exports(
            indexed_df.where(F.col("turn") % num_deliveries == delivery_id), input_dir
        )
        job.catch_up(input_dir)
