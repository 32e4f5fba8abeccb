"""Tests that results are unchanged when shuffle outputs and cached blocks are lost mid-query."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.llm import queries


def inject_output_loss_on_write(spark, monkeypatch):
    """Drop all shuffle outputs and cached blocks when each Parquet write starts its second job."""
    context = spark.sparkContext._jsc
    original_write = DataFrameWriter.parquet
    affected_paths = []
    scheduler = context.sc().dagScheduler()
    env = context.sc().env()

    def write_with_loss(writer, path, **options):
        trigger_job_count = scheduler.numTotalJobs() + 2
        with ThreadPoolExecutor(1) as pool:
            write_future = pool.submit(original_write, writer, path, **options)
            while wait([write_future], timeout=0.002).not_done:
                if scheduler.numTotalJobs() >= trigger_job_count:
                    env.mapOutputTracker().removeOutputsOnExecutor(env.executorId())
                    for rdd_id in list(context.getPersistentRDDs()):
                        env.blockManager().master().removeRdd(rdd_id, True)
                    affected_paths.append(path)
                    break
            write_future.result()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_loss)
    return affected_paths


@pytest.mark.parametrize(
    "query",
    [
        queries.simhash_classes,
        queries.substring_dedup,
        queries.source_mix,
        queries.token_shards,
    ],
)
def test_results_are_unchanged_after_shuffle_loss(
    spark, small_tables, monkeypatch, query
):
    baseline = Counter(query(spark, small_tables).collect())
    affected_paths = inject_output_loss_on_write(spark, monkeypatch)
    assert Counter(query(spark, small_tables).collect()) == baseline
    assert affected_paths and baseline
