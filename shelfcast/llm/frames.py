"""DataFrame utilities shared by several operators."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.lookup import materialize_for_join
from shelfcast.runtime.scratch import quoted, new_scratch_path, stored
from shelfcast.runtime.session import ship_package

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_text(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return documents.select(F.col("doc_id").cast("long"), text, *extra_cols)


def deduplicate_documents(documents: DataFrame, prefer: str = "text") -> DataFrame:
    """Keep the row with the greatest ``prefer`` value for each non-null ``doc_id``.

    The ids are checked first to avoid shuffling full rows when there are no duplicates.
    """
    df = documents.where(F.col("doc_id").isNotNull())
    if df.groupBy("doc_id").count().where("count > 1").count() == 0:
        return df
    row = F.struct(*map(quoted, df.columns))
    window = Window.partitionBy("doc_id").orderBy(
        F.desc(prefer), F.xxhash64(F.to_json(row))
    )
    ranked = df.select(row.alias("row"), F.row_number().over(window).alias("rank"))
    return ranked.where("rank = 1").select("row.*")


def without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` with ``rejected`` on ``doc_id``, leaving other rows unchanged."""
    ids = materialize_for_join(rejected.select("doc_id").distinct(), "rejected")
    return documents.join(ids, documents["doc_id"] == ids["doc_id"], "left_anti")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors, then apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total size of the ``text`` column in UTF-8 bytes."""
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def task_count(df: DataFrame, total_size: int, per_task: int) -> int:
    """Return the number of tasks needed to cap each at ``per_task`` and use every core."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_size / per_task),
    )


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files when each query finishes instead of waiting for garbage collection."""
    return _temporary_conf(spark, _SHUFFLE_CLEANUP_CONF, "true")


def limit_arrow_batch_bytes(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Limit the Arrow batches sent to Python workers to ``max_bytes``, plus one row.

    Each batch has several off-heap copies that Spark cannot spill: in Arrow vectors, in the JVM's
    send buffer and in the worker. The limit applies only to queries executed inside the context.
    """
    return _temporary_conf(spark, _ARROW_BATCH_BYTES_CONF, str(max_bytes))


def materialize_large_rows(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like ``stored``, tuned for rows of about a megabyte or more.

    By default Parquet only checks the page size after 100 rows, and its codecs retain off-heap
    buffers as large as the largest page they have processed.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    write_options = {
        f"parquet.page.size.row.check.{bound}": 1 for bound in ("min", "max")
    }
    df.write.options(**write_options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``, treating null join keys as equal."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition).drop(
        *aliases.values()
    )


def running_total(
    df: DataFrame,
    value: Column | str,
    order_by: Sequence[str],
    output_col: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the sum of ``value`` over preceding rows in each ``group_by`` group.

    To avoid processing a whole group in one task, rows are range-partitioned on ``order_by``, which
    must have no ties, and only one subtotal per range is accumulated across ranges. The boundaries
    are sampled, so the partitioning is materialized to keep it stable across task retries.
    """

    def sum_preceding(
        col: Column | str, group_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*group_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(col).over(window), F.lit(0))

    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = stored(partitioned, "ranges")
    keys = [*group_by, "_range"]
    subtotals = partitioned.groupBy(*keys).agg(F.sum(value).alias("_subtotal"))
    offsets = subtotals.select(
        *keys, sum_preceding("_subtotal", group_by, ["_range"]).alias("_base")
    )
    joined = null_safe_join(
        partitioned.withColumn(output_col, sum_preceding(value, keys, order_by)),
        offsets,
        keys,
    )
    return joined.withColumn(output_col, F.col(output_col) + F.col("_base")).drop(
        "_range", "_base"
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
