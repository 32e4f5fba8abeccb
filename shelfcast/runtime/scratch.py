"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfcast.runtime import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
GATHERED_ROWS = 250_000

_checkpoint_dir_lock = threading.Lock()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.split("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir and (
            not configured_dir
            or current_dir.startswith(files.qualify_path(spark, configured_dir))
        ):
            return current_dir
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shelfcast-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, prefix: str, *partition_by: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, so later scans can be pruned."""
    return materialize_at(df, new_scratch_path(df.sparkSession, prefix), *partition_by)


def materialize_at(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``path``, which must not exist yet, and read it back."""
    spark = df.sparkSession
    # Computed doubles rarely repeat, so dictionary encoding them is wasted work.
    write_options = {
        f"parquet.enable.dictionary#{c}": False
        for c, dtype in df.dtypes
        if dtype == "double"
    }
    df.write.options(**write_options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*map(quoted, df.columns))


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats dots and other special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has too few partitions for all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def to_single_partition_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small materialized summary to one partition to avoid downstream shuffles."""
    return df.coalesce(1) if row_count <= GATHERED_ROWS else df
