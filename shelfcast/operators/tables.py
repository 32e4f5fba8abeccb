"""Helpers for validating, unioning and splitting DataFrames."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import finite
from shelfcast.runtime.scratch import quoted
from shelfcast.schema import SOURCE, TEST, TRAIN

_WIDENABLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"tinyint", "smallint", "int", "bigint", "float", "decimal"},
}


def require_columns(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select and cast the columns in ``schema``, raising if one is missing or has the wrong type.

    Names are matched case-insensitively, and narrower numeric types are widened.
    """
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    for name, dtype in schema.items():
        if name.lower() not in actual_types:
            raise ValueError(f"{table_name} has no column {name}")
        if actual_types[name.lower()].split("(")[0] not in {
            dtype,
            *_WIDENABLE_TYPES.get(dtype, ()),
        }:
            raise TypeError(
                f"column {name} of {table_name} is {actual_types[name.lower()]}, not {dtype}"
            )
    return df.selectExpr(
        *(f"{dtype}({quoted(c)}) AS {quoted(c)}" for c, dtype in schema.items())
    )


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("double", "float")]
    return df.withColumns({name: finite(F.col(quoted(name))) for name in float_cols})


def tag_source(df: DataFrame, tag: str, blank: str | None = None) -> DataFrame:
    """Tag every row with its source, and set column ``blank`` to null even if it has values."""
    tagged = df.select(F.lit(tag).alias(SOURCE), "*")
    return (
        tagged
        if blank is None
        else tagged.withColumn(blank, F.lit(None).cast("double"))
    )


def union_sources(
    train_df: DataFrame, test_df: DataFrame, target_col: str
) -> DataFrame:
    """Union training and test rows by column name. The target is always null for test rows."""
    tagged_test_df = tag_source(test_df, TEST, blank=target_col)
    return tag_source(train_df, TRAIN).unionByName(
        tagged_test_df, allowMissingColumns=True
    )


def split_by_source(
    df: DataFrame, target_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Undo ``union_sources``: return the training rows, and the test rows without target columns."""
    train_df = df.where(F.col(SOURCE) == TRAIN).drop(SOURCE)
    return train_df, df.where(F.col(SOURCE) == TEST).drop(SOURCE, *target_cols)


def any_match(df: DataFrame, predicate: Column) -> bool:
    """Return whether any row satisfies the predicate. The scan stops at the first match."""
    return not df.where(predicate).isEmpty()


def list_row_defects(
    df: DataFrame, defects: Mapping[str, Column], output_col: str = "defect"
) -> DataFrame:
    """Explode each row into one row per matching defect condition, labelled with its name."""
    defect_names = F.array(
        *(F.when(condition, name) for name, condition in defects.items())
    )
    return df.withColumn(output_col, F.explode(defect_names)).where(
        F.col(output_col).isNotNull()
    )


def projection_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing columns to be evaluated here rather than inlined downstream.

    Otherwise Spark copies expressions into every pushed-down filter and compiles a long chain of
    projections into one method. The JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return df.select(F.inline(F.array(F.struct("*"))))


def table_fingerprint(df: DataFrame) -> str:
    """Compute a checksum of a table's content that ignores row order and partitioning."""
    names = map(quoted, sorted(df.columns))
    hash_inputs = [expr for name in names for expr in (F.isnull(name), F.col(name))]
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*hash_inputs).cast("decimal(38,0)"))
    ).first()
    return f"{row_count}:{hash_sum}"


def create_local_df(
    spark: SparkSession, records: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from records via Arrow, so reading it needs no Python worker."""
    names = StructType.fromDDL(schema).names
    columns = {name: [record[name] for record in records] for name in names}
    return spark.createDataFrame(pa.table(columns), schema)
