"""Single-pass profiling of every column in a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

# 2^14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with null and zero counts, min, max and approx. distinct count."""
    summaries = F.array(*map(_summarise_column, df.schema))
    return df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def _summarise_column(field: StructField) -> Column:
    value = F.col(field.name)
    zero_count = min_value = max_value = F.lit(None)
    if isinstance(field.dataType, NumericType):
        zero_count = F.count_if(value == 0)
        min_value = F.min(value)
        max_value = F.max(value)
    sketch = F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _SKETCH_BITS
    )
    return F.struct(
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        zero_count.cast("bigint").alias("zero_count"),
        min_value.cast("double").alias("min_value"),
        max_value.cast("double").alias("max_value"),
        F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
    )
