"""Group-relative features. Rows with a null group key match no group and get null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import min_max_scale, safe_divide
from shelfcast.operators.lookup import Lookup


def group_mean(
    df: DataFrame, column: str, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the mean of the group's non-null values."""
    return Lookup.aggregate(df, group_by, F.avg(column).alias(output_col)).attach(df)


def ratio_to_group_mean(
    df: DataFrame,
    column: str,
    group_by: Sequence[str],
    output_col: str,
    mean_col: str = "group_mean",
    default: float | None = None,
) -> DataFrame:
    """Add the group mean and each value's ratio to it, using ``default`` for undefined ratios."""
    with_mean = group_mean(df, column, group_by, mean_col)
    return with_mean.withColumn(
        output_col, safe_divide(F.col(column), F.col(mean_col), default)
    )


def group_minmax(
    df: DataFrame, column: str, group_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the value min-max scaled to [0, 1] per group; 0 with fewer than two distinct values."""
    bounds = F.struct(F.min(column).alias("low"), F.max(column).alias("high"))
    with_range = Lookup.aggregate(df, group_by, bounds.alias("_range")).attach(df)
    scaled = min_max_scale(F.col(column), F.col("_range.low"), F.col("_range.high"))
    return with_range.withColumn(
        output_col, F.when(F.isnotnull("_range"), scaled)
    ).drop("_range")
