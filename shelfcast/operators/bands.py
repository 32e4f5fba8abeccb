"""Summary reports over numeric values binned into labelled bands."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import finite, fixed_bins


class Bands(NamedTuple):
    """A column to bin, its ascending bin edges, and a label for each ``(low, high]`` band."""

    value: Column
    edges: Sequence[float]
    labels: Sequence[str]


def summarise_by_bands(
    df: DataFrame,
    bands: Mapping[str, Bands],
    measure_col: str,
    default_label: str = "none",
) -> DataFrame:
    """Compute ``row_count`` and the ``total`` and ``mean`` of a column per combination of bands.

    Null, non-finite and out-of-range values get ``default_label``, so every row is counted.
    """
    labels = [
        F.coalesce(
            fixed_bins(finite(value.cast("double")), *bins), F.lit(default_label)
        ).alias(name)
        for name, (value, *bins) in bands.items()
    ]
    values = finite(F.col(measure_col))
    return df.groupBy(*labels).agg(
        F.count("*").alias("row_count"),
        F.sum(values).alias("total"),
        F.avg(values).alias("mean"),
    )
