"""Z-score standardization using the population standard deviation."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A standard deviation this small relative to the mean is rounding error in a constant column.
_ROUNDING_TOLERANCE = 1e-11


class Scale(NamedTuple):
    """The mean and standard deviation used to standardize a column."""

    mean: float
    deviation: float

    @staticmethod
    def measure(column: str) -> Column:
        """Build the (mean, stddev, min, max) aggregate whose result ``from_measure`` expects."""
        return F.expr(
            "struct(avg({0}), stddev_pop({0}), min({0}), max({0}))".format(
                f"`{column}`"
            )
        )

    @classmethod
    def from_measure(cls, column: str, stats: Sequence[float | None]) -> "Scale":
        """Create a scale from column statistics. A constant column is only centred."""
        mean, stddev, low, high = stats
        if low == high:
            return cls(float(low or 0.0), 1.0)
        if not (math.isfinite(mean) and math.isfinite(stddev)):
            raise ValueError(
                f"{column} cannot be scaled: its mean or deviation is not finite"
            )
        return cls(mean, stddev if stddev > _ROUNDING_TOLERANCE * abs(mean) else 1.0)

    def apply(self, column: Column) -> Column:
        """Return the z-score of each value, preserving nulls."""
        return (column - self.mean) / self.deviation


def standard_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace columns with their z-scores, computing all statistics in one pass."""
    stats = df.agg(*map(Scale.measure, columns)).first()
    scales = dict(zip(columns, map(Scale.from_measure, columns, stats)))
    return df.withColumns(
        {name: scale.apply(F.col(name)) for name, scale in scales.items()}
    )
