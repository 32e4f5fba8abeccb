"""Numeric column expressions. Invalid data never raises an error; undefined results are null."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def finite(column: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, column)


def fill_non_finite(column: Column, value: float) -> Column:
    """Replace null, NaN and infinite values with ``value``."""
    return F.coalesce(finite(column), F.lit(value))


def years_since(column: Column, as_of: int) -> Column:
    """Return the number of years from the year in ``column`` to the reference year ``as_of``."""
    return F.try_subtract(F.lit(as_of), column)


def count_edges_below(column: Column, edges: Sequence[float]) -> Column:
    """Count the sorted edges strictly below the value, giving its right-closed bin index."""
    if not edges:
        return F.when(column.isNotNull(), 0)
    count = F.when(column > edges[-1], len(edges))
    for index, edge in enumerate(edges):
        count = count.when(column <= edge, index)
    return count


def fixed_bins(
    column: Column, edges: Sequence[float], labels: Sequence[str] | None = None
) -> Column:
    """Return the index or label of the value's ``(low, high]`` bin, or null if no bin matches."""
    if len(edges) < 2 or not all(low < high for low, high in pairwise(edges)):
        raise ValueError(f"bands need at least two rising edges, not {list(edges)}")
    if labels is not None and len(labels) != len(edges) - 1:
        raise ValueError(
            f"{len(edges)} edges need {len(edges) - 1} labels, not {len(labels)}"
        )
    bin_index = F.when(
        (column > edges[0]) & (column <= edges[-1]),
        count_edges_below(column, edges[1:-1]),
    )
    return bin_index if labels is None else F.get(F.lit(list(labels)), bin_index)


def log_transform(column: Column, condition: Column | None = None) -> Column:
    """Return ln(1 + x), or null if x <= -1 or the optional ``condition`` is not met."""
    return F.log1p(column) if condition is None else F.when(condition, F.log1p(column))


def inverse_log(column: Column) -> Column:
    """Return e^x - 1, the inverse of ``log_transform``."""
    return F.expm1(column)


def clip_lower(column: Column, lower_bound: float = 0.0) -> Column:
    """Clip values to a minimum of ``lower_bound``. Unlike ``greatest``, this preserves nulls."""
    return F.when(column < lower_bound, lower_bound).otherwise(column)


def interaction(left: Column, right: Column) -> Column:
    """Return the product of two features."""
    return F.try_multiply(left, right)


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Divide two columns, replacing undefined or non-finite results with ``default`` if given."""
    quotient = F.try_divide(numerator, denominator)
    return quotient if default is None else fill_non_finite(quotient, default)


def smoothed_ratio(
    numerator: Column, denominator: Column, smoothing: float = 0.001
) -> Column:
    """Divide two columns, adding ``smoothing`` to the denominator to offset it from zero."""
    return safe_divide(numerator, denominator + smoothing)


def min_max_scale(column: Column, low: Column, high: Column) -> Column:
    """Scale values so ``low`` maps to 0 and ``high`` to 1. Return 0 unless ``high > low``."""
    return F.when(high > low, safe_divide(column - low, high - low)).otherwise(0.0)
