"""Holdout splits and cross-validation folds.

Each split is defined by a few boundaries and returned as a column expression, so rows are never
sorted, numbered or shuffled, and a row's assignment does not depend on the table's physical layout.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.draws import SEED, shuffle_key, uniform
from shelfcast.functions.numeric import count_edges_below
from shelfcast.operators.ranks import integers_at_ranks, integers_at_ranks_within

FIT = "fit"
VALIDATION = "validation"


def holdout_split(
    df: DataFrame, id_col: str, fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Assign exactly ``fraction`` of the rows, rounded up, to 'validation' and the rest to 'fit'."""
    ratio = Fraction(_validate_fraction(fraction)).limit_denominator(10_000)
    sort_key = shuffle_key(id_col, seed)
    edges = integers_at_ranks(
        df, sort_key, lambda row_count: [math.ceil(row_count * ratio) - 1]
    )
    return _split_name(count_edges_below(sort_key, edges) == 0)


def keyed_holdout_split(
    keys: Sequence[str], fraction: float = 0.2, seed: int = SEED
) -> Column:
    """Assign about ``fraction`` of the keys to 'validation', each independently of other rows."""
    return _split_name(uniform(keys, "holdout", seed) < _validate_fraction(fraction))


def contiguous_folds(df: DataFrame, id_col: str, num_folds: int = 5) -> Column:
    """Assign rows to contiguous folds in ID order; the first folds take the remainder."""
    return contiguous_folds_within(df, id_col, [F.lit(True)], num_folds)[0]


def contiguous_folds_within(
    df: DataFrame, id_col: str, subsets: Sequence[Column], num_folds: int = 5
) -> list[Column]:
    """Compute ``contiguous_folds`` for each subset of rows, sharing all passes between subsets."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, not {num_folds}")

    def get_fold_end_ranks(row_count: int) -> list[int]:
        fold_size, remainder = divmod(row_count, num_folds)
        return [
            fold * fold_size + min(fold, remainder) - 1 for fold in range(1, num_folds)
        ]

    edges_by_subset = integers_at_ranks_within(
        df, F.col(id_col), get_fold_end_ranks, subsets
    )
    return [count_edges_below(F.col(id_col), edges) for edges in edges_by_subset]


def _split_name(is_validation: Column) -> Column:
    return F.when(is_validation, VALIDATION).otherwise(FIT)


def _validate_fraction(fraction: float) -> float:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the validation fraction must lie between 0 and 1, not {fraction}"
        )
    return fraction
