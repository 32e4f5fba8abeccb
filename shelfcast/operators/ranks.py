"""Global row positions and order statistics without a single-partition sort."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import nested_literal
from shelfcast.runtime.scratch import to_single_partition_if_small, materialize, stored

# Each radix selection pass splits a value range into about 2^10 buckets.
_RADIX_BITS = 10


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    weight_col: str | None = None,
) -> DataFrame:
    """Add each row's zero-based position, or the sum of ``weight_col`` over the preceding rows.

    Rows are range-partitioned on ``order_by``, and only one total per partition is collected.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_part", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    weight = F.lit(1) if weight_col is None else F.col(weight_col)
    totals = dict(partitioned.groupBy("_part").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    window = Window.partitionBy("_part").orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offset = nested_literal(list(offsets), "array<bigint>")[F.col("_part")]
    return partitioned.withColumn(
        output_col, offset + F.sum(weight).over(running_window) - weight
    ).drop("_part")


class _Search(NamedTuple):
    """Radix selection state: the target is at ``rank`` among a subset's values in [low, high]."""

    subset: int
    rank: int
    low: int
    high: int

    def narrowed(self, buckets: Sequence[tuple[int, int, int, int]]) -> "_Search":
        rank = self.rank
        for subset, low, high, row_count in buckets:
            if subset == self.subset and self.low <= low <= self.high:
                if rank < row_count:
                    return _Search(subset, rank, low, high)
                rank -= row_count
        raise IndexError(f"no value has rank {self.rank}")


def integers_at_ranks(
    df: DataFrame, value: Column, ranks_fn: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return the integers at the given ranks in sort order, or an empty list if there are no values.

    ``ranks_fn`` maps the number of non-null values to zero-based ranks.
    """
    return integers_at_ranks_within(df, value, ranks_fn, [F.lit(True)])[0]


def integers_at_ranks_within(
    df: DataFrame,
    value: Column,
    ranks_fn: Callable[[int], Sequence[int]],
    subsets: Sequence[Column],
) -> list[list[int]]:
    """Compute ``integers_at_ranks`` for each subset of rows, sharing all passes between subsets.

    Runs a radix selection over a stored copy of the column. Each pass counts the rows per bucket
    of the remaining value ranges, so only counts are shuffled, and 64-bit values need at most
    seven passes.
    """
    subset_values = F.array(
        *(F.when(predicate, value.cast("bigint")) for predicate in subsets)
    )
    values = stored(
        df.select(F.posexplode(subset_values).alias("subset", "value")).dropna(),
        "ranked",
    )
    agg_exprs = F.min("value"), F.max("value"), F.count("*")
    subset_stats = values.groupBy("subset").agg(*agg_exprs).collect()
    values = to_single_partition_if_small(
        values, sum(row_count for *_, row_count in subset_stats)
    )
    searches = [
        _Search(subset, rank, low, high)
        for subset, low, high, row_count in subset_stats
        for rank in ranks_fn(row_count)
    ]
    while ranges := {
        (subset, low, high) for subset, _, low, high in searches if low < high
    }:
        cases = " ".join(
            f"WHEN subset = {subset} AND value BETWEEN {low}L AND {high}L "
            f"THEN greatest({low}L, value & {_radix_mask(low, high)}L)"
            for subset, low, high in ranges
        )
        bucketed = values.withColumn("slice", F.expr(f"CASE {cases} END")).dropna()
        buckets = sorted(
            bucketed.groupBy("subset", "slice").agg(*agg_exprs).drop("slice").collect()
        )
        searches = [s.narrowed(buckets) if s.low < s.high else s for s in searches]
    return [
        [s.low for s in searches if s.subset == subset]
        for subset in range(len(subsets))
    ]


def _radix_mask(low: int, high: int) -> int:
    return -1 << max((high - low).bit_length() - _RADIX_BITS, 0)
