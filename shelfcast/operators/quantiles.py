"""Exact and approximate medians and equal-frequency bins."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import nested_literal
from shelfcast.functions.numeric import count_edges_below
from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.runtime.scratch import to_single_partition_if_small, materialize

log = logging.getLogger(__name__)

# Maximum distinct values per group for Spark's exact percentile, which holds them in one buffer.
BUFFER_LIMIT = 1_000_000
_BUCKETS_PER_PASS = 4096

# The relative rank error of percentile_approx is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

# Round bin edges so that interpolation error cannot push a value on an edge into another bin.
EDGE_DECIMALS = 9


@dataclass(frozen=True)
class Tally:
    """A materialized frequency table, with counts in ``GROUP_ROWS``, and its number of entries."""

    table: DataFrame
    entries: int

    @classmethod
    def of(cls, value_counts: DataFrame) -> "Tally":
        """Materialize precomputed value counts and record the number of entries."""
        table = materialize(value_counts)
        num_entries = table.count()
        return cls(to_single_partition_if_small(table, num_entries), num_entries)

    @classmethod
    def count(cls, df: DataFrame, columns: Sequence[str]) -> "Tally":
        """Count the rows of ``df`` per combination of ``columns``."""
        return cls.of(df.groupBy(*columns).agg(F.count("*").alias(GROUP_ROWS)))

    def quantiles(
        self, column: str, num_bins: int, group_by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute the ``num_bins - 1`` exact, linearly interpolated ``quantiles`` of each group.

        ``value_count`` is the group's non-null count and ``GROUP_ROWS`` its row count. An all-null
        group has null quantiles, and rows with a null group key are dropped.
        """
        counts = self.table.dropna(subset=list(group_by)).select(
            *group_by, column, GROUP_ROWS
        )
        if self.entries > BUFFER_LIMIT:
            counts = _compress_value_counts(counts, column, num_bins, group_by)
        probabilities = nested_literal(
            _quantile_probabilities(num_bins), "array<double>"
        )
        return counts.groupBy(*group_by).agg(
            F.sum(F.when(F.isnotnull(column), F.col(GROUP_ROWS)).otherwise(0)).alias(
                "value_count"
            ),
            F.sum(GROUP_ROWS).alias(GROUP_ROWS),
            F.percentile(column, probabilities, F.col(GROUP_ROWS)).alias("quantiles"),
        )


def _compress_value_counts(
    counts: DataFrame, column: str, num_bins: int, group_by: Sequence[str]
) -> DataFrame:
    """Compress value counts to fit one buffer per group while preserving the exact quantiles.

    Each pass splits the unresolved value ranges into buckets and counts their rows. A bucket that
    contains no target rank contributes only its row count, so it collapses to a single entry. The
    other buckets become the next pass's ranges. Only bucket counts are shuffled, and sorting is
    limited to the buckets within a range.
    """
    bucket_keys = [*group_by, "_before", "_slice"]
    range_window = Window.partitionBy(*group_by, "_before")
    running_count = F.sum("_rows").over(range_window.orderBy(F.asc_nulls_last("_low")))
    non_null_count = F.sum(F.when(F.isnotnull("_low"), F.col("_rows"))).over(
        range_window
    )
    has_target_rank = F.expr(
        f"""exists(sequence(1, {num_bins - 1}),
                   step -> step * (_total - 1) div {num_bins} BETWEEN _first - 1 AND _first + _rows)"""
    )
    pending = counts.withColumns(
        {
            "_before": F.lit(0),
            "_slice": F.isnull(column),
            "_known_total": F.expr("bigint(NULL)"),
        }
    )
    collapsed_dfs = []
    while True:
        bucket_stats = pending.groupBy(*bucket_keys).agg(
            F.min(column).alias("_low"),
            F.max(column).cast("double").alias("_high"),
            F.sum(GROUP_ROWS).alias("_rows"),
            F.count("*").alias(GROUP_ROWS),
            F.max("_known_total").alias("_total"),
        )
        with_offsets = bucket_stats.withColumns(
            {
                "_first": F.col("_before") + running_count - F.col("_rows"),
                "_total": F.coalesce("_total", non_null_count),
            }
        )
        needs_split = (has_target_rank & (F.col("_low") < F.col("_high"))).eqNullSafe(
            True
        )
        buckets = Lookup.of(with_offsets.withColumn("_open", needs_split), bucket_keys)
        collapsed_dfs.append(
            buckets.table.where("NOT _open").select(*group_by, "_low", "_rows")
        )
        pending = (
            buckets.attach(pending)
            .where("_open")
            .select(
                *counts.columns,
                F.col("_first").alias("_before"),
                F.width_bucket(column, "_low", "_high", _BUCKETS_PER_PASS).alias(
                    "_slice"
                ),
                F.col("_total").alias("_known_total"),
            )
        )
        if buckets.table.where(
            f"_open AND {GROUP_ROWS} * {3 * num_bins} > {BUFFER_LIMIT}"
        ).isEmpty():
            return reduce(
                DataFrame.union, collapsed_dfs, pending.select(*counts.columns)
            )


def group_median(df: DataFrame, column: str, group_by: Sequence[str]) -> DataFrame:
    """Return each group's exact ``median`` (null if all null), ``value_count`` and ``GROUP_ROWS``."""
    quantiles_df = Tally.count(df, [*group_by, column]).quantiles(column, 2, group_by)
    return quantiles_df.withColumn("median", F.col("quantiles")[0]).drop("quantiles")


def approx_group_medians(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Compute a ``median_estimate`` per group and column in one pass, using mergeable sketches."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, 0.5, SKETCH_ACCURACY).alias("median_estimate"),
        )
        for name in columns
    ]
    groups = (
        df.dropna(subset=list(group_by))
        .groupBy(*group_by)
        .agg(F.array(*summaries).alias("summaries"))
    )
    return groups.select(*group_by, F.inline("summaries"))


def exact_edges(
    counts: Tally, column: str, bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Return the inner equal-frequency edges for each entry of ``bins``, from one quantile query."""
    quantiles = counts.quantiles(column, lcm(*bins.values())).first().quantiles or []
    return _edges_per_binning(
        [round(quantile, EDGE_DECIMALS) for quantile in quantiles], bins
    )


def approx_edges(
    df: DataFrame, column: str, bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Approximate ``exact_edges`` in one pass, using a mergeable sketch."""
    quantiles = F.percentile_approx(
        column, _quantile_probabilities(lcm(*bins.values())), SKETCH_ACCURACY
    )
    return _edges_per_binning(df.agg(quantiles).first()[0] or [], bins)


def _quantile_probabilities(num_bins: int) -> list[float]:
    return [i / num_bins for i in range(1, num_bins)]


def _edges_per_binning(
    quantiles: list[float], bins: Mapping[str, int]
) -> dict[str, list[float]]:
    """Select each binning's edges. Duplicate edges leave a bin empty; they are kept and logged."""
    num_bins = lcm(*bins.values())
    edges = {
        name: quantiles[num_bins // count - 1 :: num_bins // count]
        for name, count in bins.items()
    }
    for name, inner_edges in edges.items():
        if duplicates := find_duplicate_edges(inner_edges):
            log.warning(
                "edges of %s coincide at %s, which leaves bins empty", name, duplicates
            )
    return edges


def find_duplicate_edges(edges: Sequence[float]) -> list[float]:
    """Return the values that occur more than once in the sorted ``edges``."""
    return sorted({low for low, high in pairwise(edges) if low == high})


def quantile_bins(
    df: DataFrame, column: str, bins: Mapping[str, int], exact: bool = True
) -> DataFrame:
    """Add one column of equal-frequency bin numbers per entry of ``bins``.

    A value on an edge goes to the lower bin, so equal values always share a bin.
    """
    if exact:
        edges = exact_edges(Tally.count(df, [column]), column, bins)
    else:
        edges = approx_edges(df, column, bins)
    return df.withColumns(
        {name: count_edges_below(F.col(column), edges[name]) for name in bins}
    )
