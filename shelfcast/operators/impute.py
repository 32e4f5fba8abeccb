"""Group-wise imputation of missing values. Statistics use only values observed in the input."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.operators.quantiles import Tally
from shelfcast.operators.relative import group_mean
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_in_parallel


@dataclass(frozen=True)
class GroupMedians:
    """Exact per-group medians of a column, for imputing nulls in any DataFrame."""

    column: str
    medians: Lookup

    @classmethod
    def of(
        cls, value_counts: Tally, column: str, group_cols: Sequence[str]
    ) -> "GroupMedians":
        """Compute the medians from value counts."""
        quantiles_df = value_counts.quantiles(column, 2, group_cols)
        medians_df = quantiles_df.selectExpr(
            *group_cols, GROUP_ROWS, "quantiles[0] AS _median"
        )
        return cls(column, Lookup.of_summary(medians_df, group_cols))

    def fill(self, df: DataFrame, flag_col: str | None = None) -> DataFrame:
        """Fill nulls with the group median, optionally flagging imputed rows in ``flag_col``."""
        updates = {self.column: F.coalesce(self.column, "_median")}
        if flag_col:
            updates[flag_col] = F.isnull(self.column) & F.isnotnull("_median")
        return self.medians.attach(df).withColumns(updates).drop("_median")

    def mark_fillable(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the row's group has a median."""
        return (
            self.medians.attach(df)
            .withColumn(flag_col, F.isnotnull("_median"))
            .drop("_median")
        )

    def fillable(self, df: DataFrame) -> DataFrame:
        """Return the rows whose group has a median."""
        return self.mark_fillable(df, "_fillable").where("_fillable").drop("_fillable")


@dataclass(frozen=True)
class GroupModes:
    """The mode of a column per group (``near``) and per coarser fallback group (``wide``)."""

    column: str
    near: Lookup
    wide: Lookup

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        column: str,
        group_cols: Sequence[str],
        fallback_cols: Sequence[str],
    ) -> "GroupModes":
        """Compute the modes from materialized value counts, with the counts in ``GROUP_ROWS``."""

        def build_lookup(keys: Sequence[str], output_col: str) -> Lookup:
            modes_df = _modes_from_counts(counts_df, column, keys)
            return Lookup.of_summary(
                modes_df.select(*keys, GROUP_ROWS, F.struct("mode").alias(output_col)),
                keys,
            )

        jobs = [
            lambda: build_lookup(group_cols, "_near"),
            lambda: build_lookup(fallback_cols, "_wide"),
        ]
        return cls(column, *run_in_parallel(counts_df.sparkSession, jobs))

    def fill(
        self, df: DataFrame, default: str, fill_source_col: str | None = None
    ) -> DataFrame:
        """Fill nulls with the group's mode, or the fallback group's if no group matches.

        ``default`` is used if the matched group has no mode. The optional ``fill_source_col``
        holds 'given', 'group', the fallback keys, 'default' or 'none'.
        """
        group = F.coalesce("_near", "_wide")
        updates = {
            self.column: F.coalesce(
                self.column, group["mode"], F.when(group.isNotNull(), default)
            )
        }
        if fill_source_col:
            updates[fill_source_col] = (
                F.when(F.isnotnull(self.column), "given")
                .when(group.isNull(), "none")
                .when(group["mode"].isNull(), "default")
                .when(F.isnotnull("_near"), "group")
                .otherwise(",".join(self.wide.keys))
            )
        return (
            self.wide.attach(self.near.attach(df))
            .withColumns(updates)
            .drop("_near", "_wide")
        )


def impute_group_median(
    df: DataFrame, column: str, group_cols: Sequence[str]
) -> DataFrame:
    """Fill nulls with the exact group median, flagging imputed rows in ``filled``."""
    return GroupMedians.of(
        Tally.count(df, [*group_cols, column]), column, group_cols
    ).fill(df, "filled")


def group_mode(
    df: DataFrame, column: str, group_cols: Sequence[str], default: str
) -> DataFrame:
    """Return each group's most frequent value as ``mode`` and its frequency as ``mode_count``.

    Ties resolve to the lowest value. An all-null group gets ``default`` and a count of 0.
    """
    modes_df = _modes_from_counts(
        _count_values(df, column, group_cols), column, group_cols
    )
    return modes_df.select(
        *group_cols, F.coalesce("mode", F.lit(default)).alias("mode"), "mode_count"
    )


def impute_group_mode(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    fallback_cols: Sequence[str],
    default: str,
) -> DataFrame:
    """Fill nulls with the group mode, or with ``default`` if the group is all null.

    Rows with a null group key fall back to ``fallback_cols``, a subset of ``group_cols``.
    ``filled_from`` is 'given', 'group', the names in ``fallback_cols``, 'default' or 'none'.
    """
    counts_df = materialize(_count_values(df, column, group_cols))
    return GroupModes.of(counts_df, column, group_cols, fallback_cols).fill(
        df, default, "filled_from"
    )


def impute_sentinel_mean(
    df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    noise: Column,
    sentinel: float = 0.0,
) -> DataFrame:
    """Replace a missing-value sentinel with the group mean multiplied by ``noise``.

    The mean includes the sentinels themselves. Adds ``group_mean`` and the flag ``replaced``.
    """
    is_sentinel = F.col(column).eqNullSafe(sentinel)
    imputed = F.when(is_sentinel, F.col("group_mean") * noise).otherwise(F.col(column))
    with_mean_df = group_mean(df, column, group_cols, "group_mean")
    return with_mean_df.withColumns({column: imputed, "replaced": is_sentinel})


def _count_values(df: DataFrame, column: str, group_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*group_cols, column).agg(F.count("*").alias(GROUP_ROWS))


def _modes_from_counts(
    counts_df: DataFrame, column: str, keys: Sequence[str]
) -> DataFrame:
    totals_df = (
        counts_df.dropna(subset=list(keys))
        .groupBy(*keys, column)
        .agg(F.sum(GROUP_ROWS).alias("_n"))
    )
    frequency = F.when(F.isnotnull(column), F.col("_n")).otherwise(0)
    return totals_df.groupBy(*keys).agg(
        F.min_by(column, F.struct(-frequency, column)).alias("mode"),
        F.max(frequency).alias("mode_count"),
        F.sum("_n").alias(GROUP_ROWS),
    )
