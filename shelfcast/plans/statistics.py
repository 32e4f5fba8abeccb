"""Fit the preprocessing statistics in two parallel scans of the input.

One scan counts weight, price and category frequencies; the other aggregates visibility per item.
Both include item type in the grouping key, so types with no weight can be filtered out afterwards.
Post-imputation statistics are derived from these aggregates without scanning the imputed rows. Each
is stored in its own table, so there is no limit on the number of items, types or levels.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import canonicalize, id_char
from shelfcast.operators.impute import GroupMedians, GroupModes
from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.operators.quantiles import Tally, exact_edges
from shelfcast.plans.preparation import (
    PRICE_BINS,
    FeatureStats,
    VisibilityJitter,
    ImputationStats,
)
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import DEFAULT_SIZE, FAT_ALIASES

_OUTLET_GROUP_COLUMNS = ["outlet_type", "outlet_location_type"]
_CATEGORICAL_COLUMNS = ["item_fat_content", *_OUTLET_GROUP_COLUMNS, "outlet_size"]


@dataclass(frozen=True)
class Summaries:
    """Aggregates from both scans, restricted to item types with at least one known weight."""

    weights: GroupMedians
    tally: Tally
    items: DataFrame
    noise: VisibilityJitter

    @classmethod
    def of(cls, df: DataFrame, jitter: VisibilityJitter) -> "Summaries":
        """Aggregate rows that have passed row-level validation."""

        def compute_counts_and_medians() -> tuple[Tally, GroupMedians]:
            counts = _count_frequencies(df)
            return counts, GroupMedians.of(counts, "item_weight", ["item_type"])

        scans = [
            compute_counts_and_medians,
            lambda: _aggregate_item_visibility(df, jitter),
        ]
        (counts, weight_medians), items_df = run_in_parallel(df.sparkSession, scans)
        counts = Tally(weight_medians.fillable(counts.table), counts.entries)
        return cls(weight_medians, counts, weight_medians.fillable(items_df), jitter)

    def repair(self) -> ImputationStats:
        """Compute the statistics needed for imputation."""
        size_modes, item_means = run_in_parallel(
            self.items.sparkSession, [self._sizes, self._item_means]
        )
        return ImputationStats(self.weights, size_modes, item_means, self.noise)

    def derivation(self) -> FeatureStats:
        """Compute the additional statistics needed for feature engineering."""
        tasks = [self._visibility_ranges, self._mean_prices, self.levels, self._edges]
        return FeatureStats(*run_in_parallel(self.items.sparkSession, tasks))

    def levels(self) -> Lookup:
        """Return each post-imputation ``level`` per ``column``, with its sort index as ``_code``."""
        size = F.col("outlet_size")
        size_counts = [
            F.count(size).over(Window.partitionBy(*keys))
            for keys in (_OUTLET_GROUP_COLUMNS, _OUTLET_GROUP_COLUMNS[:1])
        ]
        non_null_count = F.when(
            F.isnotnull("outlet_location_type"), size_counts[0]
        ).otherwise(size_counts[1])
        # Imputation adds a level only when no outlet in the group has a size.
        cleaned_columns = {
            "outlet_size": F.when(non_null_count > 0, size).otherwise(DEFAULT_SIZE),
            "item_fat_content": canonicalize(F.col("item_fat_content"), FAT_ALIASES),
        }
        row_count = F.sum(GROUP_ROWS).alias(GROUP_ROWS)
        outlets_df = (
            self._categories()
            .groupBy(*_CATEGORICAL_COLUMNS)
            .agg(row_count)
            .withColumns(cleaned_columns)
        )
        subcategory = id_char(F.col("item_identifier")).alias("item_subcategory")
        items_df = self.items.select(
            "item_type", subcategory, F.col("rows").alias(GROUP_ROWS)
        )
        outlet_levels_df, item_levels_df = (
            df.unpivot(GROUP_ROWS, None, "column", "level")
            for df in (outlets_df, items_df)
        )
        levels_df = (
            outlet_levels_df.union(item_levels_df)
            .dropna()
            .groupBy("column", "level")
            .agg(row_count)
        )
        code = F.row_number().over(Window.partitionBy("column").orderBy("level")) - 1
        return Lookup.of_summary(
            levels_df.withColumn("_code", code), ["column", "level"]
        )

    def _categories(self) -> DataFrame:
        return self.tally.table.dropna(subset="outlet_type")

    def _sizes(self) -> GroupModes:
        return GroupModes.of(
            self._categories(),
            "outlet_size",
            _OUTLET_GROUP_COLUMNS,
            _OUTLET_GROUP_COLUMNS[:1],
        )

    def _edges(self) -> dict[str, list[float]]:
        return exact_edges(self.tally, "item_mrp", PRICE_BINS)

    def _mean_prices(self) -> Lookup:
        row_count = F.sum(GROUP_ROWS)
        agg_exprs = row_count.alias(GROUP_ROWS), (F.sum("price_sum") / row_count).alias(
            "_price"
        )
        return Lookup.of_summary(
            self._categories().groupBy("outlet_type").agg(*agg_exprs)
        )

    def _visibility_ranges(self) -> Lookup:
        ranges_df = self.items.groupBy("item_type").agg(
            F.sum("rows").alias(GROUP_ROWS),
            F.min("low").alias("_low"),
            F.max("high").alias("_high"),
        )
        return Lookup.of_summary(ranges_df)

    def _item_means(self) -> Lookup:
        mean_by_type = F.map_from_entries(F.collect_list(F.struct("item_type", "mean")))
        item_means_df = self.items.groupBy("item_identifier").agg(
            F.sum("rows").alias(GROUP_ROWS),
            mean_by_type.alias("_visibility_by_type"),
            (F.sum("sum") / F.sum("rows")).alias("_visibility"),
        )
        return Lookup.of(item_means_df, ["item_identifier"])


def _count_frequencies(df: DataFrame) -> Tally:
    """Count rows per item type over three grouping sets: weight, price and categorical columns."""
    grouping_sets = [
        ["item_type", *keys]
        for keys in (["item_weight"], ["item_mrp"], _CATEGORICAL_COLUMNS)
    ]
    with_price_df = df.withColumn("price", F.col("item_mrp"))
    grouped = with_price_df.groupingSets(
        grouping_sets, "item_type", "item_weight", "item_mrp", *_CATEGORICAL_COLUMNS
    )
    return Tally.of(
        grouped.agg(F.count("*").alias(GROUP_ROWS), F.sum("price").alias("price_sum"))
    )


def _aggregate_item_visibility(df: DataFrame, jitter: VisibilityJitter) -> DataFrame:
    """Aggregate visibility by item and type: mean before imputation; sum, min and max after it."""
    visibility = F.col("item_visibility")
    nonzero_visibility = F.when(visibility != 0, visibility)
    jitter_factor = F.when(visibility == 0, jitter.factor(df))
    mean = F.avg(visibility)
    stats_df = df.groupBy("item_identifier", "item_type").agg(
        F.count("*").alias("rows"),
        mean.alias("mean"),
        (F.sum(visibility) + mean * F.coalesce(F.sum(jitter_factor), F.lit(0.0))).alias(
            "sum"
        ),
        F.least(F.min(nonzero_visibility), mean * F.min(jitter_factor)).alias("low"),
        F.greatest(F.max(nonzero_visibility), mean * F.max(jitter_factor)).alias(
            "high"
        ),
    )
    return materialize(stats_df)
