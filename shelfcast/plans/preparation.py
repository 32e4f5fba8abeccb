"""The fitted preprocessing pipeline that transforms raw rows into model features.

The same expressions are applied at training and inference time. All per-item and per-category
statistics are lookup tables, which are broadcast when their measured size allows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import or_
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.codes import canonicalize, id_char, id_prefix, map_codes
from shelfcast.functions.draws import jitter
from shelfcast.functions.numeric import (
    count_edges_below,
    fixed_bins,
    interaction,
    log_transform,
    min_max_scale,
    safe_divide,
    smoothed_ratio,
    years_since,
)
from shelfcast.operators.encoding import OneHot, attach_codes
from shelfcast.operators.impute import GroupMedians, GroupModes
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.scaling import Scale
from shelfcast.operators.tables import (
    projection_barrier,
    null_non_finite,
    require_columns,
)
from shelfcast.plans.validation import (
    ATTRIBUTE_RULES,
    REASON,
    build_extra_column_rules,
    first_failed_rule,
)
from shelfcast.runtime import files
from shelfcast.runtime.scratch import quoted
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import (
    AGE_EDGES,
    AS_OF_YEAR,
    ATTRIBUTE_SCHEMA,
    CATEGORY_CODES,
    DEFAULT_SIZE,
    FAT_ALIASES,
    FAT_CODES,
    LINE_KEY,
    ROW_ID,
    SOURCE,
    TEST,
)

# The numeric features in feature vector order; the one-hot indicators follow them.
NUMERIC_FEATURES = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "item_category_encoded",
    "item_subcategory_encoded",
    "outlet_years",
    "outlet_age_binned",
    "item_visibility_normalized",
    "price_tier",
    "mrp_outlet_type_ratio",
    "visibility_meanratio",
    "mrp_bins_10",
    "item_mrp_log",
    "cat_outlet_interaction",
    "fat_category_interaction",
    "weight_visibility_ratio",
    "outlet_size_encoded",
    "outlet_location_type_encoded",
)

# The features to standardize, the columns to label or one-hot encode, and the price bin counts.
SCALED_FEATURES = (
    "item_weight",
    "item_visibility",
    "item_mrp",
    "outlet_years",
    "item_visibility_normalized",
    "mrp_outlet_type_ratio",
    "visibility_meanratio",
    "item_mrp_log",
    "weight_visibility_ratio",
)
LABEL_ENCODED_COLUMNS = ("item_subcategory", "outlet_size", "outlet_location_type")
ONE_HOT_COLUMNS = ("item_fat_content", "item_type", "outlet_type")
PRICE_BINS = {"price_tier": 4, "mrp_bins_10": 10}

JITTER = "jitter"
ONE_HOT_INDICES = "indicator_places"

_ITEM_MEANS = ("_visibility_by_type", "_visibility")


class VisibilityJitter(NamedTuple):
    """Noise that breaks ties between imputed visibility values; a ``sigma`` of 0 disables it."""

    sigma: float
    seed: int

    def factor(self, df: DataFrame) -> Column:
        """Return each row's jitter multiplier, which is 1 unless its visibility is zero.

        The noise is seeded by the row's source and its ``line_key`` (for rows read from a file) or
        else its ``row_id``. A saved model therefore reproduces the same values for its original
        scoring rows, regardless of the rest of the batch. Rows with neither key get no noise.
        """
        key = next((name for name in (LINE_KEY, ROW_ID) if name in df.columns), None)
        if key is None:
            return F.lit(1.0)
        source = F.col(SOURCE) if SOURCE in df.columns else F.lit(TEST)
        multiplier = jitter([source, key], self.sigma, self.seed)
        return F.when(F.col("item_visibility") == 0, multiplier).otherwise(1.0)


@dataclass(frozen=True)
class ImputationStats:
    """Fitted statistics for imputing missing values.

    ``items`` holds each item's mean visibility: per item type before imputation
    (``_visibility_by_type``) and overall after it (``_visibility``).
    """

    weights: GroupMedians
    sizes: GroupModes
    items: Lookup
    noise: VisibilityJitter

    def apply(self, df: DataFrame) -> DataFrame:
        """Normalize fat content labels, and impute null weights, null sizes and zero visibility."""
        visibility = F.col("item_visibility")
        imputed_visibility = F.try_element_at(
            "_visibility_by_type", "item_type"
        ) * F.col(JITTER)
        cleaned_columns = {
            "item_fat_content": canonicalize(F.col("item_fat_content"), FAT_ALIASES),
            "item_visibility": F.coalesce(
                F.when(visibility == 0, imputed_visibility), visibility
            ),
            "outlet_size": F.coalesce("outlet_size", F.lit(DEFAULT_SIZE)),
        }
        filled_df = self.sizes.fill(self.weights.fill(df), DEFAULT_SIZE)
        if not _has_item_means(df):
            filled_df = self.items.attach(filled_df)
        imputed_df = filled_df.withColumn(JITTER, self.noise.factor(df)).withColumns(
            cleaned_columns
        )
        return imputed_df.drop("_visibility_by_type")


def _has_item_means(df: DataFrame) -> bool:
    return set(_ITEM_MEANS) <= set(df.columns)


@dataclass(frozen=True)
class FeatureStats:
    """Fitted statistics for deriving the numeric features.

    ``ranges`` has each item type's ``_low`` and ``_high`` visibility, ``prices`` each outlet type's
    mean ``_price``, and ``levels`` the ``_code`` of each ``column`` and ``level``.
    """

    ranges: Lookup
    prices: Lookup
    levels: Lookup
    price_edges: Mapping[str, Sequence[float]]

    def apply(self, imputed_df: DataFrame) -> DataFrame:
        """Add the unscaled numeric features. Unseen categories are encoded as null."""
        identifier = F.col("item_identifier")
        price = F.col("item_mrp")
        visibility = F.col("item_visibility")
        category_code = map_codes(id_prefix(identifier), CATEGORY_CODES)
        fat_code = map_codes(F.col("item_fat_content"), FAT_CODES)
        outlet_age = years_since(
            F.col("outlet_establishment_year"), AS_OF_YEAR
        ).try_cast("int")
        features = {
            "item_category_encoded": category_code,
            "outlet_years": outlet_age,
            "outlet_age_binned": fixed_bins(outlet_age, AGE_EDGES),
            "item_visibility_normalized": min_max_scale(
                visibility, F.col("_low"), F.col("_high")
            ),
            "mrp_outlet_type_ratio": safe_divide(price, F.col("_price"), default=1.0),
            "visibility_meanratio": safe_divide(
                visibility, F.col("_visibility"), default=1.0
            ),
            "item_mrp_log": log_transform(price),
            "cat_outlet_interaction": interaction(category_code, outlet_age),
            "fat_category_interaction": interaction(fat_code, category_code),
            "weight_visibility_ratio": smoothed_ratio(F.col("item_weight"), visibility),
            **{
                name: count_edges_below(price, edges)
                for name, edges in self.price_edges.items()
            },
        }
        df = projection_barrier(
            imputed_df.withColumn("item_subcategory", id_char(identifier))
        )
        df = attach_codes(
            self.prices.attach(self.ranges.attach(df)),
            self.levels,
            LABEL_ENCODED_COLUMNS,
        )
        return df.withColumns(features)


def find_unseen_levels(levels: Lookup, df: DataFrame, id_column: str) -> DataFrame:
    """Return categorical values missing from the fitted ``levels``, which indicate a refit is due.

    Each value is reported with its distinct id count and its minimum id.
    """
    categorical_columns = {
        "item_subcategory": id_char(F.col("item_identifier")),
        "item_fat_content": canonicalize(F.col("item_fat_content"), FAT_ALIASES),
    }
    observed_df = (
        df.withColumns(categorical_columns)
        .unpivot(id_column, [*LABEL_ENCODED_COLUMNS, *ONE_HOT_COLUMNS], *levels.keys)
        .dropna(subset="level")
    )
    unseen_df = levels.for_rows(observed_df).attach(observed_df).where("_code IS NULL")
    return unseen_df.groupBy(F.col("column").alias("column_name"), "level").agg(
        F.count_distinct(id_column).alias("row_count"),
        F.min(id_column).alias("first_id"),
    )


@dataclass(frozen=True)
class Preparation:
    """A preprocessing pipeline with statistics, bin edges, levels and scales fixed at fit time."""

    repair: ImputationStats
    derivation: FeatureStats
    one_hot: OneHot
    scales: Mapping[str, Scale]
    extra_columns: Sequence[str] = ()

    @property
    def spark(self) -> SparkSession:
        """The Spark session that owns the lookup tables."""
        return self.repair.items.table.sparkSession

    @property
    def extra_types(self) -> dict[str, str]:
        """The schema of the user-defined extra columns, also required at inference time."""
        return dict.fromkeys(self.extra_columns, "double")

    @property
    def numeric_names(self) -> list[str]:
        """The numeric feature names in order, with the extra columns after ``item_mrp``."""
        insert_at = NUMERIC_FEATURES.index("item_mrp") + 1
        return [
            *NUMERIC_FEATURES[:insert_at],
            *self.extra_columns,
            *NUMERIC_FEATURES[insert_at:],
        ]

    @property
    def feature_names(self) -> list[str]:
        """The name of each element of the ``features`` array."""
        return [*self.numeric_names, *self.one_hot.names]

    def scale(self, df: DataFrame) -> DataFrame:
        """Standardize the continuous features to z-scores."""
        z_scores = {
            name: scale.apply(F.col(name)) for name, scale in self.scales.items()
        }
        return df.withColumns(z_scores)

    def features(self) -> Column:
        """Assemble the feature vector of a scaled row as an array of doubles."""
        numeric_array = F.array(*map(quoted, self.numeric_names))
        return F.concat(
            numeric_array, self.one_hot.indicators(ONE_HOT_INDICES, "double")
        )

    def with_item_means(self, items_df: DataFrame) -> DataFrame:
        """Join the per-item statistics ahead of ``transform``.

        ``transform`` then skips the item join for rows derived from these, however many per item.
        """
        return self.repair.items.for_rows(items_df).attach(items_df)

    def transform(self, df: DataFrame) -> DataFrame:
        """Preprocess new raw rows, adding either ``features`` or a rejection ``reason``.

        Row-level validation failures take precedence, followed by 'weight' for a missing weight
        with no fitted median, and 'unseen' for a category that was not seen during fitting.
        """
        require_columns(
            df, ATTRIBUTE_SCHEMA | self.extra_types, "the table of new rows"
        )
        failed_rule = first_failed_rule(
            build_extra_column_rules(self.extra_columns) | ATTRIBUTE_RULES
        )
        validated_df = null_non_finite(df).withColumn(REASON, failed_rule)
        unfiltered_tables = ("levels", "items") if _has_item_means(df) else ("levels",)
        tables = {
            name: table if name in unfiltered_tables else table.for_rows(df)
            for name, table in self._tables().items()
        }
        batch_preparation = self._assemble(tables, self._constants())
        derived_df = batch_preparation.derivation.apply(
            batch_preparation.repair.apply(validated_df)
        )
        scaled_df = self.scale(
            projection_barrier(
                derived_df.withColumn(ONE_HOT_INDICES, self.one_hot.places())
            )
        )
        has_unseen_level = reduce(
            or_,
            map(F.isnull, ["_price", *(f"{c}_encoded" for c in LABEL_ENCODED_COLUMNS)]),
        )
        lookup_failure = F.when(F.isnull("item_weight"), "weight").when(
            has_unseen_level, "unseen"
        )
        flagged_df = scaled_df.withColumn(REASON, F.coalesce(REASON, lookup_failure))
        features = F.when(F.isnull(REASON), self.features())
        excluded_columns = REASON, "features", *_ITEM_MEANS
        passthrough_columns = [
            quoted(name) for name in df.columns if name not in excluded_columns
        ]
        return flagged_df.select(
            *passthrough_columns, REASON, features.alias("features")
        )

    def save(self, path: str) -> None:
        """Save the fitted pipeline to a new directory."""
        tables = self._tables()
        write_tasks = [
            partial(t.table.write.parquet, f"{path}/{name}")
            for name, t in tables.items()
        ]
        run_in_parallel(self.spark, write_tasks)
        table_metadata = {
            name: (t.table.schema.toDDL(), t.keys) for name, t in tables.items()
        }
        files.write_json(
            self.spark,
            f"{path}/constants.json",
            self._constants() | {"tables": table_metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        """Load a saved pipeline. It remains usable if the directory is later deleted."""
        constants = files.read_json(spark, f"{path}/constants.json")
        if constants is None:
            raise FileNotFoundError(f"no preparation is saved in {path}")

        def read_lookup(name: str) -> Lookup:
            schema, keys = constants["tables"][name]
            return Lookup.of_summary(
                spark.read.schema(schema).parquet(f"{path}/{name}"), keys
            )

        tables = run_in_parallel(
            spark, [partial(read_lookup, name) for name in constants["tables"]]
        )
        return cls._assemble(dict(zip(constants["tables"], tables)), constants)

    def _tables(self) -> dict[str, Lookup]:
        return {
            "weights": self.repair.weights.medians,
            "near_sizes": self.repair.sizes.near,
            "wide_sizes": self.repair.sizes.wide,
            "items": self.repair.items,
            "ranges": self.derivation.ranges,
            "prices": self.derivation.prices,
            "levels": self.derivation.levels,
        }

    def _constants(self) -> dict[str, Any]:
        return {
            "noise": self.repair.noise,
            "price_edges": self.derivation.price_edges,
            "indicated": self.one_hot.levels,
            "scales": self.scales,
            "extra_columns": self.extra_columns,
        }

    @classmethod
    def _assemble(
        cls, tables: Mapping[str, Lookup], constants: Mapping[str, Any]
    ) -> "Preparation":
        weight_imputer = GroupMedians("item_weight", tables["weights"])
        size_imputer = GroupModes(
            "outlet_size", tables["near_sizes"], tables["wide_sizes"]
        )
        return cls(
            ImputationStats(
                weight_imputer,
                size_imputer,
                tables["items"],
                VisibilityJitter(*constants["noise"]),
            ),
            FeatureStats(
                tables["ranges"],
                tables["prices"],
                tables["levels"],
                constants["price_edges"],
            ),
            OneHot(constants["indicated"]),
            {name: Scale(*scale) for name, scale in constants["scales"].items()},
            constants["extra_columns"],
        )
