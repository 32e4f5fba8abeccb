"""Queries for individual features and encodings over all input rows, including invalid ones."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import numeric
from shelfcast.functions.codes import canonicalize, id_char, id_prefix, map_codes
from shelfcast.operators import encoding, quantiles, relative, scaling
from shelfcast.operators.tables import any_match
from shelfcast.plans.preparation import ONE_HOT_COLUMNS, PRICE_BINS
from shelfcast.queries.common import (
    ALL_ROWS_SQL,
    CATEGORY_CODE_SQL,
    FAT_CODE_SQL,
    FITTED_EDGES_SQL,
    PRICE_DECILE_SQL,
    PRICE_EDGES_SQL,
    PRICE_TIER_SQL,
    CANONICAL_FAT_SQL,
    SUBCATEGORY_SQL,
    read_all_rows,
)
from shelfcast.schema import (
    AGE_EDGES,
    AS_OF_YEAR,
    CATEGORY_CODES,
    FAT_ALIASES,
    FAT_CODES,
    ROW_KEY,
    SALES,
    SOURCE,
    TRAIN,
)

log = logging.getLogger(__name__)

GROUP_MINMAX_SQL = f"""
SELECT source, row_id,
       CASE WHEN item_type IS NULL THEN NULL
            WHEN high > low THEN (item_visibility - low) / (high - low)
            ELSE 0 END AS item_visibility_normalized
FROM (SELECT *, min(item_visibility) OVER same_type AS low,
             max(item_visibility) OVER same_type AS high
      FROM ({ALL_ROWS_SQL}) WINDOW same_type AS (PARTITION BY item_type))
"""


def group_minmax(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Min-max scale visibility to [0, 1] within each item type."""
    output_col = "item_visibility_normalized"
    scaled_df = relative.group_minmax(
        read_all_rows(spark, sf_dir), "item_visibility", ["item_type"], output_col
    )
    return scaled_df.select(*ROW_KEY, output_col)


PRICE_TO_OUTLET_TYPE_MEAN_SQL = f"""
SELECT source, row_id,
       if(outlet_type IS NULL, NULL, avg(item_mrp) OVER (PARTITION BY outlet_type))
           AS type_mean_mrp,
       item_mrp / nullif(type_mean_mrp, 0) AS mrp_outlet_type_ratio
FROM ({ALL_ROWS_SQL})
"""


def price_to_outlet_type_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divide price by its mean per outlet type (a low-cardinality key with very large groups)."""
    mean_col = "type_mean_mrp"
    output_col = "mrp_outlet_type_ratio"
    df = read_all_rows(spark, sf_dir)
    ratios_df = relative.ratio_to_group_mean(
        df, "item_mrp", ["outlet_type"], output_col, mean_col
    )
    return ratios_df.select(*ROW_KEY, mean_col, output_col)


VISIBILITY_TO_ITEM_MEAN_SQL = f"""
SELECT source, row_id,
       if(item_identifier IS NULL, NULL, avg(item_visibility) OVER (PARTITION BY item_identifier))
           AS item_mean_visibility,
       coalesce(item_visibility / nullif(item_mean_visibility, 0), 1) AS visibility_meanratio
FROM ({ALL_ROWS_SQL})
"""


def visibility_to_item_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Divide visibility by its mean per item (a high-cardinality key with small groups)."""
    mean_col = "item_mean_visibility"
    output_col = "visibility_meanratio"
    ratios_df = relative.ratio_to_group_mean(
        read_all_rows(spark, sf_dir),
        "item_visibility",
        ["item_identifier"],
        output_col,
        mean_col,
        default=1.0,
    )
    return ratios_df.select(*ROW_KEY, mean_col, output_col)


IDENTIFIER_CODES_SQL = f"""
SELECT source, row_id, substr(item_identifier, 1, 2) AS item_category,
       {SUBCATEGORY_SQL} AS item_subcategory, {CATEGORY_CODE_SQL} AS item_category_encoded,
       item_subcategory IS NOT NULL AND item_category_encoded IS NOT NULL AS usable
FROM ({ALL_ROWS_SQL})
"""


def identifier_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the category and subcategory from each item identifier."""
    category = id_prefix(F.col("item_identifier"))
    subcategory = id_char(F.col("item_identifier"))
    category_code = map_codes(category, CATEGORY_CODES)
    return read_all_rows(spark, sf_dir).select(
        *ROW_KEY,
        category.alias("item_category"),
        subcategory.alias("item_subcategory"),
        category_code.alias("item_category_encoded"),
        (category_code.isNotNull() & subcategory.isNotNull()).alias("usable"),
    )


OUTLET_AGE_BINS_SQL = f"""
SELECT source, row_id, 2013 - outlet_establishment_year AS outlet_years,
       if(outlet_years BETWEEN 1 AND 30, (outlet_years - 1) // 10, NULL)::INT AS outlet_age_binned,
       outlet_age_binned IS NOT NULL AS in_range
FROM ({ALL_ROWS_SQL})
"""


def outlet_age_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each outlet's age and assign it to a ten-year bin."""
    outlet_age = numeric.years_since(F.col("outlet_establishment_year"), AS_OF_YEAR)
    age_bin = numeric.fixed_bins(outlet_age, AGE_EDGES)
    return read_all_rows(spark, sf_dir).select(
        *ROW_KEY,
        outlet_age.alias("outlet_years"),
        age_bin.alias("outlet_age_binned"),
        age_bin.isNotNull().alias("in_range"),
    )


QUANTILE_BINS_SQL = f"""
WITH stacked AS ({ALL_ROWS_SQL}), fitted AS (SELECT {PRICE_EDGES_SQL} FROM stacked)
SELECT source, row_id, item_mrp,
       if(item_mrp IS NULL, NULL, {PRICE_TIER_SQL}) AS price_tier,
       if(item_mrp IS NULL, NULL, {PRICE_DECILE_SQL}) AS mrp_bins_10
FROM (SELECT *, {FITTED_EDGES_SQL} FROM stacked)
"""


def quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin prices into exact quartiles and deciles."""
    prices_df = read_all_rows(spark, sf_dir).select(*ROW_KEY, "item_mrp")
    return quantiles.quantile_bins(prices_df, "item_mrp", PRICE_BINS)


def approx_quantile_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bin prices into quartiles and deciles, using approximate edges from a quantile sketch."""
    prices_df = read_all_rows(spark, sf_dir).select(*ROW_KEY, "item_mrp")
    return quantiles.quantile_bins(prices_df, "item_mrp", PRICE_BINS, exact=False)


LOG_TRANSFORM_SQL = f"""
SELECT source, row_id,
       ln(if(item_mrp > -1, 1 + item_mrp, NULL)) AS item_mrp_log,
       ln(if(item_outlet_sales > -1, 1 + item_outlet_sales, NULL)) AS item_outlet_sales_log,
       EXISTS (FROM train_rows) AS log_target
FROM ({ALL_ROWS_SQL})
"""


def log_transform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log-transform the price and, for training rows, the sales."""
    df = read_all_rows(spark, sf_dir)
    is_training = F.col(SOURCE) == TRAIN
    return df.select(
        *ROW_KEY,
        numeric.log_transform(F.col("item_mrp")).alias("item_mrp_log"),
        numeric.log_transform(F.col(SALES), is_training).alias("item_outlet_sales_log"),
        F.lit(any_match(df, is_training)).alias("log_target"),
    )


INTERACTION_FEATURES_SQL = f"""
SELECT source, row_id,
       {CATEGORY_CODE_SQL} * (2013 - outlet_establishment_year) AS cat_outlet_interaction,
       {FAT_CODE_SQL} * {CATEGORY_CODE_SQL} AS fat_category_interaction,
       item_weight / nullif(item_visibility + 1e-3, 0) AS weight_visibility_ratio
FROM ({ALL_ROWS_SQL})
"""


def interaction_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute category * outlet age, fat content * category, and the weight/visibility ratio."""
    category_code = map_codes(id_prefix(F.col("item_identifier")), CATEGORY_CODES)
    fat_code = map_codes(
        canonicalize(F.col("item_fat_content"), FAT_ALIASES), FAT_CODES
    )
    outlet_age = numeric.years_since(F.col("outlet_establishment_year"), AS_OF_YEAR)
    weight_visibility_ratio = numeric.smoothed_ratio(
        F.col("item_weight"), F.col("item_visibility")
    )
    return read_all_rows(spark, sf_dir).select(
        *ROW_KEY,
        numeric.interaction(category_code, outlet_age).alias("cat_outlet_interaction"),
        numeric.interaction(fat_code, category_code).alias("fat_category_interaction"),
        weight_visibility_ratio.alias("weight_visibility_ratio"),
    )


LABEL_ENCODE_SQL = f"""
SELECT source, row_id,
       dense_rank() OVER (ORDER BY {SUBCATEGORY_SQL} NULLS LAST)::INT - 1
           AS item_subcategory_encoded,
       dense_rank() OVER (ORDER BY outlet_size NULLS LAST)::INT - 1 AS outlet_size_encoded,
       dense_rank() OVER (ORDER BY outlet_location_type NULLS LAST)::INT - 1
           AS outlet_location_type_encoded
FROM ({ALL_ROWS_SQL})
"""


def label_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label-encode subcategory, outlet size and location consistently across both inputs."""
    columns = ["item_subcategory", "outlet_size", "outlet_location_type"]
    df = read_all_rows(spark, sf_dir).withColumn(
        "item_subcategory", id_char(F.col("item_identifier"))
    )
    encoded_df = encoding.label_encode(df, columns)
    return encoded_df.select(*ROW_KEY, *(f"{name}_encoded" for name in columns))


ONE_HOT_SQL = f"""
WITH stacked AS (
    SELECT source, row_id, 'item_fat_content_' || {CANONICAL_FAT_SQL} AS fat,
           'item_type_' || item_type AS item, 'outlet_type_' || outlet_type AS outlet
    FROM ({ALL_ROWS_SQL})
), named AS (
    SELECT *, (SELECT list_sort(list_distinct(list(fat)))[2:]
                      || list_sort(list_distinct(list(item)))[2:]
                      || list_sort(list_distinct(list(outlet)))[2:] FROM stacked) AS names
    FROM stacked
)
SELECT source, row_id,
       [list_contains([fat, item, outlet], n)::INT FOR n IN names] AS indicators,
       [n FOR n IN names IF list_contains([fat, item, outlet], n)] AS active_names
FROM named
"""


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One-hot encode fat content, item type and outlet type.

    The ordered indicator names are logged and stored in the column metadata.
    """
    fat_content = canonicalize(F.col("item_fat_content"), FAT_ALIASES)
    df = read_all_rows(spark, sf_dir).withColumn("item_fat_content", fat_content)
    encoder = encoding.OneHot.fit(df, ONE_HOT_COLUMNS)
    log.info("indicators: %s", encoder.names)
    return df.withColumn("places", encoder.places()).select(
        *ROW_KEY,
        encoder.indicators("places").alias(
            "indicators", metadata={"names": encoder.names}
        ),
        encoder.active_names("places").alias("active_names"),
    )


STANDARD_SCALE_SQL = f"""
SELECT source, row_id,
       (COLUMNS('item|outlet') - avg(COLUMNS('item|outlet')) OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS('item|outlet')) OVER (), 0), 1)
FROM (SELECT source, row_id, item_weight, item_visibility, item_mrp,
             2013 - outlet_establishment_year AS outlet_years
      FROM ({ALL_ROWS_SQL}))
"""


def standard_scale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scale weight, visibility, price and outlet age to z-scores across both inputs."""
    columns = ["item_weight", "item_visibility", "item_mrp", "outlet_years"]
    outlet_age = numeric.years_since(F.col("outlet_establishment_year"), AS_OF_YEAR)
    df = read_all_rows(spark, sf_dir).withColumn("outlet_years", outlet_age)
    return scaling.standard_scale(df.select(*ROW_KEY, *columns), columns)
