"""Queries for row validation and group-based imputation of missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions import codes
from shelfcast.functions.draws import jitter
from shelfcast.operators import impute, quantiles, tables
from shelfcast.plans import features, validation
from shelfcast.queries.common import (
    ALL_ROWS_SQL,
    ATTRIBUTE_REJECTION_REASON_SQL,
    FAT_CODE_SQL,
    CANONICAL_FAT_SQL,
    read_all_rows,
)
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.schema import DEFAULT_SIZE, FAT_ALIASES, FAT_CODES, PAIR_KEY, ROW_KEY
from shelfcast.sources.tables import read_inputs

_ITEM_GROUP = ["item_identifier", "item_type"]
_OUTLET_GROUP = ["outlet_type", "outlet_location_type"]

ROWS_WITH_REASON_SQL = f"""
WITH checked AS (
    SELECT *, coalesce({ATTRIBUTE_REJECTION_REASON_SQL},
                       if(source = 'train' AND (item_outlet_sales > -1) IS NOT TRUE, 'label', NULL))
                  AS fault
    FROM ({ALL_ROWS_SQL})
)
SELECT *, coalesce(fault, if(count(item_weight) FILTER (fault IS NULL)
                                 OVER (PARTITION BY item_type) = 0, 'weight', NULL)) AS reason
FROM checked
"""
VALIDATE_ROWS_SQL = f"SELECT source, row_id, reason FROM ({ROWS_WITH_REASON_SQL})"


def validate_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first failed rule, if any, for each input row and quarantine the rejected rows."""
    result = validation.validate_rows(*read_inputs(spark, sf_dir))
    result.quarantine(new_scratch_path(spark, "quarantine"))
    return result.rows.select(*ROW_KEY, validation.REASON)


REJECTION_SUMMARY_SQL = f"""
SELECT source, coalesce(reason, 'accepted') AS verdict, count(*) AS row_count,
       sum(item_outlet_sales) AS sales_total
FROM ({ROWS_WITH_REASON_SQL}) GROUP BY source, verdict
"""


def rejection_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the rows and sales rejected by each rule, to help prioritise data quality fixes."""
    return validation.validate_rows(*read_inputs(spark, sf_dir)).summary()


ROWS_TO_REPAIR_SQL = f"""
SELECT * FROM (
    SELECT source, row_id,
           unnest([if(item_weight IS NULL, 'weight', NULL), if(outlet_size IS NULL, 'size', NULL),
                   if(item_visibility = 0, 'visibility', NULL)]) AS defect,
           item_identifier, outlet_identifier
    FROM ({ALL_ROWS_SQL})
) WHERE defect IS NOT NULL
"""


def rows_to_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each missing weight, missing outlet size and zero visibility."""
    defect_conditions = {
        "weight": F.isnull("item_weight"),
        "size": F.isnull("outlet_size"),
        "visibility": F.col("item_visibility") == 0,
    }
    defects_df = tables.list_row_defects(
        read_all_rows(spark, sf_dir), defect_conditions
    )
    return defects_df.select(*ROW_KEY, "defect", *PAIR_KEY)


CANONICALIZE_SQL = f"""
SELECT source, row_id, {CANONICAL_FAT_SQL} AS item_fat_content, {FAT_CODE_SQL} AS item_fat_encoded
FROM ({ALL_ROWS_SQL})
"""


def canonicalize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the canonical fat content label and its encoded value."""
    fat_content = codes.canonicalize(F.col("item_fat_content"), FAT_ALIASES)
    return read_all_rows(spark, sf_dir).select(
        *ROW_KEY,
        fat_content.alias("item_fat_content"),
        codes.map_codes(fat_content, FAT_CODES).alias("item_fat_encoded"),
    )


GROUP_MEDIAN_SQL = f"""
SELECT item_type, count(item_weight) AS weight_count, median(item_weight) AS median_weight
FROM ({ALL_ROWS_SQL}) WHERE item_type IS NOT NULL GROUP BY item_type
"""


def group_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact median weight per item type."""
    medians_df = quantiles.group_median(
        read_all_rows(spark, sf_dir), "item_weight", ["item_type"]
    )
    return medians_df.selectExpr(
        "item_type", "value_count AS weight_count", "median AS median_weight"
    )


def approx_group_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate median weight, visibility and price per item type in one pass."""
    columns = ["item_weight", "item_visibility", "item_mrp"]
    return quantiles.approx_group_medians(
        read_all_rows(spark, sf_dir), columns, ["item_type"]
    )


GROUP_MODE_SQL = f"""
SELECT outlet_type, outlet_location_type, coalesce(outlet_size, 'Medium') AS mode_size,
       count(outlet_size) AS mode_count
FROM ({ALL_ROWS_SQL})
WHERE outlet_type IS NOT NULL AND outlet_location_type IS NOT NULL
GROUP BY outlet_type, outlet_location_type, outlet_size
QUALIFY row_number() OVER (PARTITION BY outlet_type, outlet_location_type
                           ORDER BY mode_count DESC, outlet_size) = 1
"""


def group_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent outlet size per outlet type and location."""
    modes_df = impute.group_mode(
        read_all_rows(spark, sf_dir), "outlet_size", _OUTLET_GROUP, DEFAULT_SIZE
    )
    return modes_df.withColumnRenamed("mode", "mode_size")


IMPUTE_GROUP_MEDIAN_SQL = f"""
SELECT source, row_id, item_type, coalesce(r.item_weight, median_weight) AS item_weight,
       r.item_weight IS NULL AND median_weight IS NOT NULL AS filled
FROM ({ALL_ROWS_SQL}) r LEFT JOIN ({GROUP_MEDIAN_SQL}) USING (item_type)
"""


def impute_group_median(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing weights with the median for the item type."""
    imputed_df = impute.impute_group_median(
        read_all_rows(spark, sf_dir), "item_weight", ["item_type"]
    )
    return imputed_df.select(*ROW_KEY, "item_type", "item_weight", "filled")


IMPUTE_GROUP_MODE_SQL = f"""
WITH stacked AS ({ALL_ROWS_SQL}), compared AS (
    SELECT *, (SELECT o.outlet_size FROM stacked o
               WHERE o.outlet_size IS NOT NULL AND o.outlet_type = r.outlet_type
                 AND (r.outlet_location_type IS NULL
                      OR o.outlet_location_type = r.outlet_location_type)
               GROUP BY o.outlet_size ORDER BY count(*) DESC, o.outlet_size LIMIT 1) AS commonest
    FROM stacked r
)
SELECT source, row_id,
       coalesce(outlet_size, commonest, if(outlet_type IS NULL, NULL, 'Medium')) AS outlet_size,
       CASE WHEN outlet_size IS NOT NULL THEN 'given' WHEN outlet_type IS NULL THEN 'none'
            WHEN commonest IS NULL THEN 'default'
            WHEN outlet_location_type IS NULL THEN 'outlet_type' ELSE 'group' END AS filled_from
FROM compared
"""


def impute_group_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute outlet sizes with the mode by type and location, or by type if location is null."""
    imputed_df = impute.impute_group_mode(
        read_all_rows(spark, sf_dir),
        "outlet_size",
        _OUTLET_GROUP,
        ["outlet_type"],
        DEFAULT_SIZE,
    )
    return imputed_df.select(*ROW_KEY, "outlet_size", "filled_from")


def impute_sentinel_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each zero visibility with the item's mean, with jitter applied."""
    imputed_df = impute.impute_sentinel_mean(
        read_all_rows(spark, sf_dir), "item_visibility", _ITEM_GROUP, jitter(ROW_KEY)
    )
    return imputed_df.selectExpr(
        *ROW_KEY, "group_mean", "replaced AS was_zero", "item_visibility"
    )


CLEAN_ROWS_SQL = f"""
WITH accepted AS (SELECT * EXCLUDE (fault, reason) FROM ({ROWS_WITH_REASON_SQL}) WHERE reason IS NULL)
SELECT * REPLACE (
    {CANONICAL_FAT_SQL} AS item_fat_content,
    coalesce(item_weight, median(item_weight) OVER (PARTITION BY item_type)) AS item_weight,
    if(item_visibility = 0, avg(item_visibility) OVER (PARTITION BY item_identifier, item_type),
       item_visibility) AS item_visibility,
    coalesce(outlet_size,
             (SELECT o.outlet_size FROM accepted o
              WHERE o.outlet_size IS NOT NULL AND o.outlet_type = r.outlet_type
                AND (r.outlet_location_type IS NULL
                     OR o.outlet_location_type = r.outlet_location_type)
              GROUP BY o.outlet_size ORDER BY count(*) DESC, o.outlet_size LIMIT 1),
             'Medium') AS outlet_size
)
FROM accepted r
"""


def clean_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the valid rows with canonical fat labels and missing values imputed, without jitter."""
    return features.CleanedInputs(
        *read_inputs(spark, sf_dir), features.REPRODUCIBLE_SETTINGS
    ).table
