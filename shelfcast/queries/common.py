"""SQL fragments and helpers shared across queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models.linear import Ridge
from shelfcast.operators.tables import null_non_finite
from shelfcast.plans.features import REPRODUCIBLE_SETTINGS, Features, build_features
from shelfcast.plans.scoring import SalesModel
from shelfcast.plans.validation import union_inputs
from shelfcast.sources.tables import read_inputs

FINITE_ATTRIBUTES_SQL = """
    item_identifier, if(isfinite(item_weight), item_weight, NULL) AS item_weight, item_fat_content,
    if(isfinite(item_visibility), item_visibility, NULL) AS item_visibility, item_type,
    if(isfinite(item_mrp), item_mrp, NULL) AS item_mrp, outlet_identifier,
    outlet_establishment_year, outlet_size, outlet_location_type, outlet_type
"""
FINITE_SALES_SQL = (
    "if(isfinite(item_outlet_sales), item_outlet_sales, NULL) AS item_outlet_sales"
)

ALL_ROWS_SQL = f"""
SELECT 'train' AS source, row_id, {FINITE_ATTRIBUTES_SQL}, {FINITE_SALES_SQL} FROM train_rows
UNION ALL
SELECT 'test', row_id, {FINITE_ATTRIBUTES_SQL}, NULL FROM test_rows
"""
DISTINCT_REQUESTS_SQL = (
    f"SELECT DISTINCT request_id, {FINITE_ATTRIBUTES_SQL} FROM score_requests"
)

CANONICAL_FAT_SQL = """
    CASE WHEN item_fat_content IN ('LF', 'low fat') THEN 'Low Fat'
         WHEN item_fat_content = 'reg' THEN 'Regular' ELSE item_fat_content END
"""
FAT_CODE_SQL = f"(list_position(['Low Fat', 'Regular'], {CANONICAL_FAT_SQL}) - 1)"
CATEGORY_CODE_SQL = (
    "(list_position(['FD', 'DR', 'NC'], substr(item_identifier, 1, 2)) - 1)"
)
SUBCATEGORY_SQL = "nullif(substr(item_identifier, 3, 1), '')"

ATTRIBUTE_REJECTION_REASON_SQL = f"""
    CASE WHEN {CATEGORY_CODE_SQL} IS NULL OR {SUBCATEGORY_SQL} IS NULL THEN 'identifier'
         WHEN {FAT_CODE_SQL} IS NULL THEN 'fat'
         WHEN item_type IS NULL OR outlet_type IS NULL THEN 'type'
         WHEN (item_visibility >= 0) IS NOT TRUE THEN 'visibility'
         WHEN (item_mrp > -1) IS NOT TRUE THEN 'price'
         WHEN (outlet_establishment_year BETWEEN 1983 AND 2012) IS NOT TRUE THEN 'year' END
"""

PRICE_EDGES_SQL = """
    [round(e, 9) FOR e IN quantile_cont(item_mrp, [.25, .5, .75])] AS quartiles,
    [round(e, 9) FOR e IN quantile_cont(item_mrp, [.1, .2, .3, .4, .5, .6, .7, .8, .9])] AS deciles
"""
FITTED_EDGES_SQL = """
    (SELECT quartiles FROM fitted) AS quartiles, (SELECT deciles FROM fitted) AS deciles
"""
PRICE_TIER_SQL = "len([e FOR e IN quartiles IF e < item_mrp])::INT"
PRICE_DECILE_SQL = "len([e FOR e IN deciles IF e < item_mrp])::INT"


def read_all_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read and union both inputs, keeping invalid rows and replacing NaN and infinity with null."""
    return null_non_finite(union_inputs(*read_inputs(spark, sf_dir)))


def build_deterministic_features(spark: SparkSession, sf_dir: str) -> Features:
    """Build features for both inputs, without jitter on imputed visibility values."""
    return build_features(*read_inputs(spark, sf_dir), REPRODUCIBLE_SETTINGS)


def fit_ridge_model(spark: SparkSession, sf_dir: str) -> SalesModel:
    """Fit a deployable ridge model on all training rows from ``build_deterministic_features``."""
    return SalesModel.fit(build_deterministic_features(spark, sf_dir), Ridge())
