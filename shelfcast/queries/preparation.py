"""Feature table queries, for the data used in fitting and for new rows transformed afterwards."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans import features, preparation
from shelfcast.plans.preparation import NUMERIC_FEATURES, SCALED_FEATURES
from shelfcast.plans.validation import REASON
from shelfcast.queries.cleaning import CLEAN_ROWS_SQL, ROWS_WITH_REASON_SQL
from shelfcast.queries.common import (
    ATTRIBUTE_REJECTION_REASON_SQL,
    CATEGORY_CODE_SQL,
    DISTINCT_REQUESTS_SQL,
    FAT_CODE_SQL,
    FINITE_ATTRIBUTES_SQL,
    FITTED_EDGES_SQL,
    PRICE_DECILE_SQL,
    PRICE_EDGES_SQL,
    PRICE_TIER_SQL,
    CANONICAL_FAT_SQL,
    SUBCATEGORY_SQL,
    build_deterministic_features,
)
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.schema import PAIR_KEY, ROW_ID, ROW_KEY
from shelfcast.sources.tables import read_inputs, read_requests, read_table

DERIVE_FEATURES_SQL = f"""
WITH cleaned AS ({CLEAN_ROWS_SQL}), fitted AS (SELECT {PRICE_EDGES_SQL} FROM cleaned)
SELECT source, row_id, item_identifier, outlet_identifier, item_weight, item_visibility, item_mrp,
       {CATEGORY_CODE_SQL} AS item_category_encoded,
       dense_rank() OVER (ORDER BY {SUBCATEGORY_SQL})::INT - 1 AS item_subcategory_encoded,
       (2013 - outlet_establishment_year)::INT AS outlet_years,
       (outlet_years - 1) // 10 AS outlet_age_binned,
       coalesce((item_visibility - min(item_visibility) OVER same_type) / nullif(
           max(item_visibility) OVER same_type - min(item_visibility) OVER same_type, 0), 0)
           AS item_visibility_normalized,
       {PRICE_TIER_SQL} AS price_tier,
       coalesce(item_mrp / nullif(avg(item_mrp) OVER (PARTITION BY outlet_type), 0), 1)
           AS mrp_outlet_type_ratio,
       coalesce(item_visibility / nullif(avg(item_visibility) OVER same_item, 0), 1)
           AS visibility_meanratio,
       {PRICE_DECILE_SQL} AS mrp_bins_10,
       ln(1 + item_mrp) AS item_mrp_log,
       item_category_encoded * outlet_years AS cat_outlet_interaction,
       {FAT_CODE_SQL} * item_category_encoded AS fat_category_interaction,
       item_weight / (item_visibility + 1e-3) AS weight_visibility_ratio,
       dense_rank() OVER (ORDER BY outlet_size)::INT - 1 AS outlet_size_encoded,
       dense_rank() OVER (ORDER BY outlet_location_type NULLS LAST)::INT - 1
           AS outlet_location_type_encoded
FROM (SELECT *, {FITTED_EDGES_SQL} FROM cleaned)
WINDOW same_type AS (PARTITION BY item_type), same_item AS (PARTITION BY item_identifier)
"""


def derive_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the eighteen unscaled numeric features of the cleaned rows."""
    cleaned = features.CleanedInputs(
        *read_inputs(spark, sf_dir), features.REPRODUCIBLE_SETTINGS
    )
    return cleaned.derived.select(*ROW_KEY, *PAIR_KEY, *NUMERIC_FEATURES)


def build_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full feature pipeline with noise enabled and write its tables and report."""
    feature_set = features.build_features(*read_inputs(spark, sf_dir))
    feature_set.write(new_scratch_path(spark, "features"))
    return feature_set.table


_NUMERIC_VECTOR_SQL = ", ".join(
    (
        f"""({name} - (SELECT avg({name}) FROM derived))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM derived)"""
        if name in SCALED_FEATURES
        else name
    )
    for name in NUMERIC_FEATURES
)
_FEATURE_VECTOR_SQL = f"""
    [{_NUMERIC_VECTOR_SQL}]
    || [(item_fat_content = level)::DOUBLE FOR level IN fats[2:]]
    || [(item_type = level)::DOUBLE FOR level IN item_types[2:]]
    || [(outlet_type = level)::DOUBLE FOR level IN outlet_types[2:]]
"""
_FITTED_SQL = f"""
cleaned AS MATERIALIZED ({CLEAN_ROWS_SQL}),
derived AS MATERIALIZED ({DERIVE_FEATURES_SQL}),
fitted AS (
    SELECT {PRICE_EDGES_SQL},
           list_sort(list_distinct(list({SUBCATEGORY_SQL}))) AS subcategories,
           list_sort(list_distinct(list(item_fat_content))) AS fats,
           list_sort(list_distinct(list(item_type))) AS item_types,
           list_sort(list_distinct(list(outlet_size))) AS sizes,
           list_sort(list_distinct(list(outlet_location_type))) AS locations,
           list_sort(list_distinct(list(outlet_type))) AS outlet_types
    FROM cleaned
)
"""
_FITTED_LEVELS_SQL = ", ".join(
    f"(SELECT {name} FROM fitted) AS {name}"
    for name in (
        "subcategories",
        "fats",
        "item_types",
        "sizes",
        "locations",
        "outlet_types",
    )
)

SELECT_FEATURES_SQL = f"""
WITH {_FITTED_SQL}
SELECT source, row_id, {_FEATURE_VECTOR_SQL} AS features, ln(1 + item_outlet_sales) AS label
FROM derived
JOIN (SELECT source, row_id, item_fat_content, item_type, outlet_type, item_outlet_sales,
             {_FITTED_LEVELS_SQL}
      FROM cleaned) USING (source, row_id)
"""


def select_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deterministic feature matrix, with feature names in the ``features`` metadata."""
    feature_set = build_deterministic_features(spark, sf_dir)
    return feature_set.matrix().withMetadata(
        "features", {"names": feature_set.preparation.feature_names}
    )


# Applies the fitted pipeline to the relation ``later``, adding a rejection reason and features.
_FROZEN_FEATURES_SQL = f"""
WITH {_FITTED_SQL},
accepted AS MATERIALIZED (SELECT * FROM ({ROWS_WITH_REASON_SQL}) WHERE reason IS NULL),
repaired AS (
    SELECT * REPLACE (
        {CANONICAL_FAT_SQL} AS item_fat_content,
        coalesce(item_weight,
                 (SELECT median(o.item_weight) FROM accepted o WHERE o.item_type = r.item_type))
            AS item_weight,
        coalesce((SELECT avg(o.item_visibility) FROM accepted o
                  WHERE o.item_identifier = r.item_identifier AND o.item_type = r.item_type)
                 * if(item_visibility = 0, 1, NULL), item_visibility) AS item_visibility,
        coalesce(outlet_size,
                 (SELECT coalesce(o.outlet_size, 'Medium') FROM accepted o
                  WHERE o.outlet_type = r.outlet_type
                    AND o.outlet_location_type = r.outlet_location_type
                  GROUP BY o.outlet_size ORDER BY count(o.outlet_size) DESC, o.outlet_size LIMIT 1),
                 (SELECT o.outlet_size FROM accepted o WHERE o.outlet_type = r.outlet_type
                  GROUP BY o.outlet_size ORDER BY count(o.outlet_size) DESC, o.outlet_size LIMIT 1),
                 'Medium') AS outlet_size
    ), {ATTRIBUTE_REJECTION_REASON_SQL} AS fault, {FITTED_EDGES_SQL}, {_FITTED_LEVELS_SQL}
    FROM later r
), measured AS (
    SELECT *, {CATEGORY_CODE_SQL} AS item_category_encoded,
           list_position(subcategories, {SUBCATEGORY_SQL}) - 1 AS item_subcategory_encoded,
           2013 - outlet_establishment_year AS outlet_years,
           (outlet_years - 1) // 10 AS outlet_age_binned,
           coalesce((item_visibility - low) / nullif(high - low, 0), 0)
               AS item_visibility_normalized,
           {PRICE_TIER_SQL} AS price_tier,
           coalesce(item_mrp / nullif(usual_price, 0), 1) AS mrp_outlet_type_ratio,
           coalesce(item_visibility / nullif(usual_visibility, 0), 1) AS visibility_meanratio,
           {PRICE_DECILE_SQL} AS mrp_bins_10,
           ln(if(item_mrp > -1, 1 + item_mrp, NULL)) AS item_mrp_log,
           item_category_encoded * outlet_years AS cat_outlet_interaction,
           {FAT_CODE_SQL} * item_category_encoded AS fat_category_interaction,
           item_weight / (item_visibility + 1e-3) AS weight_visibility_ratio,
           list_position(sizes, outlet_size) - 1 AS outlet_size_encoded,
           if(outlet_location_type IS NULL, len(locations),
              list_position(locations, outlet_location_type) - 1) AS outlet_location_type_encoded
    FROM repaired
    LEFT JOIN (SELECT item_type, min(item_visibility) AS low, max(item_visibility) AS high
               FROM cleaned GROUP BY ALL) USING (item_type)
    LEFT JOIN (SELECT outlet_type, avg(item_mrp) AS usual_price FROM cleaned GROUP BY ALL)
        USING (outlet_type)
    LEFT JOIN (SELECT item_identifier, avg(item_visibility) AS usual_visibility
               FROM cleaned GROUP BY ALL) USING (item_identifier)
)
SELECT *, CASE WHEN fault IS NOT NULL THEN fault
               WHEN item_weight IS NULL THEN 'weight'
               WHEN item_subcategory_encoded + outlet_size_encoded + outlet_location_type_encoded
                    + usual_price IS NULL THEN 'unseen' END AS reason,
       if(reason IS NULL, {_FEATURE_VECTOR_SQL}, NULL) AS features
FROM measured
"""

TRANSFORM_NEW_ROWS_SQL = f"""
WITH later AS ({DISTINCT_REQUESTS_SQL})
SELECT request_id, reason, features FROM ({_FROZEN_FEATURES_SQL})
"""


def transform_new_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the fitted pipeline to new requests, returning features or a rejection reason."""
    prepared_df = build_deterministic_features(spark, sf_dir).preparation.transform(
        read_requests(spark, sf_dir)
    )
    return prepared_df.select("request_id", REASON, "features")


FEATURES_FIT_ON_TRAIN_SQL = f"""
WITH later AS (SELECT row_id, {FINITE_ATTRIBUTES_SQL} FROM test_rows)
SELECT row_id, reason, features
FROM (WITH test_rows AS (FROM later WHERE false) FROM ({_FROZEN_FEATURES_SQL}))
"""


def features_fit_on_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transform scoring rows using training statistics only, to avoid leakage between them."""
    train_df, test_df = read_inputs(spark, sf_dir)
    pipeline = features.build_features(
        train_df, settings=features.REPRODUCIBLE_SETTINGS
    ).preparation
    return pipeline.transform(test_df).select(ROW_ID, REASON, "features")


_LEVELS_SQL = f"""
    unnest(['item_subcategory', 'item_fat_content', 'item_type', 'outlet_size',
            'outlet_location_type', 'outlet_type']) AS column_name,
    unnest([{SUBCATEGORY_SQL}, {CANONICAL_FAT_SQL}, item_type, outlet_size,
            outlet_location_type, outlet_type]) AS level
"""

UNSEEN_LEVELS_SQL = f"""
SELECT column_name, level, count(*) AS request_count, min(request_id) AS first_request_id
FROM (SELECT request_id, {_LEVELS_SQL} FROM ({DISTINCT_REQUESTS_SQL}))
ANTI JOIN (SELECT {_LEVELS_SQL} FROM ({CLEAN_ROWS_SQL})) USING (column_name, level)
WHERE level IS NOT NULL
GROUP BY column_name, level
"""


def unseen_levels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the categorical levels in new requests that the fitted encoders have not seen."""
    cleaned = features.CleanedInputs(
        *read_inputs(spark, sf_dir), features.REPRODUCIBLE_SETTINGS
    )
    requests_df = read_table(spark, sf_dir, "score_requests")
    unseen_df = preparation.find_unseen_levels(
        cleaned.summaries.levels(), requests_df, "request_id"
    )
    return unseen_df.withColumnsRenamed(
        {"row_count": "request_count", "first_id": "first_request_id"}
    )
