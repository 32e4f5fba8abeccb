"""Planning queries: sales breakdowns, prediction intervals and assortment recommendations."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import years_since
from shelfcast.models.linear import Ridge
from shelfcast.operators.bands import Bands, summarise_by_bands
from shelfcast.plans import assortment
from shelfcast.plans.intervals import IntervalModel
from shelfcast.plans.scoring import SalesModel
from shelfcast.queries.common import ALL_ROWS_SQL, build_deterministic_features
from shelfcast.schema import AGE_EDGES, AS_OF_YEAR, PAIR_KEY, ROW_ID, SALES
from shelfcast.sources.tables import read_table

SALES_BY_BAND_SQL = f"""
SELECT CASE WHEN outlet_establishment_year BETWEEN 2003 AND 2012 THEN 'young'
            WHEN outlet_establishment_year BETWEEN 1993 AND 2002 THEN 'established'
            WHEN outlet_establishment_year BETWEEN 1983 AND 1992 THEN 'old'
            ELSE 'none' END AS age_band,
       CASE WHEN item_mrp > 200 THEN 'luxury' WHEN item_mrp > 100 THEN 'premium'
            WHEN item_mrp > 50 THEN 'standard' WHEN item_mrp > 0 THEN 'budget'
            ELSE 'none' END AS price_band,
       count(*) AS row_count, sum(item_outlet_sales) AS sales_total,
       avg(item_outlet_sales) AS mean_sales
FROM ({ALL_ROWS_SQL}) WHERE source = 'train'
GROUP BY ALL
"""


def sales_by_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate sales by outlet age and item price band over all training rows, valid or not."""
    outlet_age = years_since(F.col("outlet_establishment_year"), AS_OF_YEAR)
    price_band_spec = (0, 50, 100, 200, math.inf), (
        "budget",
        "standard",
        "premium",
        "luxury",
    )
    bands = {
        "age_band": Bands(outlet_age, AGE_EDGES, ("young", "established", "old")),
        "price_band": Bands(F.col("item_mrp"), *price_band_spec),
    }
    summary_df = summarise_by_bands(
        read_table(spark, sf_dir, "train_rows"), bands, SALES
    )
    return summary_df.withColumnsRenamed({"total": "sales_total", "mean": "mean_sales"})


def prediction_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each scoring row with ridge, with a 90% interval from per-outlet-type residuals."""
    features = build_deterministic_features(spark, sf_dir)
    model = IntervalModel.fit(
        features.training("outlet_type"), Ridge(), by=["outlet_type"]
    )
    forecast_df = model.forecast(features.scoring(*PAIR_KEY, "outlet_type"))
    return forecast_df.select(
        ROW_ID, *PAIR_KEY, "residual_count", SALES, "sales_low", "sales_high"
    )


def recommend_assortment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each outlet's top ten unstocked items, ranked by ridge-predicted sales."""
    features = build_deterministic_features(spark, sf_dir)
    return assortment.recommend_assortment(
        SalesModel.fit(features, Ridge()), features.cleaned
    )
