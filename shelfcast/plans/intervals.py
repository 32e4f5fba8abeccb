"""Prediction intervals for inventory planning, estimated from out-of-fold residuals."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.base import (
    ALL,
    LABEL,
    PREDICTION,
    RegressionModel,
    Regressor,
    TrainingSet,
)
from shelfcast.models.folds import Folds, predict_out_of_fold, prediction_column
from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.operators.quantiles import Tally
from shelfcast.plans.scoring import to_sales_scale
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import SALES


@dataclass(frozen=True)
class IntervalModel:
    """A model with per-segment residual quantiles; small segments fall back to ``overall``."""

    model: RegressionModel
    segments: Lookup
    overall: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        regressor: Regressor,
        by: Sequence[str],
        coverage: float = 0.9,
        min_rows: int = 100,
    ) -> "IntervalModel":
        """Fit on all rows, and compute exact residual quantiles by five-fold cross-validation.

        Segments are grouped on ``by``, and need at least ``min_rows`` rows for their own quantiles.
        """
        if not 0 < coverage < 1:
            raise ValueError(f"the coverage must lie between 0 and 1, not {coverage}")
        tail_prob = Fraction((1 - coverage) / 2).limit_denominator(2000)
        folds = Folds.cut(df)
        training_set = TrainingSet(df, folds.subsets)
        model = training_set.fit(regressor, [ALL, *folds.complements])[0]
        predictions_df = predict_out_of_fold(training_set, folds, {"unseen": regressor})
        residuals_df = predictions_df.withColumn(
            "error", F.col(LABEL) - F.col(prediction_column("unseen"))
        )
        value_counts = Tally.count(residuals_df, [*by, "error"])

        def compute_bounds(keys: Sequence[str]) -> DataFrame:
            return value_counts.quantiles("error", tail_prob.denominator, keys).select(
                *keys,
                GROUP_ROWS,
                F.col("value_count").alias("residual_count"),
                F.element_at("quantiles", tail_prob.numerator).alias("_below"),
                F.element_at("quantiles", -tail_prob.numerator).alias("_above"),
            )

        tasks = [
            lambda: Lookup.of(
                compute_bounds(by).where(F.col("residual_count") >= min_rows), by
            ),
            lambda: compute_bounds([]).drop(GROUP_ROWS).first().asDict(),
        ]
        return cls(model, *run_in_parallel(df.sparkSession, tasks))

    def forecast(self, df: DataFrame, log_target: bool = True) -> DataFrame:
        """Add the predicted sales, ``sales_low``, ``sales_high`` and ``residual_count``."""
        bounds = {
            name: F.coalesce(name, F.lit(value)) for name, value in self.overall.items()
        }
        scored_df = self.segments.attach(self.model.transform(df)).withColumns(bounds)
        offsets = {
            SALES: F.lit(0.0),
            "sales_low": F.col("_below"),
            "sales_high": F.col("_above"),
        }
        sales_columns = {
            name: to_sales_scale(F.col(PREDICTION) + offset, log_target)
            for name, offset in offsets.items()
        }
        return scored_df.withColumns(sales_columns).drop("_below", "_above")
