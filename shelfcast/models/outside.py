"""Regressor adapter for any ``pyspark.ml`` estimator: built-in, pipeline or user-defined."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.base import (
    FEATURES,
    LABEL,
    PREDICTION,
    RegressionModel,
    Regressor,
    TrainingSet,
)


@dataclass
class SparkMLModel(RegressionModel):
    """A fitted pipeline over vectors of ``width`` features. Saving requires writable stages."""

    pipeline: PipelineModel
    width: int

    def add_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        # Spark ML models fail on null vectors, so substitute zeros. Nest the caller's columns in a
        # struct to avoid name collisions.
        vector = array_to_vector(
            F.coalesce(FEATURES, F.array_repeat(F.lit(0.0), self.width))
        )
        input_df = df.select(F.struct("*").alias("_row"), vector.alias(FEATURES))
        prediction = F.when(
            F.isnotnull(f"_row.{FEATURES}"), F.col(PREDICTION).cast("double")
        )
        scored_df = self.pipeline.transform(input_df)
        return scored_df.select(
            F.col("_row").withField(f"`{output_col}`", prediction).alias("_row")
        ).select("_row.*")


@dataclass
class SparkMLRegressor(Regressor):
    """Wraps an estimator that reads a ``features`` vector and ``label`` and adds ``prediction``."""

    estimator: Estimator

    def fit_subsets(
        self, data: TrainingSet, subsets: Sequence[str]
    ) -> list[SparkMLModel]:
        if empty_subsets := [name for name in subsets if not data.summary(name).rows]:
            raise ValueError(f"there are no rows to fit in {empty_subsets}")
        num_features = data.shared(
            "width", lambda: data.rows.select(F.size(FEATURES)).first()[0]
        )

        def fit_subset(subset: str) -> SparkMLModel:
            subset_df = data.rows.where(data.subsets[subset])
            train_df = subset_df.select(
                array_to_vector(FEATURES).alias(FEATURES), LABEL
            )
            return SparkMLModel(
                Pipeline(stages=[self.estimator]).fit(train_df), num_features
            )

        # Fit sequentially: an estimator instance holds a single set of parameters in the JVM.
        return [fit_subset(subset) for subset in subsets]
