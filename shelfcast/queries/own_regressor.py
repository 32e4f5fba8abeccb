"""Example custom regressor built on plain ``pyspark.ml``, with no dependency on this package."""

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BinMeanModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Predicts from one feature's bin index. State is held in Params so the model can be saved."""

    feature = Param(
        Params._dummy(), "feature", "place of the bin number", TypeConverters.toInt
    )
    means = Param(
        Params._dummy(), "means", "prediction per bin", TypeConverters.toListFloat
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        bin_index = _get_bin_index(self.getOrDefault(self.feature))
        return dataset.withColumn(
            "prediction", F.get(F.lit(self.getOrDefault(self.means)), bin_index)
        )


class BinMean(Estimator):
    """Fits the mean label per bin of a feature, falling back to the global mean for empty bins."""

    def __init__(self, feature: int, bins: int):
        super().__init__()
        self.feature, self.bins = feature, bins

    def _fit(self, dataset: DataFrame) -> BinMeanModel:
        binned_df = dataset.select(_get_bin_index(self.feature).alias("bin"), "label")
        mean_exprs = (
            F.avg(F.when(F.col("bin") == i, F.col("label"))) for i in range(self.bins)
        )
        means = binned_df.agg(
            *(F.coalesce(expr, F.avg("label")) for expr in mean_exprs)
        ).first()
        model = BinMeanModel()
        model.set(model.feature, self.feature)
        model.set(model.means, list(means))
        return model


def _get_bin_index(feature: int) -> Column:
    return vector_to_array(F.col("features"))[feature].cast("int")
