"""The deployable sales model and the batch scoring job that produces its forecasts."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clip_lower, inverse_log, log_transform
from shelfcast.models.base import LABEL, PREDICTION, RegressionModel, Regressor
from shelfcast.models.store import load_regressor, save_regressor
from shelfcast.plans.features import Features
from shelfcast.plans.preparation import Preparation
from shelfcast.plans.validation import REASON, VALID_SALES_CONDITION
from shelfcast.runtime.scratch import materialize
from shelfcast.runtime.session import run_in_parallel
from shelfcast.runtime.versions import add_version, get_current_version
from shelfcast.schema import (
    LABELLED_SCHEMA,
    PAIR_KEY,
    PREDICTION_HEADER,
    ROW_ID,
    SALES,
    TRAIN,
    to_ddl,
)
from shelfcast.sources.csv_export import read_export, write_export


def to_sales_scale(prediction: Column, log_target: bool = True) -> Column:
    """Convert to sales units: invert any log transform (no bias correction) and floor at 0."""
    return clip_lower(inverse_log(prediction) if log_target else prediction)


@dataclass(frozen=True)
class SalesModel:
    """A regressor bundled with its preprocessing pipeline, so it can score raw rows directly."""

    preparation: Preparation
    regressor: RegressionModel
    log_target: bool = True
    trained_rows: int | None = None

    @classmethod
    def fit(cls, features: Features, regressor: Regressor) -> "SalesModel":
        """Fit a regressor on all training rows in ``features``."""
        fitted_model = regressor.fit(features.training())
        return cls(
            features.preparation,
            fitted_model,
            features.log_target,
            features.row_counts[TRAIN],
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, in label units, to raw rows; null if a rejection ``reason`` is set."""
        return self.regressor.transform(self.preparation.transform(df))

    def forecast(self, df: DataFrame) -> DataFrame:
        """Run ``predict`` and add the prediction in sales units as ``item_outlet_sales``."""
        return self.predict(df).withColumn(
            SALES, to_sales_scale(F.col(PREDICTION), self.log_target)
        )

    def save(self, path: str) -> None:
        """Save the model as the current version under ``path``.

        If the save is interrupted, the previous version remains current.
        """
        spark = self.preparation.spark

        def write_version(version_dir: str) -> dict[str, Any]:
            write_tasks = [
                lambda: self.preparation.save(f"{version_dir}/preparation"),
                lambda: self._save_regressor(version_dir),
            ]
            run_in_parallel(spark, write_tasks)
            return {
                "log_target": self.log_target,
                "features": self.preparation.feature_names,
            }

        add_version(spark, path, write_version)

    def save_regressor(self, path: str) -> None:
        """Replace only the regressor of a saved model, which must have the same ``preparation``."""
        self._save_regressor(get_current_version(self.preparation.spark, path)[0])

    def _save_regressor(self, version_dir: str) -> None:
        spark = self.preparation.spark
        metadata = {"trained_rows": self.trained_rows}
        save_regressor(spark, self.regressor, f"{version_dir}/regressor", **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SalesModel":
        """Load the current version of a saved model from its self-contained directory."""
        version_dir, manifest = get_current_version(spark, path)
        preparation = Preparation.load(spark, f"{version_dir}/preparation")
        if preparation.feature_names != manifest["features"]:
            raise ValueError(f"the model in {path} was fitted on other features")
        regressor, metadata = load_regressor(spark, f"{version_dir}/regressor")
        return cls(preparation, regressor, manifest["log_target"], **metadata)

    @staticmethod
    def load_regressor(
        spark: SparkSession, path: str
    ) -> tuple[RegressionModel, dict[str, Any]]:
        """Load only the regressor of a saved model, along with its metadata."""
        return load_regressor(spark, f"{get_current_version(spark, path)[0]}/regressor")

    def labelled_features(self, reports: DataFrame) -> DataFrame:
        """Return the reports that are valid for training, with ``features`` and ``label`` added."""
        label = log_transform(F.col(SALES)) if self.log_target else F.col(SALES)
        features_df = self.preparation.transform(reports.where(VALID_SALES_CONDITION))
        return features_df.where(F.isnull(REASON)).withColumn(LABEL, label)


def build_predictions(model: SalesModel, scoring_df: DataFrame) -> DataFrame:
    """Score ``features`` and return row id, item, outlet and predicted sales; no label is read."""
    sales = to_sales_scale(F.col(PREDICTION), model.log_target)
    return model.regressor.transform(scoring_df).select(
        ROW_ID, *PAIR_KEY, sales.alias(SALES)
    )


def predict_sales(
    model: SalesModel, scoring_df: DataFrame, output_dir: str
) -> DataFrame:
    """Score preprocessed rows, and replace ``predictions`` (CSV, in input order) and ``model``."""
    predictions_df = materialize(build_predictions(model, scoring_df))
    write_tasks = [
        lambda: write_predictions(predictions_df, output_dir),
        lambda: model.save(f"{output_dir}/model"),
    ]
    run_in_parallel(scoring_df.sparkSession, write_tasks)
    return predictions_df


def write_predictions(predictions_df: DataFrame, output_dir: str) -> None:
    """Overwrite the ``predictions`` CSV directory. Part files sorted by name follow row id order."""
    export_df = (
        predictions_df.orderBy(ROW_ID).select(*PAIR_KEY, SALES).toDF(*PREDICTION_HEADER)
    )
    write_export(export_df, f"{output_dir}/predictions")


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions written by ``write_predictions``."""
    schema = {name: LABELLED_SCHEMA[name] for name in (*PAIR_KEY, SALES)}
    return read_export(spark, f"{output_dir}/predictions", to_ddl(schema))
