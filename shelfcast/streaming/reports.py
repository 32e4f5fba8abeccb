"""Streaming jobs that consume sales reports to monitor model error and refit the model."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shelfcast.models.base import ALL, TrainingSet
from shelfcast.models.linear import LinearRegressor
from shelfcast.models.moments import Moments, get_subset_moments
from shelfcast.operators.tables import create_local_df
from shelfcast.plans.features import Features
from shelfcast.plans.scoring import SalesModel
from shelfcast.plans.validation import (
    ATTRIBUTE_RULES,
    VALID_SALES_CONDITION,
    passes_rules,
)
from shelfcast.runtime import files
from shelfcast.schema import REPORT_SCHEMA
from shelfcast.sources.batch_tables import create_running_sum_table
from shelfcast.streaming.job import StreamJob, deduplicate_messages, read_message_stream

_DAY_KEYS = {"report_day": "date", "outlet_type": "string"}
_DAY_SUMS = {
    "reports": "bigint",
    "squares": "double",
    "predictions": "double",
    "labels": "double",
}


class DailyError(StreamJob):
    """Tracks a fixed model's error per day and outlet type. Late reports update their event day."""

    def __init__(self, spark: SparkSession, folder: str, model: SalesModel):
        super().__init__(spark, folder)
        self.model = model
        self._sums = create_running_sum_table(
            spark, f"{folder}/sums", _DAY_KEYS, _DAY_SUMS
        )

    def source(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        reports = read_message_stream(
            reader, input_path, REPORT_SCHEMA | self.model.preparation.extra_types
        )
        return _deduplicate_valid_reports(reports.dropna(subset="reported_at"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_df = self.model.regressor.transform(
            self.model.labelled_features(batch_df)
        )
        increments = scored_df.selectExpr(
            "CAST(reported_at AS date) AS report_day",
            "outlet_type",
            "1L AS reports",
            "pow(prediction - label, 2) AS squares",
            "prediction AS predictions",
            "label AS labels",
        )
        self._sums.append(increments, batch_id)

    def read(self) -> DataFrame:
        """Return the current error metrics, in label units."""
        return self._sums.read().selectExpr(
            *_DAY_KEYS,
            "reports AS report_count",
            "sqrt(squares / reports) AS rmse",
            "predictions / reports AS mean_prediction",
            "labels / reports AS mean_label",
        )


class LinearRefit(StreamJob):
    """Incrementally refits a linear model to match a full fit on the training data and all reports.

    Preprocessing is frozen, so each batch only adds its moments to the stored totals and writes a
    new version to ``model_folder``. ``SalesModel.load`` always finds a complete model there.
    """

    def __init__(self, spark: SparkSession, folder: str, regressor: LinearRegressor):
        super().__init__(spark, folder)
        self.regressor = regressor
        self.model_folder = f"{folder}/model"
        self._model: SalesModel | None = None

    def load_initial(self, features: Features) -> None:
        """Freeze preprocessing and fit the initial model. No-op if already initialized."""
        if self._moments_after(0) is None:
            moments = get_subset_moments(TrainingSet(features.training()), ALL)
            fitted = self.regressor.solve(moments)
            self._model = SalesModel(
                features.preparation, fitted, features.log_target, moments.rows
            )
            self._model.save(self.model_folder)
            self._store(moments, 0)

    def source(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        self._model = self._model or SalesModel.load(self.spark, self.model_folder)
        reports = read_message_stream(
            reader, input_path, REPORT_SCHEMA | self._model.preparation.extra_types
        )
        return _deduplicate_valid_reports(reports)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_moments = get_subset_moments(
            TrainingSet(self._model.labelled_features(batch_df)), ALL
        )
        moments = self._moments_after(batch_id) + batch_moments
        fitted = self.regressor.solve(moments)
        self._model = replace(self._model, regressor=fitted, trained_rows=moments.rows)
        self._model.save_regressor(self.model_folder)
        self._store(moments, batch_id + 1)

    def coefficients(self) -> DataFrame:
        """Return saved coefficients by ``feature_no`` (0 is the intercept) and ``trained_rows``."""
        model, metadata = SalesModel.load_regressor(self.spark, self.model_folder)
        records = [
            {"feature_no": feature_no, "coefficient": value, **metadata}
            for feature_no, value in enumerate([model.intercept, *model.coefficients])
        ]
        schema = "feature_no int, coefficient double, trained_rows bigint"
        return create_local_df(self.spark, records, schema)

    def _moments_after(self, num_batches: int) -> Moments | None:
        products = files.read_json(
            self.spark, f"{self.folder}/moments/{num_batches:012d}.json"
        )
        return None if products is None else Moments(np.array(products))

    def _store(self, moments: Moments, num_batches: int) -> None:
        path = f"{self.folder}/moments/{num_batches:012d}.json"
        files.write_json(self.spark, path, moments.products.tolist())


def _deduplicate_valid_reports(reports: DataFrame) -> DataFrame:
    """Drop invalid reports, then deduplicate by ``report_id``.

    Filtering first keeps invalid reports out of the state store, and is safe because duplicates
    are identical.
    """
    return deduplicate_messages(
        reports.where(passes_rules(ATTRIBUTE_RULES)).where(VALID_SALES_CONDITION),
        "report_id",
    )
