"""Weighted voting and stacking ensembles of regressors."""

from abc import abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.base import (
    FEATURES,
    LABEL,
    PREDICTION,
    RegressionModel,
    Regressor,
    TrainingSet,
)
from shelfcast.models.folds import (
    Folds,
    fit_members,
    predict_out_of_fold,
    prediction_column,
)
from shelfcast.models.linear import LinearModel, LinearRegressor, Ridge
from shelfcast.models.trees import check_broadcast_size
from shelfcast.runtime.scratch import quoted


def rank_weights(count: int, base: float = 1.0, step: float = 0.5) -> list[float]:
    """Return voting weights for members ranked best first, based on rank rather than error."""
    return [base + step * reverse_rank for reverse_rank in range(count, 0, -1)]


@dataclass
class EnsembleModel(RegressionModel):
    """An ensemble of fitted models. ``transform`` also adds a prediction column per member."""

    members: Mapping[str, RegressionModel]

    @property
    @abstractmethod
    def blend(self) -> LinearModel:
        """The linear model that combines the predictions, with coefficients in member order."""

    def add_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        pred_cols = [f"_{output_col}_{i}" for i in range(len(self.members))]
        return self._add_all(df, pred_cols, output_col).drop(*pred_cols)

    @property
    def size_bytes(self) -> int:
        return sum(member.size_bytes for member in self.members.values())

    def release(self) -> None:
        for member in self.members.values():
            member.release()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._add_all(
            dataset, list(map(prediction_column, self.members)), PREDICTION
        )

    def _add_all(
        self, df: DataFrame, pred_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        check_broadcast_size(self.size_bytes)
        for name, member in zip(pred_cols, self.members.values()):
            df = member.add_prediction(df, name)
        return df.withColumn(
            output_col, self._blended(F.col(quoted(name)) for name in pred_cols)
        )

    def _blended(self, predictions: Iterable[Column]) -> Column:
        terms = zip(predictions, self.blend.coefficients, strict=True)
        return sum(
            (prediction * weight for prediction, weight in terms), self.blend.intercept
        )


@dataclass
class VotingModel(EnsembleModel):
    """An ensemble that predicts the weighted mean of its members' predictions."""

    weights: Sequence[float]

    @property
    def blend(self) -> LinearModel:
        return LinearModel(0.0, [weight / sum(self.weights) for weight in self.weights])


@dataclass
class StackingModel(EnsembleModel):
    """An ensemble that combines its members' predictions with a linear meta-model."""

    combiner: LinearModel

    @property
    def blend(self) -> LinearModel:
        return self.combiner


@dataclass
class Voting(Regressor):
    """A voting regressor with ``members`` best first. ``weights`` defaults to ``rank_weights``."""

    members: Mapping[str, Regressor]
    weights: Sequence[float] | None = None

    def fit_subsets(
        self, data: TrainingSet, subsets: Sequence[str]
    ) -> list[VotingModel]:
        weights = self.weights or rank_weights(len(self.members))
        if len(weights) != len(self.members):
            raise ValueError(
                f"{len(self.members)} members cannot have {len(weights)} weights"
            )
        fitted = fit_members(data, self.members, list(subsets))
        return [
            VotingModel(dict(zip(fitted, models)), weights)
            for models in zip(*fitted.values())
        ]


@dataclass
class Stacking(Regressor):
    """A stacking regressor that fits ``combiner`` only on its members' out-of-fold predictions."""

    members: Mapping[str, Regressor]
    combiner: LinearRegressor = field(default_factory=Ridge)
    folds: int = 5

    def fit_subsets(
        self, data: TrainingSet, subsets: Sequence[str]
    ) -> list[StackingModel]:
        predicates = {name: data.subsets[name] for name in subsets}
        cv_splits = Folds.cut_subsets(data.rows, predicates, self.folds)
        cv_data = TrainingSet(
            data.rows, {k: v for cv in cv_splits for k, v in cv.subsets.items()}
        )
        return [self.fit_folds(cv_data, cv) for cv in cv_splits]

    def fit_folds(self, data: TrainingSet, folds: Folds) -> StackingModel:
        """Fit on folds already defined in ``data``, reusing any cached member models."""
        fitted = fit_members(data, self.members, [folds.whole, *folds.complements])
        meta_features = F.array(
            *map(quoted, map(prediction_column, self.members))
        ).alias(FEATURES)
        combiner = self.combiner.fit(
            predict_out_of_fold(data, folds, self.members).select(meta_features, LABEL)
        )
        for model in chain(*fitted.values()):
            model.release()
        return StackingModel(
            {name: models[0] for name, models in fitted.items()}, combiner
        )
