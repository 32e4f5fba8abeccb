"""K-fold cross-validation and out-of-fold prediction."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.base import (
    ALL,
    PREDICTION,
    RegressionModel,
    Regressor,
    TrainingSet,
)
from shelfcast.models.trees import check_broadcast_size
from shelfcast.operators.splits import contiguous_folds_within
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import ROW_ID


@dataclass(frozen=True, eq=False)
class Folds:
    """A split of subset ``whole`` (the rows matching ``inside``) into ``count`` folds by row id."""

    whole: str
    inside: Column
    number: Column
    count: int

    @classmethod
    def cut(cls, df: DataFrame, num_folds: int = 5) -> "Folds":
        """Split all rows into contiguous folds."""
        return cls.cut_subsets(df, {ALL: F.lit(True)}, num_folds)[0]

    @classmethod
    def cut_subsets(
        cls, df: DataFrame, subsets: Mapping[str, Column], num_folds: int = 5
    ) -> list["Folds"]:
        """Split each named subset independently into contiguous folds."""
        fold_cols = contiguous_folds_within(
            df, ROW_ID, list(subsets.values()), num_folds
        )
        return [
            cls(*subset, col, num_folds)
            for subset, col in zip(subsets.items(), fold_cols)
        ]

    @property
    def complements(self) -> list[str]:
        """The name of each fold's training subset, which excludes that fold."""
        return [f"{self.whole} without fold {fold}" for fold in range(self.count)]

    @property
    def subsets(self) -> dict[str, Column]:
        """The ``TrainingSet`` predicates for the full subset and each fold's training subset."""
        train_predicates = [
            self.inside & (self.number != fold) for fold in range(self.count)
        ]
        return {
            self.whole: self.inside,
            **dict(zip(self.complements, train_predicates)),
        }


def prediction_column(member: str) -> str:
    """Return the name of an ensemble member's prediction column."""
    return f"{member}_{PREDICTION}"


def fit_members(
    data: TrainingSet, members: Mapping[str, Regressor], subsets: list[str]
) -> dict[str, list[RegressionModel]]:
    """Fit the members in parallel and return each member's models, one per subset."""
    tasks = [partial(data.fit, regressor, subsets) for regressor in members.values()]
    return dict(zip(members, run_in_parallel(data.spark, tasks)))


def predict_out_of_fold(
    data: TrainingSet, folds: Folds, members: Mapping[str, Regressor]
) -> DataFrame:
    """Return the rows in ``folds`` with their ``fold`` and each member's out-of-fold prediction."""
    df = data.rows.where(folds.inside).withColumn("fold", folds.number)
    fitted = fit_members(data, members, folds.complements)
    check_broadcast_size(
        sum(model.size_bytes for models in fitted.values() for model in models)
    )
    for name, models in fitted.items():
        df = type(models[0]).add_chosen_prediction(
            df, prediction_column(name), models, "fold"
        )
    return df


def cross_val_predict(
    df: DataFrame, members: Mapping[str, Regressor], num_folds: int = 5
) -> DataFrame:
    """Split ``df`` into ``num_folds`` folds and run ``predict_out_of_fold`` on all rows."""
    folds = Folds.cut(df, num_folds)
    return predict_out_of_fold(TrainingSet(df, folds.subsets), folds, members)
