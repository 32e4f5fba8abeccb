"""Base classes shared by all regressors.

Model selection fits the same regressor on many overlapping subsets of one table: the training
split, each fold's training rows and the full dataset. Regressors therefore fit a list of subsets
at once, sharing each pass over the table.
"""

import threading
from abc import abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from typing import Any, NamedTuple, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.models.settings import Settings

FEATURES = "features"
LABEL = "label"
PREDICTION = "prediction"
ALL = "all"

# Subset membership is stored as a bitmask in a signed 64-bit integer.
MAX_SUBSETS = 63


class RegressionModel(Model, MLReadable, MLWritable):
    """A fitted model. ``transform`` adds ``prediction`` to rows with a ``features`` array."""

    def __post_init__(self) -> None:
        super().__init__()

    @abstractmethod
    def add_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``, which is null where ``features`` is null."""

    @classmethod
    def add_chosen_prediction(
        cls, df: DataFrame, output_col: str, models: Sequence[Self], index_col: str
    ) -> DataFrame:
        """Add each row's prediction from the model whose index is in ``index_col``."""
        pred_cols = [f"_by_model_{i}" for i in range(len(models))]
        for name, model in zip(pred_cols, models):
            df = model.add_prediction(df, name)
        return df.withColumn(output_col, F.get(F.array(*pred_cols), index_col)).drop(
            *pred_cols
        )

    @property
    def size_bytes(self) -> int:
        """The number of bytes broadcast to each Python worker for scoring."""
        return 0

    def release(self) -> None:
        """Release the executor resources used for scoring. The model remains usable."""

    def write(self) -> MLWriter:
        # Avoid a circular import: the store imports every model type and so depends on this module.
        from shelfcast.models.store import ModelWriter

        return ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        from shelfcast.models.store import ModelReader

        return ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.add_prediction(dataset, PREDICTION)


class Regressor(Estimator, Settings):
    """An estimator configured as a dataclass. Requires ``row_id``, ``features`` and ``label``."""

    def __post_init__(self) -> None:
        super().__init__()

    @abstractmethod
    def fit_subsets(
        self, data: "TrainingSet", subsets: Sequence[str]
    ) -> list[RegressionModel]:
        """Fit one model per named subset, using only that subset's labels."""

    def _fit(self, dataset: DataFrame) -> RegressionModel:
        return TrainingSet(dataset).fit(self, [ALL])[0]


class SubsetSummary(NamedTuple):
    """The row count and mean label of a subset."""

    rows: int
    mean_label: float | None


class TrainingSet:
    """A labelled DataFrame with named subsets and a cache of computed results."""

    def __init__(self, df: DataFrame, subsets: Mapping[str, Column] | None = None):
        self.rows = df
        self.spark = df.sparkSession
        self.subsets = {ALL: F.lit(True), **(subsets or {})}
        if len(self.subsets) > MAX_SUBSETS:
            raise ValueError(f"a training set can have at most {MAX_SUBSETS} subsets")
        self._results: dict[Hashable, Any] = {}
        self._locks = defaultdict(threading.Lock)
        self._locking = threading.Lock()

    def bit(self, subset: str) -> int:
        """Return the subset's bit index in the ``membership`` bitmask."""
        return list(self.subsets).index(subset)

    def membership(self) -> Column:
        """Return a bitmask column with one bit set for each subset the row belongs to."""
        flags = [
            predicate.eqNullSafe(True).cast("bigint")
            for predicate in self.subsets.values()
        ]
        return sum(F.shiftleft(flag, bit) for bit, flag in enumerate(flags))

    def summary(self, subset: str) -> SubsetSummary:
        """Return a subset's summary. All subsets are aggregated in a single pass."""

        def collect_stats() -> list:
            return (
                self.rows.groupBy(self.membership())
                .agg(F.count("*"), F.sum(LABEL))
                .collect()
            )

        bit = self.bit(subset)
        stats = sorted(
            row for row in self.shared("cells", collect_stats) if row[0] >> bit & 1
        )
        size = sum(count for _, count, _ in stats)
        return SubsetSummary(
            size, sum(total for _, _, total in stats) / size if size else None
        )

    def shared(self, key: Hashable, compute: Callable[[], Any]) -> Any:
        """Return the cached result of ``compute``, run once per key even with concurrent fits."""
        with self._lock(key):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def fit(
        self, regressor: Regressor, subsets: Sequence[str]
    ) -> list[RegressionModel]:
        """Return the regressor's model for each subset, fitting all uncached subsets together."""
        key = repr(regressor)
        with self._lock(key):
            missing = [name for name in subsets if (key, name) not in self._results]
            if missing:
                for name, model in zip(
                    missing, regressor.fit_subsets(self, missing), strict=True
                ):
                    self.adopt(regressor, name, model)
            return [self._results[key, name] for name in subsets]

    def adopt(self, regressor: Regressor, subset: str, model: RegressionModel) -> None:
        """Cache a model known to be the result of fitting ``regressor`` on ``subset``."""
        self._results[repr(regressor), subset] = model

    def _lock(self, key: Hashable) -> threading.Lock:
        with self._locking:
            return self._locks[key]
