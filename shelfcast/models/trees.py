"""Fitted tree ensembles with Arrow-based batch scoring."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.models.arrays import take_unchecked, to_matrix
from shelfcast.models.base import FEATURES, LABEL, RegressionModel
from shelfcast.runtime.session import ship_package

# Size limit for broadcast trees. Their size depends on tree count and depth, not on row count.
MAX_MODEL_BYTES = 2**31

# Up to this many leaves, evaluating every split for all rows is faster than per-row node lookups.
_SMALL_TREE_LEAVES = 32


class Tree(NamedTuple):
    """A regression tree stored as parallel node arrays, with the root at index 0.

    A row goes to node ``left`` if its ``feature`` is at most ``threshold``, and otherwise to
    ``left + 1``. A leaf has an infinite threshold and is its own ``left``, so rows stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @property
    def leaves(self) -> int:
        """The number of leaves."""
        return (len(self.left) + 1) // 2

    def descend(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row. ``columns`` has shape (features, rows)."""
        flat_values = columns.ravel()
        row_ids = np.arange(columns.shape[1])
        offsets = self.feature * np.intp(len(row_ids))
        left = self.left.astype(np.intp)
        node = np.zeros_like(row_ids)
        for _ in range(self.depth):
            go_right = take_unchecked(
                flat_values, row_ids + take_unchecked(offsets, node)
            ) > take_unchecked(self.threshold, node)
            node = take_unchecked(left, node)
            node += go_right
        return node

    def reached(
        self, columns: np.ndarray, levels: int, node: int = 0
    ) -> np.ndarray | np.uint8:
        """Return each row's node index after up to ``levels`` splits. Indices must fit in uint8."""
        left = int(self.left[node])
        if not levels or left == node:
            return np.uint8(node)
        if_left, if_right = [
            self.reached(columns, levels - 1, child) for child in (left, left + 1)
        ]
        go_right = columns[self.feature[node]] > self.threshold[node]
        return if_left ^ go_right.view(np.uint8) * (if_left ^ if_right)

    def predict(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row of ``matrix``. Column-major input is fastest."""
        if 1 < self.leaves <= _SMALL_TREE_LEAVES:
            return take_unchecked(self.value, self.reached(matrix.T, self.depth))
        return take_unchecked(self.value, self.descend(matrix.T))


@dataclass(eq=False)
class TreeEnsembleModel(RegressionModel):
    """Predicts the base score ``start`` plus ``weight`` times the sum of the tree predictions."""

    start: float
    weight: float
    trees: Sequence[Tree] = field(repr=False)
    _broadcasts: dict[str, Broadcast] = field(
        default_factory=dict, init=False, repr=False
    )

    @property
    def max_depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return max((tree.depth for tree in self.trees), default=0)

    @property
    def max_leaves(self) -> int:
        """The number of leaves in the largest tree."""
        return max((tree.leaves for tree in self.trees), default=0)

    @property
    def size_bytes(self) -> int:
        """The in-memory size of the trees on a worker."""
        return sum(array.nbytes for tree in self.trees for array in tree[:4])

    def add_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        return df.withColumn(
            output_col, _make_scorer(df.sparkSession, [self])(FEATURES, F.lit(0))
        )

    @classmethod
    def add_chosen_prediction(
        cls, df: DataFrame, output_col: str, models: Sequence[Self], index_col: str
    ) -> DataFrame:
        return df.withColumn(
            output_col, _make_scorer(df.sparkSession, models)(FEATURES, index_col)
        )

    def release(self) -> None:
        for broadcast in self._broadcasts.values():
            broadcast.unpersist()

    def staged_rmse(self, df: DataFrame, group_col: str) -> DataFrame:
        """Compute ``rmse`` per value of the string column ``group_col`` and number of ``trees``.

        The full curve takes one pass: tasks add trees one by one and emit sums of squared errors.
        """
        errors_df = df.select(
            F.col(group_col).alias("part"), FEATURES, LABEL
        ).mapInArrow(
            partial(_staged_errors, self._broadcast(df.sparkSession)),
            "part string, trees bigint, rows bigint, squares double",
        )
        stages = errors_df.groupBy(
            F.col("part").alias(group_col), F.col("trees").cast("int").alias("trees")
        )
        return stages.agg(F.sqrt(F.sum("squares") / F.sum("rows")).alias("rmse"))

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        sc = spark.sparkContext
        if sc.applicationId not in self._broadcasts:
            check_broadcast_size(self.size_bytes)
            ship_package(spark)
            payload = self.start, self.weight, self.trees
            self._broadcasts[sc.applicationId] = sc.broadcast(payload)
        return self._broadcasts[sc.applicationId]


def check_broadcast_size(size_bytes: int) -> None:
    """Raise ``ValueError`` if the trees a task needs at once are too large to broadcast."""
    if size_bytes > MAX_MODEL_BYTES:
        raise ValueError(
            f"trees of {size_bytes:,} bytes are too large to send to every executor"
        )


def _make_scorer(
    spark: SparkSession, ensembles: Sequence[TreeEnsembleModel]
) -> Callable[..., Column]:
    """Build a scoring UDF that takes the features and the index of the model to apply."""
    check_broadcast_size(sum(model.size_bytes for model in ensembles))
    broadcasts = [model._broadcast(spark) for model in ensembles]

    @F.arrow_udf("double")
    def tree_prediction(features: pa.Array, model_index: pa.Array) -> pa.Array:
        has_features = features.is_valid().to_numpy(zero_copy_only=False)
        model_indices = model_index.to_numpy(zero_copy_only=False)
        predictions = np.full(len(features), np.nan)
        for index, model in enumerate(broadcasts):
            if (mask := has_features & (model_indices == index)).any():
                base_score, weight, trees = model.value
                matrix = np.asfortranarray(to_matrix(features.filter(mask)))
                predictions[mask] = base_score + weight * sum(
                    tree.predict(matrix) for tree in trees
                )
        return pa.array(predictions, mask=~has_features)

    return tree_prediction


def _staged_errors(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_score, weight, trees = model.value
    num_stages = len(trees) + 1
    for batch in batches:
        groups = batch["part"].to_numpy(zero_copy_only=False)
        for group in batch["part"].unique().to_pylist():
            group_batch = batch.filter(groups == group)
            matrix = np.asfortranarray(to_matrix(group_batch[FEATURES]))
            errors = base_score - group_batch[LABEL].to_numpy()
            sse = [errors @ errors]
            for tree in trees:
                errors += weight * tree.predict(matrix)
                sse.append(errors @ errors)
            columns = [
                [group] * num_stages,
                np.arange(num_stages),
                [len(errors)] * num_stages,
                sse,
            ]
            yield pa.record_batch(columns, ["part", "trees", "rows", "squares"])
