"""Sufficient statistics for least squares: summed cross products of the features and label.

The statistics are additive across sets of rows, so one pass covers every penalty and every fold,
and a stream can update a model incrementally without rereading old rows.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from shelfcast.models.arrays import to_matrix
from shelfcast.models.base import FEATURES, LABEL, TrainingSet
from shelfcast.runtime.session import ship_package


@dataclass(frozen=True)
class Moments:
    """The Gram matrix Z'Z, where each row of Z is ``[1, *features, label]``."""

    products: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        if not (self.rows and other.rows):
            return self if self.rows else other
        return Moments(self.products + other.products)

    @property
    def rows(self) -> int:
        """The number of rows aggregated."""
        return round(self.products[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The feature means, followed by the label mean."""
        return self.products[0, 1:] / self.rows

    @property
    def covariances(self) -> np.ndarray:
        """Population covariances in the order of ``means``; exactly 0 for a constant column."""
        second_moments = self.products[1:, 1:] / self.rows
        covariances = second_moments - np.outer(self.means, self.means)
        has_variance = covariances.diagonal() > 1e-13 * second_moments.diagonal()
        return covariances * np.outer(has_variance, has_variance)


def get_subset_moments(data: TrainingSet, subset: str) -> Moments:
    """Return a subset's moments. All subsets are aggregated in a single pass."""
    by_membership = data.shared("moments", lambda: _sum_moments_by_membership(data))
    bit = data.bit(subset)
    parts = [
        moments
        for membership, moments in by_membership.items()
        if membership >> bit & 1
    ]
    return sum(parts, Moments(np.zeros((1, 1))))


def _sum_moments_by_membership(data: TrainingSet) -> dict[int, Moments]:
    ship_package(data.spark)
    df = data.rows.select(data.membership(), FEATURES, F.col(LABEL).cast("double"))
    partial_sums = df.toDF("membership", FEATURES, LABEL).mapInArrow(
        _partition_cross_products,
        "membership bigint, i bigint, j bigint, product double",
    )
    totals = partial_sums.groupBy("membership", "i", "j").sum("product").toArrow()
    membership, i, j, product = (column.to_numpy() for column in totals.columns)
    bitmasks, group_idx = np.unique(membership, return_inverse=True)
    width = j.max(initial=0) + 1
    products = np.zeros((len(bitmasks), width, width))
    products[group_idx, i, j] = products[group_idx, j, i] = product
    return dict(zip(bitmasks.tolist(), map(Moments, products)))


def _partition_cross_products(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(float)
    for batch in batches:
        membership = batch["membership"].to_numpy()
        label = batch[LABEL].to_numpy(zero_copy_only=False)
        matrix = np.column_stack(
            [np.ones(len(label)), to_matrix(batch[FEATURES]), label]
        )
        for bitmask in np.unique(membership):
            group = matrix[membership == bitmask]
            sums[bitmask] += group.T @ group
    for bitmask, products in sums.items():
        i, j = np.triu_indices_from(products)
        yield pa.record_batch(
            {
                "membership": np.full(len(i), bitmask),
                "i": i,
                "j": j,
                "product": products[i, j],
            }
        )
