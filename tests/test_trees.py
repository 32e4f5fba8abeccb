"""Test worker memory tuning and training subset isolation for distributed learners."""

import gc
import platform
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models import arrays
from shelfcast.models.base import TrainingSet
from shelfcast.models.linear import Ridge
from tests.support import make_training_df, predictions


@pytest.fixture(scope="module")
def sample():
    """Return synthetic features and labels.

    Features have low cardinality so that every split point is a candidate. One feature is
    constant and one is the negation of another.
    """
    rng = np.random.default_rng(1)
    a, b, c = rng.integers(0, 20, (3, 600))
    rare = rng.random(600) < 0.02
    features = np.column_stack(
        [a, b - 7.5, np.ones(600), c > 9, rare, -a, ~rare & (c > 3)]
    )
    return features, 5 + np.sin(a) * (b > 8) + 3 * rare + rng.normal(0, 0.3, 600)


@pytest.fixture(scope="module")
def rows(spark, sample):
    return make_training_df(spark, *sample)


def test_worker_tuning_freezes_most_gc_objects(spark):
    def check_gc_frozen(_):
        arrays.settle_worker.cache_clear()
        arrays.settle_worker()
        return [len(gc.get_objects()) < gc.get_freeze_count() / 10]

    single_partition_rdd = spark.sparkContext.range(1, numSlices=1)
    assert single_partition_rdd.mapPartitions(check_gc_frozen).collect() == [True]


PAGE_FAULT_COUNT_SCRIPT = """
import resource, sys
import numpy as np
from shelfcast.models.arrays import settle_worker
if sys.argv[1] == "settled":
    settle_worker()
before = resource.getrusage(resource.RUSAGE_SELF).ru_minflt
for _ in range(50):
    [np.ones(2**17) for _ in range(20)]
print(resource.getrusage(resource.RUSAGE_SELF).ru_minflt - before)
"""


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="other allocators are not primed"
)
def test_worker_tuning_reduces_page_faults():
    def count_page_faults(worker_state):
        command = [sys.executable, "-c", PAGE_FAULT_COUNT_SCRIPT, worker_state]
        return int(
            subprocess.check_output(command, cwd=Path(arrays.__file__).parents[2])
        )

    assert count_page_faults("settled") < count_page_faults("fresh") / 5


@pytest.mark.parametrize("learner", [Ridge()])
def test_joint_fit_does_not_leak_labels_across_subsets(rows, learner):
    subsets = {"even": F.expr("row_id % 2 = 0"), "low": F.expr("row_id < 400")}
    joint_fit = TrainingSet(rows, subsets).fit(learner, ["all", "even", "low"])[1]
    corrupted_df = rows.withColumn(
        "label", F.when(subsets["even"], F.col("label")).otherwise(1e6)
    )
    isolated_fit = TrainingSet(corrupted_df, subsets).fit(learner, ["even"])[0]
    assert predictions(joint_fit, rows) == pytest.approx(
        predictions(isolated_fit, rows), abs=1e-9
    )
