"""Test that the linear regressors minimise their documented objective functions."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline

from shelfcast.models.linear import ElasticNet, Lasso, LinearModel, Ridge
from shelfcast.models.moments import Moments
from tests import brute_force
from tests.support import make_training_df, get_physical_plan, predictions

ESTIMATOR_REFERENCE_PAIRS = [
    (Ridge(), brute_force.ridge),
    (Lasso(), brute_force.lasso),
    (ElasticNet(), brute_force.elastic_net),
]


@pytest.mark.parametrize(
    ("regressor", "slope"),
    [(Ridge(), 1.6), (Lasso(), 1.9985), (ElasticNet(), 1.997752)],
)
def test_fit_matches_hand_computed_coefficients(spark, regressor, slope):
    model = regressor.fit(make_training_df(spark, [[-1], [0], [1]], [0, 2, 4]))
    assert [model.intercept, *model.coefficients] == pytest.approx([2, slope], abs=1e-6)


@pytest.mark.parametrize("rows", [6, 40, 400])
@pytest.mark.parametrize(("regressor", "plain"), ESTIMATOR_REFERENCE_PAIRS)
def test_solver_handles_duplicate_collinear_and_constant_features(
    regressor, plain, rows
):
    for seed in range(5):
        rng = np.random.default_rng(seed)
        a, b, c, noise = rng.normal(size=(4, rows))
        one_hot = np.eye(3)[rng.integers(0, 3, rows)]
        features = np.column_stack(
            [a, a, b, a + b, b + 0.01 * c, np.full(rows, 0.1), one_hot]
        )
        labels = 7 + a - 2 * b + one_hot[:, 0] + noise
        design = np.column_stack([np.ones(rows), features, labels])
        model = regressor.solve(Moments(design.T @ design))
        actual = model.intercept + features @ model.coefficients
        expected = brute_force.apply(plain(features, labels), features)
        assert actual == pytest.approx(expected, abs=1e-7)


def test_regressor_works_as_pipeline_stage_and_scores_in_jvm(spark):
    training_df = make_training_df(spark, [[-1], [0], [1]], [0, 2, 4])
    model = Pipeline(stages=[Ridge()]).fit(training_df)
    assert predictions(model, training_df) == pytest.approx([0.4, 2, 3.6])
    assert "Python" not in get_physical_plan(
        model.transform(training_df.repartition(2))
    )


def test_identical_rows_get_identical_predictions(spark):
    row, coefficients = np.random.default_rng(0).normal(size=(2, 45))
    df = make_training_df(spark, [row] * 1003, [0] * 1003)
    assert len(set(predictions(LinearModel(0.1, coefficients.tolist()), df))) == 1


def test_fit_rejects_non_finite_or_empty_input(spark):
    training_df = make_training_df(spark, [[math.nan], [0]], [0, 2])
    with pytest.raises(ValueError, match="finite"):
        Ridge().fit(training_df)
    with pytest.raises(ValueError, match="no rows"):
        Ridge().fit(training_df.limit(0))
