"""Test rank-weighted voting, candidate failures and ensemble selection."""

from dataclasses import dataclass, field, replace

import numpy as np
import pytest

from shelfcast.models.base import Regressor
from shelfcast.models.ensembles import VotingModel, rank_weights
from shelfcast.models.linear import LinearModel, Ridge
from shelfcast.plans.selection import Candidate, TrainingSettings, train_ensemble
from tests.support import make_training_df, predictions


@dataclass
class ConstantRegressor(Regressor):
    """Two-feature regressor that predicts a constant. Fitting fails if `value` is None."""

    value: float | None

    def fit_subsets(self, data, subsets):
        return [LinearModel(float(self.value), [0.0, 0.0]) for _ in subsets]


@dataclass
class FaultInjectingRidge(Regressor):
    """Ridge regressor that records requested subsets and raises or predicts NaN on `bad_subset`."""

    alpha: float
    bad_subset: str = ""
    raises: bool = True
    asked: list[str] = field(default_factory=list, repr=False)

    def fit_subsets(self, data, subsets):
        self.asked += subsets
        if self.raises and self.bad_subset in subsets:
            raise RuntimeError("made-up failure")
        models = dict(zip(subsets, data.fit(Ridge(self.alpha), subsets)))
        models[self.bad_subset] = LinearModel(np.nan, [0.0, 0.0])
        return [models[name] for name in subsets]


@pytest.fixture(scope="module")
def rows(spark):
    a, b, noise = np.random.default_rng(3).normal(size=(3, 300))
    return make_training_df(spark, np.column_stack([a, b]), a + b**2 + 0.1 * noise)


def test_voting_model_predicts_weighted_mean(rows):
    members = {
        f"m{value}": LinearModel(float(value), [0.0, 0.0]) for value in (1, 2, 3, 4)
    }
    assert predictions(VotingModel(members, rank_weights(4)), rows) == pytest.approx(
        20 / 9
    )


@pytest.mark.parametrize(("value", "error"), [(None, TypeError), (np.nan, ValueError)])
def test_required_candidate_failure_aborts_training(rows, value, error):
    with pytest.raises(error):
        train_ensemble(
            rows, TrainingSettings((Candidate("broken", ConstantRegressor(value)),))
        )


def test_selects_voting_when_rmse_is_tied(spark):
    df = make_training_df(spark, np.arange(40).reshape(20, 2), [2.0] * 20)
    result = train_ensemble(
        df, TrainingSettings((Candidate("exact", ConstantRegressor(2.0)),))
    )
    assert result.voting.rmse == result.stacking.rmse
    assert result.winner == "voting"
