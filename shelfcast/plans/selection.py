"""Model selection: compare regressors, ensemble the top ones by voting and stacking, and refit."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.ml import Estimator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.draws import SEED
from shelfcast.functions.metrics import rmse
from shelfcast.functions.numeric import finite
from shelfcast.models.base import ALL, LABEL, RegressionModel, Regressor, TrainingSet
from shelfcast.models.boosting import (
    GradientBoosting,
    LeafwiseBoosting,
    RegularizedBoosting,
)
from shelfcast.models.ensembles import Stacking, Voting, rank_weights
from shelfcast.models.folds import (
    Folds,
    fit_members,
    predict_out_of_fold,
    prediction_column,
)
from shelfcast.models.forest import RandomForest
from shelfcast.models.linear import ElasticNet, Lasso, LinearRegressor, Ridge
from shelfcast.models.outside import SparkMLRegressor
from shelfcast.models.trees import check_broadcast_size
from shelfcast.operators.splits import FIT, VALIDATION, holdout_split
from shelfcast.operators.tables import create_local_df
from shelfcast.plans.progress import Progress, Stage
from shelfcast.runtime.scratch import quoted
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import ROW_ID

log = logging.getLogger(__name__)

SPLIT = "split"


@dataclass(frozen=True)
class Candidate:
    """A named regressor, or any ``pyspark.ml`` estimator that predicts ``label`` from ``features``.

    If an ``optional`` candidate fails at any stage, it is reported and training continues without it.
    """

    name: str
    regressor: Regressor | Estimator
    optional: bool = False

    def __post_init__(self) -> None:
        if not isinstance(self.regressor, Regressor):
            object.__setattr__(self, "regressor", SparkMLRegressor(self.regressor))


LINEAR_CANDIDATES = (
    Candidate("ridge", Ridge()),
    Candidate("lasso", Lasso()),
    Candidate("elastic_net", ElasticNet()),
)
ALL_CANDIDATES = (
    *LINEAR_CANDIDATES,
    Candidate("gradient_boosting", GradientBoosting()),
    Candidate("random_forest", RandomForest()),
    Candidate("regularized_boosting", RegularizedBoosting(), optional=True),
    Candidate("leafwise_boosting", LeafwiseBoosting(), optional=True),
)
LINEAR_MEMBERS = {
    candidate.name: candidate.regressor for candidate in LINEAR_CANDIDATES
}


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for the candidate models, ensemble size, validation and stacking."""

    candidates: Sequence[Candidate] = ALL_CANDIDATES
    keep: int = 4
    validation_fraction: float = 0.2
    folds: int = 5
    combiner: LinearRegressor = field(default_factory=Ridge)
    seed: int = SEED

    def __post_init__(self) -> None:
        names = [candidate.name for candidate in self.candidates] + [
            "voting",
            "stacking",
            "refit",
        ]
        if len(set(names)) < len(names):
            raise ValueError(
                f"every stage needs a name of its own, but they are {names}"
            )


class TrainingStopped(Exception):
    """Raised when training stops early on request. The message is the ``stop_after`` stage name."""


@dataclass(frozen=True)
class Leaderboard:
    """The stage results of the candidates, in their configured order."""

    stages: Sequence[Stage]
    settings: TrainingSettings
    validation_rows: int

    @property
    def ranking(self) -> list[str]:
        """Names of the successful candidates by ascending RMSE; ties keep the configured order."""
        successful = [stage for stage in self.stages if stage.model is not None]
        return [
            stage.name for stage in sorted(successful, key=lambda stage: stage.rmse)
        ]

    @property
    def weights(self) -> dict[str, float]:
        """The voting weights of the selected candidates, best first."""
        top_names = self.ranking[: self.settings.keep]
        return dict(zip(top_names, rank_weights(len(top_names))))

    def without(self, failures: Sequence[Stage]) -> "Leaderboard":
        """Return a copy with each of ``failures`` replacing the stage of the same name."""
        failed = {stage.name: stage for stage in failures}
        return replace(
            self, stages=[failed.get(stage.name, stage) for stage in self.stages]
        )

    def table(
        self, spark: SparkSession, extra_stages: Sequence[Stage] = ()
    ) -> DataFrame:
        """Return one row per candidate, followed by one row for each of ``extra_stages``."""
        ranks = {name: rank for rank, name in enumerate(self.ranking, 1)}
        optional = {
            candidate.name
            for candidate in self.settings.candidates
            if candidate.optional
        }
        records = [
            {
                "model": stage.name,
                "position": position,
                "is_optional": stage.name in optional,
                "status": stage.status,
                "message": stage.message,
                "reused": stage.reused,
                "fitted_rows": stage.fitted_rows,
                "validation_rows": self.validation_rows,
                "rmse": stage.rmse,
                "model_rank": ranks.get(stage.name),
                "weight": self.weights.get(stage.name),
            }
            for position, stage in enumerate([*self.stages, *extra_stages], 1)
        ]
        return create_local_df(
            spark,
            records,
            "model string, position int, is_optional boolean, status string, message string, "
            "reused boolean, fitted_rows bigint, validation_rows bigint, rmse double, "
            "model_rank int, weight double",
        )


@dataclass(frozen=True)
class SelectionResult:
    """The result of a training run. ``refit`` holds the best ensemble, fitted on all rows."""

    leaderboard: Leaderboard
    voting: Stage
    stacking: Stage
    winner: str
    refit: Stage

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per stage; ``chosen`` flags the selected ensemble."""
        stages_df = self.leaderboard.table(
            spark, [self.voting, self.stacking, self.refit]
        )
        return stages_df.withColumn("chosen", F.col("model") == self.winner)

    @property
    def report(self) -> dict[str, Any]:
        """A summary of validation RMSEs, failures, voting weights and the selected ensemble."""
        stages = [*self.leaderboard.stages, self.voting, self.stacking]
        return {
            "validation_rows": self.leaderboard.validation_rows,
            "validation_rmse": {stage.name: stage.rmse for stage in stages},
            "failures": {
                stage.name: stage.message for stage in stages if stage.message
            },
            "voting_weights": self.leaderboard.weights,
            "winner": self.winner,
        }


def split_holdout(
    df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> TrainingSet:
    """Add a holdout ``split`` column and return a training set with a 'fit' subset."""
    split_col = holdout_split(df, ROW_ID, settings.validation_fraction, settings.seed)
    return TrainingSet(df.withColumn(SPLIT, split_col), {FIT: F.col(SPLIT) == FIT})


def compare_candidates(
    data: TrainingSet,
    settings: TrainingSettings = TrainingSettings(),
    progress: Progress = Progress(),
    stop_after: str | None = None,
) -> Leaderboard:
    """Fit each candidate on the 'fit' subset from ``split_holdout`` and evaluate it on the holdout.

    A candidate is ranked only if fitting succeeds and all its validation predictions are finite.
    Each model is checkpointed to ``progress`` as soon as it is fitted. All models without a score
    are then evaluated in a single pass.
    """

    def fit_candidate(candidate: Candidate) -> Stage:
        (model,) = data.fit(candidate.regressor, [FIT])
        return Stage(candidate.name, model, data.summary(FIT).rows)

    def load_or_fit(candidate: Candidate) -> Stage:
        try:
            stage = progress.stage(
                data.spark, candidate.name, partial(fit_candidate, candidate)
            )
        except Exception as error:
            return _build_failed_stage(candidate, error)
        data.adopt(candidate.regressor, FIT, stage.model)
        return stage

    def evaluate(fitted_stages: Sequence[Stage]) -> list[Stage]:
        try:
            return _evaluate_stages(data, fitted_stages)
        except Exception as error:
            if len(fitted_stages) == 1:
                return [
                    _build_failed_stage(
                        scheduled[names.index(fitted_stages[0].name)], error
                    )
                ]
        # Evaluate each model separately to isolate the failure.
        return [evaluate([stage])[0] for stage in fitted_stages]

    names = [candidate.name for candidate in settings.candidates]
    scheduled = settings.candidates[
        : names.index(stop_after) + 1 if stop_after in names else None
    ]
    stages = run_in_parallel(
        data.spark, [partial(load_or_fit, candidate) for candidate in scheduled]
    )
    if unscored := [
        stage for stage in stages if stage.model is not None and stage.rmse is None
    ]:
        for stage in evaluate(unscored):
            progress.keep_score(data.spark, stage)
            stages[names.index(stage.name)] = stage
    _stop_if_requested(stop_after, *names)
    return Leaderboard(
        stages, settings, data.summary(ALL).rows - data.summary(FIT).rows
    )


def train_ensemble(
    df: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    progress: Progress = Progress(),
    stop_after: str | None = None,
) -> SelectionResult:
    """Select and fit an ensemble on a DataFrame with ``row_id``, ``features`` and ``label``.

    The top candidates are combined by voting and by stacking, both fitted without validation labels.
    Stacking is selected only if its validation RMSE is strictly lower. Only the top candidates are
    fitted on folds, and no model is fitted twice on the same rows. If an optional member fails on
    the folds or in the refit, the candidates are re-ranked without it.

    ``stop_after`` names a stage after which to raise ``TrainingStopped``, so that training can be
    resumed in a later run with the same ``progress``.
    """
    candidates = {candidate.name: candidate for candidate in settings.candidates}
    if stop_after not in (None, *candidates, "voting", "stacking"):
        raise ValueError(f"there is no stage {stop_after} to stop after")
    split_data = split_holdout(df, settings)
    parent_subsets = {name: split_data.subsets[name] for name in (FIT, ALL)}
    fold_sets = Folds.cut_subsets(split_data.rows, parent_subsets, settings.folds)
    data = TrainingSet(split_data.rows, fold_sets[0].subsets | fold_sets[1].subsets)

    leaderboard = compare_candidates(data, settings, progress, stop_after)
    while leaderboard.weights:
        try:
            return _select_ensemble(data, leaderboard, *fold_sets, progress, stop_after)
        except TrainingStopped:
            raise
        except Exception:
            checks = [
                partial(_diagnose_member_failure, data, candidates[name], fold_sets)
                for name in leaderboard.weights
            ]
            if not (
                failures := list(filter(None, run_in_parallel(data.spark, checks)))
            ):
                raise
            leaderboard = leaderboard.without(failures)
    raise RuntimeError("every candidate failed")


def _select_ensemble(
    data: TrainingSet,
    leaderboard: Leaderboard,
    fit_folds: Folds,
    all_folds: Folds,
    progress: Progress,
    stop_after: str | None,
) -> SelectionResult:
    regressors = {
        candidate.name: candidate.regressor
        for candidate in leaderboard.settings.candidates
    }
    members = {name: regressors[name] for name in leaderboard.weights}
    total_rows = data.summary(ALL).rows

    def fit_ensemble(method: str, folds: Folds) -> RegressionModel:
        if method == "voting":
            return data.fit(Voting(members), [folds.whole])[0]
        # One scan can serve any number of subsets, so fit the refit's subsets along with these folds.
        fit_members(data, members, list(folds.subsets | all_folds.subsets))
        return Stacking(members, leaderboard.settings.combiner).fit_folds(data, folds)

    def run_ensemble_stage(method: str) -> Stage:
        def fit_and_evaluate() -> Stage:
            fitted_stage = Stage(
                method, fit_ensemble(method, fit_folds), data.summary(FIT).rows
            )
            return _evaluate_stages(data, [fitted_stage])[0]

        stage = progress.stage(data.spark, method, fit_and_evaluate, list(members))
        _stop_if_requested(stop_after, method)
        return stage

    voting = run_ensemble_stage("voting")
    stacking = run_ensemble_stage("stacking")
    winner = min(voting, stacking, key=lambda stage: stage.rmse).name
    refit = progress.stage(
        data.spark,
        "refit",
        lambda: Stage("refit", fit_ensemble(winner, all_folds), total_rows),
        [winner, *members],
    )
    log.info("%s won and was refitted on all %d rows", winner, total_rows)
    return SelectionResult(leaderboard, voting, stacking, winner, refit)


def _diagnose_member_failure(
    data: TrainingSet, member: Candidate, cuts: Sequence[Folds]
) -> Stage | None:
    """Rerun a member of a failed ensemble in isolation and return its failed stage, if any."""
    try:
        for folds in cuts:
            data.fit(member.regressor, list(folds.subsets))
            predictions_df = predict_out_of_fold(
                data, folds, {member.name: member.regressor}
            )
            _compute_validation_errors(
                predictions_df, {member.name: prediction_column(member.name)}
            )
    except Exception as error:
        return _build_failed_stage(member, error)
    return None


def _build_failed_stage(candidate: Candidate, error: Exception) -> Stage:
    if not candidate.optional:
        raise error
    log.warning("optional candidate %s failed: %s", candidate.name, error)
    return Stage(candidate.name, message=f"{type(error).__name__}: {error}")


def _evaluate_stages(data: TrainingSet, stages: Sequence[Stage]) -> list[Stage]:
    """Return the stages with their RMSE, computed in a single pass over the validation rows."""
    columns = {stage.name: f"_validated_{index}" for index, stage in enumerate(stages)}
    scored_df = data.rows.where(F.col(SPLIT) == VALIDATION)
    check_broadcast_size(sum(stage.model.size_bytes for stage in stages))
    try:
        for stage in stages:
            scored_df = stage.model.add_prediction(scored_df, columns[stage.name])
        rmse_by_model = _compute_validation_errors(scored_df, columns)
    finally:
        for stage in stages:
            stage.model.release()
    log.info("validation rmse: %s", rmse_by_model)
    return [replace(stage, rmse=rmse_by_model[stage.name]) for stage in stages]


def _compute_validation_errors(
    scored_df: DataFrame, columns: Mapping[str, str]
) -> dict[str, float | None]:
    """Compute each model's RMSE from its prediction column; raise if any prediction is not finite."""
    predictions = (F.col(quoted(column)) for column in columns.values())
    agg_exprs = (
        F.struct(
            rmse(F.col(LABEL), prediction), F.count_if(finite(prediction).isNull())
        )
        for prediction in predictions
    )
    rmse_by_model = {}
    for name, (model_rmse, non_finite_count) in zip(
        columns, scored_df.agg(*agg_exprs).first()
    ):
        if non_finite_count:
            raise ValueError(
                f"{non_finite_count} validation predictions of {name} are not finite"
            )
        rmse_by_model[name] = model_rmse
    return rmse_by_model


def _stop_if_requested(stop_after: str | None, *completed_stages: str) -> None:
    if stop_after in completed_stages:
        raise TrainingStopped(stop_after)
