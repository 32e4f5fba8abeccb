"""Model diagnostics: feature importance, error analysis, hyperparameter search and drift."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import nested_literal
from shelfcast.functions.metrics import rmse
from shelfcast.functions.numeric import log_transform, safe_divide
from shelfcast.models.base import (
    ALL,
    FEATURES,
    LABEL,
    PREDICTION,
    RegressionModel,
    Regressor,
    TrainingSet,
)
from shelfcast.models.folds import (
    Folds,
    cross_val_predict,
    predict_out_of_fold,
    prediction_column,
)
from shelfcast.models.linear import LinearRegressor
from shelfcast.models.moments import get_subset_moments
from shelfcast.models.trees import TreeEnsembleModel
from shelfcast.operators.ranks import with_position
from shelfcast.operators.splits import FIT, VALIDATION
from shelfcast.operators.tables import create_local_df
from shelfcast.plans.scoring import to_sales_scale
from shelfcast.plans.selection import SPLIT
from shelfcast.runtime.scratch import stored
from shelfcast.runtime.session import run_in_parallel
from shelfcast.schema import SALES


def rmse_by_segment(
    df: DataFrame, regressors: Mapping[str, Regressor], dimensions: Sequence[str]
) -> DataFrame:
    """Compute each regressor's cross-validated RMSE, overall and per value of each dimension.

    ``rmse`` is in units of the log label and ``sales_rmse`` in units of sales.
    """
    squared_errors, summaries = {}, []
    for name in regressors:
        prediction = F.col(prediction_column(name))
        squared_errors[f"{name}_label"] = F.pow(prediction - F.col(LABEL), 2)
        squared_errors[f"{name}_sales"] = F.pow(
            to_sales_scale(prediction) - F.col(SALES), 2
        )
        summaries.append(
            F.struct(
                F.lit(name).alias("model"),
                F.count("*").alias("row_count"),
                F.sqrt(F.avg(f"{name}_label")).alias("rmse"),
                F.sqrt(F.avg(f"{name}_sales")).alias("sales_rmse"),
            )
        )
    errors = cross_val_predict(df, regressors).withColumns(
        squared_errors | {"all": F.lit("all")}
    )
    segments = errors.unpivot(
        list(squared_errors), ["all", *dimensions], "dimension", "segment"
    )
    return (
        segments.dropna(subset="segment")
        .groupBy("dimension", "segment")
        .agg(F.array(*summaries).alias("summaries"))
        .select("dimension", "segment", F.inline("summaries"))
        .select("model", "dimension", "segment", "row_count", "rmse", "sales_rmse")
    )


def search_penalties(
    df: DataFrame,
    regressors: Mapping[str, LinearRegressor],
    exponents: Sequence[int] = (-1, 0, 1, 2),
) -> DataFrame:
    """Compute each regressor's pooled cross-validated RMSE with ``alpha`` scaled by powers of ten.

    All trials and folds are fitted in one pass over the data and scored in a second.
    """
    trials = {
        (name, exponent): replace(regressor, alpha=regressor.alpha * 10.0**exponent)
        for name, regressor in regressors.items()
        for exponent in sorted(exponents)
    }
    trials_by_id = {f"trial{i}": trial for i, trial in enumerate(trials.values())}
    rmse_exprs = [
        rmse(F.col(LABEL), F.col(prediction_column(trial_id)))
        for trial_id in trials_by_id
    ]
    rmse_by_trial = dict(
        zip(trials, cross_val_predict(df, trials_by_id).agg(*rmse_exprs).first())
    )
    best_trials = {
        min((trial for trial in trials if trial[0] == name), key=rmse_by_trial.get)
        for name in regressors
    }
    records = [
        {
            "model": name,
            "exponent": exponent,
            "alpha": regressor.alpha,
            "rmse": rmse_by_trial[name, exponent],
            "is_best": (name, exponent) in best_trials,
        }
        for (name, exponent), regressor in trials.items()
    ]
    schema = "model string, exponent int, alpha double, rmse double, is_best boolean"
    return create_local_df(df.sparkSession, records, schema)


def compare_log_and_raw_target(df: DataFrame, regressor: Regressor) -> DataFrame:
    """Compare a regressor's cross-validated metrics when trained on log and on raw sales."""
    folds = Folds.cut(df)
    sales = F.col(SALES)

    def evaluate(target: str) -> DataFrame:
        labelled = df.withColumn(
            LABEL, log_transform(sales) if target == "log" else sales
        )
        training_set = TrainingSet(labelled, folds.subsets)
        scored = predict_out_of_fold(training_set, folds, {target: regressor})
        forecast = to_sales_scale(
            F.col(prediction_column(target)), log_target=target == "log"
        )
        return scored.agg(
            F.lit(target).alias("target"),
            F.count("*").alias("row_count"),
            rmse(sales, forecast).alias("sales_rmse"),
            rmse(log_transform(sales), log_transform(forecast)).alias("log_rmse"),
            F.avg(forecast).alias("mean_forecast"),
        )

    log_metrics, raw_metrics = run_in_parallel(
        df.sparkSession, [lambda: evaluate("log"), lambda: evaluate("raw")]
    )
    return log_metrics.unionByName(raw_metrics)


def learning_curve(model: TreeEnsembleModel, df: DataFrame) -> DataFrame:
    """Compute the fit and validation RMSE after each boosting round, starting from zero trees."""
    curve = model.staged_rmse(df, SPLIT).collect()
    staged_rmse = {(row[SPLIT], row.trees): row.rmse for row in curve}
    tree_counts = range(len(model.trees) + 1)
    best_num_trees = min(
        tree_counts, key=lambda num_trees: staged_rmse[VALIDATION, num_trees]
    )
    records = [
        {
            "round_no": num_trees,
            "fit_rmse": staged_rmse[FIT, num_trees],
            "validation_rmse": staged_rmse[VALIDATION, num_trees],
            "is_best": num_trees == best_num_trees,
        }
        for num_trees in tree_counts
    ]
    schema = "round_no int, fit_rmse double, validation_rmse double, is_best boolean"
    return create_local_df(df.sparkSession, records, schema)


def linear_coefficients(
    df: DataFrame,
    regressors: Mapping[str, LinearRegressor],
    feature_names: Sequence[str],
) -> DataFrame:
    """Return each regressor's ``coefficient`` per feature and its ``effect`` per standard deviation.

    Effects are comparable across features, scaled or not. Needs only one pass over the data.
    """
    moments = get_subset_moments(TrainingSet(df), ALL)
    models = {name: regressor.solve(moments) for name, regressor in regressors.items()}
    stddevs = moments.covariances.diagonal() ** 0.5
    records = [
        {
            "model": name,
            "feature": feature,
            "coefficient": weight,
            "effect": weight * stddev,
        }
        for name, model in models.items()
        for feature, weight, stddev in zip(feature_names, model.coefficients, stddevs)
    ]
    schema = "model string, feature string, coefficient double, effect double"
    return create_local_df(df.sparkSession, records, schema)


def feature_drift(
    train_df: DataFrame, current_df: DataFrame, feature_names: Sequence[str]
) -> DataFrame:
    """Measure the drift in each feature's mean between the training data and the current data.

    ``shift`` is in standard deviations of the training data, and null for zero-variance features.
    """

    def compute_stats(df: DataFrame, prefix: str) -> DataFrame:
        values = df.select(F.posexplode(FEATURES).alias("place", "value"))
        return values.groupBy("place").agg(
            F.avg("value").alias(f"{prefix}_mean"),
            F.stddev_pop("value").alias(f"{prefix}_deviation"),
        )

    stats = compute_stats(train_df, "fitted").join(
        compute_stats(current_df, "later"), "place", "left"
    )
    return stats.select(
        nested_literal(list(feature_names), "array<string>")[F.col("place")].alias(
            "feature"
        ),
        *stats.drop("place").columns,
        safe_divide(
            F.col("later_mean") - F.col("fitted_mean"), F.col("fitted_deviation")
        ).alias("shift"),
    )


def permutation_importance(
    model: RegressionModel, df: DataFrame, id_col: str, feature_names: Sequence[str]
) -> DataFrame:
    """Compute each feature's importance on labelled rows as the ratio of permuted to baseline RMSE.

    Each feature is permuted by a cyclic shift of half the row count, in ID order. One self-join
    pairs up the rows, and one pass then scores every permuted variant of every row.
    """
    indexed = with_position(df.select(id_col, FEATURES, LABEL), [id_col], "place")
    squared_error = F.pow(F.col(PREDICTION) - F.col(LABEL), 2)
    indexed = stored(
        model.add_prediction(indexed, PREDICTION).withColumn("base", squared_error),
        "scored",
    )
    row_count, base_mse = indexed.agg(F.count("*"), F.avg("base")).first()
    donors = indexed.select("place", F.col(FEATURES).alias("donor"))
    shifted = indexed.withColumn(
        "place", (F.col("place") + row_count // 2) % max(row_count, 1)
    )

    feature_pos = F.col("feature_no")
    num_features = len(feature_names)
    permuted_features = F.concat(
        F.slice(FEATURES, 1, feature_pos - 1),
        F.slice("donor", feature_pos, 1),
        F.slice(FEATURES, feature_pos + 1, num_features),
    )
    permuted_df = (
        shifted.join(donors, "place")
        .withColumn("feature_no", F.explode(F.sequence(F.lit(1), F.lit(num_features))))
        .where(
            F.element_at(FEATURES, feature_pos) != F.element_at("donor", feature_pos)
        )
        .select("feature_no", permuted_features.alias(FEATURES), LABEL, "base")
    )
    sse_increase = model.add_prediction(permuted_df, PREDICTION).groupBy("feature_no")
    sse_increase = dict(
        sse_increase.agg(F.sum(squared_error - F.col("base"))).collect()
    )

    def build_record(feature_no: int, feature: str) -> dict:
        base_rmse = math.sqrt(base_mse) if row_count else None
        permuted_rmse = (
            math.sqrt(max(base_mse + sse_increase.get(feature_no, 0) / row_count, 0))
            if row_count
            else None
        )
        return {
            "feature_no": feature_no,
            "feature": feature,
            "report_count": row_count,
            "base_rmse": base_rmse,
            "permuted_rmse": permuted_rmse,
            "importance": permuted_rmse / base_rmse if base_rmse else None,
        }

    return create_local_df(
        df.sparkSession,
        [
            build_record(*indexed_feature)
            for indexed_feature in enumerate(feature_names, 1)
        ],
        "feature_no int, feature string, report_count bigint, base_rmse double, "
        "permuted_rmse double, importance double",
    )
