"""Model refresh job: retrain on new sales, and promote the new model only if its RMSE is lower."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import rmse
from shelfcast.models.base import LABEL, PREDICTION, Regressor
from shelfcast.operators.tables import create_local_df
from shelfcast.plans.features import FeatureSettings, build_features
from shelfcast.plans.merge import TrainingTable
from shelfcast.plans.scoring import SalesModel
from shelfcast.runtime.scratch import new_scratch_path, stored
from shelfcast.schema import PAIR_KEY, ROW_ID

log = logging.getLogger(__name__)

HOLDOUT_DAYS = 7

_REPORT_SCHEMA = (
    "model string, trained_rows bigint, feature_count int, trial_rows bigint, rmse double, "
    "chosen boolean"
)


def retrain_and_promote(
    model_dir: str,
    train: DataFrame,
    test: DataFrame,
    reports: DataFrame,
    regressor: Regressor,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train a challenger, compare it with the model in ``model_dir``, and return metrics for both.

    Reports from the last ``holdout_days`` days are held out from training. The challenger and its
    preprocessing are fitted from scratch, with the deployed model's settings, on ``train`` merged
    with the remaining reports. Both models are evaluated on the holdout rows that both can score.
    The challenger is promoted to the current version only if its RMSE is strictly lower.
    """
    spark = train.sparkSession
    deployed = SalesModel.load(spark, model_dir)
    report_date = F.col("reported_at").cast("date")
    latest_date = reports.agg(F.max(report_date)).first()[0]
    is_holdout = (
        F.datediff(F.lit(latest_date), report_date) < holdout_days
    ).eqNullSafe(True)

    extra_columns = deployed.preparation.extra_columns
    table = TrainingTable(
        spark, new_scratch_path(spark, "training-table"), extra_columns
    )
    with table.one_batch():
        table.load_initial(train)
        table.merge_reports(reports.where(~is_holdout))
    merged_df = table.read().withColumn(ROW_ID, F.xxhash64(*PAIR_KEY))
    sigma, seed = deployed.preparation.repair.noise
    settings = FeatureSettings(sigma, deployed.log_target, seed, extra_columns)
    challenger = SalesModel.fit(build_features(merged_df, test, settings), regressor)

    models = {"deployed": deployed, "challenger": challenger}
    holdout_df = stored(reports.where(is_holdout).distinct(), "trial")
    deployed_df, challenger_df = (
        model.regressor.transform(model.labelled_features(holdout_df))
        .withColumnRenamed(PREDICTION, name)
        .select("report_id", LABEL, name)
        for name, model in models.items()
    )
    rmse_exprs = (rmse(F.col(LABEL), F.col(name)).alias(name) for name in models)
    metrics = (
        deployed_df.join(challenger_df.drop(LABEL), "report_id")
        .agg(F.count("*").alias("rows"), *rmse_exprs)
        .first()
    )
    best_name = (
        min(models, key=lambda name: metrics[name]) if metrics.rows else "deployed"
    )
    if best_name == "challenger":
        challenger.save(model_dir)
    log.info("the %s model is now in %s", best_name, model_dir)
    records = [
        {
            "model": name,
            "trained_rows": model.trained_rows,
            "feature_count": len(model.preparation.feature_names),
            "trial_rows": metrics.rows,
            "rmse": metrics[name],
            "chosen": name == best_name,
        }
        for name, model in models.items()
    ]
    return create_local_df(spark, records, _REPORT_SCHEMA)
