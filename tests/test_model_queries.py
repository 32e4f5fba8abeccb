"""Test linear model queries against NumPy reference results on features computed in SQL."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.linear import LinearModel, Ridge
from shelfcast.plans import assortment, refresh
from shelfcast.plans.features import FeatureSettings, build_features
from shelfcast.plans.scoring import SalesModel
from shelfcast.queries import (
    cleaning,
    common,
    planning,
    preparation,
    streams,
)
from shelfcast.sources.tables import read_inputs, read_table
from tests import brute_force
from tests.brute_force import apply, rmse
from tests.support import run_sql


def close(expected):
    return pytest.approx(np.asarray(expected), rel=1e-6, abs=1e-7, nan_ok=True)


@pytest.fixture(scope="module", params=["small_tables", "odd_tables"])
def case(request, spark):
    data_dir = request.getfixturevalue(request.param)
    features_pdf = run_sql(
        data_dir,
        f"""FROM ({preparation.SELECT_FEATURES_SQL}) JOIN ({common.ALL_ROWS_SQL})
            USING (source, row_id) ORDER BY source, row_id""",
    ).to_pandas()
    train = features_pdf[features_pdf.source == "train"]
    test = features_pdf[features_pdf.source == "test"]

    def run_query(query, *sort_columns):
        result = query(spark, data_dir).toArrow()
        return result.sort_by(
            [(name, "ascending") for name in sort_columns]
        ).to_pandas()

    return SimpleNamespace(
        folder=data_dir,
        run=run_query,
        train=train,
        test=test,
        everything=np.stack(features_pdf.features),
        x=np.stack(train.features),
        y=train.label.to_numpy(),
    )


@pytest.fixture(scope="module")
def requests(case):
    """Return deduplicated requests with a rejection reason or, if valid, a ridge prediction."""
    pdf = run_sql(
        case.folder,
        f"""FROM ({preparation.TRANSFORM_NEW_ROWS_SQL})
            JOIN (SELECT DISTINCT * FROM score_requests) USING (request_id) ORDER BY request_id""",
    ).to_pandas()
    is_valid = pdf.reason.isna()
    predicted = apply(
        brute_force.ridge(case.x, case.y), np.stack(pdf.features[is_valid])
    )
    pdf.loc[is_valid, "sales"] = np.expm1(predicted).clip(0)
    return pdf


@pytest.fixture(scope="module")
def reports(case):
    """Return deduplicated reports that are valid for training, with their features and labels."""
    return run_sql(
        case.folder,
        f"""WITH score_requests AS (SELECT *, report_id AS request_id FROM sales_reports)
            SELECT *, ln(1 + item_outlet_sales) AS label FROM ({preparation.TRANSFORM_NEW_ROWS_SQL})
            JOIN (SELECT DISTINCT * FROM score_requests) USING (request_id)
            WHERE reason IS NULL AND isfinite(item_outlet_sales) AND item_outlet_sales > -1""",
    ).to_pandas()


def test_streaming_predictions_match_reference(case, requests):
    actual = case.run(streams.stream_score_requests, "request_id")
    expected = requests.dropna(subset="sales")
    assert list(actual.request_id) == list(expected.request_id)
    assert actual.item_outlet_sales.to_numpy() == close(expected.sales)


def test_keeps_latest_prediction_per_item_and_outlet(case, requests):
    valid = requests.dropna(subset=["sales", "outlet_identifier"])
    ordered = valid.sort_values(["requested_at", "request_id"], na_position="first")
    expected = (
        ordered.groupby(["item_identifier", "outlet_identifier"]).tail(1).sort_index()
    )
    actual = case.run(streams.stream_latest_predictions, "request_id")
    assert list(actual.request_id) == list(expected.request_id)
    assert actual.item_outlet_sales.to_numpy() == close(expected.sales)


def test_daily_rmse_matches_reference(case, reports):
    predicted = apply(brute_force.ridge(case.x, case.y), np.stack(reports.features))
    scored = reports.assign(
        predicted=predicted, square=(predicted - reports.label) ** 2
    )
    daily_groups = scored.groupby([reports.reported_at.dt.date, "outlet_type"])
    actual = case.run(streams.stream_daily_rmse, "report_day", "outlet_type")
    counts = actual.set_index(["report_day", "outlet_type"]).report_count
    assert counts.to_dict() == daily_groups.size().to_dict()
    assert actual.rmse.to_numpy() == close(daily_groups.square.mean() ** 0.5)
    means = actual[["mean_prediction", "mean_label"]].to_numpy()
    assert means == close(daily_groups[["predicted", "label"]].mean())


def test_streaming_ridge_matches_full_refit(case, reports):
    x = np.vstack([case.x, *reports.features])
    y = np.append(case.y, reports.label)
    actual = case.run(streams.stream_ridge_refit, "feature_no")
    assert actual.coefficient.to_numpy() == close(brute_force.ridge(x, y))
    assert set(actual.trained_rows) == {len(y)}


def test_prediction_intervals_use_outlet_type_residuals(case):
    errors = case.train.label - brute_force.predict_out_of_fold(
        brute_force.ridge, case.x, case.y
    )
    groups = {
        name: grp
        for name, grp in errors.groupby(case.train.outlet_type)
        if len(grp) >= 100
    }
    residual_groups = [groups.get(name, errors) for name in case.test.outlet_type]
    predicted = apply(brute_force.ridge(case.x, case.y), np.stack(case.test.features))
    offsets = np.array(
        [[0, *np.quantile(grp, [0.05, 0.95])] for grp in residual_groups]
    )
    actual = case.run(planning.prediction_intervals, "row_id")
    assert list(actual.residual_count) == list(map(len, residual_groups))
    sales = actual[["item_outlet_sales", "sales_low", "sales_high"]].to_numpy()
    assert sales == close(np.expm1(predicted[:, None] + offsets).clip(0))


def test_recommendations_match_brute_force_ranking(case, monkeypatch):
    monkeypatch.setattr(assortment, "SHORTLIST_FACTOR", 2)
    monkeypatch.setattr(assortment, "PROFILES_PER_PASS", 30)
    latest_sql = f"""FROM ({cleaning.CLEAN_ROWS_SQL}) WHERE {{0}} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {{0}} ORDER BY source, row_id DESC) = 1"""
    pairs = run_sql(
        case.folder,
        f"""WITH score_requests AS MATERIALIZED (
                SELECT row_number() OVER () AS request_id, *
                FROM (SELECT COLUMNS('^item_') {latest_sql.format("item_identifier")})
                CROSS JOIN (SELECT COLUMNS('^outlet_') {latest_sql.format("outlet_identifier")})
                JOIN (SELECT outlet_type, max(item_mrp) AS dearest FROM ({cleaning.CLEAN_ROWS_SQL})
                      WHERE source = 'train' GROUP BY ALL) USING (outlet_type)
                ANTI JOIN ({common.ALL_ROWS_SQL}) USING (item_identifier, outlet_identifier)
                WHERE item_mrp <= dearest)
            FROM ({preparation.TRANSFORM_NEW_ROWS_SQL}) JOIN score_requests USING (request_id)""",
    ).to_pandas()
    predicted = apply(brute_force.ridge(case.x, case.y), np.stack(pairs.features))
    scored = pairs.assign(loss=-np.expm1(predicted).clip(0).round(8))
    expected = scored.sort_values(["outlet_identifier", "loss", "item_identifier"])
    expected = expected.groupby("outlet_identifier").head(10)
    actual = case.run(planning.recommend_assortment, "outlet_identifier", "item_rank")
    assert list(actual.item_identifier) == list(expected.item_identifier)
    assert actual.item_outlet_sales.to_numpy() == close(-expected.loss)


def test_challenger_is_promoted_only_if_better(spark, odd_tables, tmp_path):
    base_model = common.fit_ridge_model(spark, odd_tables)
    model_dir = str(tmp_path)
    poor_regressor = LinearModel(99.0, base_model.regressor.coefficients)
    replace(base_model, regressor=poor_regressor).save(model_dir)
    inputs = read_inputs(spark, odd_tables)
    reports = read_table(spark, odd_tables, "sales_reports")
    unevaluated_df = refresh.retrain_and_promote(
        model_dir, *inputs, reports.where("reported_at IS NULL"), Ridge()
    )
    assert [row[3:] for row in unevaluated_df.collect()] == [
        (0, None, True),
        (0, None, False),
    ]
    assert SalesModel.load_regressor(spark, model_dir)[0] == poor_regressor
    refresh.retrain_and_promote(model_dir, *inputs, reports, Ridge())
    assert SalesModel.load_regressor(spark, model_dir)[0].intercept < 20


def test_challenger_preserves_extra_columns_of_deployed_model(
    spark, odd_tables, tmp_path
):
    # The promotion flag is synthetic test data.
    promotion_flag = F.pmod(F.xxhash64("item_identifier"), F.lit(2)).cast("int")
    train, test, reports = (
        read_table(spark, odd_tables, name).withColumn("on.offer", promotion_flag)
        for name in ("train_rows", "test_rows", "sales_reports")
    )
    features = build_features(train, test, FeatureSettings(extra_columns=["on.offer"]))
    poor_regressor = LinearModel(99.0, [0.0] * len(features.preparation.feature_names))
    SalesModel(features.preparation, poor_regressor).save(str(tmp_path))
    refresh.retrain_and_promote(str(tmp_path), train, test, reports, Ridge())
    promoted = SalesModel.load(spark, str(tmp_path))
    assert (
        promoted.regressor != poor_regressor
        and "on.offer" in promoted.preparation.feature_names
    )
