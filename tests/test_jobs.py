"""Test jobs end to end, including their persisted outputs and handling of existing results."""

import csv
import json
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.cli import main
from shelfcast.models.linear import Ridge
from shelfcast.operators.tables import projection_barrier
from shelfcast.plans.features import CleanedInputs, FeatureSettings, build_features
from shelfcast.plans.preparation import find_unseen_levels
from shelfcast.plans.scoring import SalesModel
from shelfcast.plans.validation import validate_rows
from shelfcast.queries.cleaning import CLEAN_ROWS_SQL, VALIDATE_ROWS_SQL
from shelfcast.queries.common import ALL_ROWS_SQL
from shelfcast.schema import LABELLED_SCHEMA
from shelfcast.sources.tables import read_inputs
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    run_sql,
    stopping_in_write,
    values,
)


@pytest.fixture(scope="module")
def inputs(spark, odd_tables):
    return read_inputs(spark, odd_tables)


@pytest.fixture(scope="module")
def features(inputs):
    return build_features(*inputs)


def test_visibility_features_are_derived_from_jittered_values(features, odd_tables):
    actual = features.table.toArrow().sort_by(
        [("source", "ascending"), ("row_id", "ascending")]
    )
    rows = run_sql(
        odd_tables,
        f"""SELECT c.*, r.item_visibility = 0 AS was_zero FROM ({CLEAN_ROWS_SQL}) c
            JOIN ({ALL_ROWS_SQL}) r USING (source, row_id) ORDER BY source, row_id""",
    ).to_pandas()
    assert list(actual["jitter"].to_numpy() != 1) == list(rows.was_zero)
    visibility = rows.item_visibility * actual["jitter"].to_numpy()
    type_min, type_max = (
        visibility.groupby(rows.item_type).transform(agg) for agg in ("min", "max")
    )
    item_mean = visibility.groupby(rows.item_identifier).transform("mean")
    expected = {
        "item_visibility": visibility,
        "item_visibility_normalized": (
            (visibility - type_min) / (type_max - type_min)
        ).fillna(0),
        "visibility_meanratio": (visibility / item_mean).fillna(1),
        "weight_visibility_ratio": rows.item_weight / (visibility + 0.001),
    }
    for name, raw in expected.items():
        assert np.allclose(
            actual[name], (raw - raw.mean()) / raw.std(ddof=0), rtol=0, atol=1e-10
        )


def test_preparation_writes_tables_quarantine_and_report(
    spark, features, odd_tables, tmp_path
):
    features.write(str(tmp_path))
    training, scoring, rejected = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("training", "scoring", "quarantine")
    )
    report = json.loads((tmp_path / "report.json").read_text())
    assert (report["training_rows"], report["scoring_rows"]) == (
        training.count(),
        scoring.count(),
    )
    assert report["feature_count"] == len(features.matrix().first().features)
    assert set(training.columns) - set(scoring.columns) == {"label"}
    expected = run_sql(
        odd_tables, f"FROM ({VALIDATE_ROWS_SQL}) WHERE reason IS NOT NULL"
    )
    assert_same_rows(rejected.select(*expected.column_names), expected)


def test_errors_name_the_missing_column_or_invalid_feature(inputs):
    train, test = inputs
    with pytest.raises(ValueError, match="scoring table has no column item_mrp"):
        validate_rows(train, test.drop("item_mrp"))
    with pytest.raises(ValueError, match="feature weight_visibility_ratio"):
        build_features(train.withColumn("item_weight", F.lit(1e308)), test)


def test_features_are_empty_when_all_rows_are_rejected(inputs):
    empty_features = build_features(inputs[0].withColumn("item_mrp", F.lit(-1.0)))
    assert empty_features.matrix().count() == 0
    assert (
        empty_features.preparation.transform(inputs[1]).where("reason IS NULL").count()
        == 0
    )


def test_interrupted_save_preserves_previous_model(spark, features, tmp_path):
    model = SalesModel.fit(features, Ridge())
    model_dir = str(tmp_path)
    with pytest.raises(TypeError, match="cannot be saved"):
        replace(model, regressor=None).save(model_dir)
    with pytest.raises(FileNotFoundError):
        SalesModel.load(spark, model_dir)

    model.save(model_dir)
    new_model = SalesModel.fit(features, Ridge(99))
    for write_index in range(3):
        with stopping_in_write(write_index), pytest.raises(InterruptedError):
            new_model.save(model_dir)
        assert SalesModel.load(spark, model_dir).regressor == model.regressor
    new_model.save(model_dir)
    assert SalesModel.load(spark, model_dir).regressor == new_model.regressor


def test_cleaning_and_derived_features_handle_high_cardinality_item_types(
    spark, inputs
):
    template_row = (
        CleanedInputs(*inputs).table.where("source = 'train'").first().asDict()
    )
    columns = {
        name: F.lit(template_row[name]).cast(dtype)
        for name, dtype in LABELLED_SCHEMA.items()
    }
    columns["item_type"] = F.expr("concat('type', id % 20000)")
    columns["item_weight"] = F.expr("if(id < 20000, double(id), NULL)")
    train = spark.range(40_000).withColumns(columns).withColumnRenamed("id", "row_id")
    cleaned = CleanedInputs(train, train.limit(0))
    assert cleaned.table.where("item_weight = row_id % 20000").count() == 40_000
    assert (
        cleaned.derived.where("item_visibility_normalized IS NOT NULL").count()
        == 40_000
    )
    scoring_df = train.where("row_id < 20000").withColumn(
        "item_type", F.expr("'type' || (row_id + 1)")
    )
    unseen = find_unseen_levels(cleaned.summaries.levels(), scoring_df, "row_id")
    assert unseen.collect() == [("item_type", "type20000", 1, 19_999)]


def test_feature_scans_use_column_and_partition_pruning(features):
    plan = get_physical_plan(features.training().select("row_id"))
    assert "ReadSchema: struct<row_id:bigint>" in plan
    assert re.search(r"PartitionFilters: \[[^]]*source#\d+ = train", plan)


def test_large_expressions_are_excluded_from_filters_and_whole_stage_codegen(features):
    sine_df = features.rows.selectExpr("sin(item_mrp) AS wave")
    assert get_physical_plan(sine_df.where("wave > 0")).count("SIN(") > 1
    assert (
        get_physical_plan(projection_barrier(sine_df).where("wave > 0")).count("SIN(")
        == 1
    )
    scored_df = Ridge().fit(features.training()).transform(features.matrix())
    assert get_physical_plan(scored_df).startswith("Project") and get_physical_plan(
        features.matrix()
    ).startswith("*")


def test_extra_columns_are_added_as_features_after_item_mrp(
    spark, inputs, features, tmp_path
):
    train, test = (
        df.withColumn("Promo.days", F.expr("nullif(pmod(row_id, 7), 6)"))
        for df in inputs
    )
    settings = FeatureSettings(extra_columns=["Promo.days"])
    extended_features = build_features(train, test, settings)
    assert extended_features.report["feature_names"][2:5] == [
        "item_mrp",
        "Promo.days",
        "item_category_encoded",
    ]
    assert extended_features.matrix().where("features[3] != pmod(row_id, 7)").isEmpty()
    rejected_df = extended_features.cleaned.validation.rows.where("pmod(row_id, 7) = 6")
    assert set(values(rejected_df, "reason")) == {"extra"}

    SalesModel.fit(extended_features, Ridge()).save(str(tmp_path))
    transformed_df = SalesModel.load(spark, str(tmp_path)).preparation.transform(test)
    assert_same_rows(
        transformed_df.where("reason IS NULL").select("row_id", "features"),
        extended_features.scoring(),
    )
    with pytest.raises(ValueError, match="scoring table has no column Promo.days"):
        build_features(train, inputs[1], settings)
    with pytest.raises(TypeError, match="Promo.days"):
        build_features(train.withColumn("Promo.days", F.lit("two")), test, settings)
