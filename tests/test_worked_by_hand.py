"""Test queries end to end on a small synthetic dataset against hand-computed values."""

import math
from datetime import datetime

import pytest

from shelfcast.queries import cleaning, preparation
from shelfcast.schema import (
    ATTRIBUTE_SCHEMA,
    LABELLED_SCHEMA,
    REPORT_SCHEMA,
    REQUEST_SCHEMA,
    to_ddl,
)
from tests.support import rows_of, table

TRAIN_ROWS = [
    (
        1,
        "FDA1",
        10.0,
        "LF",
        0.3,
        "Dairy",
        10.0,
        "O1",
        2003,
        "Small",
        "City",
        "Shop",
        100.0,
    ),
    (
        2,
        "FDA1",
        None,
        "reg",
        0.0,
        "Dairy",
        20.0,
        "O2",
        2002,
        None,
        "City",
        "Shop",
        200.0,
    ),
    (
        3,
        "DRB2",
        14.0,
        "Regular",
        0.2,
        "Dairy",
        30.0,
        "O3",
        1990,
        None,
        "Rural",
        "Shop",
        50.0,
    ),
    (
        4,
        "NCB3",
        None,
        "Low Fat",
        0.1,
        "Soap",
        5.0,
        "O1",
        2003,
        "Large",
        "City",
        "Shop",
        7.0,
    ),
    (
        5,
        "XXA1",
        1.0,
        "oily",
        0.1,
        "Dairy",
        5.0,
        "O1",
        2003,
        "Small",
        "City",
        "Shop",
        3.0,
    ),
    (
        6,
        "FDA1",
        1.0,
        "LF",
        0.1,
        "Dairy",
        5.0,
        "O4",
        2003,
        "Small",
        "City",
        "Shop",
        -1.0,
    ),
]
TEST_ROWS = [
    (1, "FDA1", 20.0, "low fat", 0.6, "Dairy", 60.0, "O3", 1990, None, None, "Shop")
]
MONDAY = datetime(2013, 3, 4)
TUESDAY = datetime(2013, 3, 5)
NEW_ITEM = ("FDA9", None, "reg", 0.0, "Dairy", 500.0, "O1", 2003, None, "City", "Shop")


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("by-hand")
    requests = [(1, MONDAY, *NEW_ITEM)] * 2 + [(2, None, "FDZ9", *NEW_ITEM[1:])]
    requests += [(3, None, *TRAIN_ROWS[3][1:-1])]
    reports = [
        (1, TUESDAY, *TRAIN_ROWS[0][1:-1], 111.0),
        (2, MONDAY, *TRAIN_ROWS[0][1:-1], 999.0),
    ]
    reports += [(3, None, *NEW_ITEM, 5.0)]
    csv_lines = ["a,b,c", "1,1.5,x", "NA, 2 ,7", "broken", "-3,,8"]
    tables = {
        "train_rows": (f"row_id bigint, {to_ddl(LABELLED_SCHEMA)}", TRAIN_ROWS),
        "test_rows": (f"row_id bigint, {to_ddl(ATTRIBUTE_SCHEMA)}", TEST_ROWS),
        "score_requests": (to_ddl(REQUEST_SCHEMA), requests),
        "sales_reports": (to_ddl(REPORT_SCHEMA), reports),
        "csv_lines": (
            "line_id bigint, file_name string, line_text string",
            [(line_id, "f.csv", line) for line_id, line in enumerate(csv_lines)],
        ),
    }
    for name, (schema, rows) in tables.items():
        table(spark, schema, *rows).coalesce(1).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return lambda query: query(spark, str(data_dir))


def test_validate_rows_and_rejection_summary(run):
    reasons = [reason for *_, reason in rows_of(run(cleaning.validate_rows))]
    assert reasons == [None, None, None, None, "weight", "identifier", "label"]
    assert rows_of(run(cleaning.rejection_summary)) == [
        ("test", "accepted", 1, None),
        ("train", "accepted", 3, 350.0),
        ("train", "identifier", 1, 3.0),
        ("train", "label", 1, -1.0),
        ("train", "weight", 1, 7.0),
    ]


def test_cleaning(run):
    actual = run(cleaning.clean_rows).orderBy("source", "row_id").toPandas()
    assert list(actual.item_weight) == [20, 10, 14, 14]
    assert list(actual.item_fat_content) == ["Low Fat", "Low Fat", "Regular", "Regular"]
    assert list(actual.item_visibility) == pytest.approx([0.6, 0.3, 0.3, 0.2])
    assert list(actual.outlet_size) == ["Small", "Small", "Small", "Medium"]


def test_derived_features(run):
    actual = run(preparation.derive_features).orderBy("source", "row_id").toPandas()
    expected = {
        "item_category_encoded": [0, 0, 0, 1],
        "item_subcategory_encoded": [0, 0, 0, 1],
        "outlet_years": [23, 10, 11, 23],
        "outlet_age_binned": [2, 0, 1, 2],
        "item_visibility_normalized": [1, 0.25, 0.25, 0],
        "price_tier": [3, 0, 1, 2],
        "mrp_outlet_type_ratio": [2, 1 / 3, 2 / 3, 1],
        "visibility_meanratio": [1.5, 0.75, 0.75, 1],
        "mrp_bins_10": [9, 0, 3, 6],
        "item_mrp_log": [math.log(61), math.log(11), math.log(21), math.log(31)],
        "cat_outlet_interaction": [0, 0, 0, 23],
        "fat_category_interaction": [0, 0, 0, 1],
        "weight_visibility_ratio": [20 / 0.601, 10 / 0.301, 14 / 0.301, 14 / 0.201],
        "outlet_size_encoded": [1, 1, 1, 0],
        "outlet_location_type_encoded": [2, 0, 0, 1],
    }
    for column, values in expected.items():
        assert list(actual[column]) == pytest.approx(values), column


def test_transform_new_rows(run):
    valid_row, unseen_row, missing_weight_row = rows_of(
        run(preparation.transform_new_rows)
    )
    assert (unseen_row, missing_weight_row) == (
        (2, "unseen", None),
        (3, "weight", None),
    )
    weight, visibility, price, *other_features = valid_row[2]
    z_scores = [(14 - 14.5) / 12.75**0.5, (0 - 0.35) / 0.15, (500 - 30) / 350**0.5]
    assert [weight, visibility, price] == pytest.approx(z_scores)
    assert (other_features[5], other_features[8], other_features[-3:]) == (
        3,
        9,
        [1, 0, 1],
    )


def test_scales_test_rows_using_only_training_statistics(run):
    ((_, reason, features),) = rows_of(run(preparation.features_fit_on_train))
    z_scores = [(20 - 12) / (8 / 3) ** 0.5, (60 - 20) / (200 / 3) ** 0.5]
    assert reason is None and [features[0], features[2]] == pytest.approx(z_scores)
