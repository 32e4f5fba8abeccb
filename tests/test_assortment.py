"""Test shuffle behaviour and candidate pruning in the per-outlet top-k item search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.linear import LinearModel, Ridge
from shelfcast.operators.lookup import BROADCAST_BYTES_CONF
from shelfcast.plans import assortment
from shelfcast.plans.assortment import ITEM, OUTLET
from shelfcast.plans.scoring import SalesModel
from shelfcast.queries.common import build_deterministic_features
from shelfcast.runtime.scratch import stored
from tests.support import get_physical_plan, rows_of, settings


@pytest.fixture(scope="module")
def features(spark, small_tables):
    return build_deterministic_features(spark, small_tables)


@pytest.fixture(scope="module")
def outlets(features):
    df = features.cleaned.table.dropna(subset=OUTLET).withColumn(
        "price_limit", F.lit(200.0)
    )
    profile = F.struct(*assortment._OUTLET_PROFILE_COLUMNS).alias("profile")
    return stored(df.select(OUTLET, profile).dropDuplicates([OUTLET]), "outlets")


@pytest.fixture(scope="module")
def search(features):
    items = features.cleaned.table.select(assortment._ITEM_COLUMNS).dropDuplicates(
        [ITEM]
    )
    items = stored(features.preparation.with_item_means(items), "items")
    return assortment._Search(SalesModel.fit(features, Ridge()), items)


def test_pairs_are_not_shuffled_or_sorted_with_large_item_lookup(
    spark, search, outlets, monkeypatch
):
    preparation, plans = search.model.preparation, {}
    repair = replace(
        preparation.repair, items=replace(preparation.repair.items, size_bytes=2**40)
    )
    large_search = replace(
        search,
        model=replace(search.model, preparation=replace(preparation, repair=repair)),
    )

    def capture_plan_and_store(df, purpose):
        plans[purpose] = get_physical_plan(df)
        return stored(df, purpose)

    monkeypatch.setattr(assortment, "stored", capture_plan_and_store)
    with settings(spark, {BROADCAST_BYTES_CONF: str(2**20)}):
        assert large_search.best(outlets, 3).count() == 3 * outlets.count()
    pairs_subplan = (
        plans["best-items"].split("MapInArrow")[1].rsplit("Generate inline", 1)[0]
    )
    assert "Sort" not in pairs_subplan and "hashpartitioning" not in pairs_subplan


@pytest.mark.parametrize(
    "intercept", [0.0, -500.0], ids=["some floored", "all floored"]
)
def test_pruned_search_matches_full_search(search, outlets, intercept, monkeypatch):
    monkeypatch.setattr(assortment, "_HELD_PAIRS", 50)
    weights = np.random.default_rng(0).normal(
        size=len(search.model.regressor.coefficients)
    )
    model = replace(search.model, regressor=LinearModel(intercept, weights.tolist()))
    full_search = replace(search, model=model)
    pruned_search = full_search.narrowed(outlets, 3)
    assert pruned_search.items.count() < full_search.items.count() / 4
    assert rows_of(pruned_search.best(outlets, 3)) == rows_of(
        full_search.best(outlets, 3)
    )
