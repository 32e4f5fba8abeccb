"""Test that approximate and randomised queries stay within their error bounds."""

import numpy as np
import pytest

from shelfcast.queries import cleaning, columns
from shelfcast.queries.common import ALL_ROWS_SQL
from tests.support import run_sql


@pytest.fixture(scope="module", params=["medium_tables", "odd_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(folder):
    return run_sql(folder, ALL_ROWS_SQL).to_pandas()


def test_approx_medians_are_within_rank_error_bound(spark, folder, rows):
    medians = cleaning.approx_group_median(spark, folder).collect()
    assert len(medians) == 3 * rows.item_type.nunique()
    for item_type, column, count, estimate in medians:
        group_values = rows.loc[rows.item_type == item_type, column].dropna()
        assert count == len(group_values)
        assert (estimate is None) == (count == 0)
        if count:
            assert (
                max((group_values < estimate).sum(), (group_values > estimate).sum())
                <= 0.501 * count + 1
            )


def test_approx_quantile_bins_are_monotonic_and_balanced(spark, folder):
    binned = (
        columns.approx_quantile_bins(spark, folder)
        .dropna()
        .toPandas()
        .sort_values("item_mrp")
    )
    prices = binned.item_mrp
    for column, num_bins in (("price_tier", 4), ("mrp_bins_10", 10)):
        assert binned[column].is_monotonic_increasing
        for bin_index in range(1, num_bins):
            edge = prices[binned[column] < bin_index].max()
            assert (prices < edge).sum() <= (bin_index / num_bins + 0.001) * len(
                prices
            ) + 1
            assert (prices <= edge).sum() >= (bin_index / num_bins - 0.001) * len(
                prices
            ) - 1


def test_zero_visibility_is_imputed_with_jittered_item_mean(spark, folder, rows):
    means = rows.groupby(["item_identifier", "item_type"]).item_visibility.transform(
        "mean"
    )
    imputed = cleaning.impute_sentinel_mean(spark, folder).toPandas()
    merged = rows.assign(mean=means).merge(
        imputed, on=["source", "row_id"], suffixes=("", "_after")
    )
    assert len(merged) == len(rows)
    assert np.allclose(merged.group_mean, merged["mean"], equal_nan=True)
    assert (merged.was_zero == (merged.item_visibility == 0)).all()
    nonzero_rows = merged[~merged.was_zero]
    assert nonzero_rows.item_visibility.equals(nonzero_rows.item_visibility_after)
    noise = (merged.item_visibility_after / merged.group_mean - 1)[
        merged.was_zero
    ].dropna()
    assert abs(noise).max() < 0.08
    assert abs(noise.mean()) < 0.05 / len(noise) ** 0.5
    assert 0.008 < noise.std() < 0.012
