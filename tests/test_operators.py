"""Test DataFrame operators against hand-computed and brute-force results."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.operators import impute, quantiles, relative, splits, tables
from shelfcast.operators.encoding import (
    MAX_INDICATORS_CONF,
    OneHot,
    attach_codes,
    label_encode,
)
from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.lookup import BROADCAST_BYTES_CONF, Lookup, rows_per_salt
from shelfcast.operators.ranks import integers_at_ranks, with_position
from shelfcast.operators.scaling import standard_scale
from tests.support import alike, get_physical_plan, rows_of, settings, table, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with skewed keys: one third 0, one third null and one third unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id END AS key"
    return spark.range(30_000, numPartitions=64).selectExpr("id", key_expr)


def test_small_lookup_uses_broadcast_join(skewed):
    plan = get_physical_plan(relative.group_mean(skewed, "id", ["key"], "mean"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_large_lookup_salts_hot_and_null_keys(skewed):
    joined_df = relative.group_mean(skewed, "id", ["key"], "mean")
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    pdf = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert len(pdf) == 30_000
    assert np.allclose(
        pdf["mean"], pdf.groupby("key")["id"].transform("mean"), equal_nan=True
    )
    assert pdf["task"].value_counts().max() < 30_000 / 5


@pytest.mark.usefixtures("as_if_large")
def test_lookup_salts_keys_skewed_only_in_new_data(spark, skewed):
    lookup = Lookup.aggregate(
        skewed.where("key > 0"), ["key"], F.max("id").alias("same")
    )
    actual = (
        lookup.for_rows(skewed)
        .attach(skewed)
        .withColumn("task", F.spark_partition_id())
    )
    actual = actual.toPandas()
    assert (len(actual), actual["same"].count()) == (30_000, 10_000)
    assert actual["task"].value_counts().max() < 30_000 / 5


def test_large_lookup_is_pruned_for_small_input(spark, skewed):
    lookup = Lookup.aggregate(skewed, ["key"], F.max("id").alias("same"))
    small_df = table(spark, "key bigint", 2, 3, None)
    with settings(spark, {BROADCAST_BYTES_CONF: "1000"}):
        assert not lookup.is_small
        assert lookup.for_rows(small_df).is_small
        assert rows_of(lookup.for_rows(small_df).attach(small_df)) == [
            (2, 2),
            (3, None),
            (None, None),
        ]


def test_lookup_size_includes_nested_strings(spark):
    df = table(spark, "key int, text string", (1, "x" * 50_000))
    nested = F.create_map(F.max("text"), F.array(F.struct(F.min("text")))).alias(
        "nested"
    )
    assert 100_000 < Lookup.aggregate(df, ["key"], nested).size_bytes < 101_000


def test_median_imputation_skips_all_null_groups(spark):
    rows = [("a", x) for x in (1.0, 2.0, 4.0, 10.0, None)] + [("b", None), (None, None)]
    imputed_df = impute.impute_group_median(
        table(spark, "g string, x double", *rows), "x", ["g"]
    )
    assert rows_of(imputed_df.where("filled")) == [("a", 3.0, True)]
    assert imputed_df.where("x IS NULL").count() == 2


def test_mode_imputation_picks_lowest_on_tie_and_falls_back_only_for_null_location(
    spark,
):
    df = table(
        spark,
        "id int, kind string, place string, size string",
        (0, "A", "T1", "Small"),
        (1, "A", "T1", "High"),
        (2, "A", "T3", "Small"),
        (3, "A", "T1", None),
        (4, "A", "T2", None),
        (5, "A", None, None),
        (6, None, "T1", None),
    )
    imputed_df = impute.impute_group_mode(
        df, "size", ["kind", "place"], ["kind"], "Medium"
    )
    assert rows_of(imputed_df.where("id > 2").select("id", "size", "filled_from")) == [
        (3, "High", "group"),
        (4, "Medium", "default"),
        (5, "Small", "kind"),
        (6, None, "none"),
    ]


def test_sentinel_imputation_includes_zeros_in_mean(spark):
    df = table(
        spark, "g string, x double", ("a", 0.0), ("a", 0.1), ("a", 0.2), ("b", 0.0)
    )
    imputed_df = impute.impute_sentinel_mean(df, "x", ["g"], F.lit(1.0)).where(
        "replaced"
    )
    assert alike(rows_of(imputed_df.select("g", "x")), [("a", 0.1), ("b", 0.0)])


def test_minmax_scales_constant_group_to_zero(spark):
    df = table(
        spark, "g int, x double", (1, 2.0), (1, 4.0), (1, 6.0), (2, 5.0), (2, None)
    )
    scaled_df = relative.group_minmax(df, "x", ["g"], "out").orderBy("g", "x")
    assert values(scaled_df, "out") == [0, 0.5, 1, 0, 0]


def test_value_on_bin_edge_falls_in_lower_bin(spark):
    prices_df = table(spark, "x double", 1.0, 2.0, 3.0, 4.0, 5.0)
    binned_df = quantiles.quantile_bins(prices_df, "x", {"q": 4})
    assert values(binned_df, "q") == [0, 0, 1, 2, 3]
    deciles_df = quantiles.quantile_bins(spark.range(91), "id", {"q": 10})
    assert values(deciles_df.where("id = 63"), "q") == [6]


def test_duplicate_bin_edges_are_kept_and_logged(spark, caplog):
    prices_df = table(spark, "x double", 1.0, 1.0, 1.0, 1.0, 2.0)
    binned_df = quantiles.quantile_bins(prices_df, "x", {"q": 4})
    assert values(binned_df, "q") == [0, 0, 0, 0, 3]
    assert "edges of q coincide at [1.0]" in caplog.text


@pytest.mark.parametrize("exact", [True, False])
def test_all_null_column_yields_null_bins(spark, exact):
    binned_df = quantiles.quantile_bins(
        table(spark, "x double", None), "x", {"q": 4}, exact
    )
    assert values(binned_df, "q") == [None]


@pytest.mark.usefixtures("as_if_large")
def test_quantiles_from_value_counts_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "ties": rng.integers(0, 9, 500),
        "spread": rng.normal(size=333),
        "outliers": [-1e300, *rng.lognormal(0, 9, 9000), 1e300],
        "one": [4],
        "two": [1, 2],
    }
    rows = [(name, float(x)) for name, sample in groups.items() for x in sample] + [
        ("none", None)
    ]
    value_counts = quantiles.Tally.count(
        table(spark, "g string, x double", *rows), ["g", "x"]
    )
    actual = {
        row.g: row.quantiles for row in value_counts.quantiles("x", 7, ["g"]).collect()
    }
    assert actual.pop("none") is None
    for name, sample in groups.items():
        assert np.allclose(actual[name], np.quantile(sample, np.arange(1, 7) / 7))


@examples(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    numbers=st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3), min_size=1)
)
def test_radix_selection_matches_sorting(spark, numbers):
    numbers = [*numbers, -(2**63), 2**63 - 1, 2**63 - 2]
    actual = integers_at_ranks(table(spark, "x bigint", *numbers), F.col("x"), range)
    assert actual == sorted(numbers)


@pytest.mark.usefixtures("as_if_large")
def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id * 7 % 1000 AS x")
    assert with_position(df, ["x"], "at").where("at = x").count() == 1000


@pytest.mark.parametrize("rows", [0, 1, 5, 15, 5003])
def test_holdout_size_is_one_fifth_rounded_up(spark, rows):
    ids_df = spark.range(rows)
    assert values(ids_df, splits.holdout_split(ids_df, "id")).count("validation") == -(
        -rows // 5
    )


def test_holdout_is_uniform_and_independent_of_row_order(spark):
    ids_df = spark.range(20_000)
    split = values(ids_df, splits.holdout_split(ids_df, "id"))
    reordered_df = ids_df.orderBy(F.desc("id")).repartition(5)
    assert split == values(ids_df, splits.holdout_split(reordered_df, "id"))
    holdout_fractions = (np.array(split) == "validation").reshape(20, 1000).mean(axis=1)
    assert abs(holdout_fractions - 0.2).max() < 0.05


def test_remainder_rows_are_assigned_to_first_folds(spark):
    ids_df = table(spark, "id bigint", -5, 0, 1, 7, 8, 100, 10**15)
    assert values(ids_df, splits.contiguous_folds(ids_df, "id")) == [
        0,
        0,
        1,
        1,
        2,
        3,
        4,
    ]


def test_folds_are_assigned_independently_per_subset(spark):
    ids_df = table(spark, "id bigint", -5, 0, 1, 7, 8, 100, 10**15)
    subsets = [F.lit(True), F.col("id") > 1, F.col("id") < -9]
    full_folds, upper_folds, empty_folds = splits.contiguous_folds_within(
        ids_df, "id", subsets, 2
    )
    assert values(ids_df, full_folds) == [0, 0, 0, 0, 1, 1, 1]
    assert values(ids_df.where(subsets[1]), upper_folds) == [0, 0, 1, 1]
    assert values(ids_df, empty_folds) == [0] * 7


def test_label_encoding_orders_by_code_point(spark):
    df = table(spark, "x string", "Small", "Small", "High", None, "\U0001f375", "～")
    assert values(label_encode(df, ["x"]), "x_encoded") == [1, 1, 0, 4, 3, 2]


def test_one_hot_encodes_first_null_and_unseen_levels_as_zeros(spark):
    encoder = OneHot.fit(table(spark, "x string", "c", "a", "b", None), ["x"])
    df = table(spark, "x string", "a", "b", "c", None, "new").withColumn(
        "at", encoder.places()
    )
    assert encoder.names == ["x_b", "x_c"]
    assert values(df, encoder.indicators("at")) == [
        [0, 0],
        [1, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_one_hot_enforces_configurable_indicator_limit(spark):
    high_cardinality_df = spark.range(20_000).selectExpr("string(id) AS x")
    with pytest.raises(ValueError, match="too many"):
        OneHot.fit(high_cardinality_df, ["x"])
    with settings(spark, {MAX_INDICATORS_CONF: "20000"}):
        assert len(OneHot.fit(high_cardinality_df, ["x"]).names) == 19_999


def test_attach_codes_encodes_null_last_and_unseen_levels_as_null(spark):
    schema = "column string, level string, _code int, _group_rows bigint"
    levels = Lookup.of(
        table(spark, schema, ("x", "", 0, 1), ("x", "a", 1, 1)), ["column", "level"]
    )
    encoded_df = attach_codes(
        table(spark, "x string", "a", "", None, "b"), levels, ["x"]
    )
    assert values(encoded_df, "x_encoded") == [1, 0, 2, None]


def test_rows_per_salt_is_capped():
    assert rows_per_salt(10**6) == 101
    assert rows_per_salt(10**12) == rows_per_salt(10**14) == 2_000_000


def test_standard_scale_uses_population_stddev(spark):
    df = table(
        spark, "x double, c double", (1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, None)
    )
    z_score = 1.5**0.5
    expected = [(-z_score, 0), (0, 0), (z_score, 0), (None, None)]
    assert alike(standard_scale(df, ["x", "c"]).collect(), expected)


def test_union_sources_sets_target_to_null_in_test_rows(spark):
    train_df = table(spark, "x int, y double", (1, 2.0))
    union_df = tables.union_sources(
        train_df, table(spark, "y double, x int", (9.0, 3)), "y"
    )
    assert rows_of(union_df) == [("test", 3, None), ("train", 1, 2.0)]
    assert list(map(rows_of, tables.split_by_source(union_df, ["y"]))) == [
        [(1, 2.0)],
        [(3,)],
    ]


def test_require_columns_reports_missing_or_mistyped_column(spark):
    df = table(spark, "Price int, name int", (1, 2))
    assert tables.require_columns(df, {"price": "double"}, "t").dtypes == [
        ("price", "double")
    ]
    with pytest.raises(ValueError, match="no column weight"):
        tables.require_columns(df, {"weight": "double"}, "t")
    with pytest.raises(TypeError, match="column name"):
        tables.require_columns(df, {"name": "string"}, "t")


def test_fingerprint_depends_on_content_not_row_order(spark):
    def fingerprint(*rows):
        return tables.table_fingerprint(table(spark, "a string, b string", *rows))

    assert fingerprint(("x", None), ("y", "z")) == fingerprint(("y", "z"), ("x", None))
    assert fingerprint(("x", None), ("y", "z")) != fingerprint((None, "x"), ("y", "z"))


def test_latest_per_key_returns_entire_row(spark):
    versions = (1, None, "a"), (1, 5, None), (1, 4, "c"), (2, None, "d")
    df = table(spark, "k int, t int, x string", *versions)
    assert rows_of(latest_per_key(df, ["k"], ["t"])) == [(1, 5, None), (2, None, "d")]
