"""Test appends, upserts and compaction on stored tables. All test data is synthetic."""

import csv
import gzip
import math
from functools import partial

import pytest

from shelfcast.operators.latest import latest_per_key
from shelfcast.plans.merge import TrainingTable
from shelfcast.sources.batch_tables import AppendTable, KeyedTable
from shelfcast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_row_strings,
    rows_of,
    settings,
    table,
    values,
)


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path / "table"), "id bigint")
    assert target.read().count() == 0
    target.append(spark.range(3), 0)
    with pytest.raises(Exception, match="stopped"):
        target.append(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('stopped')) AS id"), 1
        )
    assert (target.read().count(), target.next_batch()) == (3, 1)
    for _ in range(2):
        target.append(spark.range(9), 1)
    assert target.read().count() == 12


def test_compaction_preserves_rows_and_supersedes_old_directories(spark, tmp_path):
    deduplicate = partial(latest_per_key, keys=["k"], order_by=["t"])
    target = KeyedTable(
        spark, str(tmp_path), "k int, t int", ["k"], deduplicate, compact_every=3
    )
    for batch_id, row in enumerate([(1, 5), (2, 1), (1, 3), (2, 7)]):
        target.append(table(spark, "k int, t int", row), batch_id)
    target.append(table(spark, "k int, t int", (1, 99)), 2)
    assert rows_of(target.read()) == [(1, 5), (2, 7)]
    assert len(target.superseded()) == 2


def test_append_table_uses_tiered_compaction(spark, tmp_path):
    target = AppendTable(spark, str(tmp_path), "id bigint", compact_every=2)
    for batch_id in range(7):
        target.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(values(target.read(), "id")) == list(range(7))
    assert len({path.rsplit("/", 2)[1] for path in target.read().inputFiles()}) == 3


def test_read_after_small_upsert_shuffles_only_changed_keys(spark, tmp_path):
    merge_inputs = []

    def sum_by_key(df):
        merge_inputs.append(df)
        return df.groupBy("k").sum("n").toDF("k", "n")

    target = KeyedTable(spark, str(tmp_path), "k bigint, n bigint", ["k"], sum_by_key)
    target.append(spark.range(1000).selectExpr("nullif(id, 0) AS k", "1L AS n"), 0)
    target.append(table(spark, "k bigint, n bigint", (None, 5), (7, 5), (1000, 5)), 1)
    current_df = target.read()
    assert (
        merge_inputs[-1].count() == 5
        and get_physical_plan(current_df).count("Exchange hashpartitioning") == 1
    )
    assert current_df.count() == 1001
    assert rows_of(current_df.where("n > 1")) == [(1000, 5), (7, 6), (None, 6)]


def test_single_batch_load_and_upsert_avoids_merge_on_read(spark, odd_tables, tmp_path):
    multi_batch, single_batch = (
        TrainingTable(spark, f"{tmp_path}/{name}") for name in ("apart", "together")
    )

    def populate(target):
        target.load_initial(read_table(spark, odd_tables, "train_rows"))
        target.merge_reports(read_table(spark, odd_tables, "sales_reports"))

    populate(multi_batch)
    with single_batch.one_batch():
        populate(single_batch)
    assert_same_rows(single_batch.read(), multi_batch.read())
    assert collect_sorted_row_strings(
        single_batch.set_aside()
    ) == collect_sorted_row_strings(multi_batch.set_aside())
    assert "Exchange" not in get_physical_plan(single_batch.read())
