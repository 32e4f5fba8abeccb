"""Test substring deduplication against a brute-force sliding-window reference."""

import duckdb
import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shelfcast.llm import parcels, queries, substrings
from tests.llm.corpus import (
    index_documents_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def reference_substring_removal(rows, window_size):
    seen, result = set(), []
    for doc_id, text in index_documents_by_id(rows).items():
        words, removed_positions = split_words(text), set()
        for i in range(len(words) - window_size + 1):
            window = tuple(words[i : i + window_size])
            if window in seen:
                removed_positions.update(range(i, i + window_size))
            seen.add(window)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), deduplicated_text))
    return result


def test_substring_dedup_matches_reference_sql(spark, small_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{small_tables}/documents.parquet'"
        )
        expected = connection.sql(queries.SUBSTRING_DEDUP_SQL).fetchall()
    assert sorted(queries.substring_dedup(spark, small_tables).collect()) == sorted(
        expected
    )


def test_dedup_handles_edge_cases_cycles_and_shared_passages(spark):
    passage = generate_text(10, 60)
    rows = [
        *make_edge_case_rows(),
        *(
            (
                100 + i,
                f"{generate_text(100 + i, i)}\n{passage}\t{generate_text(200 + i, 7)}",
            )
            for i in range(40)
        ),
        (20, "la " * 500),
        (21, " ".join(passage.split()[:19])),
        (22, " ".join(generate_text(2, 30_000).split()[100:1100])),
        (
            23,
            f"{generate_text(11, 25)} gap {generate_text(11, 25)} {generate_text(11, 25).upper()}",
        ),
    ]
    result_df = substrings.remove_repeated_spans(
        with_clashing_columns(table(spark, rows))
    )
    assert sorted(result_df.collect()) == reference_substring_removal(rows, 20)


def test_dedup_handles_highly_branched_graph_with_shuffle_join(spark, as_if_large):
    rows = [(i * 7 % 60, generate_text(i, 80, vocabulary=3)) for i in range(60)]
    result_df = substrings.remove_repeated_spans(table(spark, rows), window_words=7)
    assert sorted(result_df.collect()) == reference_substring_removal(rows, 7)


def test_long_duplicate_compacts_to_one_span_ending_at_branch(spark):
    text = generate_text(1, 1000, vocabulary=10**6)
    rows = [(1, f"a b {text} c"), (2, f"d {text} e {text}")]
    spans = substrings.find_repeated_spans(table(spark, rows).coalesce(1)).collect()
    assert sorted(spans) == [(2, 1, 1000, 1, 2), (2, 1002, 1000, 2, 1)]


def test_verify_spans_rejects_incorrect_offsets(spark):
    documents = table(spark, [(1, "a b c d"), (2, "x  b\nc d")])
    schema = "doc_id long, start long, length long, source_id long, source_start long"
    spans = table(spark, [(2, 1, 3, 1, 1), (2, 0, 3, 1, 0)], schema)
    results = substrings.verify_spans(documents, spans).collect()
    assert {row.start: row.verified for row in results} == {1: True, 0: False}


def test_dedup_handles_empty_input(spark):
    assert substrings.remove_repeated_spans(table(spark, [])).collect() == []


@given(
    arrays(np.int64, st.tuples(st.integers(1, 4), st.integers(1, 30))), st.booleans()
)
def test_pack_unpack_round_trip(records, presort):
    records = np.sort(records) if presort else records
    assert np.array_equal(parcels.unpack(parcels.pack(records)), records)


def test_multi_stage_shuffle_routes_records_to_their_groups(spark):
    def to_records(batches):
        for batch in batches:
            yield np.stack([batch["id"].to_numpy() % 50, batch["id"].to_numpy()])

    packed_df = parcels.address(
        spark.range(1000, numPartitions=3), to_records, groups=50, fan_out=4
    )
    rows = (
        parcels.shuffle_by_group(packed_df, 50)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assignments = [
        (value, row.group) for row in rows for value in parcels.unpack(row.parcel)[1]
    ]
    assert sorted(assignments) == [(value, value % 50) for value in range(1000)]
    assert len({(row.group, row.task) for row in rows}) == 50
