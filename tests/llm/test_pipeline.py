"""End-to-end tests for the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import corpus_pipeline
from shelfcast.llm.token_shards import TokenShards
from shelfcast.runtime.scratch import stored
from shelfcast.sources.tables import read_table
from tests.llm.corpus import make_edge_case_rows, table, with_clashing_columns
from tests.llm.test_decontamination import reference_leaks
from tests.llm.test_simhash import reference_clusters, reference_fingerprint


def test_each_stage_produces_expected_documents(spark, medium_tables):
    docs = read_table(spark, medium_tables, "documents")
    schema = docs.schema
    text_by_id = dict(docs.select("doc_id", "text").collect())
    ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema
        docs = stored(stage(spark, docs, medium_tables), name)
        ids_by_stage.append(
            Counter(row.doc_id for row in docs.select("doc_id").collect())
        )
    non_toxic, deduplicated, decontaminated, mixed, written = ids_by_stage

    labels = read_table(spark, medium_tables, "labels").collect()
    toxic_retained, clean_retained = (
        [row.doc_id in non_toxic for row in labels if row.toxic == n] for n in (1, 0)
    )
    assert sum(toxic_retained) <= 0.1 * len(toxic_retained) and sum(
        clean_retained
    ) >= 0.99 * len(clean_retained)
    clusters = reference_clusters(
        {i: reference_fingerprint(text_by_id[i]) for i in non_toxic}, 2
    )
    assert deduplicated == Counter(set(clusters.values())) != non_toxic
    items = read_table(spark, medium_tables, "benchmark").collect()
    leaked_ids = {
        leak[0]
        for leak in reference_leaks(
            [(i, text_by_id[i]) for i in deduplicated], items, 0.8
        )
    }
    assert decontaminated == Counter(deduplicated.keys() - leaked_ids) != deduplicated
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) == 2
    assert written == mixed


def write_tables(spark, folder, rows):
    documents = table(spark, rows).selectExpr("*", "string(NULL) AS source")
    tables = {
        "documents": with_clashing_columns(documents),
        "labels": table(spark, [(None, None), (2, 0)], "doc_id long, toxic int"),
        "benchmark": table(spark, [(None, None)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")


def test_cli_handles_edge_case_rows(spark, tmp_path):
    write_tables(spark, tmp_path, make_edge_case_rows())
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    actual = TokenShards(spark, f"{tmp_path}/out").documents().collect()
    assert sorted(row.doc_id for row in actual) == [-(2**63), 2, 3, 4, 5, 6, 7, 8]


def test_handles_empty_input(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
