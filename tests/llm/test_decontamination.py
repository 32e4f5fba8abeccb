"""Tests for benchmark containment search against a brute-force all-pairs reference."""

import random
from collections import Counter

import pytest
import regex

from shelfcast.llm import queries
from shelfcast.llm.decontamination import decontaminate, find_leaks
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def build_shingles(text, width=None):
    words = regex.findall(r"[\pL\pN\pM]+", (text or "").lower())
    width = width or min(5, len(words))
    return set(zip(*(words[i:] for i in range(width)))), width


def reference_leaks(rows, items, threshold):
    leaks = Counter()
    shingled_items = [(item_id, *build_shingles(text)) for item_id, text in set(items)]
    for doc_id, text in rows:
        doc_shingles = {
            width: build_shingles(text, width)[0]
            for width in {width for *_, width in shingled_items}
        }
        for item_id, item_shingles, width in shingled_items:
            if (
                item_shingles
                and (overlap := len(item_shingles & doc_shingles[width]))
                / len(item_shingles)
                >= threshold
            ):
                leaks[
                    doc_id,
                    item_id,
                    overlap,
                    len(item_shingles),
                    overlap / len(item_shingles),
                ] += 1
    return leaks


def test_leak_query_matches_brute_force(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    expected = reference_leaks(
        rows, read_table(spark, small_tables, "benchmark").collect(), 0.8
    )
    assert (
        Counter(queries.find_benchmark_leaks(spark, small_tables).collect())
        == expected
        != Counter()
    )


@pytest.mark.parametrize("threshold, block_bytes", [(0.8, 12_000), (0.5, 10**6)])
def test_near_threshold_items_match_brute_force_on_edge_cases(
    spark, threshold, block_bytes
):
    rng = random.Random(0)
    long_doc_words = generate_text(2, 30_000).split()
    items = [
        (None, generate_text(3, 50)),
        (-1, None),
        (-2, "?!"),
        (-3, "two, words"),
        (-3, "two, words"),
    ]
    for item_id in range(120):
        num_words = rng.choice([6, 9, 14, 30, 150])
        start = rng.randrange(29_000)
        num_copied = rng.randint(num_words // 2, num_words)
        copied_text = " ".join(long_doc_words[start : start + num_copied]).upper()
        items.append(
            (
                item_id,
                f"{copied_text} {generate_text(item_id + 50, num_words - num_copied)}",
            )
        )
    documents = table(spark, make_edge_case_rows())
    benchmark = table(spark, items, ITEM_SCHEMA)
    documents, benchmark = map(with_clashing_columns, (documents, benchmark))
    actual = find_leaks(
        documents, benchmark, threshold, block_bytes=block_bytes
    ).collect()
    assert Counter(actual) == reference_leaks(make_edge_case_rows(), items, threshold)
    assert threshold in {row.containment for row in actual}


def test_benchmark_too_large_to_broadcast_is_not_collected(
    spark, as_if_large, monkeypatch
):
    items = [
        (None, generate_text(3, 50)),
        (1, "one"),
        (2, generate_text(1, 30)),
        (2, generate_text(4, 9)),
        (3, "no such"),
    ]
    documents = table(spark, make_edge_case_rows())
    benchmark = table(spark, items, ITEM_SCHEMA)
    monkeypatch.setattr(
        type(benchmark), "toArrow", lambda _: pytest.fail("items were collected")
    )
    actual = find_leaks(documents, benchmark, block_bytes=200).collect()
    assert (
        Counter(actual)
        == reference_leaks(make_edge_case_rows(), items, 0.8)
        != Counter()
    )


def test_keeps_clean_documents_and_handles_empty_inputs(spark):
    documents = table(
        spark, [(1, generate_text(1, 40)), (2, generate_text(2, 40)), (3, None)]
    )
    benchmark = table(spark, [(1, generate_text(2, 20))], ITEM_SCHEMA)
    assert sorted(
        row.doc_id for row in decontaminate(documents, benchmark).collect()
    ) == [1, 3]
    assert find_leaks(documents, benchmark.limit(0)).collect() == []
    assert find_leaks(documents.limit(0), benchmark).collect() == []
