"""Test closed syncmers against a reference implementation of their definition."""

from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from shelfcast.llm import syncmers
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)


def chained_hash(words):
    """Reproduce Spark's xxhash64 over the per-word hashes."""
    hashes = (
        xxhash.xxh64_intdigest(word.encode(), 42).to_bytes(8, "little")
        for word in words
    )
    value = reduce(lambda seed, data: xxhash.xxh64_intdigest(data, seed), hashes, 42)
    return value - (value >> 63 << 64)


def reference_anchors(text, k, s):
    words = split_words((text or "").lower())
    smers = [chained_hash(words[i : i + s]) for i in range(len(words) - s + 1)]
    starts = range(len(words) - k + 1)
    positions = [
        i
        for i in starts
        if min(smers[i : i + k - s + 1]) in (smers[i], smers[i + k - s])
    ]
    hashes = [chained_hash(words[i : i + k]) for i in positions]
    return (positions, hashes) if positions else ([0], [chained_hash(words)])


@pytest.mark.parametrize("k, s", [(5, 2), (8, 1), (3, 2)])
def test_anchors_match_reference_on_edge_cases(spark, k, s):
    actual = syncmers.compute_fingerprints(
        with_clashing_columns(table(spark, make_edge_case_rows())), k, s
    ).collect()
    assert actual == [
        (doc_id, reference_anchors(text, k, s))
        for doc_id, text in make_edge_case_rows()
    ]
    for positions in (row.anchors.positions for row in actual):
        assert all(b - a <= k - s for a, b in zip(positions, positions[1:]))


def test_jaccard_similarity_reflects_text_overlap(spark):
    a, b, c = (generate_text(seed, 400) for seed in range(3))
    rows = [
        (f"{a} {b}", f"{a.upper()}\n{b}"),
        (f"{a} {b}", f"{c} {a}"),
        (a, b),
        (None, ""),
    ]
    left, right = (syncmers.closed_syncmers(F.col(name))["hashes"] for name in "xy")
    digests_match = syncmers.digest(left) == syncmers.digest(right)
    result_df = table(spark, rows, "x string, y string").select(
        syncmers.jaccard_similarity(left, right), digests_match
    )
    one_third = pytest.approx(1 / 3, abs=0.04)
    assert result_df.collect() == [(1, True), (one_third, False), (0, False), (1, True)]


def test_moved_passages_are_found_at_their_offsets(spark):
    a, b = generate_text(1, 100), generate_text(2, 60)
    documents = table(
        spark, [(1, f"{a} {b}"), (2, f"{b} {generate_text(3, 7)} {a}"), (3, None)]
    )
    pairs = table(
        spark,
        [(1, 2), (1, 2), (1, 3), (1, None), (9, 1)],
        "left_id long, right_id long",
    )
    first, second = sorted(syncmers.find_aligned_passages(documents, pairs).collect())
    assert first.right_start - first.left_start == 67 and 96 <= first.length <= 100
    assert second.right_start - second.left_start == -100 and 56 <= second.length <= 60


def reference_passages(left, right, k, s):
    left_anchors, right_anchors = (
        list(zip(*reference_anchors(text, k, s))) for text in (left, right)
    )
    runs = []
    for offset, position in sorted(
        (j - i, i) for i, a in left_anchors for j, b in right_anchors if a == b
    ):
        if not runs or runs[-1][0] != offset or position - runs[-1][1][-1] > k - s:
            runs.append((offset, []))
        runs[-1][1].append(position)
    return [
        (run[0], run[0] + offset, run[-1] - run[0] + k, len(run))
        for offset, run in runs
    ]


def test_repeated_passages_are_fully_aligned_at_every_occurrence(spark):
    passage = generate_text(1, 80)
    excerpt = " ".join(passage.split()[30:45])
    texts = [
        passage,
        f"{passage} {generate_text(2, 9)} {passage}",
        f"{excerpt} {generate_text(3, 9)} {passage}",
    ]
    texts += ["a " * 60, "a b " * 25, generate_text(4, 120, vocabulary=2), "", "a b"]
    id_pairs = [(i, j) for i in range(len(texts)) for j in range(len(texts))]
    pairs = table(spark, id_pairs, "left_id long, right_id long")
    actual = sorted(
        syncmers.find_aligned_passages(
            table(spark, list(enumerate(texts))), pairs
        ).collect()
    )
    assert actual == sorted(
        (i, j, *alignment)
        for i, j in id_pairs
        for alignment in reference_passages(texts[i], texts[j], 5, 2)
    )
    full_matches = [row for row in actual if row.left_id == 0 and row.length >= 76]
    offsets = [(row.right_id, row.right_start - row.left_start) for row in full_matches]
    assert offsets == [(0, 0), (1, 0), (1, 89), (2, 24)]


def test_fingerprints_handle_empty_input_and_avoid_udfs_and_shuffles(
    spark, small_tables
):
    assert syncmers.compute_fingerprints(table(spark, [])).collect() == []
    fingerprints = syncmers.compute_fingerprints(
        spark.read.parquet(f"{small_tables}/documents.parquet")
    )
    plan = fingerprints._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
