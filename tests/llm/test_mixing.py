"""Tests for temperature sampling weights and the source mixing schedule."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest

from shelfcast.llm import queries
from shelfcast.llm.mixing import (
    MixTarget,
    mix_documents,
    build_mix_schedule,
    compute_source_weights,
)
from shelfcast.llm.tokenizer import TokenizerFile
from tests.llm.corpus import (
    index_documents_by_id,
    make_edge_case_rows,
    table,
    with_clashing_columns,
)

TOKEN_COUNT_SCHEMA = "doc_id long, source string, n_tokens long"
TOKEN_COUNT_ROWS = [
    (1, "big", 9000),
    (2, "small", 900),
    (3, None, 100),
    (4, "hollow", 0),
    (5, "void", None),
]


def entropy(weights):
    return -sum(weight * math.log(weight) for weight in weights)


def test_exponent_achieves_target_entropy(spark):
    rows = compute_source_weights(
        table(spark, TOKEN_COUNT_ROWS, TOKEN_COUNT_SCHEMA),
        MixTarget(0.5, max_epochs=100),
    ).collect()
    target_entropy = (entropy([0.9, 0.09, 0.01]) + math.log(3)) / 2
    assert entropy(row.weight for row in rows) == pytest.approx(
        target_entropy, abs=1e-8
    )
    raw_weights = [row.tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [w / sum(raw_weights) for w in raw_weights]
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    target = MixTarget(evenness=1, max_epochs=4, budget=2)
    rows = compute_source_weights(
        table(spark, TOKEN_COUNT_ROWS, TOKEN_COUNT_SCHEMA), target
    ).collect()
    assert max(row.quota / row.tokens for row in rows) == 4
    assert sum(row.quota for row in rows) == pytest.approx(20_000, abs=2)
    with pytest.raises(ValueError, match="budget"):
        MixTarget(max_epochs=1, budget=2)


def test_schedule_fills_each_quota_in_epoch_order(spark, as_if_large):
    rng = random.Random(0)
    sources = rng.choices(["big", "small", None], [30, 5, 1], k=900)
    rows = [(i - 100, source, rng.randint(1, 50)) for i, source in enumerate(sources)]
    token_counts = table(
        spark,
        [*rows, rows[0], (None, "big", 5), (999, "big", None)],
        TOKEN_COUNT_SCHEMA,
    )
    target = MixTarget(block_ids=16)
    schedule = sorted(
        build_mix_schedule(token_counts, target).collect(), key=lambda row: row.progress
    )

    for source in compute_source_weights(
        table(spark, rows, TOKEN_COUNT_SCHEMA), target
    ).collect():
        source_rows = [row for row in schedule if row.source == source.source]
        cumulative_tokens = list(accumulate(row.n_tokens for row in source_rows))
        assert cumulative_tokens[-2] < source.quota <= cumulative_tokens[-1]
        assert [row.progress * source.quota for row in source_rows] == pytest.approx(
            [0, *cumulative_tokens[:-1]]
        )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        occurrences = Counter(row.doc_id for row in source_rows)
        full_epochs = source.quota // source.tokens
        assert {
            occurrences[i] for i, doc_source, _ in rows if doc_source == source.source
        } <= {full_epochs, full_epochs + 1}

    def get_positions(schedule_rows):
        return {(row.doc_id, row.epoch, row.progress) for row in schedule_rows}

    assert get_positions(
        build_mix_schedule(token_counts.repartition(7), target).collect()
    ) == get_positions(schedule)


def test_single_source_emits_each_valid_edge_case_document_once(spark):
    documents = with_clashing_columns(
        table(spark, make_edge_case_rows()).selectExpr("*", "'web' AS source")
    )
    mixed = mix_documents(documents, TokenizerFile.read())
    assert mixed.columns == documents.columns
    expected = [
        (i, text)
        for i, text in index_documents_by_id(make_edge_case_rows()).items()
        if text.strip()
    ]
    assert sorted(mixed.select("doc_id", "text").collect()) == expected


def test_source_mix_token_shares_match_weights(spark, medium_tables):
    mix = queries.source_mix(spark, medium_tables).toPandas().groupby("source")
    shares = mix.n_tokens.sum() / mix.n_tokens.sum().sum()
    assert list(shares) == pytest.approx(list(mix.weight.first()), abs=0.01)


def test_handles_empty_input(spark):
    assert build_mix_schedule(table(spark, [], TOKEN_COUNT_SCHEMA)).collect() == []
