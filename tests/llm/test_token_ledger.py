"""Test token totals across inserts, deletes, updates, replays and interrupted commits."""

from collections import Counter
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.token_ledger import (
    TokenLedger,
    delete_delta,
    count_document_tokens,
    insert_delta,
    update_delta,
)
from shelfcast.llm.tokenizer import TokenizerFile
from tests.llm.corpus import make_edge_case_rows, table, with_clashing_columns


def counts(spark, *rows):
    return table(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def test_deltas_accumulate_and_commits_are_idempotent(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path))
    assert ledger.totals().collect() == []
    web_row = ("web", "en", "v1", 10)
    book_row = ("books", "en", "v1", 7)
    initial_load = insert_delta(
        counts(
            spark,
            web_row,
            web_row,
            book_row,
            ("web", "en", "v2", 12),
            (None, None, "v1", None),
        )
    )
    deltas = delete_delta(counts(spark, book_row)), update_delta(
        counts(spark, web_row), counts(spark, ("web", "de", "v1", 4))
    )
    assert ledger.commit("day/1", initial_load) and ledger.commit("day-2", *deltas)
    assert not ledger.commit("day/1", initial_load)
    assert ledger.commit("nothing", insert_delta(counts(spark)))
    assert set(ledger.totals().collect()) == {
        ("web", "en", "v1", 1, 10),
        ("web", "de", "v1", 1, 4),
        ("web", "en", "v2", 1, 12),
        (None, None, "v1", 1, 0),
    }
    assert ("web", "en", "v1", 2, 20) in ledger.totals(after="day/1").collect()

    with pytest.raises(ValueError, match="other changes"):
        ledger.commit("day-2", initial_load)
    with pytest.raises(ValueError, match="never added"):
        ledger.commit("day-3", delete_delta(counts(spark, book_row)))
    assert ledger.batches() == ["day/1", "day-2", "nothing"]


def test_interrupted_commit_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    ledger = TokenLedger(spark, str(tmp_path))
    delta = insert_delta(counts(spark, ("a", "en", "v1", 3)))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("shelfcast.runtime.files.move", interrupt)
        ledger.commit("load", delta)
    assert ledger.totals().collect() == []
    assert ledger.commit("load", delta)
    assert ledger.totals().collect() == [("a", "en", "v1", 1, 3)]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("shelfcast.runtime.files.move", interrupt)
        ledger.commit("overtaken", delta)
    assert ledger.commit("next", delta)
    with pytest.raises(KeyError, match="never committed"):
        ledger.totals(after="overtaken")
    assert ledger.commit("overtaken", delta)
    assert ledger.totals().collect() == [("a", "en", "v1", 3, 9)]


@pytest.mark.parametrize("entries", [0, 1, 2, 3, 64, 65, 1_000_000])
def test_log_length_takes_logarithmic_number_of_probes(entries, monkeypatch):
    probes = []

    def fake_exists(_, path):
        probes.append(int(Path(path).stem))
        return probes[-1] < entries

    monkeypatch.setattr("shelfcast.runtime.files.exists", fake_exists)
    assert TokenLedger(None, "ledger")._length() == entries
    assert len(probes) <= 2 * entries.bit_length() + 2


def test_token_counts_match_tokenizers_library_on_edge_cases(spark):
    tokenizer_file = TokenizerFile.read()
    encode = Tokenizer.from_str(tokenizer_file.definition).encode
    documents = table(spark, make_edge_case_rows()).selectExpr(
        "*", "'web' AS source", "string(NULL) AS lang"
    )
    actual = count_document_tokens(
        with_clashing_columns(documents), tokenizer_file
    ).collect()
    expected_counts = [
        (i, len(encode(text or "", add_special_tokens=False)))
        for i, text in make_edge_case_rows()
    ]
    assert Counter(map(tuple, actual)) == Counter(
        (i, "web", None, n, tokenizer_file.version) for i, n in expected_counts
    )
    assert count_document_tokens(documents.limit(0), tokenizer_file).collect() == []
