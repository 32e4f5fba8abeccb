"""Test the lexicon automaton, context rules and held-out accuracy. All insults are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.levenshtein import NO_TERM, LexiconAutomaton, Pattern
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TERMS = st.text("abé", min_size=1, max_size=6)
PATTERNS = st.builds(Pattern, TERMS, st.integers(0, 2), st.just(False)) | st.builds(
    Pattern, TERMS, st.just(0), st.just(True)
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        previous, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(previous[j] + (x != y), previous[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_match(word, patterns):
    candidates = []
    for pattern_index, (text, edits, is_stem) in enumerate(patterns):
        if is_stem and word.startswith(text):
            candidates.append((0, 1 / len(text), pattern_index))
        elif not is_stem and edit_distance(word, text) <= edits:
            candidates.append((edit_distance(word, text), 0, pattern_index))
    edits, _, pattern_index = min(candidates, default=(0, 0, NO_TERM))
    return pattern_index, edits


def predictions(spark, model, texts):
    scores = model.score(table(spark, list(enumerate(texts)))).collect()
    return {texts[row.doc_id]: row.predicted for row in scores}


@settings(deadline=None, max_examples=200)
@given(
    st.lists(PATTERNS, max_size=8), st.lists(st.text("abéz🙂", max_size=8), max_size=30)
)
def test_automaton_matches_edit_distance_reference(patterns, words):
    actual = LexiconAutomaton(patterns).match(pa.array(words, pa.string()))
    assert list(zip(*actual)) == [reference_match(word, patterns) for word in words]


def test_flags_misspelled_abuse_but_not_quotations(spark):
    expected = {
        "You are an idiot.": 1,
        "you id1ot": 1,
        "What a disgustng,worthles IDIIOT!": 1,
        'He wrote "you are a worthless idiot" and was banned.': 0,
        "The word idiot comes from Greek.": 0,
        '"Fine", she said. Get lost, you idiot. "Bye."': 1,
        'An unclosed " mark hides nothing, you idiot': 1,
        "An idea, and a scam.": 0,
    }
    model = ToxicityModel.of_words(["idiot", "worthless", "disgusting", "scum"])
    assert predictions(spark, model, list(expected)) == expected


def test_fit_learns_toxic_terms_without_flagging_similar_benign_words(spark):
    injected_words = ["loser", "closer", "", "", ""]
    rows = [
        (
            100 + i,
            f"{generate_text(i, 20)} {injected_words[i % 5]} {generate_text(-i - 1, 20)}",
        )
        for i in range(300)
    ]
    labels = [(i, int("closer" not in text and "loser" in text)) for i, text in rows]
    labels += [
        *((i, 0) for i, _ in make_edge_case_rows()),
        (100, None),
        (105, 0),
        (99_999, 1),
    ]
    documents = with_clashing_columns(table(spark, [*rows, *make_edge_case_rows()]))
    model = ToxicityModel.fit(
        documents, with_clashing_columns(table(spark, labels, LABEL_SCHEMA))
    )
    expected = {"what a loser": 1, "what a l0ser": 1, "come closer": 0, "": 0}
    assert predictions(spark, model, list(expected)) == expected

    scores = model.score(
        with_clashing_columns(table(spark, make_edge_case_rows()))
    ).collect()
    assert [row.doc_id for row in scores] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert all(0 < row.score < 0.5 for row in scores)


def test_fit_and_score_handle_empty_input(spark):
    model = ToxicityModel.fit(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert predictions(spark, model, ["you idiot"]) == {"you idiot": 0}
    assert model.score(table(spark, [])).collect() == []


def test_held_out_accuracy(spark, medium_tables):
    scores = queries.score_toxicity(spark, medium_tables).where("held_out")
    rows = scores.join(read_table(spark, medium_tables, "labels"), "doc_id").collect()
    toxic, clean = (
        [row.predicted for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert sum(toxic) >= 0.8 * len(toxic) > 0 and sum(clean) <= 0.02 * len(clean)
