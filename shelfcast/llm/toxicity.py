"""Toxicity scoring based on fuzzy lexicon matching and the context of each hit.

Each word is matched against the lexicon by ``levenshtein``. A hit is down-weighted in quotes or
reported speech, and up-weighted near a second-person pronoun. Three features per document (total
weight, maximum window weight and density) feed a logistic regression fitted on labelled documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    Batches,
    map_batches,
    select_text,
    deduplicate_documents,
    without,
)
from shelfcast.llm.lexicon import (
    MAX_TERM_LETTERS,
    PRIOR_WEIGHTS,
    Term,
    build_automaton,
    learn_lexicon,
)
from shelfcast.llm.words import Words, offsets, run_bounds, slice_batches, window_hashes
from shelfcast.runtime.scratch import stored

MAX_LABELLED = 40_000
CUE_WINDOW = 4
PASSAGE_WINDOW = 50

# Weight multipliers for hits inside quotes, after a reporting word and near a second-person word.
QUOTED, REPORTED, ADDRESSED = 0.2, 0.4, 1.5
REPORTING_WORDS = (
    "said says wrote writes called quoted quote word words term phrase insult slur "
    "sagte schrieb nannte wort beleidigung écrit traité insulte dijo llamó palabra insulto"
).split()
SECOND_PERSON_WORDS = "you your yours yourself dich dein deine vous usted eres".split()

# Prior logistic regression coefficients: intercept, total, worst window and density.
PRIOR_COEFFICIENTS = (-3.0, 2.0, 1.0, 2.0)

_PRIOR_PRECISION = 0.5
_SHORT_TEXT_WORDS = 50
_OPEN_QUOTE_PATTERN = r"""^[(\[]*["'“„«‘]"""
_CLOSE_QUOTE_PATTERN = r"""["'”“»’][)\].,;:!?]*$"""
_FEATURES = ("total", "worst_window", "density")
_EVIDENCE_SCHEMA = "n_hits long, n_misspelled long, n_quoted long, " + ", ".join(
    f"{name} double" for name in _FEATURES
)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and logistic regression coefficients. Use ``of_words`` for a custom word list."""

    terms: tuple[Term, ...]
    curve: tuple[float, ...] = PRIOR_COEFFICIENTS

    @classmethod
    def of_words(cls, words: Sequence[str]) -> "ToxicityModel":
        """Build a model from a word list, without labelled data."""
        return cls(tuple(map(Term.of, words)))

    @classmethod
    def fit(
        cls, documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
    ) -> "ToxicityModel":
        """Fit on a hash-based sample of at most ``max_labelled`` labelled documents (keyed).

        ``labels`` has ``doc_id`` and ``toxic``. Null labels are ignored and duplicates resolve to
        the maximum. The lexicon is empty unless both classes are present. The coefficients are
        fitted on a 25% holdout, with a lexicon learned from the rest; the final lexicon uses both.
        """
        sample = _sample_training_data(documents, labels, max_labelled)
        counts = map_batches(
            sample, _count_words, "word string, side int, toxic long, clean long"
        )
        is_train = F.col("side") == 0
        sums = [F.sum(c).alias(c) for c in ("toxic", "clean")]
        sums += [
            F.sum(is_train.cast("long") * F.col(c)).alias(f"first_{c}")
            for c in ("toxic", "clean")
        ]
        counts = stored(counts.groupBy("word").agg(*sums), "word-counts")

        train_counts = counts.selectExpr(
            "word", "first_toxic AS toxic", "first_clean AS clean"
        )
        initial_model = cls(learn_lexicon(train_counts.where("toxic + clean > 0")))
        holdout = initial_model._evidence(
            sample.where(~is_train).select("doc_id", "toxic", "text")
        )
        coefficients = _fit_logistic_regression(holdout.toArrow().sort_by("doc_id"))
        return cls(learn_lexicon(counts.select("word", "toxic", "clean")), coefficients)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 if score >= 0.5), row-wise.

        ``n_hits``, ``n_misspelled`` and ``n_quoted`` explain the score, which depends only on the
        text. Documents with no hits, including empty ones, get the intercept-only score.
        """
        intercept, *slopes = self.curve
        logit = sum(
            (F.col(name) * slope for name, slope in zip(_FEATURES, slopes)),
            F.lit(intercept),
        )
        score = 1 / (1 + F.exp(-logit))
        return self._evidence(select_text(documents)).select(
            "doc_id",
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "n_hits",
            "n_misspelled",
            "n_quoted",
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Drop rows whose ``doc_id`` is predicted to be toxic, preserving all columns."""
        return without(documents, self.score(documents).where("predicted = 1"))

    def _evidence(self, df: DataFrame) -> DataFrame:
        terms = self.terms

        def featurise(batches: Batches) -> Batches:
            for batch in slice_batches(batches):
                meta = batch.drop_columns("text")
                features = _extract_features(batch["text"], terms)
                yield pa.record_batch(
                    {**dict(zip(meta.schema.names, meta.columns)), **features}
                )

        return map_batches(
            df, featurise, f"{df.drop('text').schema.toDDL()}, {_EVIDENCE_SCHEMA}"
        )


@lru_cache(maxsize=1)
def _compile_lexicon(terms: tuple[Term, ...]):
    """Build the automaton and weight matrix, cached per worker. The last row is for non-matches."""
    weights = np.zeros((len(terms) + 1, len(PRIOR_WEIGHTS)))
    for row, term in zip(weights, terms):
        row[: len(term.weights)] = term.weights
    return build_automaton(terms), weights


def _extract_features(
    batch_texts: pa.Array, terms: tuple[Term, ...]
) -> dict[str, np.ndarray]:
    matcher, weights = _compile_lexicon(terms)
    raw_words = Words.split(batch_texts)
    words, part_starts = raw_words.fold()
    term_idx, edits = matcher.match(words.vocabulary)
    vocab_weights = weights[term_idx, edits]
    hits = np.flatnonzero((vocab_weights > 0)[words.codes])
    doc_idx = np.searchsorted(words.bounds, hits, side="right") - 1
    start = words.bounds[doc_idx]
    end = words.bounds[doc_idx + 1]

    def has_cue(cues: list[str], lookahead: int) -> np.ndarray:
        positions = _word_positions(words, pc.is_in(words.vocabulary, pa.array(cues)))
        window = np.maximum(hits - CUE_WINDOW, start), np.minimum(
            hits + lookahead + 1, end
        )
        return np.searchsorted(positions, window[0]) < np.searchsorted(
            positions, window[1]
        )

    quoted = _inside_quotes(
        raw_words, np.searchsorted(part_starts, hits, side="right") - 1, doc_idx
    )
    addressed = has_cue(SECOND_PERSON_WORDS, CUE_WINDOW)
    reported = has_cue(REPORTING_WORDS, 0)
    multipliers = np.select(
        [quoted & reported, quoted, addressed, reported],
        [QUOTED * REPORTED, QUOTED, ADDRESSED, REPORTED],
        1.0,
    )
    # Use fixed-point millionths so a document's sums do not depend on earlier rows in the batch.
    hit_weights = np.round(1e6 * vocab_weights[words.codes[hits]] * multipliers).astype(
        np.int64
    )
    cumsum = offsets(hit_weights)
    window_sum = (
        cumsum[np.searchsorted(hits, np.minimum(hits + PASSAGE_WINDOW, end))]
        - cumsum[:-1]
    )
    max_window_sum = np.zeros(len(batch_texts))
    np.maximum.at(max_window_sum, doc_idx, window_sum / 1e6)

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.bincount(doc_idx, values, len(batch_texts)).astype(np.int64)

    total = sum_by_document(hit_weights) / 1e6
    return {
        "n_hits": sum_by_document(np.ones(len(hits))),
        "n_misspelled": sum_by_document(edits[words.codes[hits]] > 0),
        "n_quoted": sum_by_document(quoted),
        "total": np.log1p(total),
        "worst_window": np.log1p(max_window_sum),
        "density": np.log1p(100 * total / (words.counts + _SHORT_TEXT_WORDS)),
    }


def _word_positions(words: Words, vocab_mask: pa.Array) -> np.ndarray:
    return np.flatnonzero(vocab_mask.to_numpy(zero_copy_only=False)[words.codes])


def _inside_quotes(
    raw_words: Words, hits: np.ndarray, doc_idx: np.ndarray
) -> np.ndarray:
    """Flag hits between an opening and the next closing quote, both within ``PASSAGE_WINDOW``."""
    opens, closes = (
        _word_positions(
            raw_words, pc.match_substring_regex(raw_words.vocabulary, pattern)
        )
        for pattern in (_OPEN_QUOTE_PATTERN, _CLOSE_QUOTE_PATTERN)
    )
    quote_start = np.append(-1, opens)[np.searchsorted(opens, hits, side="right")]
    quote_end = np.append(closes, len(raw_words.codes))[
        np.searchsorted(closes, quote_start)
    ]
    window_start = np.maximum(hits - PASSAGE_WINDOW, raw_words.bounds[doc_idx])
    window_end = np.minimum(hits + PASSAGE_WINDOW, raw_words.bounds[doc_idx + 1])
    return (
        (quote_start >= window_start) & (hits <= quote_end) & (quote_end < window_end)
    )


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, max_labelled: int
) -> DataFrame:
    """Return a sample with ``doc_id``, ``text``, ``toxic`` and ``side`` (1 for the 25% holdout).

    Documents are deduplicated by label and minimum shingle hash. Otherwise every rare word in a
    heavily duplicated toxic document would look toxic.
    """
    valid = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    targets = valid.groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
    docs = deduplicate_documents(select_text(documents))
    targets = (
        targets.join(docs, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_labelled)
    )
    sample = stored(docs.join(F.broadcast(targets), "doc_id"), "labelled")
    min_hashes = map_batches(
        sample, _min_shingle_hashes, "doc_id long, toxic long, family long"
    )
    deduped = min_hashes.groupBy("toxic", "family").agg(F.min("doc_id").alias("doc_id"))
    split = (F.pmod(F.xxhash64("family"), F.lit(4)) == 0).cast("int").alias("side")
    return sample.join(
        F.broadcast(stored(deduped.select("doc_id", split), "kept")), "doc_id"
    )


def _min_shingle_hashes(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        # Pad the text so that even a one-word document has a shingle.
        words = Words.split(pc.utf8_replace_slice(batch["text"], 0, 0, ". . . . "))
        starts, counts = words.windows(5)
        min_hash = np.zeros(len(batch), np.uint64)
        shingles = window_hashes(words.hashes(), 5)[starts]
        min_hash[counts > 0] = np.minimum.reduceat(
            shingles, offsets(counts)[:-1][counts > 0]
        )
        yield batch.drop_columns("text").append_column(
            "family", pa.array(min_hash.view(np.int64))
        )


def _count_words(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        for split in (0, 1):
            rows = batch.filter(pc.equal(batch["side"], split))
            words = Words.folded(rows["text"])
            vocab_size = len(words.vocabulary)
            pairs = np.sort(words.owners() * vocab_size + words.codes)
            doc_idx, code = np.divmod(pairs[run_bounds(pairs)[:-1]], max(vocab_size, 1))
            toxic = np.bincount(
                code[rows["toxic"].to_numpy()[doc_idx] > 0], minlength=vocab_size
            )
            counts = pa.record_batch(
                {
                    "word": words.vocabulary,
                    "side": np.full(vocab_size, split, np.int32),
                    "toxic": toxic,
                    "clean": np.bincount(code, minlength=vocab_size) - toxic,
                }
            )
            lengths = pc.utf8_length(words.vocabulary).to_numpy()
            yield counts.filter((lengths > 0) & (lengths <= MAX_TERM_LETTERS))


def _fit_logistic_regression(examples: pa.Table) -> tuple[float, ...]:
    """Fit the coefficients with damped Newton steps, regularised towards ``PRIOR_COEFFICIENTS``."""
    x = np.column_stack(
        [np.ones(len(examples)), *(examples[c].to_numpy() for c in _FEATURES)]
    )
    y = examples["toxic"].to_numpy()
    prior = np.array(PRIOR_COEFFICIENTS)
    coefficients = prior
    for _ in range(100):
        p = (1 + np.tanh(x @ coefficients / 2)) / 2
        gradient = x.T @ (p - y) + _PRIOR_PRECISION * (coefficients - prior)
        hessian = (x.T * (p * (1 - p))) @ x + _PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    return tuple(coefficients.tolist())
