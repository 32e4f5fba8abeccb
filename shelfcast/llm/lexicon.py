"""Learn a lexicon of words, stems and misspellings that predict a label."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import Batches, map_batches
from shelfcast.llm.levenshtein import NO_TERM, LexiconAutomaton, Pattern
from shelfcast.runtime.scratch import stored

MAX_TERMS = 20_000
MAX_TERM_LETTERS = 40
MIN_PRECISION = 0.8
STEM_LETTERS = (4, 7)
MIN_STEM_FORMS = 3

# Minimum term length for edit distances 0, 1 and 2, and the prior weight of a match at each
# distance before it is updated from labelled documents.
MIN_LETTERS_FOR_EDITS = (0, 5, 9)
PRIOR_WEIGHTS = (1.0, 0.8, 0.4)


@dataclass(frozen=True)
class Term:
    """A lexicon entry; ``weights[n]`` is the weight of a match at edit distance ``n``.

    A zero-weight term allowlists a benign word so that it is not matched as a misspelling.
    """

    text: str
    weights: tuple[float, ...]
    is_stem: bool = False

    @classmethod
    def of(cls, text: str, is_stem: bool = False) -> "Term":
        """Create a lowercased term with the prior weights for its length."""
        n_weights = (
            1
            if is_stem
            else sum(len(text) >= min_len for min_len in MIN_LETTERS_FOR_EDITS)
        )
        return cls(text.lower(), PRIOR_WEIGHTS[:n_weights], is_stem)


def build_automaton(terms: Sequence[Term]) -> LexiconAutomaton:
    """Build a matcher whose pattern indices correspond to positions in ``terms``."""
    return LexiconAutomaton(
        [Pattern(t.text, len(t.weights) - 1, t.is_stem) for t in terms]
    )


def learn_lexicon(counts: DataFrame, max_terms: int = MAX_TERMS) -> tuple[Term, ...]:
    """Learn a lexicon from the ``toxic`` and ``clean`` document counts of each ``word``.

    A word or stem becomes a term if it occurs mostly in toxic documents and passes a
    likelihood-ratio test corrected for vocabulary size. The full vocabulary is then matched against
    these terms. Inexact matches that are benign words are allowlisted, and the rest are used to
    estimate each term's misspelling weights. ``max_terms`` limits the model size: it separately caps
    the top-scoring terms and the most frequent allowlisted words.
    """
    toxic, clean = F.col("toxic"), F.col("clean")
    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    vocab_size, total_toxic, total_clean = counts.agg(F.count("*"), *sums).first()
    if not total_toxic or not total_clean:
        return ()
    base_rate = total_toxic / (total_toxic + total_clean)

    stem_lengths = F.explode(F.sequence(*map(F.lit, STEM_LETTERS)))
    stems = (
        counts.withColumn("letters", stem_lengths)
        .where(F.length("word") >= F.col("letters"))
        .groupBy(F.left("word", "letters").alias("word"))
        .agg(*sums, F.count_if(toxic > 0).alias("forms"))
        .where(F.col("forms") >= MIN_STEM_FORMS)
        .select("word", "toxic", "clean", F.lit(True).alias("is_stem"))
    )
    precision = toxic / (toxic + clean)
    llr = toxic * F.log(precision / base_rate)
    llr += F.when(
        clean > 0, clean * F.log((1 - precision) / (1 - base_rate))
    ).otherwise(0)
    top_terms = (
        stems.unionByName(counts.withColumn("is_stem", F.lit(False)))
        .where((precision >= MIN_PRECISION) & (llr >= math.log(vocab_size)))
        .orderBy(llr.desc(), "word", "is_stem")
        .limit(max_terms)
    )
    rows = top_terms.collect()
    # A stem with the same toxic count as a one-letter extension can only add false positives.
    redundant_stems = {(row.word[:-1], row.toxic, True) for row in rows if row.is_stem}
    selected = (
        row for row in rows if (row.word, row.toxic, row.is_stem) not in redundant_stems
    )
    initial_terms = [Term.of(row.word, row.is_stem) for row in selected]

    matches = stored(_find_inexact_matches(counts, initial_terms), "near-misses")
    is_benign = (clean >= 2) & (clean > toxic)
    allowlist = matches.where(is_benign).orderBy(clean.desc(), "word").limit(max_terms)
    match_counts = (
        matches.join(allowlist, "word", "left_anti").groupBy("term", "edits").agg(*sums)
    )
    match_counts = {
        (row.term, row.edits): (row.toxic, row.clean) for row in match_counts.collect()
    }

    def estimate_weight(term_index: int, edits: int) -> float:
        n_toxic, n_clean = match_counts.get((term_index, edits), (0, 0))
        excess_toxic = n_toxic - n_clean * base_rate / (1 - base_rate)
        return max(0.0, (excess_toxic + PRIOR_WEIGHTS[edits]) / (n_toxic + n_clean + 1))

    terms = (
        Term(
            term.text,
            tuple(estimate_weight(i, edits) for edits in range(len(term.weights))),
            term.is_stem,
        )
        for i, term in enumerate(initial_terms)
    )
    return (*terms, *(Term(row.word, (0.0,)) for row in allowlist.collect()))


def _find_inexact_matches(counts: DataFrame, terms: Sequence[Term]) -> DataFrame:
    """Return fuzzy and stem matches with ``term`` and ``edits``, excluding exact word matches."""

    def match_batches(batches: Batches) -> Batches:
        matcher = build_automaton(terms)
        is_whole_word = np.array([*(not term.is_stem for term in terms), False])
        for batch in batches:
            term_ids, edits = matcher.match(batch["word"])
            names = [*batch.schema.names, "term", "edits"]
            matches = pa.record_batch([*batch.columns, term_ids, edits], names)
            yield matches.filter(
                (term_ids != NO_TERM) & ~(is_whole_word[term_ids] & (edits == 0))
            )

    schema = "word string, toxic long, clean long, term long, edits long"
    return map_batches(counts.select("word", "toxic", "clean"), match_batches, schema)
