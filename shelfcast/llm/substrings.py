"""Exact substring deduplication by compacting the De Bruijn graph of the corpus.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, and a
document is a walk along these edges.

1. Group edges by hash. Every occurrence after the first is assigned the position of a recent
   earlier occurrence, its *source*. Edges that occur only once are dropped.
2. Merge consecutive repeated edges into one path, until the walk and its source diverge.
3. Verify each path by re-reading and comparing the words at both positions.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm import parcels
from shelfcast.llm.frames import (
    Batches,
    map_batches,
    eager_shuffle_cleanup,
    total_text_bytes,
    select_text,
    deduplicate_documents,
)
from shelfcast.llm.words import Words, ranges, run_bounds, slice_batches, window_hashes
from shelfcast.runtime.scratch import stored

WINDOW_WORDS = 20
GROUP_TEXT_BYTES = 3 * 2**20
SEGMENT_EDGES = 128
SEEDS = (1, 2, 3, 4)

_SLICE_BYTES = 2 * 2**20
_ALIGNMENT_KEYS = ["doc_id", "source_id", "shift"]
_NO_SOURCE = -1


def remove_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Keyed: return ``doc_id``, ``n_words``, ``n_removed`` and the deduplicated ``kept_text``.

    A word is removed if it is in a window that also occurs earlier, either in a document with a
    smaller id or earlier in the same document. Windows are matched against the original input, not
    the remaining text. Words are split on ASCII whitespace and rejoined with single spaces. No
    words are removed from a text shorter than one window.
    """
    deduped_df = deduplicate_documents(select_text(documents))
    schema = "doc_id long, n_words long, n_removed long, kept_text string"
    return map_batches(
        _join_spans(deduped_df, _find_verified_spans(deduped_df, window_words), "left"),
        _remove_spans,
        schema,
    )


def find_repeated_spans(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Keyed: return ``doc_id``, 0-based ``start`` and ``length`` of each repeated span, in words.

    ``source_id`` and ``source_start`` locate an earlier occurrence. The choice of occurrence, and
    therefore the span boundaries, can depend on partitioning; the set of covered words does not.
    """
    return _find_verified_spans(
        deduplicate_documents(select_text(documents)), window_words
    )


def find_repeated_windows(
    documents: DataFrame, window_words: int, seed: int
) -> DataFrame:
    """Return each window (``doc_id``, ``start``) also found in ``source_id`` at ``start + shift``.

    Duplicates within a batch are resolved map-side and distributed by position, so even a hot edge
    sends only one record per batch to its group. Each group is then reduced incrementally.
    """
    num_groups = parcels.compute_group_count(
        documents, total_text_bytes(documents), GROUP_TEXT_BYTES
    )

    def emit_occurrences(batches: Batches) -> Iterator[np.ndarray]:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = Words.split(batch["text"])
            hashes, (starts, counts) = words.hashes(seed), words.windows(window_words)
            # A second hash selects the group, so the effective edge key widens as the corpus grows.
            group = (window_hashes(~hashes, window_words)[starts] >> 1).view(
                np.int64
            ) % num_groups
            edge_hash = window_hashes(hashes, window_words)[starts].view(np.int64)
            doc_id = np.repeat(batch["doc_id"].to_numpy(), counts)
            start = starts - np.repeat(words.bounds[:-1], counts)
            repeat_idx, source_idx = _find_repeat_indices(edge_hash, doc_id, start)
            position_group = (
                doc_id[repeat_idx] + start[repeat_idx] // SEGMENT_EDGES
            ) % num_groups
            yield np.stack(
                [
                    position_group,
                    doc_id[source_idx],
                    doc_id[repeat_idx],
                    start[repeat_idx],
                    start[source_idx],
                ]
            )
            unresolved = [
                group,
                edge_hash,
                doc_id,
                start,
                np.full(len(edge_hash), _NO_SOURCE),
            ]
            yield np.stack([np.delete(field, repeat_idx) for field in unresolved])

    def resolve_sources(batches: Batches) -> Batches:
        for chunks in parcels.iter_groups(batches):
            first_seen = np.empty((3, 0), np.int64)
            for records in parcels.rebatch_records(
                chunks, 2 * parcels.RECORDS_PER_BATCH
            ):
                has_source = records[4] != _NO_SOURCE
                yield _edge_batch(*records[1:].compress(has_source, axis=1))
                first_seen = np.hstack(
                    [first_seen, records[1:4].compress(~has_source, axis=1)]
                )
                _, doc_id, start = first_seen
                repeat_idx, source_idx = _find_repeat_indices(*first_seen)
                yield _edge_batch(
                    doc_id[source_idx],
                    doc_id[repeat_idx],
                    start[repeat_idx],
                    start[source_idx],
                )
                first_seen = np.delete(first_seen, repeat_idx, axis=1)

    # Sort so that a retried task produces the same batches.
    occurrences = parcels.address(
        documents.sortWithinPartitions("doc_id"), emit_occurrences, num_groups
    )
    schema = "doc_id long, source_id long, shift long, start long"
    return map_batches(
        parcels.shuffle_by_group(occurrences, num_groups), resolve_sources, schema
    )


def merge_windows_into_spans(edges: DataFrame, window_words: int) -> DataFrame:
    """Merge consecutive edges with consecutive sources into spans (see ``find_repeated_spans``).

    Edges are first merged within buckets of ``SEGMENT_EDGES`` positions, which bounds the group
    size. Anti-joining the segments on their endpoints then leaves only the starts and ends of
    complete paths. Paths in a document do not overlap, so the n-th start pairs with the n-th end.
    """
    edges = edges.withColumn("stretch", F.floor(F.col("start") / SEGMENT_EDGES))
    window_spec = Window.partitionBy("doc_id", "stretch").orderBy(
        "source_id", "shift", "start"
    )
    segments = (
        edges.withColumn("chain", F.col("start") - F.row_number().over(window_spec))
        .groupBy(*_ALIGNMENT_KEYS, "stretch", "chain")
        .agg(F.min("start").alias("head"), (F.max("start") + 1).alias("tail"))
    )
    segments = stored(segments.select(*_ALIGNMENT_KEYS, "head", "tail"), "segments")
    segment_starts, segment_ends = (
        segments.select(*_ALIGNMENT_KEYS, F.col(endpoint).alias("node"))
        for endpoint in ("head", "tail")
    )
    ordinal = (
        F.row_number()
        .over(Window.partitionBy("doc_id").orderBy("node"))
        .alias("ordinal")
    )
    path_starts = segment_starts.join(
        segment_ends, [*_ALIGNMENT_KEYS, "node"], "left_anti"
    ).select("*", ordinal)
    path_ends = segment_ends.join(
        segment_starts, [*_ALIGNMENT_KEYS, "node"], "left_anti"
    )
    path_ends = path_ends.select("doc_id", ordinal, F.col("node").alias("end"))
    return path_starts.join(path_ends, ["doc_id", "ordinal"]).select(
        "doc_id",
        F.col("node").alias("start"),
        (F.col("end") - F.col("node") + window_words - 1).alias("length"),
        "source_id",
        (F.col("node") + F.col("shift")).alias("source_start"),
    )


def verify_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Add ``verified``: whether the words of a span and of its source have the same SHA-256."""
    span_keys = ["doc_id", "start", "length"]
    source_keys = ["source_id", "source_start", "length"]
    distinct_spans = (
        spans.select(*span_keys).union(spans.select(*source_keys)).distinct()
    )
    docs_with_spans = _join_spans(documents, distinct_spans, "inner")
    digests = map_batches(
        docs_with_spans,
        _hash_spans,
        "doc_id long, start long, length long, digest binary",
    )
    digests = stored(digests, "digests")
    joined_df = spans.join(digests, span_keys).join(
        digests.toDF(*source_keys, "source_digest"), source_keys
    )
    return joined_df.select(
        *spans.columns, F.expr("digest = source_digest").alias("verified")
    )


def _join_spans(documents: DataFrame, spans: DataFrame, how: str) -> DataFrame:
    """Join each document to the list of its spans.

    Duplicates reference each other in a chain, so no document is the source of all its copies.
    """
    spans_by_doc = spans.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )
    return documents.join(spans_by_doc, "doc_id", how)


def _find_verified_spans(documents: DataFrame, window_words: int) -> DataFrame:
    """Find repeated spans, retrying with a new seed if verification fails.

    A hash collision between different windows could hide a true duplicate.
    """
    with eager_shuffle_cleanup(documents.sparkSession):
        for seed in SEEDS:
            spans = merge_windows_into_spans(
                find_repeated_windows(documents, window_words, seed), window_words
            )
            spans = stored(spans, "spans")
            if verify_spans(documents, spans).where("NOT verified").count() == 0:
                return spans
    raise RuntimeError(
        "repeated spans differ from their sources; did the input change meanwhile?"
    )


def _find_repeat_indices(
    edge_hash: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the indices of each edge's occurrences after the first, and of their predecessors."""
    order = np.argsort(edge_hash)
    bounds = run_bounds(edge_hash[order])
    repeated = np.flatnonzero(np.diff(bounds) > 1)
    indices = np.sort(
        order[ranges(bounds[repeated], bounds[repeated + 1] - bounds[repeated])]
    )
    indices = indices[np.lexsort([start[indices], doc_id[indices], edge_hash[indices]])]
    match_pos = np.flatnonzero(edge_hash[indices[1:]] == edge_hash[indices[:-1]])
    match_pos = match_pos[np.argsort(indices[match_pos + 1])]
    return indices[match_pos + 1], indices[match_pos]


def _edge_batch(source_id, doc_id, start, source_start) -> pa.RecordBatch:
    return pa.record_batch(
        [doc_id, source_id, source_start - start, start], [*_ALIGNMENT_KEYS, "start"]
    )


def _flatten_spans(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the row index, start and length of every span in a batch."""
    counts = batch["spans"].value_lengths().fill_null(0).to_numpy()
    starts, lengths = (field.to_numpy() for field in batch["spans"].flatten().flatten())
    return np.repeat(np.arange(len(counts)), counts), starts, lengths


def _hash_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, _SLICE_BYTES):
        row_idx, starts, lengths = _flatten_spans(batch)
        digests, current_row, words = [], None, []
        for i, start, length in zip(
            row_idx.tolist(), starts.tolist(), lengths.tolist()
        ):
            if i != current_row:
                current_row = i
                words = batch["text"][i].as_buffer().to_pybytes().split()
            digests.append(
                hashlib.sha256(b" ".join(words[start : start + length])).digest()
            )
        columns = [
            batch["doc_id"].take(row_idx),
            starts,
            lengths,
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "length", "digest"])


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches, _SLICE_BYTES):
        words = Words.split(batch["text"])
        row_idx, starts, lengths = _flatten_spans(batch)
        coverage_deltas = np.zeros(len(words.codes) + 1, np.int64)
        np.add.at(coverage_deltas, words.bounds[row_idx] + starts, 1)
        np.add.at(coverage_deltas, words.bounds[row_idx] + starts + lengths, -1)
        retained_idx = np.flatnonzero(np.cumsum(coverage_deltas[:-1]) == 0)
        bounds = np.searchsorted(retained_idx, words.bounds)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": words.counts - np.diff(bounds),
                "kept_text": words.joined(retained_idx, bounds),
            }
        )
