"""Detect benchmark contamination using size-partitioned MinHash containment search.

An item's *containment* in a document is the fraction of its distinct shingles that the document
has. Jaccard similarity cannot detect a short item in a long text, so only items are sketched, using
their smallest shingle hashes (bottom-k MinHash), and every document shingle is probed against them.

Items are partitioned into power-of-two size classes. A partition's sketches are longer than the
number of shingles its largest item may be missing, so every item that meets the threshold is
guaranteed to become a candidate. Candidates are then verified by exact word comparison.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import Batches, map_batches, select_text, without
from shelfcast.llm.words import Words, ranges, run_bounds, slice_batches, window_hashes
from shelfcast.operators.lookup import materialize_for_join
from shelfcast.runtime.scratch import stored

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_BYTES = 32 * 2**20

_ITEM_OVERHEAD_BYTES = 32
_EXTRA_SKETCH_HASHES = 2
_LEAK_ARROW_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("doc_id", "item_id", "shared_shingles", "item_shingles")
    }
)
_LEAK_SCHEMA = ", ".join(f"{name} long" for name in _LEAK_ARROW_SCHEMA.names)
_ITEM_SCHEMA = "item_id long, text string, width long, size_class long, least_hits long, sketch array<long>"

_Candidates = dict[tuple[int, int], list[int]]


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs whose ``containment`` meets the threshold.

    This is a row-wise operator. Containment is ``shared_shingles / item_shingles``. Words are
    lowercased runs of letters and digits. An item shorter than a shingle must match in full, and an
    item with no words matches nothing. ``benchmark`` is deduplicated on (``item_id``, ``text``),
    and null ids are preserved.

    Items are sketched in Spark tasks. If the items and their sketches fit in ``block_bytes``, they
    are broadcast to avoid shuffling documents. Otherwise their postings are joined with the
    document shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    items = select_text(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).distinct()
    items = _sketch_items(items, threshold, shingle_words)
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    item_bytes = F.octet_length("text") + 8 * F.size("sketch") + _ITEM_OVERHEAD_BYTES
    total_bytes, widths = items.agg(F.sum(item_bytes), F.collect_set("width")).first()
    if (total_bytes or 0) <= block_bytes:
        leaks = _search_by_broadcast(
            select_text(documents), _Index.build(items.toArrow(), threshold)
        )
    else:
        leaks = _search_by_join(select_text(documents), items, widths, threshold)
    return leaks.withColumn(
        "containment", F.col("shared_shingles") / F.col("item_shingles")
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_leaks``, preserving all columns."""
    return without(documents, find_leaks(documents, benchmark, **kwargs))


def _sketch_items(items: DataFrame, threshold: float, shingle_words: int) -> DataFrame:
    """Build a ``sketch`` per item with words; any leak matches at least ``least_hits`` hashes."""

    def build_sketches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = Words.folded(batch["text"])
            hashes = words.hashes()
            widths = np.minimum(words.counts, shingle_words)
            for width in np.unique(widths[widths > 0]).tolist():
                rows, shingles = np.flatnonzero(widths == width), window_hashes(
                    hashes, width
                )
                spans = zip(words.bounds[rows], words.bounds[rows + 1] - width + 1)
                item_hashes = [
                    np.unique(shingles[start:end]).view(np.int64)
                    for start, end in spans
                ]
                sizes = np.array([len(distinct) for distinct in item_hashes])
                size_classes = np.array([size.bit_length() for size in sizes.tolist()])
                lengths = np.minimum(
                    sizes,
                    _max_missing_shingles(2**size_classes - 1, threshold)
                    + _EXTRA_SKETCH_HASHES,
                )
                yield pa.record_batch(
                    {
                        "item_id": batch["doc_id"].take(rows),
                        "text": batch["text"].take(rows),
                        "width": np.full(len(rows), width),
                        "size_class": size_classes,
                        "least_hits": lengths - _max_missing_shingles(sizes, threshold),
                        "sketch": [
                            distinct[:length]
                            for distinct, length in zip(item_hashes, lengths)
                        ],
                    }
                )

    return map_batches(items, build_sketches, _ITEM_SCHEMA)


@dataclass(frozen=True)
class _Partition:
    """Item sketches for one size class, stored as a sorted postings list."""

    hashes: np.ndarray
    items: np.ndarray
    sieve: np.ndarray

    @classmethod
    def build(cls, item_indices: np.ndarray, sketches: pa.ListArray) -> "_Partition":
        hashes = sketches.flatten().to_numpy().view(np.uint64)
        items = np.repeat(item_indices, sketches.value_lengths().to_numpy())
        prefilter = np.zeros(1 << max(16, (4 * len(hashes)).bit_length()), bool)
        prefilter[hashes & (len(prefilter) - 1)] = True
        order = np.argsort(hashes)
        return cls(hashes[order], items[order], prefilter)

    def hits(self, shingles: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
        """Yield (row index, matched items, hits per item) for each text matching a sketch hash."""
        positions = np.flatnonzero(
            self.sieve[(shingles & (len(self.sieve) - 1)).view(np.int64)]
        )
        posting_indices = np.searchsorted(self.hashes, shingles[positions]) % len(
            self.hashes
        )
        positions = positions[self.hashes[posting_indices] == shingles[positions]]
        rows = np.searchsorted(bounds, positions, side="right") - 1
        for start, end in pairwise(run_bounds(rows)):
            matched = np.unique(shingles[positions[start:end]])
            lo, hi = (
                np.searchsorted(self.hashes, matched, side)
                for side in ("left", "right")
            )
            items = self.items[ranges(lo, hi - lo)]
            yield int(rows[start]), *np.unique(items, return_counts=True)


@dataclass(frozen=True)
class _Index:
    items: pa.Table
    least_hits: np.ndarray
    partitions: dict[int, list[_Partition]]
    threshold: float

    @classmethod
    def build(cls, items: pa.Table, threshold: float) -> "_Index":
        widths, classes = (items[name].to_numpy() for name in ("width", "size_class"))
        sketches = items["sketch"].combine_chunks()
        partitions = {}
        for width, size_class in np.unique(
            np.stack([widths, classes], axis=1), axis=0
        ).tolist():
            item_indices = np.flatnonzero((widths == width) & (classes == size_class))
            partition = _Partition.build(item_indices, sketches.take(item_indices))
            partitions.setdefault(width, []).append(partition)
        item_table = items.select(["item_id", "text"]).combine_chunks()
        return cls(item_table, items["least_hits"].to_numpy(), partitions, threshold)

    def candidates(self, words: Words) -> _Candidates:
        """Map each (row, shingle width) to the items with at least ``least_hits`` sketch hits.

        Shingles that span two texts are also probed. This is safe, as they can only add candidates.
        """
        hashes, candidates = words.hashes(), {}
        for width, partitions in self.partitions.items():
            shingles = window_hashes(hashes, width)
            for partition in partitions:
                for row, items, hits in partition.hits(shingles, words.bounds):
                    for item in items[hits >= self.least_hits[items]]:
                        candidates.setdefault((row, width), []).append(int(item))
        return candidates

    def search(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.folded(batch["text"])
        return _verify_candidates(
            batch["doc_id"], words, self.items, self.candidates(words), self.threshold
        )


def _search_by_broadcast(documents: DataFrame, index: _Index) -> DataFrame:
    broadcast_index = documents.sparkSession.sparkContext.broadcast(index)

    def search_batches(batches: Batches) -> Batches:
        return map(broadcast_index.value.search, slice_batches(batches))

    try:
        return stored(map_batches(documents, search_batches, _LEAK_SCHEMA), "leaks")
    finally:
        broadcast_index.destroy()


def _search_by_join(
    documents: DataFrame, items: DataFrame, widths: list[int], threshold: float
) -> DataFrame:
    """Find leaks by sort-merge join. Rows sharing a key share candidates, verified per row."""

    def hash_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            words = Words.folded(batch["text"])
            hashes = words.hashes()
            keys = batch["key"].to_numpy()
            for width in widths:
                starts, counts = words.windows(width)
                shingles = window_hashes(hashes, width)[starts].view(np.int64)
                yield pa.record_batch(
                    {"key": np.repeat(keys, counts), "hash": shingles}
                )

    def verify_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            item_table = pa.Table.from_struct_array(batch["items"].flatten())
            candidates = {}
            rows = np.repeat(
                np.arange(len(batch)), batch["items"].value_lengths().to_numpy()
            )
            for item, key in enumerate(
                zip(rows.tolist(), item_table["width"].to_pylist())
            ):
                candidates.setdefault(key, []).append(item)
            words = Words.folded(batch["text"])
            yield _verify_candidates(
                batch["doc_id"], words, item_table, candidates, threshold
            )

    documents = documents.withColumn("key", F.xxhash64("doc_id", "text"))
    shingles = map_batches(documents, hash_shingles, "key long, hash long")
    postings = items.select("item", "least_hits", F.explode("sketch").alias("hash"))
    candidates = (
        shingles.join(postings.hint("merge"), "hash")
        .groupBy("key", "item", "least_hits")
        .agg(F.count_distinct("hash").alias("hits"))
        .where(F.col("hits") >= F.col("least_hits"))
        .join(items.select("item", "item_id", "text", "width").hint("merge"), "item")
        .groupBy("key")
        .agg(F.collect_list(F.struct("item_id", "text", "width")).alias("items"))
    )
    candidate_docs = documents.hint("merge").join(
        materialize_for_join(candidates, "candidates"), "key"
    )
    return stored(map_batches(candidate_docs, verify_batches, _LEAK_SCHEMA), "leaks")


def _verify_candidates(
    doc_ids: pa.Array,
    words: Words,
    items: pa.Table,
    candidates: _Candidates,
    threshold: float,
) -> pa.RecordBatch:
    """Return the candidates that meet the threshold when comparing words rather than hashes."""
    item_indices = sorted(set().union(*candidates.values()))
    position_by_item = {item: position for position, item in enumerate(item_indices)}
    items = items.take(np.array(item_indices, np.int64))
    item_words = Words.folded(items["text"].combine_chunks())
    leaks = []
    for (row, width), candidate_items in candidates.items():
        doc_shingles = _shingle_set(words, row, width)
        for position in map(position_by_item.get, candidate_items):
            item_shingles = _shingle_set(item_words, position, width)
            shared_count = len(item_shingles & doc_shingles)
            if shared_count / len(item_shingles) >= threshold:
                leaks.append((row, position, shared_count, len(item_shingles)))
    rows, positions, *counts = np.array(leaks, np.int64).reshape(-1, 4).T
    item_ids = items["item_id"].combine_chunks()
    return pa.record_batch(
        [doc_ids.take(rows), item_ids.take(positions), *counts], _LEAK_ARROW_SCHEMA
    )


def _max_missing_shingles(sizes, threshold: float):
    """Return how many shingles a matching item may be missing; float rounding errs high."""
    return np.floor(sizes * (1 - threshold) + 1e-6).astype(np.int64)


def _shingle_set(words: Words, row: int, width: int) -> set[tuple[str, ...]]:
    codes = words.codes[words.bounds[row] : words.bounds[row + 1]]
    row_words = words.vocabulary.take(codes).to_numpy(zero_copy_only=False)
    return set(zip(*(row_words[i:] for i in range(width))))
