"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is estimated from the target documents and a background model from all
documents. Both use the same vocabulary, order and smoothing, and the background counts are scaled
to the size of the target set. Scoring is leave-one-out: a document's own counts are excluded.

Counts are exact and stay distributed. The corpus is encoded in chunks; each chunk sends its local
n-gram counts to the shuffle groups that own those keys (requests) and receives the counts from all
other chunks (responses). Even the most frequent n-gram therefore adds only one record per chunk to
its group. Records are streamed, so a group holds only the totals for its distinct n-grams.

The vocabulary is a DataFrame with no size limit. Each chunk assigns local word ids and then maps
them to global ids with a join, in which even the most frequent word has only one row per chunk.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import parcels
from shelfcast.llm.frames import (
    Batches,
    limit_arrow_batch_bytes,
    map_batches,
    eager_shuffle_cleanup,
    running_total,
    materialize_large_rows,
    task_count,
    select_text,
    deduplicate_documents,
)
from shelfcast.llm.words import (
    SLICE_BYTES,
    Words,
    hash_strings,
    run_bounds,
    mix_bits,
    slice_batches,
)
from shelfcast.operators.lookup import materialize_for_join
from shelfcast.runtime.scratch import stored

ORDER = 2
PRIOR_STRENGTH = 500.0
MIN_WORD_COUNT = 2
GROUP_NGRAMS = 2_000_000

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_TOKENS_PER_TASK = 6_000_000

# To bound memory, wide intermediate arrays cover only 1 / _PORTIONS of a chunk's or group's n-grams
# at a time, or about _SCORING_BATCH_TOKENS tokens during scoring.
_PORTIONS = 8
_SCORING_BATCH_TOKENS = 50_000

_LOCAL_CHUNK_SCHEMA = (
    "chunk long, target_tokens long, tokens long, parcel binary, words array<long>, "
    "in_targets array<long>"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, target_bits double, background_bits double, score double, "
    "target_like_share double"
)


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = ORDER,
    prior_strength: float = PRIOR_STRENGTH,
) -> DataFrame:
    """Score each document's similarity to the targets relative to the corpus (keyed operator).

    ``target_ids`` lists the target documents in its ``doc_id`` column. Tokens are lowercased words
    plus an end-of-document token, so empty text has one token. ``target_bits`` and
    ``background_bits`` are the mean loss per token and ``score`` is their difference; lower means
    more similar to the targets. ``target_like_share`` is the fraction of tokens that the target
    model predicts better. With no targets, both models are uniform and every score is 0.

    Unigrams use add-one smoothing. Each higher order uses the next lower order as its Dirichlet
    prior, with a total pseudo-count of ``prior_strength``.
    """
    if order < 1:
        raise ValueError(f"the order must be at least 1, not {order}")
    targets = target_ids.select(
        F.col("doc_id").cast("long"), F.lit(1).alias("target")
    ).distinct()
    docs = deduplicate_documents(select_text(documents)).join(
        materialize_for_join(targets, "targets"), "doc_id", "left"
    )
    spark = docs.sparkSession
    with eager_shuffle_cleanup(spark), limit_arrow_batch_bytes(spark, SLICE_BYTES):
        local_chunks = materialize_large_rows(
            _build_local_chunks(docs.fillna({"target": 0})), "drafts"
        )
        token_totals = [
            n or 0
            for n in local_chunks.agg(F.sum("target_tokens"), F.sum("tokens")).first()
        ]
        counts = local_chunks.select(
            F.inline(F.arrays_zip("words", "in_targets"))
        ).toDF("word", "n")
        vocabulary = build_shared_vocabulary(counts.where("n > 0"))
        tasks = task_count(docs, token_totals[1], _TOKENS_PER_TASK)
        chunks = materialize_large_rows(
            _encode_chunks(local_chunks, vocabulary, tasks), "chunks"
        )
        num_groups = parcels.compute_group_count(
            docs, order * token_totals[1], GROUP_NGRAMS
        )
        models = _NgramModels(
            order, prior_strength, vocabulary.count() + 2, *token_totals, num_groups
        )

        requests = parcels.address(chunks.select("parcel"), models.ask, num_groups)
        responses = parcels.address(
            parcels.shuffle_with_replay(requests, num_groups), models.answer, num_groups
        )
        routed_chunks = chunks.select(
            (F.col("address") % num_groups).alias("group"), "parcel"
        )
        scores = map_batches(
            parcels.shuffle_by_group(responses.union(routed_chunks), num_groups),
            models.score,
            _SCORE_SCHEMA,
        )
        # Materialize here; if evaluated lazily, these steps would run without the Arrow batch limit.
        return stored(scores, "scores")


def build_shared_vocabulary(counts: DataFrame) -> DataFrame:
    """Build the ``word`` to ``id`` mapping shared by both models.

    ``counts`` holds partial word counts ``n`` from the target documents. A word is included if its
    total is at least ``MIN_WORD_COUNT``, regardless of the size of the target set. All
    out-of-vocabulary words map to a single unknown token.
    """
    totals = counts.groupBy("word").agg(F.sum("n").alias("n"))
    frequent_words = totals.where(F.col("n") >= MIN_WORD_COUNT).select("word")
    ranked = running_total(frequent_words, F.lit(1), ["word"], "rank")
    return materialize_for_join(
        ranked.select("word", (F.col("rank") + _FIRST_WORD).alias("id")), "vocabulary"
    )


@dataclass(frozen=True)
class _Chunk:
    """A batch of complete documents, stored as parallel arrays with one entry per token."""

    doc_id: np.ndarray
    target: np.ndarray
    token: np.ndarray

    FIELDS = 3

    @classmethod
    def of(cls, records: np.ndarray) -> "_Chunk":
        return cls(records[0].copy(), records[1] > 0, records[2].copy())

    def parts(self, tokens: int) -> Iterator["_Chunk"]:
        """Split at document boundaries into parts of at most ``tokens`` tokens plus one document."""
        bounds = run_bounds(self.doc_id)
        for start, end in pairwise(bounds[run_bounds(bounds[:-1] // tokens)]):
            yield _Chunk(
                self.doc_id[start:end], self.target[start:end], self.token[start:end]
            )

    @property
    def address(self) -> int:
        return int(_routing_hash(self.doc_id[:1])[0])

    def ngrams(self, order: int, vocab_size: int) -> Iterator[np.ndarray]:
        """For n from 1 to ``order``, yield the 64-bit keys of the n-grams ending at each token.

        The n token ids are bit-packed if they fit, which compresses well, and hashed otherwise.
        """
        bits = vocab_size.bit_length()
        starts = run_bounds(self.doc_id)[:-1]
        keys = self.token
        prev_tokens = self.token
        yield keys
        for n in range(1, order):
            prev_tokens = np.roll(prev_tokens, 1)
            prev_tokens[starts] = _BOUNDARY
            if (n + 1) * bits < 64:
                keys = keys | prev_tokens << (n * bits)
            else:
                keys = mix_bits(mix_bits(keys)).view(np.int64) ^ prev_tokens
            yield keys

    def count(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys with their target and total counts."""
        unique_keys, total_counts = np.unique(keys, return_counts=True)
        target_idx = np.searchsorted(unique_keys, np.sort(keys[self.target > 0]))
        return unique_keys, np.stack(
            [np.bincount(target_idx, minlength=len(unique_keys)), total_counts]
        )


@dataclass(frozen=True)
class _NgramModels:
    order: int
    prior_strength: float
    symbols: int
    target_tokens: int
    tokens: int
    groups: int

    def ask(self, batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            for parcel in batch["parcel"]:
                yield from self._questions(_Chunk.of(parcels.unpack(parcel.as_py())))

    def _questions(self, chunk: _Chunk) -> Iterator[np.ndarray]:
        counts_by_order = map(chunk.count, chunk.ngrams(self.order, self.symbols))
        keys, counts = map(np.hstack, zip(*counts_by_order))
        group_ids = _routing_hash(keys) % self.groups
        for bucket in range(_PORTIONS):
            idx = np.flatnonzero(group_ids % _PORTIONS == bucket)
            chunk_ids = np.full(len(idx), chunk.doc_id[0])
            yield np.stack(
                [group_ids[idx], chunk_ids, keys[idx], *counts.take(idx, axis=1)]
            )

    def answer(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the counts of each chunk's n-grams across all other chunks, omitting zero totals."""
        batch_size = GROUP_NGRAMS // _PORTIONS
        passes = (
            parcels.rebatch_records(arrays, batch_size)
            for arrays in parcels.iter_groups(batches)
        )
        for requests in passes:
            unique_keys, totals = _sum_counts_by_key(
                records[2:] for records in requests
            )
            for _, chunk_ids, keys, *local_counts in next(passes):
                other_counts = (
                    totals.take(np.searchsorted(unique_keys, keys), axis=1)
                    - local_counts
                )
                responses = np.stack(
                    [
                        _routing_hash(chunk_ids) % self.groups,
                        chunk_ids,
                        keys,
                        *other_counts,
                    ]
                )
                yield responses.compress(other_counts[1] > 0, axis=1)

    def score(self, batches: Batches) -> Batches:
        for packed_chunks, packed_responses in map(
            _split_chunks_and_responses, parcels.iter_groups(batches)
        ):
            for parcel in packed_chunks:
                yield from self._score_chunk(parcel, packed_responses)

    def _score_chunk(
        self, parcel: bytes, packed_responses: dict[int, list[bytes]]
    ) -> Batches:
        chunk = _Chunk.of(parcels.unpack(parcel))
        response_arrays = map(parcels.unpack, packed_responses.pop(chunk.doc_id[0], []))
        responses = np.hstack([np.empty((3, 0), np.int64), *response_arrays])
        responses = responses.take(np.argsort(responses[0]), axis=1)

        def compute_global_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unique_keys, counts = chunk.count(keys)
            idx = np.searchsorted(unique_keys, responses[0]) % len(unique_keys)
            matched = unique_keys[idx] == responses[0]
            counts[:, idx[matched]] += responses[1:].compress(matched, axis=1)
            return unique_keys, counts

        tables = list(
            map(compute_global_counts, chunk.ngrams(self.order, self.symbols))
        )
        for part in chunk.parts(_SCORING_BATCH_TOKENS):
            yield self._score_part(part, tables)

    def _score_part(
        self, chunk: _Chunk, tables: list[tuple[np.ndarray, np.ndarray]]
    ) -> pa.RecordBatch:
        """Score each document. In two-row arrays, row 0 is the target model and 1 the background."""
        bounds = run_bounds(chunk.doc_id)
        starts, lengths = bounds[:-1], np.diff(bounds)
        doc_idx = np.repeat(np.arange(len(starts)), lengths)
        in_model = np.stack([chunk.target, np.ones_like(chunk.target)])
        scale = np.array([[1.0], [self.target_tokens / self.tokens]])

        context_counts = (
            np.array([[self.target_tokens], [self.tokens]])
            - in_model * lengths[doc_idx]
        )
        probability = 1 / self.symbols
        strength = self.symbols
        end_counts = None
        for keys, (table_keys, totals) in zip(
            chunk.ngrams(self.order, self.symbols), tables
        ):
            unique_keys, key_idx = np.unique(keys, return_inverse=True)
            counts = totals.take(np.searchsorted(table_keys, unique_keys), axis=1)
            _, pair_idx, in_doc_counts = np.unique(
                doc_idx << 32 | key_idx, return_inverse=True, return_counts=True
            )
            other_counts = (
                counts.take(key_idx, axis=1) - in_model * in_doc_counts[pair_idx]
            )
            probability = (scale * other_counts + strength * probability) / (
                scale * context_counts + strength
            )
            # N-gram counts are the next order's context counts. Every document has one start and
            # one end, so the start context reuses the end-of-document count.
            end_counts = (
                other_counts[:, bounds[1:] - 1] if end_counts is None else end_counts
            )
            context_counts = np.roll(other_counts, 1, axis=1)
            strength = self.prior_strength
            context_counts[:, starts] = end_counts

        losses = -np.log2(probability)
        difference = losses[0] - losses[1]
        sums = [
            np.add.reduceat(v, starts, dtype=float)
            for v in (*losses, difference, difference < 0)
        ]
        names = [field.split()[0] for field in _SCORE_SCHEMA.split(",")]
        return pa.record_batch(
            [chunk.doc_id[starts], lengths, *(s / lengths for s in sums)], names
        )


def _split_chunks_and_responses(
    pieces: Iterable[np.ndarray],
) -> tuple[list[bytes], dict[int, list[bytes]]]:
    """Split a group into chunks and responses by chunk id, keeping both serialized until needed."""
    packed_chunks, packed_responses = [], {}

    def extract_responses() -> Iterator[np.ndarray]:
        for array in pieces:
            if len(array) == _Chunk.FIELDS:
                packed_chunks.append(parcels.pack(array))
            else:
                yield array[1:]

    for records in parcels.rebatch_records(
        extract_responses(), GROUP_NGRAMS // _PORTIONS
    ):
        sort_idx = np.argsort(records[0], kind="stable")
        for idx in np.split(sort_idx, run_bounds(records[0, sort_idx])[1:-1]):
            packed = parcels.pack(records[1:].take(idx, axis=1))
            packed_responses.setdefault(records[0, idx[0]], []).append(packed)
    return packed_chunks, packed_responses


def _sum_counts_by_key(batches: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate (key, count, count) records into sorted distinct keys and two totals per key."""
    sums = np.empty((3, 0), np.int64)
    for records in batches:
        merged = np.hstack([sums, records])
        merged = merged.take(np.argsort(merged[0]), axis=1)
        starts = run_bounds(merged[0])[:-1]
        sums = np.vstack(
            [merged[0, starts], np.add.reduceat(merged[1:], starts, axis=1)]
        )
    return sums[0], sums[1:]


def _build_local_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks, each identified by its first ``doc_id``.

    Tokens are indices into the chunk's local ``words`` array; the end-of-document token is -1.
    """

    def build_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.folded(batch["text"])
        # Release Arrow's freed memory, or NumPy cannot reuse it here or in the worker's later steps.
        pa.default_memory_pool().release_unused()
        doc_id, target = (batch[c].to_numpy() for c in ("doc_id", "target"))
        local_ids = np.insert(words.codes, words.bounds[1:], -1)
        doc_fields = (
            np.repeat(values, words.counts + 1) for values in (doc_id, target)
        )
        records = np.stack([*doc_fields, local_ids])
        target_codes = words.codes[np.repeat(target > 0, words.counts)]
        return pa.record_batch(
            {
                "chunk": doc_id[:1],
                "target_tokens": [records[1].sum()],
                "tokens": [len(local_ids)],
                "parcel": [parcels.pack(records)],
                "words": [_hash_words(words)],
                "in_targets": [
                    np.bincount(target_codes, minlength=len(words.vocabulary))
                ],
            }
        )

    return map_batches(
        docs,
        lambda batches: map(build_chunk, slice_batches(batches)),
        _LOCAL_CHUNK_SCHEMA,
    )


def _encode_chunks(
    local_chunks: DataFrame, vocabulary: DataFrame, tasks: int
) -> DataFrame:
    """Replace each chunk's local token ids with global ids from ``vocabulary``.

    A task holds one chunk's ids at a time; the rest are buffered in Spark's sorter, which can spill.
    """

    def encode(chunk_table: pa.Table, id_mapping: pa.Table) -> pa.Table:
        (parcel,) = chunk_table["parcel"]
        records = parcels.unpack(parcel.as_py())
        global_ids = np.append(np.full(records[2].max() + 1, _UNKNOWN), _BOUNDARY)
        global_ids[id_mapping["place"].to_numpy()] = id_mapping["id"].to_numpy()
        records[2] = global_ids[records[2]]
        return pa.table(
            {"address": [_Chunk(*records).address], "parcel": [parcels.pack(records)]}
        )

    words = local_chunks.select("chunk", F.posexplode("words")).toDF(
        "owner", "place", "word"
    )
    # Hint a sort-merge join: Spark underestimates the exploded arrays and would broadcast them.
    id_mappings = (
        words.hint("merge").join(vocabulary, "word").select("owner", "place", "id")
    )
    id_mappings = id_mappings.repartition(tasks, "owner").groupBy("owner")
    chunks = (
        local_chunks.select("chunk", "parcel")
        .repartition(tasks, "chunk")
        .groupBy("chunk")
    )
    return chunks.cogroup(id_mappings).applyInArrow(
        encode, "address long, parcel binary"
    )


def _hash_words(words: Words) -> np.ndarray:
    return hash_strings(words.vocabulary, 0).view(np.int64)


def _routing_hash(keys: np.ndarray) -> np.ndarray:
    return (mix_bits(keys) >> 1).view(np.int64)
