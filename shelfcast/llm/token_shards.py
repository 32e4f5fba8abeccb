"""On-disk storage for token ids, with one compressed, searchable file per shard.

A shard is a single-row, Zstandard-compressed Parquet file. It stores the token ids of consecutive
documents as a wavelet matrix, along with each document's ``doc_id`` and length. Shards are written
by Spark's native writer, so any storage backend works and task retries leave no duplicates.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.frames import (
    Batches,
    map_batches,
    running_total,
    task_count,
    total_text_bytes,
    select_text,
)
from shelfcast.llm.tokenizer import TokenizerFile
from shelfcast.llm.wavelet import WaveletMatrix
from shelfcast.llm.words import SLICE_BYTES, offsets, slice_batches
from shelfcast.operators.lookup import materialize_for_join

SHARD_TOKENS = 2**22
TASK_TEXT_BYTES = 32 * 2**20

_SHARD_SCHEMA = "n_tokens long, doc_ids array<long>, lengths array<long>, planes binary"


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    bounds: np.ndarray
    matrix: WaveletMatrix


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. Positions are 0-based token offsets across all shards."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        documents: DataFrame,
        path: str,
        tokenizer: TokenizerFile,
        eos_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenShards":
        """Tokenize each text, append ``eos_id``, and write the token ids by ascending ``doc_id``.

        Row-wise: a null ``doc_id`` sorts first, ties are ordered by text, and an empty text yields
        only ``eos_id``. A shard is flushed once it reaches ``shard_tokens`` tokens, and documents
        are never split. The manifest is written last, so a partial write cannot be read as
        complete. ``path`` must be new; existing data is never overwritten.
        """

        def build_shards(batches: Batches) -> Batches:
            buffer, buffered_tokens = [], 0
            for batch in slice_batches(batches, min(SLICE_BYTES, shard_tokens)):
                ids, bounds = tokenizer.encode(batch["text"])
                ids = np.insert(ids, bounds[1:], eos_id)
                buffer.append((batch["doc_id"], np.diff(bounds) + 1, ids))
                buffered_tokens += len(ids)
                if buffered_tokens >= shard_tokens:
                    yield _build_shard_row(*zip(*buffer))
                    buffer, buffered_tokens = [], 0
            if buffer:
                yield _build_shard_row(*zip(*buffer))

        text_df = select_text(documents)
        num_partitions = task_count(text_df, total_text_bytes(text_df), TASK_TEXT_BYTES)
        sorted_df = text_df.repartitionByRange(
            num_partitions, "doc_id"
        ).sortWithinPartitions("doc_id", "text")
        shards_df = map_batches(sorted_df, build_shards, _SHARD_SCHEMA)
        writer = shards_df.withColumn("shard", F.monotonically_increasing_id()).write
        writer.options(maxRecordsPerFile=1, compression="zstd").parquet(
            f"{path}/shards"
        )
        token_shards = cls(documents.sparkSession, path)
        shard_sizes = token_shards._files().select("shard", "n_tokens")
        running_total(shard_sizes, "n_tokens", ["shard"], "start").write.parquet(
            f"{path}/manifest"
        )
        return token_shards

    def manifest(self) -> DataFrame:
        """Return ``shard``, ``n_tokens`` and ``start``, the position of the shard's first token."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (packed little-endian uint32)."""

        def decode_shard(shard: _Shard) -> dict:
            ids = shard.matrix.decode().astype("<u4")
            buffers = [
                None,
                pa.array(4 * shard.bounds, pa.int32()).buffers()[1],
                pa.py_buffer(ids),
            ]
            return {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.bounds[:-1],
                "n_tokens": np.diff(shard.bounds),
                "ids": pa.Array.from_buffers(pa.binary(), len(shard.doc_ids), buffers),
            }

        return self._each(
            decode_shard, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position`` and ``token`` for each position in ``[start, end)``."""

        def read_range(shard: _Shard) -> dict:
            positions = np.arange(
                max(start, shard.start), min(end, shard.start + shard.matrix.size)
            )
            return {
                "position": positions,
                "token": shard.matrix.access(positions - shard.start),
            }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("n_tokens") > start)
        min_shard, max_shard = (
            self.manifest().where(overlaps).agg(F.min("shard"), F.max("shard")).first()
        )
        return self._each(
            read_range,
            "position long, token long",
            F.col("shard").between(min_shard, max_shard),
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Return ``token`` and its number of ``occurrences`` for each given token id."""
        unique_tokens = sorted(set(tokens))

        def count_in_shard(shard: _Shard) -> dict:
            counts = [
                shard.matrix.rank(token, shard.bounds[-1:])[0]
                for token in unique_tokens
            ]
            return {
                "token": pa.array(unique_tokens, pa.int64()),
                "n": pa.array(counts, pa.int64()),
            }

        shard_counts = self._each(count_in_shard, "token long, n long")
        return shard_counts.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return ``doc_id``, in-document ``offset`` and ``position`` wherever ``token`` occurs."""

        def find_in_shard(shard: _Shard) -> dict:
            local_positions = shard.matrix.select(token)
            doc_idx = np.searchsorted(shard.bounds, local_positions, side="right") - 1
            return {
                "doc_id": shard.doc_ids.take(doc_idx),
                "offset": local_positions - shard.bounds[doc_idx],
                "position": shard.start + local_positions,
            }

        return self._each(find_in_shard, "doc_id long, offset long, position long")

    def _files(self) -> DataFrame:
        return self.spark.read.schema(f"{_SHARD_SCHEMA}, shard long").parquet(
            f"{self.path}/shards"
        )

    def _each(
        self,
        shard_fn: Callable[[_Shard], dict],
        schema: str,
        predicate: Column | None = None,
    ) -> DataFrame:
        def map_shards(batches: Batches) -> Batches:
            for batch in batches:
                for start, doc_ids, lengths, planes in zip(*batch.columns):
                    bounds = offsets(lengths.values.to_numpy())
                    matrix = WaveletMatrix.from_bytes(planes.as_py(), int(bounds[-1]))
                    shard = _Shard(start.as_py(), doc_ids.values, bounds, matrix)
                    yield pa.record_batch(shard_fn(shard))

        shards_df = (
            self._files() if predicate is None else self._files().where(predicate)
        )
        joined_df = shards_df.join(
            materialize_for_join(self.manifest().select("shard", "start"), "starts"),
            "shard",
        )
        return map_batches(
            joined_df.select("start", "doc_ids", "lengths", "planes"),
            map_shards,
            schema,
        )


def _build_shard_row(
    doc_ids: Sequence[pa.Array],
    lengths: Sequence[np.ndarray],
    token_ids: Sequence[np.ndarray],
) -> pa.RecordBatch:
    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    matrix = WaveletMatrix.build(np.concatenate(token_ids))
    return pa.record_batch(
        {
            "n_tokens": [matrix.size],
            "doc_ids": wrap_in_list(pa.concat_arrays(doc_ids)),
            "lengths": wrap_in_list(pa.array(np.concatenate(lengths))),
            "planes": [matrix.to_bytes()],
        }
    )
