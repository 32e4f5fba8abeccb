"""Shuffle small per-word records without the overhead of one Spark row per word.

Records are the columns of an integer matrix whose first row holds the group ids. Each task packs
its records for a group into a compressed binary payload (a *parcel*), and Spark shuffles those.
With very many groups, parcels would shrink to single records, so the shuffle then runs in multiple
stages, each splitting a task's records at most ``fan_out`` ways.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import Batches, map_batches, task_count
from shelfcast.llm.words import run_bounds

FAN_OUT = 1024
GROUPS_PER_TASK = 6
RECORDS_PER_BATCH = 500_000

SCHEMA = "group long, parcel binary"


def pack(records: np.ndarray) -> bytes:
    """Compress a non-empty matrix of 64-bit integers.

    Each row is encoded as offsets from its minimum, or delta-encoded if sorted, then written one
    byte plane at a time. All-zero high-order planes are omitted.
    """
    header, planes = list(records.shape), []
    for row in records:
        min_value = row.min()
        is_sorted = bool((row[1:] >= row[:-1]).all())
        deltas = row - min_value
        if is_sorted:
            deltas[1:] = row[1:] - row[:-1]
        width = (int(deltas.view(np.uint64).max()).bit_length() + 7) // 8
        header += [min_value, is_sorted, width]
        planes += list(
            deltas.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8).T[:width]
        )
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        8 * len(header) + sum(map(len, planes))
    )
    parts = [stream.compress(np.array(header, "<i8").tobytes())]
    for plane in planes:
        parts += [
            stream.compress(plane.tobytes()),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a matrix serialized by ``pack``."""
    data = zstandard.decompress(parcel)
    n_fields, n_records = np.frombuffer(data, "<i8", 2).tolist()
    header = np.frombuffer(data, "<i8", 3 * n_fields, 16).reshape(n_fields, 3).tolist()
    planes = iter(
        np.frombuffer(data, np.uint8)[16 + 24 * n_fields :].reshape(-1, n_records)
    )
    records = np.zeros((n_fields, n_records), "<i8")
    for row, (min_value, is_sorted, width) in zip(records, header):
        for byte in range(width):
            row.view(np.uint8)[byte::8] = next(planes)
        if is_sorted and width:
            np.cumsum(row, out=row)
        row += min_value
    return records


def compute_group_count(df: DataFrame, total_size: int, per_group: int) -> int:
    """Return the number of shuffle groups for a workload of ``total_size``."""
    return GROUPS_PER_TASK * task_count(df, total_size, GROUPS_PER_TASK * per_group)


def address(
    df: DataFrame,
    producer: Callable[[Batches], Iterable[np.ndarray]],
    groups: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Apply ``producer`` to the batches of ``df`` and pack its records into single-group parcels.

    Group ids range from 0 to ``groups - 1``.
    """
    stride = 1
    while stride * fan_out < groups:
        stride *= fan_out
    while stride > 1:
        # Salt the key: a bucket of groups is too large for one task and need not be co-located yet.
        salt = F.pmod(F.xxhash64("parcel"), F.lit(stride))
        df = shuffle_by_group(
            map_batches(df, _make_packer(producer, stride), SCHEMA), groups, salt
        )
        producer = _forward_records
        stride = stride // fan_out
    return map_batches(df, _make_packer(producer, 1), SCHEMA)


def shuffle_by_group(df: DataFrame, groups: int, *salt: Column) -> DataFrame:
    """Repartition and sort by group to co-locate each group's parcels in one task."""
    return _repartition_by_group(df, groups, *salt).sortWithinPartitions("group")


def shuffle_with_replay(df: DataFrame, groups: int) -> DataFrame:
    """Shuffle like ``shuffle_by_group``, but make ``iter_groups`` yield each group twice in a row.

    This lets a task make two passes over a group without holding it in memory. The second copy is
    created after the shuffle and buffered in Spark's sorter, which can spill to disk.
    """
    replay_ids = F.explode(F.array(2 * F.col("group"), 2 * F.col("group") + 1)).alias(
        "group"
    )
    return (
        _repartition_by_group(df, groups)
        .select(replay_ids, "parcel")
        .sortWithinPartitions("group")
    )


def iter_groups(batches: Batches) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of unpacked matrices, one per parcel, for each group in the partition."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["group"].to_pylist(), batch["parcel"])
    )
    for _, group_rows in groupby(rows, itemgetter(0)):
        yield (unpack(parcel.as_py()) for _, parcel in group_rows)


def rebatch_records(
    chunks: Iterable[np.ndarray], size: int = RECORDS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate consecutive matrices until each batch has ``size`` records or the input ends."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += chunk.shape[1]
        if count >= size:
            yield np.hstack(buffer)
            buffer, count = [], 0
    if buffer:
        yield np.hstack(buffer)


def _repartition_by_group(df: DataFrame, groups: int, *salt: Column) -> DataFrame:
    return df.repartition(math.ceil(groups / GROUPS_PER_TASK), "group", *salt)


def _forward_records(batches: Batches) -> Iterator[np.ndarray]:
    for chunks in iter_groups(batches):
        yield from rebatch_records(chunks)


def _make_packer(producer: Callable[[Batches], Iterable[np.ndarray]], stride: int):
    def pack_batches(batches: Batches) -> Batches:
        for records in producer(batches):
            if not records.shape[1]:
                continue
            bucket_ids = records[0] // stride
            sort_key = bucket_ids - bucket_ids.min()
            order = np.argsort(
                sort_key.astype(np.min_scalar_type(sort_key.max())), kind="stable"
            )
            bucket_ids = bucket_ids[order]
            bounds = run_bounds(bucket_ids)
            packed = [
                pack(records.take(order[lo:hi], axis=1)) for lo, hi in pairwise(bounds)
            ]
            yield pa.record_batch({"group": bucket_ids[bounds[:-1]], "parcel": packed})

    return pack_batches
