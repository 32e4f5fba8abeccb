"""Near-duplicate clustering with 64-bit SimHash fingerprints (Charikar, 2002).

Distinct fingerprints are grouped into *tiles* with the same popcount. Each pair of tiles is
compared exhaustively by Hamming distance (XOR and bit count). Tile pairs whose popcounts differ by
more than the radius cannot contain a match and are pruned.

Popcount pruning alone is still quadratic in the corpus size, so the bits are also split into
``radius + 1`` bands; any pair within the radius matches on at least one band. For each band,
fingerprints are hash-partitioned by band value into *lanes* of a fixed expected size, and tiles are
compared only within a lane. There are no false negatives, and a skewed lane just has more tiles,
whose pairs are distributed across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    edges_to_batch,
    contract_to_stars,
)
from shelfcast.llm.frames import (
    Batches,
    map_batches,
    select_text,
    deduplicate_documents,
    without,
)
from shelfcast.llm.parcels import rebatch_records
from shelfcast.llm.words import Words, hash_strings, offsets, ranges, slice_batches
from shelfcast.operators.lookup import GROUP_ROWS, Lookup
from shelfcast.runtime.scratch import stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
TILE_ROWS = 512
TILES_PER_LANE = 8

_BUCKET_KEYS = ["band", "lane", "ones"]
_SLICE_BYTES = 2**19


def compute_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Row-wise: return each document's ``doc_id`` and SimHash ``fingerprint`` (a long).

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    including duplicates. Shingles are ASCII-lowercased words joined by a space. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _SLICE_BYTES):
            words = Words.split(pc.ascii_lower(batch["text"]))
            widths = np.clip(words.counts, 1, shingle_words)
            counts = words.counts - widths + 1
            starts = ranges(words.bounds[:-1], counts)
            sizes = np.repeat(widths, counts)
            hashes = hash_strings(
                words.joined(ranges(starts, sizes), offsets(sizes)), SEED
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "fingerprint": _bitwise_majority(hashes, counts),
                }
            )

    return map_batches(
        select_text(documents), fingerprint_batches, "doc_id long, fingerprint long"
    )


def cluster_near_duplicates(
    documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keyed: return ``doc_id``, ``fingerprint`` and ``component_id`` (the cluster's smallest id).

    Two documents share an edge if their fingerprints differ in at most ``radius`` bits, and
    clusters are the connected components. Texts with no words form a single cluster.
    """
    deduped_df = deduplicate_documents(select_text(documents))
    return cluster_fingerprints(compute_fingerprints(deduped_df, shingle_words), radius)


def drop_near_duplicates(
    documents: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keyed: keep the row with the smallest id in each cluster, preserving all columns."""
    deduped_df = deduplicate_documents(documents)
    clusters = cluster_fingerprints(
        compute_fingerprints(deduped_df, shingle_words), radius
    )
    return without(deduped_df, clusters.where("doc_id != component_id"))


def cluster_fingerprints(
    df: DataFrame, radius: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` (must be unique) and ``fingerprint``."""
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be from 0 to 63, not {radius}")
    df = stored(df.select("doc_id", "fingerprint"), "fingerprints")
    min_doc_id = F.min("doc_id").alias("node")
    row_count = F.count("*").alias(GROUP_ROWS)
    distinct_df = stored(
        df.groupBy("fingerprint").agg(min_doc_id, row_count), "distinct-fingerprints"
    )

    def compare_tiles(batches: Batches) -> Batches:
        return (
            edges_to_batch(contract_to_stars(pairs))
            for pairs in rebatch_records(_find_near_pairs(batches, radius))
        )

    edges = map_batches(
        candidate_tile_pairs(distinct_df, radius, tile_rows), compare_tiles, EDGE_SCHEMA
    )
    clusters = distinct_df.join(connected_components(edges), "node", "left").select(
        "fingerprint", GROUP_ROWS, F.coalesce("parent", "node").alias("component_id")
    )
    labelled_df = Lookup.of(clusters, ["fingerprint"]).attach(df)
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def candidate_tile_pairs(
    distinct_df: DataFrame, radius: int, tile_rows: int
) -> DataFrame:
    """Return the tile pairs (``left``, ``right``) that may contain a match within ``radius``."""
    num_lanes = max(1, math.ceil(distinct_df.count() / (tile_rows * TILES_PER_LANE)))
    fingerprint = F.col("fingerprint")
    num_bands = radius + 1
    band_masks = np.array(
        [
            sum(1 << bit for bit in range(band, 64, num_bands))
            for band in range(num_bands)
        ],
        np.uint64,
    )
    band_values = F.array(
        *(fingerprint.bitwiseAND(mask) for mask in band_masks.view(np.int64).tolist())
    )
    banded_df = distinct_df.select(
        "fingerprint", "node", F.posexplode(band_values).alias("band", "value")
    )
    banded_df = banded_df.withColumns(
        {
            "lane": F.pmod(F.xxhash64("value"), F.lit(num_lanes)),
            "ones": F.bit_count(fingerprint),
        }
    )
    tile_counts = banded_df.groupBy(*_BUCKET_KEYS).agg(
        F.ceil(F.count("*") / tile_rows).alias("tiles")
    )
    tile_counts = stored(tile_counts, "cells")
    tiles = (
        banded_df.join(tile_counts, _BUCKET_KEYS)
        .groupBy(
            *_BUCKET_KEYS,
            "tiles",
            F.pmod(F.xxhash64(fingerprint), F.col("tiles")).alias("tile"),
        )
        .agg(F.collect_list(F.struct("fingerprint", "node")).alias("members"))
    )
    tiles = stored(tiles, "tiles")
    candidate_popcounts = F.explode(F.sequence("ones", F.col("ones") + radius)).alias(
        "ones"
    )
    left_tile_key = F.struct("ones", "tile").alias("own")
    candidates = (
        tiles.select(
            "band",
            "lane",
            left_tile_key,
            F.col("members").alias("left"),
            candidate_popcounts,
        )
        .join(tile_counts, _BUCKET_KEYS)
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where(F.col("own") <= F.struct("ones", "tile"))
    )
    return candidates.join(tiles, [*_BUCKET_KEYS, "tile"]).select(
        "left", F.col("members").alias("right")
    )


def _find_near_pairs(batches: Batches, radius: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for tile_pair in zip(batch["left"], batch["right"]):
            (left, left_nodes), (right, right_nodes) = (
                [field.to_numpy() for field in tile.values.flatten()]
                for tile in tile_pair
            )
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            i, j = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edges = np.stack([left_nodes[i], right_nodes[j]])
            yield edges[:, edges[0] != edges[1]]


def _bitwise_majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes.

    Each sum counts two bits at once, 32 positions apart.
    """
    non_empty = counts > 0
    starts = offsets(counts)[:-1][non_empty]
    threshold = (counts[non_empty] // 2).astype(np.uint64)
    majority = np.zeros(len(starts), np.uint64)
    for bit in range(32):
        bit_counts = np.add.reduceat((hashes >> bit) & (1 << 32 | 1), starts)
        majority |= ((bit_counts & 0xFFFFFFFF) > threshold).astype(np.uint64) << bit
        majority |= ((bit_counts >> 32) > threshold).astype(np.uint64) << (bit + 32)
    result = np.zeros(len(counts), np.int64)
    result[non_empty] = majority.view(np.int64)
    return result
