"""Document fingerprints from closed syncmers (Edgar, 2021), using only built-in Spark functions.

A k-mer (k consecutive words) is an *anchor* if its first or last s-mer has the minimum hash of all
its s-mers. Selection depends only on the k-mer, so a passage has the same anchors wherever it
occurs, and any ``k - s`` consecutive k-mers include at least one anchor.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import select_text, deduplicate_documents
from shelfcast.runtime.scratch import stored

KMER_WORDS = 5
SMER_WORDS = 2


def closed_syncmers(text: Column, k: int = KMER_WORDS, s: int = SMER_WORDS) -> Column:
    """Return a text's anchors in order, as a struct of 0-based word ``positions`` and ``hashes``.

    Case and whitespace are normalized, and null is treated as empty. A text with no anchors (only
    possible below ``2k - s - 1`` words) gets one at position 0 that hashes the entire text.
    """
    if not 0 < s < k:
        raise ValueError(
            f"s must be at least 1 and less than k, but s is {s} and k is {k}"
        )

    def ngram_starts(words: Column, width: int) -> Column:
        last_start = F.size(words) - width
        return F.when(last_start >= 0, F.sequence(F.lit(0), last_start)).otherwise(
            F.array().cast("array<int>")
        )

    def hash_ngram(words: Column, i: Column, width: int) -> Column:
        return F.xxhash64(words[i], *(words[i + j] for j in range(1, width)))

    def is_closed_syncmer(smers: Column, i: Column) -> Column:
        outer_min = F.least(smers[i], smers[i + (k - s)])
        inner = [smers[i + j] for j in range(1, k - s)]
        return outer_min <= reduce(F.least, inner) if inner else F.lit(True)

    def select_anchors(words: Column) -> Column:
        def build_anchors(positions: Column) -> Column:
            hashes = F.transform(positions, lambda i: hash_ngram(words, i, k))
            fallback = _anchors_struct(F.array(F.lit(0)), F.array(F.xxhash64(words)))
            return F.when(
                F.size(positions) > 0, _anchors_struct(positions, hashes)
            ).otherwise(fallback)

        smer_hashes = F.transform(
            ngram_starts(words, s), lambda i: hash_ngram(words, i, s)
        )
        anchor_positions = _let(
            smer_hashes,
            lambda smers: F.filter(
                ngram_starts(words, k), lambda i: is_closed_syncmer(smers, i)
            ),
        )
        return _let(anchor_positions, build_anchors)

    normalized_words = F.array_remove(
        F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s"), ""
    )
    return _let(
        F.transform(normalized_words, lambda word: F.xxhash64(word)), select_anchors
    )


def compute_fingerprints(
    documents: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Row-wise: return ``doc_id`` and the ``anchors`` computed by ``closed_syncmers``."""
    return select_text(documents).select(
        "doc_id", closed_syncmers(F.col("text"), k, s).alias("anchors")
    )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchor hashes, from 0 to 1."""
    total_size = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    intersection_size = F.size(F.array_intersect(left, right))
    return intersection_size / (total_size - intersection_size)


def digest(hashes: Column) -> Column:
    """Return a 32-character hex digest of a sequence of anchor hashes."""
    hex_parts = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), hashes)), 16, "0") for salt in range(2)
    )
    return F.lower(F.concat(*hex_parts))


def find_aligned_passages(
    documents: DataFrame, pairs: DataFrame, k: int = KMER_WORDS, s: int = SMER_WORDS
) -> DataFrame:
    """Keyed: return the passages shared by each (``left_id``, ``right_id``) document pair.

    Every occurrence of an anchor matches every occurrence in the other text. Adjacent matches with
    the same offset form a passage, described by ``left_start``, ``right_start``, its ``length`` in
    words and its number of ``anchors``. Pairs with an unknown id produce no rows.

    Only the first and last match of a passage, where the neighbouring anchors differ, are
    generated. Cost therefore scales with the number of passages, not the matches inside them.
    """
    pair_keys = ["left_id", "right_id"]
    pairs = pairs.select(*pair_keys).distinct()
    doc_ids = pairs.select(F.explode(F.array(*pair_keys)).alias("doc_id"))
    fingerprints = compute_fingerprints(
        deduplicate_documents(select_text(documents)).join(doc_ids, "doc_id", "semi"),
        k,
        s,
    )
    edges = stored(_edges(fingerprints), "anchors")
    left, right = (
        edges.toDF(f"{side}_id", "hash", "is_end", f"{side}_neighbour", side).hint(
            "merge"
        )
        for side in ("left", "right")
    )
    neighbours_match = F.coalesce(
        F.col("left_neighbour") == F.col("right_neighbour"), F.lit(False)
    )
    matches = (
        pairs.join(left, "left_id")
        .join(right, ["right_id", "hash", "is_end"])
        .where(~neighbours_match)
        .withColumn("left", F.explode("left"))
        .withColumn("right", F.explode("right"))
    )
    offset = F.col("right.at") - F.col("left.at")
    window_spec = Window.partitionBy(*pair_keys, offset).orderBy("left.at", "is_end")
    passages = matches.withColumn("last", F.lead("left").over(window_spec)).where(
        ~F.col("is_end")
    )
    return passages.select(
        *pair_keys,
        F.col("left.at").alias("left_start"),
        F.col("right.at").alias("right_start"),
        (F.col("last.at") - F.col("left.at") + k).alias("length"),
        (F.col("last.nth") - F.col("left.nth") + 1).cast("long").alias("anchors"),
    )


def _edges(fingerprints: DataFrame) -> DataFrame:
    """Collect anchor positions into ``places``, grouped by document, hash and neighbour.

    The neighbour is the next anchor if ``is_end`` is true, and the previous anchor otherwise.
    """
    exploded = F.posexplode(F.arrays_zip("anchors.positions", "anchors.hashes"))
    anchors = fingerprints.select("doc_id", exploded.alias("nth", "anchor"))
    anchors = anchors.select("doc_id", "nth", "anchor.*").toDF(
        "doc_id", "nth", "at", "hash"
    )
    window_spec = Window.partitionBy("doc_id").orderBy("at")

    def build_edge(is_end: bool, offset_fn: Callable[[str], Column]) -> Column:
        distance = offset_fn("at").over(window_spec) - F.col("at")
        neighbour = F.struct(
            offset_fn("hash").over(window_spec).alias("hash"),
            distance.alias("distance"),
        )
        neighbour = F.when(distance.isNotNull(), neighbour)
        return F.struct(F.lit(is_end).alias("is_end"), neighbour.alias("neighbour"))

    anchors = anchors.withColumn(
        "edges", F.array(build_edge(False, F.lag), build_edge(True, F.lead))
    )
    grouped_edges = anchors.select("*", F.inline("edges")).groupBy(
        "doc_id", "hash", "is_end", "neighbour"
    )
    return grouped_edges.agg(F.collect_list(F.struct("at", "nth")).alias("places"))


def _anchors_struct(positions: Column, hashes: Column) -> Column:
    return F.struct(positions.alias("positions"), hashes.alias("hashes"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so it is evaluated once per row, not once per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]
