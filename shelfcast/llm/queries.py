"""Queries that run each operator with default settings, given a session and a table directory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.cross_entropy import cross_entropy_difference
from shelfcast.llm.decontamination import find_leaks
from shelfcast.llm.mixing import build_mix_schedule
from shelfcast.llm.simhash import cluster_near_duplicates
from shelfcast.llm.substrings import remove_repeated_spans
from shelfcast.llm.token_shards import TokenShards
from shelfcast.llm.tokenizer import TokenizerFile, count_tokens
from shelfcast.llm.toxicity import ToxicityModel
from shelfcast.runtime.scratch import new_scratch_path
from shelfcast.sources.tables import read_table

log = logging.getLogger(__name__)

END_ID = 2


def score_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document by similarity to those labelled high quality; lower is better."""
    high_quality = read_table(spark, sf_dir, "labels").where("quality = 1")
    return cross_entropy_difference(
        read_table(spark, sf_dir, "documents"), high_quality
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a mix schedule that rebalances sources, with a token budget equal to the corpus size."""
    documents = read_table(spark, sf_dir, "documents")
    return build_mix_schedule(count_tokens(documents, TokenizerFile.read(), "source"))


def score_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. ``held_out`` marks the 20% whose labels are not trained on."""
    documents = read_table(spark, sf_dir, "documents")
    scores = fit_toxicity(documents, sf_dir).score(documents)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), *scores.columns[1:]
    )


def fit_toxicity(documents: DataFrame, sf_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``sf_dir``, holding out 20% for evaluation."""
    labels = read_table(documents.sparkSession, sf_dir, "labels")
    return ToxicityModel.fit(documents, labels.where(~_is_held_out()))


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, with their containment scores."""
    return find_leaks(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark")
    )


def token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards and return per-document metadata read from the files."""
    return write_and_list_tokens(read_table(spark, sf_dir, "documents"))


def write_and_list_tokens(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Write shards (to shared scratch storage by default) and read back offsets and checksums."""
    path = path or new_scratch_path(documents.sparkSession, "token-shards")
    shard_docs = TokenShards.write(
        documents, path, TokenizerFile.read(), END_ID
    ).documents()
    log.info("wrote token shards to %s", path)
    return shard_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def simhash_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, sf_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated spans; return each document's removed word count and remaining text hash."""
    deduplicated = remove_repeated_spans(read_table(spark, sf_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS i FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS phrase
    FROM placed
), judged AS (
    SELECT doc_id, i, word,
        i + 20 <= n AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, i) > 1 AS seen
    FROM windows
), covered AS (
    SELECT doc_id, i, word, bool_or(seen) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS gone
    FROM judged
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT gone), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""
