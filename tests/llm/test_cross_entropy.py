"""Tests for cross-entropy difference scoring against leave-one-out reference models."""

import math
import tracemalloc
from collections import Counter
from contextlib import closing

import numpy as np
import pyarrow as pa
import pytest
import regex

from shelfcast.llm import cross_entropy, parcels, queries
from shelfcast.llm.cross_entropy import cross_entropy_difference
from shelfcast.llm.words import SLICE_BYTES
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    index_documents_by_id,
    make_edge_case_rows,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.support import get_physical_plan, settings


def ngrams(tokens, n):
    padded = ["</s>"] * (n - 1) + tokens
    return [tuple(padded[i : i + n]) for i in range(len(tokens))]


def reference_cross_entropy(tokens, corpus, scale, vocab_size, order, smoothing):
    probabilities, prior_weight = [1 / vocab_size] * len(tokens), vocab_size
    for n in range(1, order + 1):
        counts = Counter(gram for document in corpus for gram in ngrams(document, n))
        context_counts = Counter(gram[:-1] for gram in counts.elements())
        probabilities = [
            (scale * counts[gram] + prior_weight * lower_order_prob)
            / (scale * context_counts[gram[:-1]] + prior_weight)
            for gram, lower_order_prob in zip(ngrams(tokens, n), probabilities)
        ]
        prior_weight = smoothing
    return -sum(map(math.log2, probabilities)) / len(tokens)


@pytest.mark.parametrize("order", [2, 3])
def test_edge_case_scores_match_leave_one_out_reference(spark, order):
    rows = [
        *make_edge_case_rows(),
        *((100 + i, generate_text(i, 30, vocabulary=4 + i)) for i in range(8)),
    ]
    target_ids = {0, 3, 7, 100, 101, 102, 103}
    words = {
        i: regex.findall(r"[\pL\pN\pM]+", text.lower())
        for i, text in index_documents_by_id(rows).items()
    }
    vocabulary = {
        w for w, n in Counter(w for i in target_ids for w in words[i]).items() if n >= 2
    }
    tokens = {
        i: [*(w if w in vocabulary else "?" for w in doc_words), "</s>"]
        for i, doc_words in words.items()
    }
    scale = sum(len(tokens[i]) for i in target_ids) / sum(map(len, tokens.values()))

    target_ids_df = table(
        spark, [(i,) for i in [*target_ids, 7, None, 999]], "doc_id long"
    )
    actual = cross_entropy_difference(
        with_clashing_columns(table(spark, rows)), target_ids_df, order, 5.0
    )
    actual = sorted(actual.collect())
    assert [row.doc_id for row in actual] == list(tokens)
    for row in actual:
        doc_tokens, other_ids = tokens[row.doc_id], tokens.keys() - {row.doc_id}
        model_params = (len(vocabulary) + 2, order, 5.0)
        target = reference_cross_entropy(
            doc_tokens, [tokens[i] for i in other_ids & target_ids], 1, *model_params
        )
        background = reference_cross_entropy(
            doc_tokens, [tokens[i] for i in other_ids], scale, *model_params
        )
        assert row[1:5] == pytest.approx(
            (len(doc_tokens), target, background, target - background)
        )


def test_large_vocabulary_retains_words_seen_twice(spark):
    words_per_doc, num_unique_docs = 10_000, 212
    words_expr = f"transform(sequence(1, {words_per_doc}), i -> concat('w', id % {num_unique_docs} * {words_per_doc} + i))"
    targets = spark.range(2 * num_unique_docs).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    probes = table(spark, [(-1, "w1 w2 w3"), (-2, "x1 x2 x3")])
    scores = cross_entropy_difference(targets.union(probes), targets, 3, 5.0)
    oov_row, rare_row = sorted(scores.where("doc_id < 0").collect())

    def compute_smoothed_probability(unigram_count, higher_order_counts):
        probability = (unigram_count + 1) / (
            2 * num_unique_docs * (words_per_doc + 1)
            + num_unique_docs * words_per_doc
            + 2
        )
        for ngram_count, context_count in higher_order_counts:
            probability = (ngram_count + 5 * probability) / (context_count + 5)
        return probability

    p_first = compute_smoothed_probability(2, [(2, 2 * num_unique_docs)] * 2)
    p_next = compute_smoothed_probability(2, [(2, 2)] * 2)
    p_end = compute_smoothed_probability(2 * num_unique_docs, [(0, 2)] * 2)
    assert rare_row.target_bits == pytest.approx(
        -math.log2(p_first * p_next**2 * p_end) / 4, rel=1e-12
    )
    assert rare_row.target_bits < oov_row.target_bits


@pytest.mark.parametrize("bits", [3, 21, 22, 32, 40])
def test_ngram_keys_are_one_to_one_across_token_id_widths(bits):
    tokens = np.random.default_rng(0).choice(
        [2, 3, 2 ** (bits - 1) + 2, 2**bits - 1], 2_000
    )
    chunk = cross_entropy._Chunk(np.zeros_like(tokens), np.zeros_like(tokens), tokens)
    keys = np.concatenate(list(chunk.ngrams(4, 2**bits - 1))).tolist()
    grams = [gram for n in range(1, 5) for gram in ngrams(tokens.tolist(), n)]
    assert len(set(keys)) == len(set(grams)) == len(set(zip(keys, grams)))


def test_skewed_ngram_lookup_uses_bounded_memory(monkeypatch):
    batch_size, num_batches = 5_000, 200

    def generate_two_pass_batches():
        for pass_index in (0, 1):
            for offset in range(0, batch_size * num_batches, batch_size):
                records = np.tile([[0], [offset], [77], [1], [3]], batch_size)
                records[1] += np.arange(batch_size)
                yield pa.record_batch(
                    {"group": [pass_index], "parcel": [parcels.pack(records)]}
                )

    monkeypatch.setattr(cross_entropy, "GROUP_NGRAMS", batch_size)
    num_other_chunks = batch_size * num_batches - 1
    num_responses = 0
    tracemalloc.start()
    try:
        for responses in cross_entropy._NgramModels(2, 1.0, 9, 1, 1, groups=6).answer(
            generate_two_pass_batches()
        ):
            assert (
                responses[2:].T == [77, num_other_chunks, 3 * num_other_chunks]
            ).all()
            num_responses += responses.shape[1]
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    all_records_bytes = batch_size * num_batches * 5 * 8
    assert (
        num_responses == batch_size * num_batches
        and peak_bytes < all_records_bytes / 10
    )


def test_encode_chunks_avoids_collect_list(spark):
    rows = (1, "a b a"), (2, "c")
    chunks = [table(spark, [row]).selectExpr("*", "1 AS target") for row in rows]
    local_chunks = cross_entropy._build_local_chunks(chunks[0]).union(
        cross_entropy._build_local_chunks(chunks[1])
    )
    vocabulary = local_chunks.where("chunk = 1").selectExpr(
        "words[0] AS word", "7L AS id"
    )
    encoded = cross_entropy._encode_chunks(local_chunks, vocabulary, tasks=1)
    assert "collect_list" not in get_physical_plan(encoded)
    tokens = sorted(parcels.unpack(row.parcel)[2].tolist() for row in encoded.collect())
    assert tokens == [[2, 1], [7, 2, 7, 1]]


def test_scoring_multi_chunk_group_uses_bounded_memory():
    chunk_size, num_chunks = 400_000, 8
    tokens = np.random.default_rng(0).integers(1, 200, chunk_size)
    doc_ids = np.arange(chunk_size) // 100
    chunks = [
        np.stack([doc_ids + n * chunk_size, doc_ids % 2, tokens])
        for n in range(num_chunks)
    ]
    batch = pa.record_batch(
        {"group": [0] * num_chunks, "parcel": list(map(parcels.pack, chunks))}
    )
    models = cross_entropy._NgramModels(
        2, 1.0, 200, chunk_size * num_chunks // 2, chunk_size * num_chunks, groups=1
    )
    tracemalloc.start()
    try:
        num_scored = sum(map(len, models.score([batch])))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (
        num_scored == chunk_size * num_chunks // 100
        and peak_bytes < 6 * chunks[0].nbytes
    )


def test_lookup_responses_for_pending_chunks_stay_serialized():
    chunk_size = 100_000
    num_chunks = 40
    num_senders = 10
    tokens = np.arange(chunk_size) + 3
    doc_ids = np.arange(chunk_size) // 100
    chunks = [
        np.stack([doc_ids + n * chunk_size, doc_ids % 2, tokens])
        for n in range(num_chunks)
    ]
    responses = [
        np.stack(np.broadcast_arrays(0, n * chunk_size, keys, n + 1, 2 * num_chunks))
        for keys in np.split(tokens, num_senders)
        for n in range(num_chunks)
    ]
    packed = list(map(parcels.pack, [*responses, *chunks]))
    batch = pa.record_batch({"group": [0] * len(packed), "parcel": packed})
    models = cross_entropy._NgramModels(
        1,
        1.0,
        chunk_size + 2,
        chunk_size * num_chunks,
        2 * chunk_size * num_chunks,
        groups=1,
    )
    tracemalloc.start()
    try:
        scores = pa.Table.from_batches(models.score([batch]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    first_doc_scores = scores["target_bits"].to_pylist()[:: chunk_size // 100]
    expected = [
        -math.log2((n + 2) / (chunk_size * num_chunks + chunk_size + 2))
        for n in range(num_chunks)
    ]
    all_responses_bytes = chunk_size * num_chunks * 3 * 8
    assert (
        first_doc_scores == pytest.approx(expected)
        and peak_bytes < all_responses_bytes * 2 / 3
    )


def test_arrow_batch_size_is_bounded_in_every_step(spark, monkeypatch):
    words_expr = "transform(sequence(1, 1000), i -> concat('w', pmod(hash(id % 1500, i), 60000)))"
    documents = spark.range(0, 3000, 1, 1)
    documents = documents.selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    large_batches, oversized_batches = (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )
    map_in_arrow = type(documents).mapInArrow

    def track_batch_size(batch):
        large_batches.add(int(batch.nbytes > 0.9 * SLICE_BYTES))
        oversized_batches.add(int(batch[:-1].nbytes > SLICE_BYTES))
        return batch

    def map_in_arrow_spy(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(track_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(documents), "mapInArrow", map_in_arrow_spy)
    monkeypatch.setattr(parcels, "task_count", lambda *_: 1)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {conf_key: "1g"}):
        assert len(cross_entropy_difference(documents, documents).collect()) == 3000
        assert spark.conf.get(conf_key) == "1g"
    assert large_batches.value > 0 and oversized_batches.value == 0


def test_materialized_chunks_have_bounded_parquet_page_size(
    spark, monkeypatch, tmp_path
):
    words_expr = (
        "transform(sequence(1, 1000), i -> concat('w', pmod(hash(id, i), 60000)))"
    )
    documents = spark.range(0, 2000, 1, 1)
    documents = documents.selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    monkeypatch.setattr(cross_entropy, "task_count", lambda *_: 1)
    monkeypatch.setattr(
        "shelfcast.runtime.scratch.shared_folder", lambda _: str(tmp_path)
    )
    cross_entropy_difference(documents, documents)

    def read_page_sizes(file):
        parquet = spark._jvm.org.apache.parquet
        input_file = parquet.io.LocalInputFile(
            spark._jvm.java.io.File(str(file)).toPath()
        )
        with closing(parquet.hadoop.ParquetFileReader.open(input_file)) as reader:
            columns = [
                column
                for group in reader.getRowGroups()
                for column in group.getColumns()
            ]
            for offset_index in map(reader.readOffsetIndex, columns):
                yield from map(
                    offset_index.getCompressedPageSize,
                    range(offset_index.getPageCount()),
                )

    for prefix in ("drafts", "chunks"):
        files = tmp_path.glob(f"{prefix}-*/*.parquet")
        sizes = [size for file in files for size in read_page_sizes(file)]
        assert sum(sizes) > 3 * 2**20 and max(sizes) < 2 * 2**20


def test_handles_empty_targets_and_empty_corpus(spark):
    empty_df = table(spark, [])
    scores = cross_entropy_difference(
        table(spark, [(1, "a b"), (2, None)]), empty_df
    ).collect()
    assert [row.score for row in scores] == [0, 0]
    assert cross_entropy_difference(empty_df, empty_df).collect() == []


def test_high_quality_documents_have_lower_mean_score(spark, medium_tables):
    labels = read_table(spark, medium_tables, "labels")
    scores = queries.score_quality(spark, medium_tables).join(labels, "doc_id")
    mean_scores = dict(scores.groupBy("quality").avg("score").collect())
    assert mean_scores[1] < mean_scores[0]
