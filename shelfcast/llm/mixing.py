"""Temperature mixing: compute source weights and a matching document sampling schedule.

A source's weight is its share of all tokens raised to an exponent between 0 and 1, then normalised.
An exponent of 1 gives the natural distribution and 0 gives uniform weights. Lowering it increases
both the entropy of the weights and the number of epochs over the smallest source.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.frames import null_safe_join, running_total, deduplicate_documents
from shelfcast.llm.tokenizer import TokenizerFile, count_tokens
from shelfcast.operators.lookup import materialize_for_join
from shelfcast.runtime.scratch import stored

_BISECTION_PASSES = 4
_BISECTIONS_PER_PASS = 8


@dataclass(frozen=True)
class MixTarget:
    """Configuration for a data mix.

    ``evenness`` interpolates the target entropy between the natural distribution (0) and uniform
    weights (1). ``max_epochs`` caps the epochs per source and overrides the entropy target.
    ``budget`` is the mix size as a multiple of the total token count. Documents are shuffled in
    blocks of ``block_ids`` consecutive ids to preserve read locality for the data loader.
    """

    evenness: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0
    block_ids: int = 256
    seed: int = 42

    def __post_init__(self):
        if not 0 <= self.evenness <= 1:
            raise ValueError(f"evenness must be from 0 to 1, not {self.evenness}")
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "the budget must be positive, and cannot exceed max_epochs"
            )


def compute_source_weights(
    counts: DataFrame, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return ``tokens``, ``exponent``, ``weight`` and the token ``quota`` for each ``source``.

    ``counts`` must have ``source`` and ``n_tokens`` columns. Null is treated as its own source, and
    sources with no tokens are omitted.
    """
    totals = (
        counts.groupBy("source")
        .agg(F.sum("n_tokens").alias("tokens"))
        .where("tokens > 0")
    )
    totals = stored(totals, "source-totals")
    exponent = _bisect_exponent(totals, target)
    raw_weight = F.pow("tokens", exponent)
    total_tokens, weight_sum = totals.agg(F.sum("tokens"), F.sum(raw_weight)).first()
    weight = raw_weight / (weight_sum or 1.0)
    quota = F.round(weight * (target.budget * (total_tokens or 0))).cast("long")
    return totals.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def build_mix_schedule(counts: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Build a schedule with one row per document read, based on ``source`` and ``n_tokens``.

    Each ``epoch`` reshuffles a source's blocks and the documents within each block. A source is
    read until it reaches its quota, overshooting by less than one document, and no document repeats
    until all have been read. ``progress`` is the fraction of the quota consumed before a row;
    sorting by it interleaves the sources in proportion to their ``weight``.

    This is a keyed operator: for duplicate ids, the row with the most tokens is kept. Documents
    with a zero or null token count are skipped. The schedule is independent of partitioning.
    """
    docs = counts.select(
        F.col("doc_id").cast("long"), "source", F.col("n_tokens").cast("long")
    )
    docs = deduplicate_documents(
        stored(docs.where("n_tokens > 0"), "token-counts"), prefer="n_tokens"
    )
    docs = docs.withColumn("block", F.expr(f"doc_id div {target.block_ids}"))

    blocks = docs.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    weights = materialize_for_join(
        compute_source_weights(docs, target).where("quota > 0"), "weights"
    )
    block_epochs = (
        null_safe_join(blocks, weights, ["source"])
        .withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.expr("(quota - 1) div tokens")))
        )
        .withColumn("draw", F.xxhash64(F.lit(target.seed), "source", "epoch", "block"))
    )
    block_epochs = running_total(
        block_epochs, "block_tokens", ["epoch", "draw", "block"], "base", ["source"]
    )
    doc_epochs = null_safe_join(
        docs, block_epochs.where("base < quota"), ["source", "block"]
    )

    block_window = Window.partitionBy("source", "block", "epoch")
    block_window = block_window.orderBy(F.xxhash64("draw", "doc_id"), "doc_id")
    offset = F.col("base") + F.sum("n_tokens").over(block_window) - F.col("n_tokens")
    schedule = doc_epochs.withColumn("progress", offset / F.col("quota")).where(
        "progress < 1"
    )
    return schedule.select(
        "doc_id", "source", "n_tokens", "epoch", "progress", "weight", "exponent"
    )


def mix_documents(
    documents: DataFrame, tokenizer: TokenizerFile, target: MixTarget = MixTarget()
) -> DataFrame:
    """Return each document, with all columns, once per scheduled read. Keyed on ``doc_id``."""
    docs = deduplicate_documents(documents)
    schedule = build_mix_schedule(count_tokens(docs, tokenizer, "source"), target)
    sampled = materialize_for_join(schedule.select("doc_id"), "reads")
    return docs.join(sampled, docs["doc_id"] == sampled["doc_id"]).drop(
        sampled["doc_id"]
    )


def _bisect_exponent(totals: DataFrame, target: MixTarget) -> float:
    """Find the smallest exponent that keeps the mix within the target entropy and epoch limit.

    There may be too many sources to collect to the driver, so the sums run in Spark. To reduce the
    job count, each pass evaluates every midpoint that the next few bisection steps could need.
    """
    tokens = F.col("tokens")
    log_tokens = F.log("tokens")
    n_sources, total_tokens, min_tokens, max_tokens, weighted_log_sum = totals.agg(
        F.count("*"),
        F.sum(tokens),
        F.min(tokens),
        F.max(tokens),
        F.sum(tokens * log_tokens),
    ).first()
    if min_tokens == max_tokens:
        return 1.0
    natural_entropy = math.log(total_tokens) - weighted_log_sum / total_tokens
    target_entropy = natural_entropy + target.evenness * (
        math.log(n_sources) - natural_entropy
    )

    exponent = F.col("exponent")
    weight = F.pow("tokens", "exponent")
    entropy = F.log(F.sum(weight)) - F.sum(weight * exponent * log_tokens) / F.sum(
        weight
    )
    epochs = F.max(weight / tokens) / F.sum(weight) * (target.budget * total_tokens)
    exceeds_limits = (entropy > target_entropy) | (epochs > target.max_epochs)
    low = 0.0
    high = 1.0
    intervals = 2**_BISECTIONS_PER_PASS
    steps = totals.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(intervals - 1)))
    )
    for _ in range(_BISECTION_PASSES):
        candidates = steps.withColumn(
            "exponent", low + F.col("step") * ((high - low) / intervals)
        )
        exceeded_by_exponent = dict(
            candidates.groupBy("exponent").agg(exceeds_limits).collect()
        )
        for _ in range(_BISECTIONS_PER_PASS):
            mid = (low + high) / 2
            low, high = (mid, high) if exceeded_by_exponent[mid] else (low, mid)
    return high
