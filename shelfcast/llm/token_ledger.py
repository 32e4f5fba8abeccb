"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas.

Totals are additive, so a corpus update only requires counting the changed documents. The delta
functions take one row per document and tokenizer, with the ``KEYS`` columns and ``n_tokens``. Rows
are not deduplicated, a null key forms its own group, and a null count is treated as 0.
"""

import uuid
from bisect import bisect_left
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.tokenizer import TokenizerFile, count_tokens
from shelfcast.operators.tables import create_local_df
from shelfcast.runtime import files

KEYS = ("source", "lang", "tokenizer")

_SUM_COLUMNS = ("n_documents", "n_tokens")
_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)

_CommitEntry = dict[str, str]


def count_document_tokens(documents: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Row-wise: return ``doc_id``, the ``KEYS`` columns and ``n_tokens`` for each document."""
    counts = count_tokens(documents, tokenizer, "source", "lang")
    return counts.withColumn("tokenizer", F.lit(tokenizer.version))


def insert_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for inserting these documents."""
    return _signed_counts(counts, 1)


def delete_delta(counts: DataFrame) -> DataFrame:
    """Return the delta for deleting these documents, given their last recorded counts."""
    return _signed_counts(counts, -1)


def update_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the delta for updating documents' token counts, source or language."""
    return delete_delta(before).union(insert_delta(after))


@dataclass(frozen=True)
class TokenLedger:
    """A single-writer directory with a snapshot of the totals after each committed batch.

    Commits are atomic even if the job fails: each batch is staged in its own directory and becomes
    visible when its entry is moved into the commit log. Entries have consecutive version numbers
    and are indexed by batch name, so a commit never has to list the log.
    """

    spark: SparkSession
    path: str

    def batches(self) -> list[str]:
        """Return the names of the committed batches, oldest first."""
        return [self._entry(version)["batch"] for version in range(self._length())]

    def totals(self, after: str | None = None) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` by ``KEYS``, latest or as of batch ``after``."""
        if after is None:
            return self._totals_before(self._length())
        if not (entry := self._committed(after)):
            raise KeyError(f"batch {after!r} was never committed")
        return self._read(entry, "totals")

    def commit(self, batch: str, *deltas: DataFrame) -> bool:
        """Idempotently commit ``deltas`` as a named batch; return False if already committed.

        Raises ``ValueError`` without committing if the name was already used for different deltas,
        or if the batch removes more documents or tokens than a group contains.
        """
        net_delta = _aggregate_deltas(*deltas)
        if entry := self._committed(batch):
            committed_delta = self._read(entry, "delta")
            if _aggregate_deltas(
                net_delta,
                committed_delta.withColumns({c: -F.col(c) for c in _SUM_COLUMNS}),
            ).count():
                raise ValueError(
                    f"batch {batch!r} was already committed with other changes"
                )
            return False
        version = self._length()
        entry = {"batch": batch, "data": uuid.uuid4().hex}
        data_dir = self._folder(entry)
        net_delta.write.parquet(f"{data_dir}/delta")
        totals = _aggregate_deltas(
            self._totals_before(version), self._read(entry, "delta")
        )
        totals.write.parquet(f"{data_dir}/totals")
        if (
            self._read(entry, "totals")
            .where("n_documents <= 0 OR n_tokens < 0")
            .count()
        ):
            raise ValueError(
                f"batch {batch!r} removes documents or tokens that were never added"
            )
        files.write_json(self.spark, self._index_file(batch), version)
        files.write_json(self.spark, f"{data_dir}/entry.json", entry)
        files.move(self.spark, f"{data_dir}/entry.json", self._log_file(version))
        return True

    def _length(self) -> int:
        """Return the first unused version in the log, found by exponential search."""

        def is_unused(version: int) -> bool:
            return not files.exists(self.spark, self._log_file(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)

    def _committed(self, batch: str) -> _CommitEntry | None:
        """Return the batch's log entry, or None if it was never committed.

        A failed commit may leave a stale index entry that points to another batch's version.
        """
        version = files.read_json(self.spark, self._index_file(batch))
        entry = None if version is None else self._entry(version)
        return entry if entry and entry["batch"] == batch else None

    def _totals_before(self, version: int) -> DataFrame:
        if not version:
            return create_local_df(self.spark, [], _SCHEMA)
        return self._read(self._entry(version - 1), "totals")

    def _entry(self, version: int) -> _CommitEntry | None:
        return files.read_json(self.spark, self._log_file(version))

    def _read(self, entry: _CommitEntry, table: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(f"{self._folder(entry)}/{table}")

    def _folder(self, entry: _CommitEntry) -> str:
        return f"{self.path}/data/{entry['data']}"

    def _log_file(self, version: int) -> str:
        return f"{self.path}/log/{version:012d}.json"

    def _index_file(self, batch: str) -> str:
        return f"{self.path}/index/{sha256(batch.encode()).hexdigest()}.json"


def _signed_counts(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *(F.col(key).cast("string") for key in KEYS),
        F.lit(sign).cast("long").alias("n_documents"),
        (sign * F.coalesce(F.col("n_tokens").cast("long"), F.lit(0))).alias("n_tokens"),
    )


def _aggregate_deltas(*deltas: DataFrame) -> DataFrame:
    grouped = reduce(DataFrame.unionByName, deltas).groupBy(*KEYS)
    return grouped.agg(*(F.sum(c).alias(c) for c in _SUM_COLUMNS)).where(
        "n_documents != 0 OR n_tokens != 0"
    )
