"""Parquet tables written incrementally in numbered batches, with exactly-once semantics.

Each batch has its own folder and is committed by writing a marker after its data. An interrupted
write leaves the table unchanged, and a replayed batch is ignored. A table supports only one writer
at a time.

Compaction is tiered: a batch that would be the ``compact_every``-th in its tier is merged with the
others and promoted to the next tier. Both the number of folders to read and the number of times a
row is rewritten therefore grow logarithmically with the number of batches.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators.lookup import get_broadcast_threshold
from shelfcast.operators.tables import create_local_df
from shelfcast.runtime import files
from shelfcast.schema import to_ddl

COMPACTION_INTERVAL = 16

_COMMIT_MARKER = "_COMPLETE"
_KEY_HASH_BYTES = 16


class _BatchRange(NamedTuple):
    """The batch IDs stored in one folder, from ``first`` to ``last`` inclusive."""

    last: int
    first: int
    tier: int

    @property
    def name(self) -> str:
        return f"{self.last:012d}-{self.first:012d}-{self.tier}"


class AppendTable:
    """An append-only table containing the rows of all committed batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        if compact_every < 2:
            raise ValueError(
                f"compacting takes at least two folders, not {compact_every}"
            )
        self.spark = spark
        self.path = path
        self.schema = schema
        self.compact_every = compact_every

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless it or a later one is already committed."""
        live, to_compact, tier = self._live_folders(), [], 0
        if live and batch_id <= live[-1].last:
            return
        num_siblings = self.compact_every - 1
        while [folder.tier for folder in live[-num_siblings:]] == [tier] * num_siblings:
            live, to_compact, tier = (
                live[:-num_siblings],
                live[-num_siblings:] + to_compact,
                tier + 1,
            )
        path = f"{self.path}/{_BatchRange(batch_id, to_compact[0].first if to_compact else batch_id, tier).name}"
        output_df = self._read(to_compact).unionByName(df) if to_compact else df
        self._reduce(output_df).write.parquet(path, mode="overwrite")
        files.write_bytes(self.spark, f"{path}/{_COMMIT_MARKER}", b"")

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._read(self._live_folders())

    def next_batch(self) -> int:
        """Return the last committed batch ID plus one, or 0 if no batch is committed."""
        return max((folder.last + 1 for folder in self._live_folders()), default=0)

    def superseded(self) -> list[str]:
        """List the folders replaced by compaction, for a storage retention job to expire."""
        live = self._live_folders()
        older = [folder for folder in self._folders() if live and folder < live[-1]]
        return [f"{self.path}/{folder.name}" for folder in older if folder not in live]

    def _reduce(self, df: DataFrame) -> DataFrame:
        return df

    def _folders(self) -> list[_BatchRange]:
        return [
            _BatchRange(*map(int, name.split("-")))
            for name in files.list_folder(self.spark, self.path)
        ]

    def _live_folders(self) -> list[_BatchRange]:
        """List committed folders, oldest first. Superseded ones are skipped before marker checks."""
        live = []
        for folder in reversed(self._folders()):
            is_candidate = not live or folder.last < live[0].first
            if is_candidate and files.exists(
                self.spark, f"{self.path}/{folder.name}/{_COMMIT_MARKER}"
            ):
                live.insert(0, folder)
        return live

    def _read(self, folders: Sequence[_BatchRange]) -> DataFrame:
        if not folders:
            return create_local_df(self.spark, [], self.schema)
        paths = [f"{self.path}/{folder.name}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)


class KeyedTable(AppendTable):
    """A merge-on-read table, where ``merge`` reduces rows of the table's schema to one per key.

    ``merge`` must be associative and commutative, like sum or max. An upsert then only needs to
    write its own merged changes, so its cost does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, schema, compact_every)
        self.keys, self.merge = keys, merge

    def read(self) -> DataFrame:
        """Return the oldest live folder's rows merged with all later changes.

        If the changed keys fit within the broadcast threshold, only their rows are shuffled.
        """
        live = self._live_folders()
        if len(live) < 2:
            return self._read(live)
        base_df = self._read(live[:1])
        changes_df = self._read(live[1:])
        if changes_df.count() * _KEY_HASH_BYTES > get_broadcast_threshold(self.spark):
            return self.merge(base_df.union(changes_df))
        key_hash = F.xxhash64(*self.keys)
        changed_keys_df = F.broadcast(changes_df.select(key_hash.alias("_changed")))
        matched_df, unmatched_df = (
            base_df.join(changed_keys_df, key_hash == F.col("_changed"), how)
            for how in ("semi", "anti")
        )
        return unmatched_df.unionByName(self.merge(matched_df.union(changes_df)))

    def _reduce(self, df: DataFrame) -> DataFrame:
        return self.merge(df)


def create_running_sum_table(
    spark: SparkSession,
    path: str,
    keys: Mapping[str, str],
    sum_columns: Mapping[str, str],
) -> KeyedTable:
    """Create a keyed table of running sums. ``keys`` and ``sum_columns`` map names to types."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in sum_columns))

    return KeyedTable(
        spark, path, to_ddl({**keys, **sum_columns}), list(keys), sum_by_key
    )
