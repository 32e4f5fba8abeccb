"""Join per-group statistics back to their rows, handling high cardinality and data skew.

A window would send each group to a single task. Instead, groups are aggregated first, with partial
aggregation before the shuffle, and the result's size is measured. Small results are broadcast.
Large ones use a salted shuffle join that spreads skewed and null keys across many tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfcast.functions.codes import nested_literal
from shelfcast.runtime.scratch import materialize, quoted, stored

GROUP_ROWS = "_group_rows"

BROADCAST_BYTES_CONF = "spark.shelfcast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Skewed keys are split into salt buckets of 1 / SHARES of all rows, capped at MAX_ROWS_PER_SALT.
SHARES = 10_000
MAX_ROWS_PER_SALT = 2_000_000

_HEAVY_KEY_BYTES = 16

# Up to this many keys, a linear scan of a map literal in the plan is faster than a broadcast join.
_FEW_KEYS = 100


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)))


def materialize_for_join(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize one side of a join, with a broadcast hint if its size is within the threshold."""
    table = stored(df, purpose)
    size_bytes = table.agg(_total_bytes(table)).first()[0] or 0
    return (
        F.broadcast(table)
        if size_bytes <= get_broadcast_threshold(df.sparkSession)
        else table
    )


def rows_per_salt(total_rows: int) -> int:
    """Return the target maximum number of rows that one join key sends to a single task."""
    return min(total_rows // SHARES + 1, MAX_ROWS_PER_SALT)


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key and the key's frequency in ``GROUP_ROWS``."""

    table: DataFrame
    keys: tuple[str, ...]
    size_bytes: int
    total_rows: int
    few_rows: Sequence[dict] | None = None

    @classmethod
    def of(cls, stats_df: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a table of statistics and measure its size."""
        table = materialize(stats_df)
        size_bytes, total_rows = table.agg(
            _total_bytes(table), F.sum(GROUP_ROWS)
        ).first()
        return cls(table, tuple(keys), size_bytes or 0, total_rows or 0)

    @classmethod
    def of_summary(
        cls, stats_df: DataFrame, keys: Sequence[str] | None = None
    ) -> "Lookup":
        """Like ``of``, for cheap-to-compute statistics. The key defaults to the first column.

        Results with few rows and only string keys are collected instead of materialized.
        """
        keys, schema = tuple(keys or stats_df.columns[:1]), stats_df.schema
        if all(isinstance(schema[key].dataType, StringType) for key in keys):
            head = stats_df.limit(_FEW_KEYS + 1).toArrow()
            if len(head) <= _FEW_KEYS:
                rows = head.to_pylist(maps_as_pydicts="strict")
                table = stats_df.sparkSession.createDataFrame(head, schema)
                return cls(
                    table, keys, head.nbytes, sum(row[GROUP_ROWS] for row in rows), rows
                )
        return cls.of(stats_df, keys)

    @classmethod
    def aggregate(
        cls, df: DataFrame, keys: Sequence[str], *agg_exprs: Column
    ) -> "Lookup":
        """Aggregate ``df`` per key, excluding rows with a null key."""
        groups = df.dropna(subset=list(keys)).groupBy(*keys)
        return cls.of(groups.agg(F.count("*").alias(GROUP_ROWS), *agg_exprs), keys)

    @property
    def is_small(self) -> bool:
        """Whether the measured size is within the broadcast threshold."""
        return self.size_bytes <= get_broadcast_threshold(self.table.sparkSession)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the statistics to ``df``. Unmatched rows get nulls."""
        lookup_df = self.table.drop(GROUP_ROWS)
        if self.is_small and self.few_rows is not None:
            return self._attach_constant(df, lookup_df.drop(*self.keys).schema)
        if self.is_small:
            return df.join(F.broadcast(lookup_df), list(self.keys), "left")
        return self._join_salted(df, lookup_df)

    def for_rows(self, df: DataFrame) -> "Lookup":
        """Adapt the lookup to a DataFrame other than the one it was computed from.

        A large lookup is filtered to the keys in ``df`` and takes their counts, since the skew may
        differ. For a small batch, this scans the lookup table once without shuffling it.
        """
        if self.is_small:
            return self
        keys = list(self.keys)
        lookup_df = self.table.drop(GROUP_ROWS)
        key_counts = Lookup.aggregate(df, keys)
        if key_counts.is_small:
            lookup_df = lookup_df.join(F.broadcast(key_counts.table), keys, "left_semi")
        return Lookup.of(
            key_counts.table.join(lookup_df.hint("merge"), keys, "left"), keys
        )

    def part(self, key_value: str, other_key: str) -> "Lookup":
        """Filter a two-key lookup on its first key and rename the second to ``other_key``."""
        first_col, second_col = self.keys
        table = self.table.where(F.col(first_col) == key_value).drop(first_col)
        local_rows = self.few_rows and [
            row | {other_key: row[second_col]}
            for row in self.few_rows
            if row[first_col] == key_value
        ]
        renamed_df = table.withColumnRenamed(second_col, other_key)
        return replace(self, table=renamed_df, keys=(other_key,), few_rows=local_rows)

    def key_count(self) -> int:
        """Return the number of keys."""
        return self.table.count() if self.few_rows is None else len(self.few_rows)

    def _attach_constant(self, df: DataFrame, value_schema: StructType) -> DataFrame:
        nested_map, dtype = {}, value_schema
        for row in self.few_rows:
            entry = reduce(
                lambda acc, key: acc.setdefault(row[key], {}), self.keys, nested_map
            )
            entry.update({name: row[name] for name in value_schema.names})
        for _ in self.keys:
            dtype = MapType(StringType(), dtype)
        matched = reduce(F.try_element_at, self.keys, nested_literal(nested_map, dtype))
        return df.withColumn("_found", matched).select("*", "_found.*").drop("_found")

    def _join_salted(self, df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        bucket_size = rows_per_salt(self.total_rows)
        key_hash = F.xxhash64(*self.keys)
        skewed_keys_df = (
            self.table.where(F.col(GROUP_ROWS) > bucket_size)
            .groupBy(key_hash.alias("_key_hash"))
            .agg(F.ceil(F.max(GROUP_ROWS) / bucket_size).cast("int").alias("_copies"))
        )
        if self.total_rows // bucket_size * _HEAVY_KEY_BYTES <= DEFAULT_BROADCAST_BYTES:
            skewed_keys_df = F.broadcast(skewed_keys_df)

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            return side_df.join(skewed_keys_df, key_hash == F.col("_key_hash"), "left")

        salt_count = F.coalesce("_copies", F.lit(1))
        has_null_key = reduce(or_, map(F.isnull, self.keys))
        partition_id = F.spark_partition_id()
        salt = F.when(has_null_key, partition_id).otherwise(partition_id % salt_count)
        all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
        salted_df = with_salt_count(df).withColumn("_salt", salt)
        replicated_df = with_salt_count(lookup_df).withColumn("_salt", all_salts)
        left, right = (
            side.drop("_key_hash", "_copies") for side in (salted_df, replicated_df)
        )
        return left.join(right.hint("merge"), [*self.keys, "_salt"], "left").drop(
            "_salt"
        )


def _total_bytes(df: DataFrame) -> Column:
    return F.sum(
        F.expr(" + ".join(_bytes_sql(quoted(f.name), f.dataType) for f in df.schema))
    )


def _bytes_sql(expr: str, dtype: DataType, depth: int = 0) -> str:
    """Build a SQL expression that estimates a value's size in bytes within a row."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"(16L + coalesce(octet_length({expr}), 0))"
    if isinstance(dtype, StructType):
        return " + ".join(
            _bytes_sql(f"{expr}.`{f.name}`", f.dataType, depth) for f in dtype
        )
    if isinstance(dtype, MapType):
        entry_type = (
            StructType().add("key", dtype.keyType).add("value", dtype.valueType)
        )
        return _bytes_sql(f"map_entries({expr})", ArrayType(entry_type), depth)
    if isinstance(dtype, ArrayType):
        element_sql = _bytes_sql(f"e{depth}", dtype.elementType, depth + 1)
        return (
            f"coalesce(aggregate({expr}, 24L, (n, e{depth}) -> n + {element_sql}), 8L)"
        )
    return "8L"
