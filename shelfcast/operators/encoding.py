"""Categorical encoding. Levels are always ordered by code point, never by frequency."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.codes import nested_literal, map_codes
from shelfcast.operators.lookup import Lookup
from shelfcast.operators.ranks import with_position

# Each level adds an indicator to every row, so the job fails if cardinality exceeds this limit.
MAX_INDICATORS_CONF = "spark.shelfcast.maxIndicators"
DEFAULT_MAX_INDICATORS = 10_000


def label_encode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_encoded``: the value's zero-based index in the column's sorted levels.

    Null gets the code after the last level. There is no cardinality limit.
    """
    levels = Lookup.aggregate(_unpivot_levels(df, columns), ["column", "level"])
    indexed_df = with_position(levels.table, levels.keys, "position")
    offsets = dict(indexed_df.groupBy("column").agg(F.min("position")).collect())
    code = F.col("position") - map_codes(F.col("column"), offsets, "bigint")
    codes_df = indexed_df.withColumn("_code", code).drop("position")
    return attach_codes(df, replace(levels, table=codes_df), columns)


def attach_codes(df: DataFrame, levels: Lookup, columns: Sequence[str]) -> DataFrame:
    """Add ``<column>_encoded`` from a lookup table of ``column``, ``level`` and ``_code``.

    Null gets the code after the last level. Unseen levels are encoded as null.
    """
    for name in columns:
        codes = levels.part(name, other_key=name)
        code = (
            F.when(F.isnull(name), codes.key_count())
            .otherwise(F.col("_code"))
            .cast("int")
        )
        df = codes.attach(df).withColumn(f"{name}_encoded", code).drop("_code")
    return df


@dataclass(frozen=True)
class OneHot:
    """One-hot encoder over each column's sorted ``levels``, dropping the first level.

    The first level, nulls and unseen levels are all encoded as all zeros.
    """

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Collect the distinct levels of all columns in one pass."""
        return cls.of_levels(_unpivot_levels(df, columns).distinct(), columns)

    @classmethod
    def of_levels(cls, levels_df: DataFrame, columns: Sequence[str]) -> "OneHot":
        """Build an encoder from distinct ``column`` and ``level`` pairs.

        Raises ``ValueError`` rather than truncating if there are too many levels.
        """
        limit = int(
            levels_df.sparkSession.conf.get(
                MAX_INDICATORS_CONF, str(DEFAULT_MAX_INDICATORS)
            )
        )
        rows = levels_df.where(F.col("column").isin(*columns)).take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"too many levels for indicators; {MAX_INDICATORS_CONF} is {limit}"
            )
        return cls(
            {
                name: sorted(r.level for r in rows if r.column == name)
                for name in columns
            }
        )

    @property
    def names(self) -> list[str]:
        """The name of each indicator, in order."""
        return [
            f"{name}_{level}"
            for name, levels in self.levels.items()
            for level in levels[1:]
        ]

    def places(self) -> Column:
        """Return the global index of each column's active indicator, or null if it has none.

        This sparse representation is cheap to store and shuffle.
        """
        indices, offset = [], 0
        for name, levels in self.levels.items():
            codes = {level: index for index, level in enumerate(levels[1:], offset)}
            indices.append(map_codes(F.col(name), codes))
            offset += len(codes)
        return F.array(*indices)

    def indicators(self, indices_col: str, dtype: str = "int") -> Column:
        """Expand a column of sparse indices from ``places`` into the dense indicator array."""
        # Slicing a [zeros, 1, zeros] array keeps the generated code short for any number of levels.
        slices, offset = [], 0
        for i, levels in enumerate(self.levels.values()):
            width = len(levels[1:])
            zeros = f"array_repeat({dtype}(0), {width})"
            start = f"coalesce({offset + width + 1} - get({indices_col}, {i}), 1)"
            slices.append(
                f"slice({zeros} || array({dtype}(1)) || {zeros}, {start}, {width})"
            )
            offset += width
        return F.expr(f"concat({', '.join(slices)})")

    def active_names(self, indices_col: str) -> Column:
        """Return the names of the indicators set to 1, in order."""
        names = nested_literal(self.names, "array<string>")
        return F.transform(F.array_compact(indices_col), lambda index: names[index])


def _unpivot_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.unpivot([], list(columns), "column", "level").dropna()
