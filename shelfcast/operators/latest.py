"""Deduplicate rows, keeping the latest record per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.runtime.scratch import quoted


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the last row per key when sorted by ``order_by`` with nulls first.

    Columns named in ``aggregates`` are aggregated over all of the key's rows instead. Uses an
    aggregation rather than a window so that skewed keys are reduced before the shuffle.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*keys, *aggregates)
    ]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    deduped_df = df.groupBy(*keys).agg(latest, *agg_exprs)
    return deduped_df.select(*keys, "_latest.*", *aggregates).select(
        *map(quoted, df.columns)
    )
