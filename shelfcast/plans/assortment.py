"""Recommending to each outlet the items that it does not stock yet and should sell best.

Outlets with equal attributes get equal forecasts, so items are scored once per *profile* of
attributes, and outlets pick from their profile's shortlist. Only an outlet that already stocks
most of its shortlist is searched on its own, against all items.

Pairs of an item and an outlet are made, scored and cut down to the best within one task. They are
never shuffled, spilled or stored.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.codes import nested_literal, id_prefix
from shelfcast.models.base import PREDICTION, RegressionModel
from shelfcast.models.ensembles import EnsembleModel
from shelfcast.models.linear import LinearModel
from shelfcast.operators.latest import latest_per_key
from shelfcast.operators.lookup import Lookup, materialize_for_join
from shelfcast.operators.ranks import with_position
from shelfcast.plans.features import CleanedInputs
from shelfcast.plans.scoring import SalesModel
from shelfcast.runtime.scratch import ensure_min_partitions, stored
from shelfcast.runtime.session import ship_package
from shelfcast.schema import (
    ATTRIBUTE_SCHEMA,
    PAIR_KEY,
    ROW_ID,
    SALES,
    SOURCE,
    TEST,
    TRAIN,
)

ITEM, OUTLET = PAIR_KEY
SHORTLIST_FACTOR = 10
PROFILES_PER_PASS = 1024

# A task cuts its scored pairs down to the best whenever it has gathered so many more.
_HELD_PAIRS = 200_000

# Predictions closer than this share of their size may change places by rounding.
_ROUNDING_TOLERANCE = 1e-9

_ITEM_COLUMNS = [name for name in ATTRIBUTE_SCHEMA if name.startswith("item_")]
_OUTLET_COLUMNS = [name for name in ATTRIBUTE_SCHEMA if name.startswith("outlet_")]
_OUTLET_PROFILE_COLUMNS = [
    *(name for name in _OUTLET_COLUMNS if name != OUTLET),
    "price_limit",
]


def recommend_assortment(
    model: SalesModel, cleaned: CleanedInputs, count: int = 10
) -> DataFrame:
    """Each outlet's ``count`` best new items, by ``item_rank``, with their expected sales.

    Items and outlets are described by their last cleaned row. An item is new to an outlet if no
    input row, valid or not, has both. It may cost at most what the dearest training row of that
    outlet type costs, since the model knows nothing of higher prices. Ties go to the lowest item.
    """
    rows = stored(cleaned.table.withColumn("is_test", F.col(SOURCE) == TEST), "cleaned")

    def latest(key: str, columns: list[str]) -> DataFrame:
        own = rows.dropna(subset=key).select(*columns, "is_test", ROW_ID)
        return latest_per_key(own, [key], ["is_test", ROW_ID]).select(*columns)

    dearest = F.max("item_mrp").alias("price_limit")
    limits = Lookup.aggregate(
        rows.where(F.col(SOURCE) == TRAIN), ["outlet_type"], dearest
    )
    outlets = limits.attach(latest(OUTLET, _OUTLET_COLUMNS)).dropna(
        subset="price_limit"
    )
    outlets = stored(
        outlets.select(OUTLET, F.struct(*_OUTLET_PROFILE_COLUMNS).alias("profile")),
        "outlets",
    )
    items = model.preparation.with_item_means(
        stored(latest(ITEM, _ITEM_COLUMNS), "items")
    )
    search = _Search(model, stored(items, "described-items"))
    stocked = cleaned.validation.rows.select(*PAIR_KEY).dropna()

    shortlist = SHORTLIST_FACTOR * count
    profiles = outlets.groupBy("profile").agg(F.min(OUTLET).alias(OUTLET))
    lists = search.narrowed(outlets, shortlist).best(profiles, shortlist)
    lists = lists.join(profiles, OUTLET).drop(OUTLET)
    offers = outlets.join(lists, "profile").drop("profile")
    picks = stored(
        _rank_top_items(offers.join(stocked, list(PAIR_KEY), "anti"), count), "picks"
    )

    cut_short = offers.where(F.col("item_rank") == shortlist).select(OUTLET)
    unserved = cut_short.join(picks.where(F.col("item_rank") == count), OUTLET, "anti")
    unserved = stored(outlets.join(unserved, OUTLET), "unserved")
    excluded = stored(stocked.join(unserved, OUTLET, "semi").distinct(), "stocked")
    found = picks.join(unserved, OUTLET, "anti").unionByName(
        search.best(unserved, count, excluded)
    )
    return found.select(OUTLET, "item_rank", ITEM, SALES)


@dataclass(frozen=True)
class _Search:
    model: SalesModel
    items: DataFrame

    def best(
        self, outlets: DataFrame, count: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Score all items for some outlets, a block of outlets per pass, and keep the best."""
        found = [
            _top_k_per_partition(scored.select(*PAIR_KEY, SALES), OUTLET, SALES, count)
            for scored in self._forecasts(outlets, excluded)
        ]
        return stored(
            _rank_top_items(reduce(DataFrame.union, found), count), "best-items"
        )

    def narrowed(self, outlets: DataFrame, count: int) -> "_Search":
        """The search without the items that cannot be among the ``count`` best of any outlet.

        An item's features depend on the outlet only through its type, and through its age times the
        item's category. So a linear model ranks the items of a category alike at all outlets of a
        type, and one stand-in per type shows who leads. Sales that are floored at 0 tie, which the
        lowest items win; those stay too. With any other model, all items stay.
        """
        if not _is_linear(self.model.regressor):
            return self
        year = F.min("profile.outlet_establishment_year").alias(
            "outlet_establishment_year"
        )
        types = outlets.groupBy("profile.outlet_type", "profile.price_limit")
        unknown = dict.fromkeys(
            ["outlet_size", "outlet_location_type"], F.lit(None).cast("string")
        )
        types = types.agg(F.min(OUTLET).alias(OUTLET), year).withColumns(unknown)
        field = F.concat(id_prefix(F.col(ITEM)), OUTLET).alias("field")
        stand_ins = types.select(
            OUTLET, F.struct(*_OUTLET_PROFILE_COLUMNS).alias("profile")
        )
        found = [
            _top_k_per_partition(
                scored.select(field, ITEM, PREDICTION),
                "field",
                PREDICTION,
                count,
                loose=True,
            )
            for scored in self._forecasts(stand_ins)
        ]
        rivals = Window.partitionBy("field")
        last = F.nth_value(PREDICTION, count).over(rivals.orderBy(F.desc(PREDICTION)))
        leads = F.coalesce(
            F.col(PREDICTION) >= last - _ROUNDING_TOLERANCE * (1 + F.abs(last)),
            F.lit(True),
        )
        stays = leads | (F.row_number().over(rivals.orderBy(ITEM)) <= count)
        kept = (
            reduce(DataFrame.union, found)
            .withColumn("stays", stays)
            .where("stays")
            .select(ITEM)
        )
        items = self.items.join(materialize_for_join(kept, "contenders"), ITEM, "semi")
        return replace(self, items=stored(items, "contending-items"))

    def _forecasts(
        self, outlets: DataFrame, excluded: DataFrame | None = None
    ) -> Iterator[DataFrame]:
        """For each block of outlets, the forecast of every item that they may be offered."""
        outlets = stored(with_position(outlets, [OUTLET], "place"), "searched")
        for first in range(0, max(outlets.count(), 1), PROFILES_PER_PASS):
            block = outlets.where(
                F.col("place").between(first, first + PROFILES_PER_PASS - 1)
            )
            items = self.items
            allowed = F.expr("item_mrp <= price_limit")
            if excluded is not None:
                own = excluded.join(F.broadcast(block), OUTLET, "semi").groupBy(ITEM)
                items = items.join(
                    own.agg(F.collect_list(OUTLET).alias("stockists")), ITEM, "left"
                )
                items = stored(items, "stocked-items")
                allowed &= ~F.array_contains("stockists", F.col(OUTLET)).eqNullSafe(
                    True
                )
            profiles = F.inline(_to_array_literal(block.select(OUTLET, "profile.*")))
            pairs = ensure_min_partitions(items).select("*", profiles).where(allowed)
            yield self.model.forecast(pairs.drop("stockists"))


def _is_linear(model: RegressionModel) -> bool:
    if isinstance(model, EnsembleModel):
        return all(map(_is_linear, model.members.values()))
    return isinstance(model, LinearModel)


def _top_k_per_partition(
    pairs: DataFrame, key: str, score: str, count: int, loose: bool = False
) -> DataFrame:
    """Each task's ``count`` best scored pairs per ``key``; a window would sort all pairs on disk.

    ``loose`` also keeps those that miss only by rounding, and the ``count`` lowest items.
    """
    ship_package(pairs.sparkSession)
    cut = partial(_filter_top_k, key, score, count, loose)

    def keep_leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, room = [], _HELD_PAIRS
        for batch in batches:
            held.append(batch)
            room -= len(batch)
            if room <= 0:
                held = cut(held)
                room = max(_HELD_PAIRS, sum(map(len, held)))
        if held:
            yield from cut(held)

    return pairs.mapInArrow(keep_leading, pairs.schema)


def _filter_top_k(
    key: str, score: str, count: int, loose: bool, batches: list[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    pairs = pa.concat_batches(batches).drop_null().sort_by(ITEM)
    groups = pairs[key].dictionary_encode().indices.to_numpy()
    scores = pairs[score].to_numpy()
    order = np.argsort(groups, kind="stable")
    kept = np.zeros(len(pairs), bool)
    for rows in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
        best = rows[np.argsort(-scores[rows], kind="stable")[:count]]
        kept[best] = True
        if loose and len(rows) > count:
            last = scores[best[-1]]
            kept[rows[scores[rows] >= last - _ROUNDING_TOLERANCE * (1 + abs(last))]] = (
                True
            )
            kept[rows[:count]] = True
    return [pairs.filter(kept)]


def _rank_top_items(offers: DataFrame, count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(OUTLET).orderBy(F.desc(SALES), ITEM))
    return offers.withColumn("item_rank", rank).where(F.col("item_rank") <= count)


def _to_array_literal(block: DataFrame) -> Column:
    rows = [row.asDict() for row in block.collect()]
    return nested_literal(rows, f"array<{block.schema.simpleString()}>")
