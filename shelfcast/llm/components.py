"""Distributed connected components, computed without collecting the graph to the driver."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import Batches, map_batches
from shelfcast.llm.parcels import rebatch_records
from shelfcast.runtime.scratch import stored

EDGES_PER_TASK = 1_000_000
EDGE_SCHEMA = "node long, parent long"


def contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Contract a 2 x N edge array so each non-root node points to its component's minimum node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    children = np.flatnonzero(parent != np.arange(len(nodes)))
    return np.stack([nodes[children], nodes[parent[children]]])


def edges_to_batch(edges: np.ndarray) -> pa.RecordBatch:
    """Convert a 2 x N edge array to a record batch matching ``EDGE_SCHEMA``."""
    return pa.record_batch({"node": edges[0], "parent": edges[1]})


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each non-root ``node`` with the minimum node of its component as ``parent``.

    In each iteration, tasks contract their local edges into stars. Each node then picks its minimum
    parent and repoints itself and its other parents to it, or to its parent if it has one (pointer
    jumping). At convergence, every component is a single star. High-degree nodes never collect
    their neighbours: the neighbours look them up in a join that Spark can split to handle skew.
    """

    def contract_partition(batches: Batches) -> Batches:
        arrays = (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )
        return (
            edges_to_batch(contract_to_stars(local_edges))
            for local_edges in rebatch_records(arrays, links_per_task)
        )

    edges = stored(edges.select("node", "parent"), "links")
    num_edges = edges.count()
    while True:
        coalesced = edges.select("node", "parent").coalesce(
            max(1, math.ceil(num_edges / links_per_task))
        )
        edges = stored(map_batches(coalesced, contract_partition, EDGE_SCHEMA), "stars")
        min_parents = stored(
            edges.groupBy("node").agg(F.min("parent").alias("least")), "least"
        )
        grandparents = min_parents.select(
            F.col("node").alias("least"), F.col("least").alias("above")
        )
        is_extra_parent = F.col("parent") != F.col("least")
        updated_edges = (
            edges.join(min_parents, "node")
            .join(grandparents, "least", "left")
            .select(
                F.when(is_extra_parent, F.col("parent"))
                .otherwise(F.col("node"))
                .alias("node"),
                F.coalesce("above", "least").alias("parent"),
                (is_extra_parent | F.col("above").isNotNull()).alias("moved"),
            )
        )
        edges = stored(updated_edges, "links")
        num_edges, changed = edges.agg(F.count("*"), F.bool_or("moved")).first()
        if not changed:
            return edges.drop("moved")
