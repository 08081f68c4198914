"""Distributed connected components, computed by alternating local contraction and pointer jumping."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from ballotgrid.llm.batches import rebatch_by_group
from ballotgrid.llm.frames import join_salted, stage
from ballotgrid.workspace import frees_scratch

BLOCK_EDGES = 500_000
_EDGE_SCHEMA = "node bigint, parent bigint"


@frees_scratch
def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component`, the smallest node ID it is connected to.

    The smallest node of each component is omitted. Self-loops and duplicate edges are allowed; nulls are not.
    """
    oriented_edges = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("parent")
    )
    # Contract before the first shuffle to limit skew: a high-degree node keeps one edge per batch.
    forest = _contract_edges(
        oriented_edges.mapInArrow(
            lambda batches: map(_contract_batch, batches), _EDGE_SCHEMA
        )
    )
    while not _is_star_forest(forest):
        grandparents = (
            forest.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = join_salted(
            forest, grandparents, "parent", spread_by="node", how="left"
        )
        forest = _contract_edges(
            joined.select("node", coalesce("grandparent", "parent").alias("parent"))
        )
    return forest.toDF("node", "component")


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract edges in batches grouped by `node`, which merges all parents of each node."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_contract_batch, rebatch_by_group(batches, "node", BLOCK_EDGES))

    return stage(
        edges.repartition("node")
        .sortWithinPartitions("node")
        .mapInArrow(contract_partition, _EDGE_SCHEMA)
    )


def _is_star_forest(forest: DataFrame) -> bool:
    """Check that every node has at most one parent and every parent is a root."""
    endpoints = forest.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    node_stats = endpoints.groupBy("node").agg(
        F.sum("parents").alias("parents"), F.max("children").alias("children")
    )
    return node_stats.where("parents + children > 1").isEmpty()


def _contract_batch(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Return an edge from each non-root node to the smallest node it is connected to within the batch."""
    nodes, endpoints = np.unique(
        np.concatenate([column.to_numpy() for column in edges.columns]),
        return_inverse=True,
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots][has_parent]}
    )
