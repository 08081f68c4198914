"""Connected components of adjacent municipalities."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode

from ballotgrid.operators.condense import reduce_to_matrices


def label_regions(
    municipalities: DataFrame, borders: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `region_code`, the lowest municipality code in each connected component within a group.

    `borders` maps each `municipality` to the `arc`s of its boundary, and municipalities that share an arc
    are adjacent. Each gets one edge to the lowest code on the arc, rather than an edge to every neighbour.
    Tasks reduce their edges to a spanning forest before the forests are merged, so paths of any length
    need only one shuffle and no task holds more than one edge per municipality on the map.
    """
    min_code_on_arc = F.min("municipality").over(Window.partitionBy(*group_cols, "arc"))
    links = municipalities.join(borders, "municipality").withColumn(
        "vector", array("municipality", min_code_on_arc)
    )
    roots = (
        reduce_to_matrices(
            links.where("vector[0] <> vector[1]"), group_cols, link_to_roots
        )
        .select(*group_cols, explode("matrix").alias("link"))
        .selectExpr(*group_cols, "link[0] AS municipality", "link[1] AS region_code")
    )
    labelled = municipalities.join(roots, [*group_cols, "municipality"], "left")
    return labelled.withColumn("region_code", coalesce("region_code", "municipality"))


def link_to_roots(links: np.ndarray) -> np.ndarray:
    """Pair each node in `links` with the lowest node in its component (union-find with path halving)."""
    parent = {node: node for node in links.flat}

    def find_root(node: str) -> str:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for link in links:
        min_root, max_root = sorted(map(find_root, link))
        parent[max_root] = min_root
    return np.array([(node, find_root(node)) for node in parent], dtype=object)
