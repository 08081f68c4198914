"""Near-duplicate clustering with MinHash LSH and star-shaped candidate graphs.

Identical texts collapse into one node. Each node falls into one bucket per signature band, and its full
shingle set is compared only with each bucket's centre, so the edge count is linear in the bucket size.
This resolves every bucket whose non-centre members end up in one component. In the remaining buckets,
members that provably cannot link to another component are pruned. The rest are distributed to tasks in
bounded blocks, where each member outside the largest component acts as a centre in turn. The resulting
components match an all-pairs comparison within each bucket, but only the initial star edges are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from ballotgrid.llm.batches import (
    counts_to_offsets,
    to_list_array,
    rebatch_by_text_size,
    with_columns,
)
from ballotgrid.llm.components import connected_components
from ballotgrid.llm.expressions import fingerprint, text_or_empty
from ballotgrid.llm.frames import (
    PassthroughColumns,
    disable_broadcast,
    join_salted,
    stage,
)
from ballotgrid.llm.minhash import compute_lsh_buckets, shingle_sets, compute_signatures
from ballotgrid.workspace import frees_scratch

# Approximate number of shingles per block of bucket members. A task compares two blocks at a time.
BLOCK_SHINGLES = 500_000


@frees_scratch
def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    bands: int = 32,
    band_rows: int = 6,
) -> DataFrame:
    """Return `doc_id`, the text's `digest`, `n_shingles`, `component_id` and `kept` for each input row.

    Two documents are linked if their sets of `shingle_words`-word shingles, ignoring ASCII case, have a
    Jaccard similarity of at least `min_percent`. `component_id` is the smallest id in the connected
    component, and that document is marked `kept`. With the default bands, the LSH false negative rate is
    1 in 17,000 for pairs at exactly 80% similarity and 1 in 3.7 million at 85%.

    Null, empty and blank texts, and rows with a null id, are never linked and always kept. Long texts are
    not truncated. Duplicate rows get identical results; different texts with the same smallest id are
    treated as one node. Other columns are ignored. Empty input produces empty output.
    """
    texts = docs.select(
        col("doc_id").cast("long"),
        fingerprint(text_or_empty()).alias("digest"),
        text_or_empty().alias("text"),
    )
    signatures = stage(_compute_lsh_signatures(texts, shingle_words, bands, band_rows))
    is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
    nodes = (
        signatures.where(is_linkable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("count"),
            first("n_shingles").alias("size"),
            first("buckets").alias("buckets"),
        )
    )
    nodes = stage(nodes)

    members = _get_bucket_members(nodes)
    candidates = nodes.join(members.select("node").distinct(), "node").select(
        col("node").alias("doc_id"), "digest"
    )
    node_shingles = stage(
        _compute_shingle_sets(
            texts.join(disable_broadcast(candidates), ["doc_id", "digest"]),
            shingle_words,
        )
    )
    components = _cluster_candidates(members, node_shingles, min_percent)

    labels = _with_component(nodes, components).select("digest", "component")
    labelled = join_salted(
        signatures.drop("buckets"), labels, "digest", "doc_id", "left", counts=nodes
    )
    component = when(is_linkable, col("component")).otherwise(col("doc_id"))
    is_kept = component.eqNullSafe(col("doc_id"))
    return labelled.select(
        "doc_id",
        "digest",
        "n_shingles",
        component.alias("component_id"),
        is_kept.alias("kept"),
    )


@frees_scratch
def drop_near_duplicates(docs: DataFrame, **settings: int) -> DataFrame:
    """Return the rows that `group_near_duplicates` keeps, with all columns, deduplicated by id and text."""
    groups = group_near_duplicates(docs, **settings).groupBy(
        fingerprint("doc_id", "digest").alias("document")
    )
    doc_stats = groups.agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
    duplicates = stage(doc_stats.where("NOT kept OR rows > 1").drop("rows"))

    passthrough = PassthroughColumns(docs, "doc_id", "text")
    keyed = passthrough.rows.withColumn(
        "document",
        fingerprint(col("doc_id").cast("long"), fingerprint(text_or_empty())),
    )
    result = keyed.join(disable_broadcast(duplicates), "document", "left_anti")
    if not (repeated_keys := duplicates.where("kept")).isEmpty():
        repeated_rows = keyed.join(
            disable_broadcast(repeated_keys), "document", "left_semi"
        )
        result = result.unionByName(repeated_rows.dropDuplicates(["document"]))
    return passthrough.restore(result)


def _compute_lsh_signatures(
    texts: DataFrame, shingle_words: int, bands: int, band_rows: int
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            buckets = compute_lsh_buckets(
                compute_signatures(shingles, offsets, bands * band_rows), bands
            )
            bucket_lists = to_list_array(
                counts_to_offsets(np.full(len(batch), bands)),
                buckets.ravel().view(np.int64),
            )
            yield with_columns(
                batch.drop_columns("text"),
                n_shingles=np.diff(offsets),
                buckets=bucket_lists,
            )

    return texts.mapInArrow(
        hash_batches,
        "doc_id bigint, digest binary, n_shingles bigint, buckets array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "node": batch["doc_id"],
                    "shingles": to_list_array(offsets, shingles.view(np.int64)),
                }
            )

    return texts.distinct().mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node`, `size` and `centre` for the members of buckets with more than one node.

    The centre is the member with the most neighbours across all its buckets, which favours an original
    over its edited copies.
    """
    members = nodes.select(explode("buckets").alias("bucket"), "node", "size")
    shared_buckets = stage(members.groupBy("bucket").count().where(col("count") > 1))
    members = join_salted(
        members, shared_buckets, "bucket", spread_by="node", counts=shared_buckets
    )
    members = stage(
        members.withColumn(
            "neighbours", F.sum("count").over(Window.partitionBy("node"))
        ).drop("count")
    )
    centres = members.groupBy("bucket").agg(
        expr("min(struct(-neighbours, node)).node AS centre")
    )
    return stage(
        join_salted(
            members.drop("neighbours"),
            centres,
            "bucket",
            spread_by="node",
            counts=shared_buckets,
        )
    )


def _cluster_candidates(
    members: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return the connected components formed by all similar pairs that share a bucket."""
    star_edges = members.where("node != centre")
    components = connected_components(
        _verify_candidate_edges(star_edges, node_shingles, min_percent)
    )
    unresolved = stage(
        _get_unresolved_members(
            _with_component(star_edges.drop("centre"), components),
            smallest=F.min("size"),
        )
    )
    if unresolved.isEmpty():
        return components
    candidates = unresolved.join(
        _count_cross_component_shingles(unresolved, node_shingles), "node"
    ).where(_can_reach_threshold(min_percent))
    new_edges = stage(_find_remaining_edges(candidates, node_shingles, min_percent))
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges))
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.drop("component").join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _get_unresolved_members(members: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the members of buckets that span multiple components, with the given per-bucket aggregates."""
    members = stage(members)
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    buckets = members.groupBy("bucket").agg(
        spans_components, *(value.alias(name) for name, value in aggregates.items())
    )
    return join_salted(
        members, buckets.where("mixed").drop("mixed"), "bucket", spread_by="node"
    )


def _count_cross_component_shingles(
    members: DataFrame, node_shingles: DataFrame
) -> DataFrame:
    """Count each member's shingles that also occur in a member of another component. Omit members with none."""
    member_sets = node_shingles.join(
        disable_broadcast(members.select("node", "component").distinct()), "node"
    )
    shingles = stage(member_sets).select(
        "node", "component", explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("mixed"),
        count("*").alias("count"),
    )
    shared_shingles = stage(shingle_stats.where("mixed").drop("mixed"))
    matches = join_salted(
        shingles.drop("component"),
        shared_shingles,
        "shingle",
        "node",
        "left_semi",
        counts=shared_shingles,
    )
    return matches.groupBy("node").agg(count("*").alias("foreign"))


def _can_reach_threshold(min_percent: int) -> Column:
    """Check a member's similarity upper bound, assuming one partner shares all its cross-component shingles."""
    max_overlap = col("foreign")
    return _meets_jaccard_threshold(
        max_overlap, col("size") + greatest("smallest", max_overlap), min_percent
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, min_percent: int
) -> Column:
    return (100 + min_percent) * overlap.cast("long") >= min_percent * size_sum.cast(
        "long"
    )


def _verify_candidate_edges(
    star_edges: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return the (`centre`, `node`) edges whose exact Jaccard similarity meets the threshold."""
    edges = stage(star_edges.select("centre", "node").distinct())
    centre_shingles = node_shingles.toDF("centre", "centre_shingles")
    edges_with_shingles = edges.join(disable_broadcast(node_shingles), "node")
    pairs = join_salted(
        edges_with_shingles,
        centre_shingles,
        "centre",
        spread_by="node",
        counts=edges.groupBy("centre").count(),
    )
    overlap = size(array_intersect("shingles", "centre_shingles"))
    is_similar = _meets_jaccard_threshold(
        overlap, size("shingles") + size("centre_shingles"), min_percent
    )
    return pairs.where(is_similar).select("centre", "node")


def _find_remaining_edges(
    members: DataFrame, node_shingles: DataFrame, min_percent: int
) -> DataFrame:
    """Return enough (`centre`, `node`) edges to merge all components with similar members in the same bucket.

    Each bucket's largest component (inner blocks) and its other members (outer blocks) are partitioned
    separately. Every pair of blocks forms a tile that is processed in one task, unless both are inner blocks.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy().copy()
        shingles = tile["shingles"].combine_chunks()
        sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        unique_shingles, shingle_ids = np.unique(
            shingles.flatten(), return_inverse=True
        )
        offsets, edges = counts_to_offsets(sizes), []
        for centre in np.flatnonzero(tile["outsider"]):
            in_centre = np.zeros(len(unique_shingles), bool)
            in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
            overlap = np.add.reduceat(
                in_centre[shingle_ids], offsets[:-1], dtype=np.int64
            )
            is_similar = (100 + min_percent) * overlap >= min_percent * (
                sizes + sizes[centre]
            )
            matches = np.flatnonzero(is_similar & (components != components[centre]))
            merged_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            edges += [(nodes[centre], node) for node in nodes[matches[first_indices]]]
            components[np.isin(components, merged_components)] = components[centre]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["centre", "node"]
        )

    members = stage(members.select("bucket", "node", "component", "size"))
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum("size").alias("size")
    )
    buckets = component_sizes.groupBy("bucket").agg(
        expr("max(struct(size, component)).component AS largest"),
        ceil((F.sum("size") - F.max("size")) / BLOCK_SHINGLES).alias("outer_blocks"),
        ceil(F.max("size") / BLOCK_SHINGLES).alias("inner_blocks"),
    )
    is_outer = col("component") != col("largest")
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    block_id = when(is_outer, pmod(xxhash64("node"), n_outer)).otherwise(
        n_outer + pmod(xxhash64("node"), n_inner)
    )
    other_blocks = array_remove(
        sequence(lit(0), when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1),
        block_id,
    )
    tiles = transform(
        other_blocks,
        lambda other: array(
            "bucket", least(block_id, other), greatest(block_id, other)
        ),
    )

    tiled = join_salted(
        members, buckets.where(n_outer > 0), "bucket", spread_by="node"
    ).join(disable_broadcast(node_shingles), "node")
    tiled = tiled.select(
        explode(tiles).alias("tile"),
        "node",
        "component",
        is_outer.alias("outsider"),
        "shingles",
    )
    return tiled.groupBy("tile").applyInArrow(
        find_tile_edges, "centre bigint, node bigint"
    )
