"""Connected components of a graph of linked rows, with no limit on path length."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.limits import TASK_LINKS
from starprep.operators.groups import split_by_size
from starprep.operators.joins import lookup
from starprep.operators.ordering import RunningAggregate, with_running_aggregates
from starprep.runtime import materialize, materialize_with_count, get_shuffle_partitions

# Target average bucket size, as a fraction of the per-task edge limit.
_BUCKET_FRACTION = 0.05


def link_exact_matches(df: DataFrame, key: str, on: Sequence[str]) -> DataFrame:
    """Link each row to the minimum key among the rows with the same ``on`` values.

    Returns the rows that match a smaller key, with that key as ``linked_to``. This yields the
    same components as linking all pairs, with fewer edges than rows.
    """
    min_keys = (
        df.groupBy(*on)
        .agg(F.min(key).alias("linked_to"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    return lookup(df, materialize(min_keys), on).filter(
        F.col(key) != F.col("linked_to")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (minimum node) and component ``size``.

    ``edges`` has three columns: two distinct nodes and a blocking key. Components must not span
    blocks; use a constant if there is no blocking key. Blocks are hashed into buckets. A bucket
    within the edge limit runs in a single task; larger ones use distributed graph contraction.
    """
    edges_df, edge_count = materialize_with_count(edges.toDF("one", "other", "block"))
    num_buckets = 1 + int(edge_count / (_BUCKET_FRACTION * TASK_LINKS.of(edges)))
    bucket = F.pmod(F.xxhash64("block"), F.lit(num_buckets)).alias("bundle")
    small, large = split_by_size(
        edges_df.select("*", bucket), edge_count, ["bundle"], TASK_LINKS
    )
    components = _local_components(small, num_buckets)
    if large is None:
        return components
    labels = _contract_graph(large)
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    contracted = lookup(
        labels, materialize(component_stats), ["label"], match_nulls=False
    )
    return components.unionByName(contracted.drop("label"))


def with_clusters(df: DataFrame, key: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size``. Rows without edges form singleton clusters."""
    clusters = materialize(
        connected_components(edges).toDF(key, "cluster_id", "cluster_size")
    )
    return df.join(clusters, key, "left").withColumns(
        {
            "cluster_id": F.coalesce("cluster_id", key),
            "cluster_size": F.coalesce("cluster_size", F.lit(1)),
        }
    )


def _local_components(edges: DataFrame, num_buckets: int) -> DataFrame:
    def union_find(bucket: pa.Table) -> pa.Table:
        """Run vectorized union-find with path compression, always keeping the smaller root."""
        nodes = (
            pa.chunked_array(bucket["one"].chunks + bucket["other"].chunks)
            .unique()
            .sort()
        )
        endpoints = np.array(
            [pc.index_in(bucket[column], nodes) for column in ("one", "other")]
        )
        parent = np.arange(len(nodes))
        while (parent[endpoints[0]] != parent[endpoints[1]]).any():
            np.minimum.at(
                parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        sizes = np.bincount(parent)[parent]
        return pa.table({"node": nodes, "component": nodes.take(parent), "size": sizes})

    node_type = edges.schema["one"].dataType.simpleString()
    return (
        edges.select("one", "other", "bundle")
        .repartition(
            min(num_buckets, get_shuffle_partitions(edges.sparkSession)), "bundle"
        )
        .groupBy("bundle")
        .applyInArrow(
            union_find, f"node {node_type}, component {node_type}, size bigint"
        )
    )


def _contract_graph(input_edges: DataFrame) -> DataFrame:
    """Return a materialized table mapping each ``node`` to a ``label`` unique to its component.

    Each iteration merges every node into a leader and keeps only edges between distinct leaders,
    until the remaining graph fits in one task. See Bögeholz et al., "In-database connected
    component analysis" (2020). The edge count never grows, completed components drop out, and the
    remaining node count is expected to fall by at least 25% per iteration, for any path length.
    """
    edges, edge_count = materialize_with_count(input_edges.select("one", "other"))
    edge_key = F.least("one", "other"), F.greatest("one", "other")
    leader_maps = []
    while edge_count > TASK_LINKS.of(input_edges):
        leaders = materialize(_with_leaders(edges, edge_count, seed=len(leader_maps)))
        leader_maps.append(
            leaders.filter("is_first").select(F.col("one").alias("node"), "leader")
        )
        edges, edge_count = materialize_with_count(
            leaders.groupBy(*edge_key)
            .agg(F.max("leader").alias("one"), F.min("leader").alias("other"))
            .select("one", "other")
            .filter(F.col("one") != F.col("other"))
            .distinct()
        )
    remaining_components = _local_components(edges.withColumn("bundle", F.lit(0)), 1)
    labels = materialize(
        remaining_components.select("node", F.col("component").alias("label"))
    )
    for leader_map in reversed(leader_maps):
        joined = lookup(
            leader_map, labels.toDF("leader", "label"), ["leader"], match_nulls=False
        )
        labels = materialize(
            joined.select("node", F.coalesce("label", "leader").alias("label"))
        )
    return labels


def _with_leaders(edges: DataFrame, edge_count: int, seed: int) -> DataFrame:
    """Return each edge in both directions, with the ``leader`` of its source node ``one``.

    The leader has the minimum hash among a node and its neighbours. ``is_first`` flags one row
    per node.
    """
    bidirectional = edges.union(edges.select("other", "one"))
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("node")
        )
        for column in ("one", "other")
    ]
    aggregates = {
        "least": RunningAggregate("min", F.least(*ranked_endpoints), "all"),
        "place": RunningAggregate("sum", F.lit(1)),
    }
    return with_running_aggregates(
        bidirectional, aggregates, ["other"], ["one"], 2 * edge_count
    ).select(
        "one",
        "other",
        F.col("least.node").alias("leader"),
        (F.col("place") == 1).alias("is_first"),
    )
