"""Size-balanced sharding that co-locates groups of rows, using Karmarkar-Karp differencing.

Every group starts as a partial partition with one non-empty part. The two partial partitions with
the largest spread are merged, pairing the heaviest part of one with the lightest of the other,
until only one remains.

No single task has to process all groups. The heaviest groups are assigned first. The rest are
hashed into buckets (cells) of bounded size. Each bucket runs differencing on its groups, starting
from a proportional share of the heavy groups' shard loads, so that together the buckets compensate
for any imbalance left by the heavy groups.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.limits import SizeLimit
from starprep.llm.storage import store, store_with_count
from starprep.operators.joins import lookup
from starprep.operators.ordering import with_row_number
from starprep.runtime import write_with_metrics

# Groups per differencing task, unless the number of shards requires more.
CELL_GROUPS = SizeLimit("spark.starprep.llm.cellGroups", 4_096)

_MIN_GROUPS_PER_SHARD = 8

# Caps the number of heavy-group candidates at this multiple of the bucket size.
_CONTENDING_CELLS = 64

# A part is (load, members). A partial partition lists its non-empty parts, heaviest first.
_Part = tuple[int, list[int]]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    group_key: Column,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add a 0-based ``shard`` and ``slot``, the 0-based row number in the shard by ``order``.

    Rows with the same ``group_key`` share a shard, and the total ``size`` per shard is as balanced
    as the groups allow. Null keys form one group, and a null size counts as 0. Duplicate rows each
    get a slot, and groups of equal weight are assigned deterministically. Existing ``shard`` and
    ``slot`` columns are replaced, all others are preserved, and empty input returns no rows.

    All columns are materialized and shuffled. For a manifest, pass a digest instead of the text.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    weight = F.coalesce(size.cast("bigint"), F.lit(0)).alias("weight")
    wrapped = store(
        df.select(F.struct("*").alias("row"), group_key.alias("group"), weight)
    )
    groups = wrapped.groupBy("group").agg(F.sum("weight").alias("weight"))
    assigned = lookup(
        wrapped, _assign_groups_to_shards(groups, num_shards), ["group"]
    ).select("row", "shard")
    numbered = with_row_number(
        assigned, [F.col("row")[name] for name in order], ["shard"], "slot"
    )
    data_cols = [name for name in df.columns if name.lower() not in ("shard", "slot")]
    return numbered.select(
        *[F.col("row")[name].alias(name) for name in data_cols], "shard", "slot"
    )


def partition_by_differencing(
    weights: Sequence[int], initial_loads: Sequence[int]
) -> np.ndarray:
    """Return the part index assigned to each weight, given the parts' ``initial_loads``."""
    num_parts = len(initial_loads)
    tiebreaker = count()

    def make_heap_entry(partial: list[_Part]) -> tuple[int, int, list[_Part]]:
        partial.sort(key=lambda part: -part[0])
        min_load = partial[-1][0] if len(partial) == num_parts else 0
        return min_load - partial[0][0], next(tiebreaker), partial

    # Each initial part gets a negative sentinel member (~index) that identifies it after merging.
    heap = [
        make_heap_entry([(load, [~index]) for index, load in enumerate(initial_loads)])
    ]
    heap += [make_heap_entry([(weight, [item])]) for item, weight in enumerate(weights)]
    heapq.heapify(heap)
    while len(heap) > 1:
        left = heapq.heappop(heap)[2]
        right = heapq.heappop(heap)[2]
        heapq.heappush(
            heap, make_heap_entry(_merge_heaviest_with_lightest(left, right, num_parts))
        )

    assignments = np.empty(len(weights), np.int32)
    for _, members in heap[0][2]:
        members.sort()
        assignments[members[1:]] = ~members[0]
    return assignments


def _merge_heaviest_with_lightest(
    left: list[_Part], right: list[_Part], num_parts: int
) -> list[_Part]:
    """Merge two partial partitions by pairing their parts in opposite order of load.

    The heaviest parts of each side pair with the other side's empty parts, if it has any.
    """
    num_left_only = num_parts - len(right)
    num_right_only = num_parts - len(left)
    merged = left[:num_left_only] + right[:num_right_only]
    for left_part, right_part in zip(
        left[num_left_only:], reversed(right[num_right_only:])
    ):
        smaller, larger = sorted((left_part[1], right_part[1]), key=len)
        larger += smaller
        merged.append((left_part[0] + right_part[0], larger))
    return merged


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return a materialized mapping from ``group`` to ``shard``."""
    groups, num_groups, total_weight = write_with_metrics(
        groups, store, F.count("*"), F.sum("weight")
    )
    bucket_size = max(CELL_GROUPS.of(groups), _MIN_GROUPS_PER_SHARD * num_shards)
    candidates = groups.filter(
        F.col("weight") > (total_weight or 0) / (_CONTENDING_CELLS * bucket_size)
    )
    heaviest = candidates.orderBy(F.desc("weight"), "group").limit(bucket_size)
    heavy_df, num_heavy = store_with_count(
        _assign_shards_by_differencing(heaviest, 1, [0.0] * num_shards)
    )
    if num_heavy == num_groups:
        return heavy_df.drop("weight")

    heavy_loads = dict(heavy_df.groupBy("shard").sum("weight").collect())
    remaining_weight = max(total_weight - sum(heavy_loads.values()), 1)
    heavy_keys = F.broadcast(heavy_df.select(F.col("group").alias("taken")))
    light_df = _assign_shards_by_differencing(
        groups.join(heavy_keys, F.col("group").eqNullSafe(F.col("taken")), "anti"),
        math.ceil((num_groups - num_heavy) / bucket_size),
        [heavy_loads.get(shard, 0) / remaining_weight for shard in range(num_shards)],
    )
    return store(heavy_df.union(light_df).drop("weight"))


def _assign_shards_by_differencing(
    groups: DataFrame, num_buckets: int, load_ratios: Sequence[float]
) -> DataFrame:
    """Add ``shard`` by running differencing separately in each hash bucket.

    Within a bucket, a shard's initial load is its load ratio times the bucket's total weight.
    """
    num_shards = len(load_ratios)

    def partition_bucket(bucket: pa.Table) -> pa.Table:
        weights = bucket["weight"].to_pylist()
        # Permute the shards per bucket so that tie-breaking does not favour any shard.
        shard_ids = (
            np.random.default_rng(bucket["cell"][0].as_py())
            .permutation(num_shards)
            .astype(np.int32)
        )
        initial_loads = (
            (np.array(load_ratios)[shard_ids] * sum(weights)).round().astype(np.int64)
        )
        assignments = shard_ids[
            partition_by_differencing(weights, initial_loads.tolist())
        ]
        return bucket.select(["group", "weight"]).append_column(
            "shard", pa.array(assignments)
        )

    sort_keys = [("weight", "descending"), ("hash", "ascending")]
    return (
        groups.withColumn("hash", F.xxhash64("group"))
        .withColumn("cell", F.pmod("hash", F.lit(num_buckets)))
        .groupBy("cell")
        .applyInArrow(
            lambda bucket: partition_bucket(bucket.sort_by(sort_keys)),
            f"group {groups.schema['group'].dataType.simpleString()}, weight bigint, shard int",
        )
    )
