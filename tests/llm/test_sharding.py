"""Tests for shard balancing, group co-location and contiguous row numbering."""

import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
from pyspark.sql import functions as F

from starprep.llm import queries
from starprep.llm.sharding import assign_shards, partition_by_differencing
from tests.llm.corpora import frame, make_edge_case_rows
from tests.support import assert_same_rows, rows_of


def compute_shard_loads(weights: list[int], num_shards: int) -> list[int]:
    return sorted(
        np.bincount(
            partition_by_differencing(weights, [0] * num_shards), weights, num_shards
        ).tolist()
    )


def validate_shard_loads(rows, group_col: str, size_col: str) -> list[int]:
    slots_by_shard = defaultdict(list)
    shards_by_group = defaultdict(set)
    loads = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_group[row[group_col]].add(row.shard)
        loads[row.shard] += row[size_col] or 0
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    return sorted(loads.values())


def test_differencing_matches_hand_computed_results():
    # Greedy largest-first assignment would give 13 and 17.
    assert compute_shard_loads([8, 7, 6, 5, 4], 2) == [14, 16]
    assert compute_shard_loads([8, 7, 6, 5, 4], 3) == [8, 11, 11]
    assert compute_shard_loads([5], 3) == [0, 0, 5]
    assert partition_by_differencing([4, 3, 3], [10, 0, 100]).tolist() == [1, 1, 1]


def test_differencing_balances_better_than_greedy_assignment():
    rng = Random(0)
    weights = [rng.randrange(10**6) for _ in range(400)]
    greedy_loads = [0] * 8
    for weight in sorted(weights, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += weight
    assert 5 * np.ptp(compute_shard_loads(weights, 8)) < np.ptp(greedy_loads)


def test_remaining_shards_stay_balanced_with_skewed_groups(session):
    rng = Random(1)
    rows = [(n, f"text {n}", int(rng.lognormvariate(7, 1))) for n in range(3_000)]
    rows += [(n, None, 2_000) for n in range(3_000, 4_500)]
    rows += [(n, "many copies", 2_000) for n in range(4_500, 4_700)]
    docs_df = session.createDataFrame(rows, "doc_id long, text string, bytes long")
    sharded_df = assign_shards(docs_df, 8, F.col("bytes"), F.col("text"))
    *other_loads, max_load = validate_shard_loads(sharded_df.collect(), "text", "bytes")
    assert (
        max_load == 3_000_000
        and len(other_loads) == 7
        and max(other_loads) < 1.005 * min(other_loads)
    )
    resharded_df = assign_shards(
        docs_df.repartition(5), 8, F.col("bytes"), F.col("text")
    )
    assert rows_of(resharded_df) == rows_of(sharded_df)


def test_sharding_preserves_columns_of_edge_case_rows(spark):
    docs_df = frame(spark, make_edge_case_rows()).withColumn("bytes", F.length("text"))
    sharded_df = assign_shards(
        docs_df.withColumn("slot", F.lit("old")), 3, F.col("bytes"), F.col("text")
    )
    validate_shard_loads(sharded_df.collect(), "text", "bytes")
    assert rows_of(sharded_df.drop("shard", "slot")) == rows_of(docs_df)
    assert assign_shards(frame(spark, []), 3, F.lit(1), F.col("text")).isEmpty()


def test_balanced_shards_job(spark, medium_data, realistic):
    sharded_df = queries.balanced_shards(spark, medium_data)
    loads = validate_shard_loads(sharded_df.collect(), "text_crc32", "size")
    assert len(loads) == 8 and max(loads) - min(loads) <= 8
    assert_same_rows(
        rows_of(sharded_df.drop("shard", "slot")),
        [
            (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes", None)
            for doc_id, text in realistic
        ],
    )
