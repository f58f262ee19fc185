"""Pack document pieces into training sequences using bulk-synchronous best-fit bin packing.

Pieces (token chunks) and gaps (the remaining capacity of open sequences) are DataFrames, each
range-partitioned, sorted by size and ranked. Each superstep processes all of them in parallel:

1. Iterate over lengths in descending order, matching each to the smallest available gap that fits.
   Only per-size counts are exchanged between partitions.
2. Assign pieces competing for the same gap size by rank: the first piece gets the first gap, and
   the rest overflow to the next larger one. A gap takes as many equal-length pieces as fit.
3. Join each gap to its match on rank, reduce its remaining capacity, and re-sort.

Supersteps repeat until all pieces are placed. New sequences are opened only when the open ones run
out of space.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprep.llm.storage import store
from starprep.operators.ordering import RunningAggregate, with_running_aggregates
from starprep.runtime import log
from starprep.sources.tables import empty_frame

# Number of gap rank buckets. The bucket is the equi-join key between gaps and their matches.
_STRETCHES = 4_096


class Match(NamedTuple):
    """An assignment of equal-length pieces to equal-size gaps.

    Covers ``gaps`` gaps starting at rank ``first_gap``, with ``each`` pieces per gap.
    """

    size: int
    first_gap: int
    gaps: int
    length: int
    each: int
    first_piece: int


def pack_pieces(
    pieces_df: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` between 1 and ``capacity``.

    Sequence IDs are consecutive from 0, and each sequence is filled contiguously from offset 0.
    ``order`` breaks ties between equal-length pieces, nulls first. Duplicate rows are placed
    separately. Existing ``sequence_id`` and ``offset`` columns are replaced, other columns are
    preserved, and empty input returns no rows. `tokenize_and_chunk` produces valid lengths for any
    text; a null or out-of-range length raises ``ValueError``.
    """
    stored_df = store(
        pieces_df.select(F.struct("*").alias("row"), F.col("length").cast("bigint"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = Counter(dict(stored_df.groupBy(valid_length).count().collect()))
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    tiebreakers = [F.col("row")[name] for name in order]
    ranked_df = _with_rank(
        stored_df, [F.col("length"), *tiebreakers], length_counts.total()
    )
    placed_df = ranked_df.join(
        _compute_placements(stored_df, length_counts, capacity), "rank"
    )
    passthrough = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    columns = [F.col("row")[name].alias(name) for name in passthrough]
    return placed_df.select(*columns, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``ids`` per ``sequence_id``, with their start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    grouped_df = packed_df.groupBy("sequence_id").agg(pieces)
    return grouped_df.withColumns({"ids": ids, "offsets": F.col("pieces.offset")}).drop(
        "pieces"
    )


def match_pieces_to_gaps(
    pending: Mapping[int, range], gap_counts: Mapping[int, int], capacity: int
) -> list[Match]:
    """Compute one superstep's matches from pending piece ranks by length and gap counts by size.

    Gaps are ranked by ascending size; ranks beyond the last gap denote new sequences. Pieces with
    no available gap are deferred if they fit in the capacity left by this step's matches. Only the
    remaining pieces open new sequences.
    """
    ranks = _rank_ranges(gap_counts)
    next_rank = sum(gap_counts.values())
    matches = []
    free_sizes = []
    residual_counts = Counter()
    spare_capacity = 0
    for length in range(capacity, 0, -1):
        if length in ranks:
            free_sizes.append(length)
        spare_capacity += length * residual_counts[length]
        pieces = pending.get(length, range(0))
        while pieces and (free_sizes or len(pieces) > spare_capacity // length):
            size = free_sizes[-1] if free_sizes else capacity
            per_gap = min(size // length, len(pieces))
            num_gaps = len(pieces) // per_gap
            residual = size - per_gap * length
            if free_sizes:
                assigned, ranks[size] = ranks[size][:num_gaps], ranks[size][num_gaps:]
                if not ranks[size]:
                    free_sizes.pop()
            else:
                num_overflow = len(pieces) - spare_capacity // length
                assigned = range(
                    next_rank, next_rank + min(num_gaps, -(-num_overflow // per_gap))
                )
                next_rank = assigned.stop
            matches.append(
                Match(
                    size, assigned.start, len(assigned), length, per_gap, pieces.start
                )
            )
            pieces = pieces[len(assigned) * per_gap :]
            residual_counts[residual] += len(assigned)
            spare_capacity += residual * len(assigned) if residual >= length else 0
        spare_capacity -= length * len(pieces)
    return matches


def _compute_placements(
    pieces_df: DataFrame, length_counts: Counter, capacity: int
) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` for each piece ``rank``."""
    spark = pieces_df.sparkSession
    pending, gap_counts, num_sequences = _rank_ranges(length_counts), Counter(), 0
    gaps_df = empty_frame(spark, StructType.fromDDL("sequence_id long, gap long"))
    placements = [
        empty_frame(
            spark, StructType.fromDDL("rank long, sequence_id long, offset long")
        )
    ]
    while pending:
        matches = match_pieces_to_gaps(pending, gap_counts, capacity)
        num_new = sum(match.gaps for match in matches if match.size == capacity)
        new_gaps_df = spark.range(num_new).select(
            F.col("id") + num_sequences,
            F.lit(capacity),
            F.col("id") + gap_counts.total(),
        )
        ranked_df = _with_rank(
            gaps_df, [F.col("gap"), F.col("sequence_id")], gap_counts.total()
        )
        matched_df = store(
            _with_matches(
                ranked_df.union(new_gaps_df), matches, gap_counts.total() + num_new
            )
        )
        placements.append(_explode_placements(matched_df, capacity))

        num_sequences += num_new
        for match in matches:
            pending[match.length] = pending[match.length][match.gaps * match.each :]
            gap_counts[match.size] -= match.gaps
            gap_counts[match.size - match.each * match.length] += match.gaps
        pending = {length: ranks for length, ranks in pending.items() if ranks}
        min_length = min(pending, default=capacity)
        gap_counts = Counter(
            {size: n for size, n in gap_counts.items() if size >= min_length and n > 0}
        )
        residual = F.col("gap") - F.coalesce(F.col("each") * F.col("length"), F.lit(0))
        gaps_df = matched_df.select("sequence_id", residual.alias("gap")).filter(
            F.col("gap") >= min_length
        )
    log.info("packed %d sequences in %d supersteps", num_sequences, len(placements) - 1)
    return reduce(DataFrame.union, placements)


def _with_matches(
    gaps_df: DataFrame, matches: Sequence[Match], num_gaps: int
) -> DataFrame:
    """Join each ranked gap to the ``length``, count and first rank of its assigned pieces.

    A superstep produces at most three matches per token of capacity, bounding the broadcast size.
    """
    bucket_size = -(-num_gaps // _STRETCHES)
    match_rows = [
        {"stretch": bucket, **match._asdict()}
        for match in matches
        for bucket in range(
            match.first_gap // bucket_size,
            -(-(match.first_gap + match.gaps) // bucket_size),
        )
    ]
    lookup_df = gaps_df.sparkSession.createDataFrame(pa.Table.from_pylist(match_rows))
    rank_offset = F.col("rank") - F.col("first_gap")
    join_cond = (
        F.expr(f"rank div {bucket_size}") == F.col("stretch")
    ) & rank_offset.between(0, F.col("gaps") - 1)
    first_piece = (F.col("first_piece") + rank_offset * F.col("each")).alias(
        "first_piece"
    )
    matched_df = gaps_df.join(F.broadcast(lookup_df), join_cond, "left")
    return matched_df.select("sequence_id", "gap", "length", "each", first_piece)


def _explode_placements(matched_df: DataFrame, capacity: int) -> DataFrame:
    idx = F.col("nth")
    return matched_df.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.col("each") - 1))
    ).select(
        F.col("first_piece") + idx,
        "sequence_id",
        capacity - F.col("gap") + idx * F.col("length"),
    )


def _with_rank(df: DataFrame, order: Sequence[Column], num_rows: int) -> DataFrame:
    """Range-sort a materialized DataFrame of ``num_rows`` rows and add a zero-based ``rank``."""
    ranked_df = with_running_aggregates(
        df, {"rank": RunningAggregate("sum", F.lit(1))}, order, rows=num_rows
    )
    return ranked_df.withColumn("rank", F.col("rank") - 1)


def _rank_ranges(counts: Mapping[int, int]) -> dict[int, range]:
    """Map each size to its range of ranks in ascending size order."""
    sizes = sorted(counts)
    stops = accumulate(counts[size] for size in sizes)
    return {size: range(stop - counts[size], stop) for size, stop in zip(sizes, stops)}
