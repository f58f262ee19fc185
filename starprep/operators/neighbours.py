"""Exact k-nearest neighbours along one numeric axis, without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprep.limits import GROUP_ROWS
from starprep.operators.groups import split_by_size
from starprep.operators.joins import lookup
from starprep.operators.ordering import with_row_number
from starprep.runtime import materialize, materialize_with_count


def with_nearest(
    df: DataFrame, key: str, axis: str, payload: str, by: Sequence[str], k: int
) -> DataFrame:
    """Add ``nearest``: the ``k`` other rows in the group that are closest on ``axis``.

    Each neighbour is a struct of ``distance``, ``key`` and ``payload``. Ties resolve to the
    smaller key, and keys must be unique. The search runs over distinct points on the axis, since
    rows at one point share their candidates and only its ``k + 1`` smallest keys can be neighbours.
    """
    point_cols = [*by, axis]
    candidate = F.struct(
        F.col(axis).alias("at"),
        F.col(key).alias("key"),
        F.col(payload).alias("payload"),
    )
    points, point_count = materialize_with_count(
        _top_n_per_group(df, point_cols, [key], candidate, k + 1)
    )
    ranges = _assign_overlapping_ranges(points, point_count, axis, by, k + 1)
    nearest, unresolved_count = materialize_with_count(
        _nearest_in_window(ranges, axis, by, k + 1), where=F.col("unsettled")
    )
    if unresolved_count:
        resolved = nearest.filter(~F.col("unsettled")).drop("unsettled")
        resolved_ties = _resolve_distance_ties(
            nearest.filter("unsettled"), points, axis, by, k + 1
        )
        nearest = materialize(resolved.unionByName(resolved_ties))

    excluding_self = F.filter(
        "members", lambda neighbour: neighbour["key"] != F.col(key)
    )
    joined = lookup(df, nearest.select(*point_cols, "members"), point_cols)
    return joined.withColumn("nearest", F.slice(excluding_self, 1, k)).drop("members")


def _top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], value: Column, n: int
) -> DataFrame:
    """Collect each group's first ``n`` values as ``members``, pruning rows before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number)
        .filter(F.col("_place") <= n)
        .groupBy(*by)
        .agg(F.sort_array(F.collect_list(value)).alias("members"))
    )


def _with_distance(candidate: Column, axis: str) -> Column:
    distance = F.abs(candidate["at"] - F.col(axis))
    return F.struct(
        distance.alias("distance"),
        candidate["key"].alias("key"),
        candidate["payload"].alias("payload"),
    )


def _assign_overlapping_ranges(
    points: DataFrame, point_count: int, axis: str, by: Sequence[str], overlap: int
) -> DataFrame:
    """Assign each point to a range and replicate it to any range within ``overlap`` points.

    ``stretch`` is the range id and ``own`` flags the point's primary range. A group small enough
    to sort in one task forms a single range.
    """
    small, large = split_by_size(points, point_count, by, GROUP_ROWS)
    unsplit = small.withColumns({"stretch": F.lit(0), "own": F.lit(True)})
    if large is None:
        return unsplit
    first_range, primary_range, last_range = [
        F.floor((F.col("position") + offset) / GROUP_ROWS.of(points))
        for offset in (-overlap, 0, overlap)
    ]
    return unsplit.unionByName(
        with_row_number(large, [axis], by)
        .withColumn("stretch", F.explode(F.sequence(first_range, last_range)))
        .withColumn("own", F.col("stretch") == primary_range)
        .drop("position")
    )


def _nearest_in_window(
    ranges: DataFrame, axis: str, by: Sequence[str], n: int
) -> DataFrame:
    """Find each point's ``n`` nearest candidates, its own included, using a sliding window.

    A point is flagged ``unsettled`` if the first point outside the window is as close as its
    farthest selected candidate. This only happens through floating-point rounding, at extreme
    outliers within a group.
    """
    window = Window.partitionBy(*by, "stretch").orderBy(axis)
    boundary_distance = F.least(
        F.col(axis) - F.lag(axis, n).over(window),
        F.lead(axis, n).over(window) - F.col(axis),
    )
    candidates = F.flatten(
        F.collect_list("members").over(window.rowsBetween(1 - n, n - 1))
    )
    by_distance = F.sort_array(
        F.transform("in_reach", lambda x: _with_distance(x, axis))
    )
    is_tied = F.col("edge") <= F.element_at("members", -1)["distance"]
    return (
        ranges.withColumns({"in_reach": candidates, "edge": boundary_distance})
        .filter("own")
        .withColumn("members", F.slice(by_distance, 1, n))
        .select(
            *by, axis, "members", F.coalesce(is_tied, F.lit(False)).alias("unsettled")
        )
    )


def _resolve_distance_ties(
    unresolved: DataFrame, points: DataFrame, axis: str, by: Sequence[str], n: int
) -> DataFrame:
    """Resolve distance ties caused by rounding, in one extra pass over the affected groups.

    Subtracting two doubles only rounds if they differ by more than a factor of two. The range of
    doubles therefore bounds the number of unresolved points per group, regardless of group size.
    """
    radius_query = F.struct(
        axis, F.element_at("members", -1)["distance"].alias("radius")
    )
    queries = unresolved.groupBy(*by).agg(
        F.collect_list(radius_query).alias("searches")
    )
    within_radius = (
        lookup(points.drop(axis), materialize(queries), by)
        .select(*by, "members", F.inline("searches"))
        .withColumn("member", F.explode("members"))
        .withColumn("member", _with_distance(F.col("member"), axis))
        .filter(F.col("member.distance") <= F.col("radius"))
    )
    return _top_n_per_group(within_radius, [*by, axis], ["member"], F.col("member"), n)
