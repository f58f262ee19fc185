"""Baseline statistics for each row, from its most specific peer group of sufficient size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import ColumnLike, all_not_null
from starprep.operators.joins import fits_broadcast, lookup
from starprep.operators.quantiles import exact_quantiles
from starprep.runtime import materialize

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class PeerBaseline:
    """A metric and its peer groupings, ordered from most specific to most general.

    Null values are ignored when fitting. A row with a null key is excluded from that grouping.
    """

    name: str
    value: Column
    groupings: Sequence[Sequence[ColumnLike]]

    def levels(self) -> Iterator[tuple[Column, Column]]:
        """Yield two 64-bit IDs per grouping: one for the grouping and one for the row's group."""
        for level, keys in enumerate(self.groupings):
            grouping_id = F.xxhash64(F.lit(self.name), F.lit(level))
            yield grouping_id, F.when(
                all_not_null(*keys), F.xxhash64(grouping_id, *keys)
            )


def fit_baselines(
    df: DataFrame, baselines: Sequence[PeerBaseline], min_group_size: int
) -> DataFrame:
    """Compute exact quartiles for every group of every baseline in a single scan.

    Groups with fewer than ``min_group_size`` values are dropped, except in each baseline's last
    grouping, which is the fallback.
    """
    memberships = [
        F.struct(
            group_id.alias("group"),
            grouping_id.alias("grouping"),
            F.lit(1 if level == len(baseline.groupings) else min_group_size).alias(
                "needed"
            ),
            baseline.value.alias("value"),
        )
        for baseline in baselines
        for level, (grouping_id, group_id) in enumerate(baseline.levels(), start=1)
    ]
    values_df = df.select(F.inline(F.array(*memberships))).filter(
        all_not_null("group", "value")
    )
    return (
        exact_quantiles(values_df, "value", ["group", "grouping", "needed"], _QUARTILES)
        .filter(F.col("known") >= F.col("needed"))
        .select("grouping", "group", F.struct(*_QUARTILES).alias("norm"))
    )


def with_baselines(
    df: DataFrame, fitted_df: DataFrame, baselines: Sequence[PeerBaseline]
) -> DataFrame:
    """Add ``<name>_norm`` from a materialized `fit_baselines` result; null if no group matches.

    A table too large to broadcast is joined per grouping, so only large groupings need a shuffle.
    """
    output_cols = df.columns
    can_broadcast = fits_broadcast(fitted_df)
    for baseline in baselines:
        candidates = []
        for keys, (grouping_id, group_id) in zip(baseline.groupings, baseline.levels()):
            grouping_df = fitted_df.filter(F.col("grouping") == grouping_id)
            if not keys:
                candidates.append(grouping_df.select("norm").scalar())
                continue
            candidates.append(f"_{baseline.name}_{len(candidates)}")
            lookup_df = fitted_df if can_broadcast else materialize(grouping_df)
            lookup_df = lookup_df.select("group", "norm").toDF("_group", candidates[-1])
            df = lookup(
                df.withColumn("_group", group_id),
                lookup_df,
                ["_group"],
                match_nulls=False,
            )
        output_cols.append(F.coalesce(*candidates).alias(f"{baseline.name}_norm"))
    return df.select(*output_cols)
