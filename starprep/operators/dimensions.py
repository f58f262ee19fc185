"""Dimensional modelling: dimensions with surrogate keys and a fact table that references them."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.functions.columns import all_not_null
from starprep.operators.joins import lookup, materialize_for_lookup
from starprep.operators.keys import (
    check_foreign_keys,
    require_no_violations,
    require_primary_key,
)
from starprep.operators.ordering import nulls_last, with_row_number
from starprep.runtime import run_in_parallel, materialize


@dataclass(frozen=True)
class Dimension:
    """A dimension ``table`` with its surrogate ``key`` and natural key ``attributes``."""

    table: str
    key: str
    attributes: tuple[str, ...]


@dataclass(frozen=True)
class StarSpec:
    """A star schema definition: the fact table, its primary ``key``, measures and dimensions."""

    fact_table: str
    key: str
    measures: tuple[str, ...]
    dimensions: tuple[Dimension, ...]

    @property
    def foreign_keys(self) -> list[str]:
        return [dimension.key for dimension in self.dimensions]

    @property
    def attributes(self) -> list[str]:
        return [name for dimension in self.dimensions for name in dimension.attributes]


@dataclass(frozen=True)
class Star:
    """A fact table and its dimension tables."""

    spec: StarSpec
    fact: DataFrame
    members: Mapping[Dimension, DataFrame]

    @property
    def tables(self) -> dict[str, DataFrame]:
        """All tables by name, in load order: dimensions first, then the fact table."""
        dimensions = {
            dimension.table: table for dimension, table in self.members.items()
        }
        return {**dimensions, self.spec.fact_table: self.fact}

    @property
    def members_by_key(self) -> dict[str, DataFrame]:
        return {dimension.key: table for dimension, table in self.members.items()}

    def flatten(self, all_matched_col: str | None = None) -> DataFrame:
        """Denormalize the fact table by joining the attributes of every dimension.

        Null or unmatched foreign keys yield null attributes. ``all_matched_col`` names an optional
        boolean column that indicates whether every foreign key matched.
        """
        flat_df, match_flags = self.fact, []
        for dimension, members in self.members.items():
            match_flags.append(f"_found_{dimension.key}")
            table = members.withColumn(match_flags[-1], F.lit(True))
            flat_df = lookup(flat_df, table, [dimension.key], match_nulls=False)
        if all_matched_col:
            flat_df = flat_df.withColumn(all_matched_col, all_not_null(*match_flags))
        return flat_df.drop(*match_flags)

    def require_keys(self) -> None:
        """Raise `KeyViolation` if any primary or foreign key constraint is violated."""
        member_ids = reduce(
            DataFrame.union,
            [
                table.select(F.lit(dimension.table), dimension.key).toDF("table", "id")
                for dimension, table in self.members.items()
            ],
        )
        name, key = self.spec.fact_table, self.spec.key
        orphans = check_foreign_keys(self.fact, self.members_by_key, [key])
        run_in_parallel(
            self.fact.sparkSession,
            lambda: require_primary_key(member_ids, ["table", "id"], "a dimension"),
            lambda: require_primary_key(self.fact, [key], name),
            lambda: require_no_violations(
                orphans, f"{name} points to members that do not exist"
            ),
        )


def extract_dimension(
    df: DataFrame, attributes: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Return distinct attribute tuples, nulls included, with their minimum ``order_by`` if set."""
    if order_by is None:
        return df.select(*attributes).distinct()
    return df.groupBy(*attributes).agg(F.min(order_by).alias(order_by))


def assign_surrogate_keys(
    members: DataFrame, key: str, order_by: str | None = None, start: int = 1
) -> DataFrame:
    """Assign consecutive surrogate keys, sorted by ``order_by`` if set, then by attributes."""
    attributes = [name for name in members.columns if name != order_by]
    natural_order = [expr for name in attributes for expr in nulls_last(name)]
    sort_keys, tiebreak = (
        (natural_order, []) if order_by is None else ([order_by], natural_order)
    )
    numbered = with_row_number(
        members, sort_keys, name=key, start=start, tiebreak=tiebreak
    )
    return numbered.select(key, *attributes)


def build_dimension(
    df: DataFrame, dimension: Dimension, order_by: str | None = None
) -> DataFrame:
    """Build a dimension table from ``df``, with keys numbered from 1 by first appearance."""
    return assign_surrogate_keys(
        extract_dimension(df, dimension.attributes, order_by), dimension.key, order_by
    )


def assign_member_keys(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    order_by: str | None = None,
    existing: Mapping[Dimension, DataFrame] | None = None,
    key_offsets: Mapping[str, int] | None = None,
) -> dict[Dimension, DataFrame]:
    """Extract several dimensions from ``df`` in one scan, assign keys and materialize the result.

    Members already in ``existing`` are excluded. Surrogate keys follow the order of first
    appearance, starting at 1, or at ``key_offsets[key] + 1`` if an offset is given.
    """
    attributes = list(
        dict.fromkeys(name for dim in dimensions for name in dim.attributes)
    )
    # Spark's grouping id sets a bit for each attribute excluded from the grouping set.
    bits = {name: 1 << index for index, name in enumerate(reversed(attributes))}
    set_ids = {
        dim: sum(bits[name] for name in bits.keys() - dim.attributes)
        for dim in dimensions
    }
    grouping_sets = list(
        {set_id: dim.attributes for dim, set_id in set_ids.items()}.values()
    )
    first_seen = F.min(order_by or F.lit(0)).alias("_first")
    members = df.groupingSets(grouping_sets, *attributes).agg(
        F.grouping_id().alias("_set"), first_seen
    )
    if existing:
        flagged_existing = [
            table.drop(dim.key).withColumns(
                {"_set": F.lit(set_ids[dim]), "_stored": F.lit(True)}
            )
            for dim, table in existing.items()
        ]
        members = (
            _union_by_name([members, *flagged_existing])
            .groupBy("_set", *attributes)
            .agg(F.min("_first").alias("_first"), F.count("_stored").alias("_stored"))
            .filter(F.col("_stored") == 0)
        )
    natural_order = [expr for name in attributes for expr in nulls_last(name)]
    sort_keys, tiebreak = (
        (natural_order, []) if order_by is None else (["_first"], natural_order)
    )
    numbered = materialize(
        with_row_number(members, sort_keys, ["_set"], "_id", 1, tiebreak)
    )

    def select_members(dim: Dimension) -> DataFrame:
        ids = (F.col("_id") + (key_offsets or {}).get(dim.key, 0)).alias(dim.key)
        return materialize_for_lookup(
            numbered.filter(F.col("_set") == set_ids[dim]).select(ids, *dim.attributes)
        )

    return {dim: select_members(dim) for dim in dimensions}


def greatest_ids(tables: Iterable[DataFrame], keys: Sequence[str]) -> dict[str, int]:
    """Return the maximum of each key column across all tables, with a lower bound of 0."""
    ids = _union_by_name(
        [table.select(*set(keys).intersection(table.columns)) for table in tables]
    )
    return (
        ids.agg(*[F.greatest(F.max(key), F.lit(0)).alias(key) for key in keys])
        .first()
        .asDict()
    )


def find_new_members(
    df: DataFrame,
    existing: Mapping[Dimension, DataFrame],
    order_by: str | None = None,
    fact: DataFrame | None = None,
) -> dict[Dimension, DataFrame]:
    """Return the members of each dimension that occur in ``df`` but not in ``existing``.

    New surrogate keys are positive and continue from the maximum in the dimension or ``fact``.
    """
    tables = [*existing.values(), *([] if fact is None else [fact])]
    key_offsets = greatest_ids(tables, [dim.key for dim in existing])
    return assign_member_keys(df, list(existing), order_by, existing, key_offsets)


def _union_by_name(tables: Sequence[DataFrame]) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def lookup_keys(
    df: DataFrame, dimension: Dimension, members: DataFrame, distinct: bool = False
) -> DataFrame:
    """Add the dimension's surrogate key to each row, using a null-safe join on its attributes.

    ``members`` is first deduplicated, keeping the minimum key per attribute tuple. Set
    ``distinct`` to skip this when the tuples are known to be unique.
    """
    if not distinct:
        min_key = F.min(dimension.key).alias(dimension.key)
        members = members.groupBy(*dimension.attributes).agg(min_key)
    return lookup(df, members, dimension.attributes)


def build_fact(
    df: DataFrame,
    spec: StarSpec,
    members: Mapping[Dimension, DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Build the fact table: primary key, measures and one foreign key per dimension."""
    fact = df.select(spec.key, *spec.measures, *spec.attributes)
    for dimension in spec.dimensions:
        fact = lookup_keys(fact, dimension, members[dimension], distinct)
    return fact.select(spec.key, *spec.measures, *spec.foreign_keys)


def build_star_schema(
    df: DataFrame, spec: StarSpec, order_by: str | None = None
) -> Star:
    """Split a denormalized table into a fact table and dimensions with new surrogate keys."""
    members = assign_member_keys(df, spec.dimensions, order_by)
    return Star(spec, build_fact(df, spec, members, distinct=True), members)
