"""Stage 4: rebuild the star schema that the dashboard reads."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starprep.listings import inputs, schema
from starprep.listings.merged import MergedTables
from starprep.listings.schema import ID, ORDER, STAR
from starprep.listings.warehouse import Warehouse
from starprep.operators.dimensions import (
    Dimension,
    Star,
    build_dimension,
    lookup_keys,
    build_star_schema,
)
from starprep.plans.features import with_features
from starprep.runtime import run_in_parallel, materialize, scratch_scope
from starprep.sources.tables import save, table_reload, table_scan

DIM_TITLE = Dimension("dim_title", "member_id", ("titre", "ville", "quartier"))


def _ensure_star_tables(warehouse: Warehouse) -> tuple[str, dict[Dimension, str]]:
    dim_tables = {
        dim: warehouse.table("star", dim.table, schema.DIMENSION_SCHEMAS[dim])
        for dim in STAR.dimensions
    }
    return warehouse.table("star", STAR.fact_table, schema.FACT), dim_tables


def read_star(warehouse: Warehouse) -> Star:
    """Read the fact and dimension tables from the warehouse."""
    fact_table, dim_tables = _ensure_star_tables(warehouse)
    scan = partial(table_scan, warehouse.spark)
    return Star(
        STAR, scan(fact_table), {dim: scan(table) for dim, table in dim_tables.items()}
    )


def reload_star(features: DataFrame, order: str, warehouse: Warehouse) -> Star:
    """Validate all keys, then overwrite the four dimension tables followed by the fact table.

    Surrogate keys start at 1 and follow each member's minimum ``order``, so reruns produce the
    same keys.
    """
    fact_table, dim_tables = _ensure_star_tables(warehouse)
    with scratch_scope(warehouse.spark):
        star = build_star_schema(features, STAR, order)
        star = replace(star, fact=materialize(star.fact))
        star.require_keys()
        reload_tasks = [
            partial(table_reload, star.members[dim], table)
            for dim, table in dim_tables.items()
        ]
        run_in_parallel(warehouse.spark, *reload_tasks)
        table_reload(star.fact, fact_table)
    MergedTables(warehouse.spark, warehouse.root).hand_back("star")
    return read_star(warehouse)


def build_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Rebuild the star schema from the clean listings: four dimensions and one fact table.

    Each dimension holds the distinct attribute tuples, with surrogate keys assigned from 1 in order
    of first appearance. Tuples containing nulls are members too, so foreign keys are never null.
    No table is overwritten unless all key checks pass. Ages are computed as of ``as_of_year``,
    which defaults to the current year. Returns the written fact rows joined to their dimension
    attributes.
    """
    features = with_features(inputs.clean(spark, data_dir), as_of_year)
    return reload_star(features, ORDER, Warehouse(spark, output_dir)).flatten()


def build_large_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a high-cardinality title and location dimension, and look up each record's key.

    Unlike the other dimensions, it grows with the feed and may be too large for a single task or
    a broadcast. Surrogate keys are still consecutive from 1, in order of first appearance. Writes
    ``star/dim_title`` and returns each raw record's ``row_ord``, id and ``member_id``.
    """
    records = inputs.feed(spark, data_dir).select(ORDER, ID, *DIM_TITLE.attributes)
    output_path = Warehouse(spark, output_dir).path("star", DIM_TITLE.table)
    members = save(build_dimension(records, DIM_TITLE, ORDER), output_path)
    return lookup_keys(records, DIM_TITLE, members, distinct=True).select(
        ORDER, ID, DIM_TITLE.key
    )
