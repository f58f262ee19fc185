"""Maintenance jobs that repair an existing star schema without a full reload.

The jobs write a corrected copy to the output directory and leave the source tables unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starprep.functions.columns import concat_matching_names
from starprep.functions.derived import rounded_ratio
from starprep.listings import inputs, schema
from starprep.listings.schema import DIM_LOCATION, ID, STAR
from starprep.listings.warehouse import Warehouse
from starprep.operators import rows
from starprep.operators.dimensions import Dimension, Star, lookup_keys, find_new_members
from starprep.operators.joins import lookup
from starprep.plans.cleaning import standardize_cities
from starprep.plans.features import price_band, size_band
from starprep.runtime import run_in_parallel, materialize
from starprep.sources.tables import save

_REPAIRED_FACT_SCHEMA = StructType(
    [*schema.FACT, *schema.columns(StringType(), "repaired")]
)


def remap_location_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the current city aliases to an existing star schema, so new aliases need no reload.

    Locations that become duplicates are merged into the one with the smallest id. The fact table is
    written first: its new keys also exist in the old dimension, so no fact is newly orphaned at any
    point. Returns one row per fact, with its ``old_location_id`` and its new location's id, city
    and district.
    """
    warehouse = Warehouse(spark, output_dir)
    key = DIM_LOCATION.key
    old_key = "old_location_id"
    source_star = inputs.star(spark, data_dir, DIM_LOCATION)
    standardized = materialize(
        standardize_cities(
            source_star.members[DIM_LOCATION], inputs.aliases(spark, data_dir)
        )
    )
    key_mapping = materialize(
        lookup_keys(
            standardized.withColumnRenamed(key, old_key), DIM_LOCATION, standardized
        )
    )
    remapped_facts = lookup(
        source_star.fact.withColumnRenamed(key, old_key),
        key_mapping.select(old_key, key),
        [old_key],
        match_nulls=False,
    ).withColumn(key, F.coalesce(key, old_key))
    fact = save(
        remapped_facts.select(*schema.FACT.names, old_key),
        warehouse.path("remapped_star", STAR.fact_table),
    )
    deduplicated_locations = save(
        key_mapping.filter(F.col(old_key) == F.col(key)).select(
            key, *DIM_LOCATION.attributes
        ),
        warehouse.path("remapped_star", DIM_LOCATION.table),
    )
    remapped_star = Star(STAR, fact, {DIM_LOCATION: deduplicated_locations})
    return remapped_star.flatten().select(ID, old_key, key, *DIM_LOCATION.attributes)


def write_repaired_star(source_star: Star, warehouse: Warehouse) -> Star:
    """Write a copy of a star schema with all four foreign keys valid and derived values recomputed.

    The new fact table has a ``repaired`` column listing the columns that changed in each row.
    """
    tracked_cols = ["prix_m2", *STAR.foreign_keys]
    recomputed = (
        source_star.flatten()
        .withColumnsRenamed({name: f"old_{name}" for name in tracked_cols})
        .withColumns(
            {
                "prix_m2": rounded_ratio("prix", "surface"),
                "categorie_prix": price_band("prix"),
                "categorie_surface": size_band("surface"),
            }
        )
    )

    new_members = find_new_members(
        recomputed, source_star.members, fact=source_star.fact
    )

    def write_dimension(dim: Dimension) -> DataFrame:
        path = warehouse.path("repaired_star", dim.table)
        return save(source_star.members[dim].unionByName(new_members[dim]), path)

    dim_tables = run_in_parallel(
        warehouse.spark, *[partial(write_dimension, dim) for dim in STAR.dimensions]
    )
    members = dict(zip(STAR.dimensions, dim_tables))
    keyed_facts = recomputed
    for dim, table in members.items():
        keyed_facts = lookup_keys(keyed_facts, dim, table)
    change_flags = {
        name: ~F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in tracked_cols
    }
    fact = rows.project(
        keyed_facts.withColumn("repaired", concat_matching_names(change_flags)),
        _REPAIRED_FACT_SCHEMA,
    )
    return Star(
        STAR, save(fact, warehouse.path("repaired_star", STAR.fact_table)), members
    )


def repair_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fix the star schema violations reported by `check_foreign_keys` and `check_derived_values`.

    Publishing rejects facts with an orphaned foreign key, and inner joins drop those with a null
    one. These facts are remapped to a dimension member whose unknown attributes are null. Unit
    prices and bands are recomputed and any missing members are added; existing members keep their
    surrogate keys. Returns the repaired fact table, one row per listing, with the changed columns
    listed in ``repaired``.
    """
    return write_repaired_star(
        inputs.star(spark, data_dir), Warehouse(spark, output_dir)
    ).fact
