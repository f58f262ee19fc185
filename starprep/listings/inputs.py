"""Readers for the jobs' input tables.

A data directory stores each table as ``<name>.parquet``, either a file or a directory of files.
A warehouse populated by a full refresh or incremental loads can be used as the data directory, so
that checks and reports run on the newly loaded data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starprep.listings import merged, schema
from starprep.listings.merged import MergedTables
from starprep.operators.dimensions import Dimension, Star
from starprep.operators.rows import project, require_columns
from starprep.sources import files

FEED = "annonces_raw"
STAGED = "annonces_staged"
CLEAN = "annonces_clean"
ALIASES = "ville_aliases"

# Warehouse-relative paths to which a full refresh writes the same tables.
WAREHOUSE_PATHS = {
    STAGED: "staging/annonces",
    CLEAN: "clean/annonces",
    ALIASES: "clean/ville_aliases",
    schema.STAR.fact_table: f"star/{schema.STAR.fact_table}",
    **{dim.table: f"star/{dim.table}" for dim in schema.STAR.dimensions},
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return files.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records. The source is external, so a feed with missing columns is rejected."""
    return project(spark.read.parquet(path), schema.RAW)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the untyped raw feed, sequenced by ``row_ord``. IDs may be duplicated or missing."""
    return read_feed(spark, table_path(data_dir, FEED))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of delivered CSV files, one row per line."""
    return _read_table(spark, data_dir, "annonces_csv", schema.LINES)


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the staging table: one row per listing, with parsed numbers and raw strings."""
    merged_tables = MergedTables(spark, data_dir)
    match merged_tables.note("staging").get("table"):
        case merged.UPSERTED:
            return project(merged_tables.staging.read(), schema.STAGED)
        case merged.APPENDED as table:
            return spark.read.schema(schema.STAGED).parquet(
                files.join(data_dir, "staging", table)
            )
    return _read_table(spark, data_dir, STAGED, schema.STAGED)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, imputed listings. ``row_ord`` gives the clean layer's output order."""
    if resolve_table_path(spark, data_dir, CLEAN) == table_path(data_dir, CLEAN):
        return _read_table(spark, data_dir, CLEAN, schema.CLEAN)
    clean_df = _read_table(spark, data_dir, CLEAN, schema.CLEAN_BY_DATE)
    return clean_df.withColumnRenamed(schema.DATE_ORDER, schema.ORDER)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping from lower-case spellings to canonical city names."""
    return spark.read.schema(schema.ALIASES).parquet(path)


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city aliases from a data directory."""
    return read_aliases(spark, resolve_table_path(spark, data_dir, ALIASES))


def star(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> Star:
    """Read the fact table and the given dimensions (all by default).

    Measures keep their stored types, which may be 32-bit or 64-bit.
    """
    merged_tables = MergedTables(spark, data_dir)
    if merged_tables.note("star"):
        merged_star = merged_tables.star(*dimensions)
        return Star(
            schema.STAR, project(merged_star.fact, schema.FACT), merged_star.members
        )
    fact_df = spark.read.parquet(
        resolve_table_path(spark, data_dir, schema.STAR.fact_table)
    )
    require_columns(fact_df, schema.FACT.names)
    dimension_dfs = {
        dim: _read_table(spark, data_dir, dim.table, schema.DIMENSION_SCHEMAS[dim])
        for dim in dimensions or schema.STAR.dimensions
    }
    return Star(schema.STAR, fact_df.select(*schema.FACT.names), dimension_dfs)


def read_facts(spark: SparkSession, data_dir: str, *dimensions: Dimension) -> DataFrame:
    """Read the fact table joined with the attributes of the given dimensions."""
    return star(spark, data_dir, *dimensions).flatten()


def holds(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table exists in a data directory or warehouse, in any supported layout."""
    return is_merged(spark, data_dir, name) or files.exists(
        spark, resolve_table_path(spark, data_dir, name)
    )


def is_merged(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a warehouse table is currently maintained by incremental loads."""
    layer = {STAGED: "staging", schema.STAR.fact_table: "star"}.get(name)
    return bool(layer and MergedTables(spark, data_dir).note(layer))


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's data directory path, falling back to its full-refresh path if present."""
    default_path = table_path(data_dir, name)
    if name not in WAREHOUSE_PATHS or files.exists(spark, default_path):
        return default_path
    warehouse_path = files.join(data_dir, WAREHOUSE_PATHS[name])
    return warehouse_path if files.exists(spark, warehouse_path) else default_path


def _read_table(
    spark: SparkSession, data_dir: str, name: str, table_schema: StructType
) -> DataFrame:
    return spark.read.schema(table_schema).parquet(
        resolve_table_path(spark, data_dir, name)
    )
