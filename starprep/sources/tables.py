"""Helpers for typed Parquet tables in the Spark catalog and datasets partitioned by one column."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprep.operators.rows import project
from starprep.runtime import get_shuffle_partitions
from starprep.sources import files

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Parquet options for tables rewritten on every load. Version 2 uses delta encoding for IDs,
# positions and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
}


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).filter(F.lit(False))


def save(
    df: DataFrame, folder: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet, using the given ``options``, and read it back."""
    df.write.options(**(options or {})).parquet(folder, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ensure_table(
    spark: SparkSession, table: str, schema: StructType, folder: str
) -> None:
    """Create the table ``namespace.name`` and its namespace, located at ``folder``, if missing.

    The table picks up any files that a previous application left at its location.
    """
    if spark.catalog.tableExists(table):
        return
    namespace, name = table.rsplit(".", 1)
    folder = files.qualify_path(spark, folder)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_sql_literal(folder)}"
    )
    files.make_folder(spark, files.join(folder, name))
    spark.catalog.createTable(table, files.join(folder, name), "parquet", schema)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read the table so that changes from other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def table_append(df: DataFrame, table: str) -> None:
    """Append rows to the table, matching columns by name."""
    project(df, df.sparkSession.table(table).schema).write.insertInto(table)


def table_reload(df: DataFrame, table: str) -> None:
    """Overwrite the table's data, matching columns by name and preserving its definition."""
    project(df, df.sparkSession.table(table).schema).write.insertInto(
        table, overwrite=True
    )


def save_partitioned(
    df: DataFrame, folder: str, partition_col: str, keep_others: bool = False
) -> None:
    """Write a summary dataset partitioned by ``partition_col``, with one file per partition.

    Overwrites the entire folder by default. With ``keep_others``, uses dynamic partition overwrite
    to replace only the partitions present in ``df``.
    """
    mode = "dynamic" if keep_others else "static"
    writer = df.repartition(
        get_shuffle_partitions(df.sparkSession), partition_col
    ).write
    writer.option("partitionOverwriteMode", mode).parquet(
        folder, "overwrite", partitionBy=partition_col
    )


def clear_partitions(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    partition_col: str,
    days: Iterable[date | None],
) -> None:
    """Overwrite the given date partitions with empty ones."""
    empty_df = empty_frame(spark, schema).drop(partition_col)
    for day in days:
        save(empty_df, files.join(folder, f"{partition_col}={day or _NULL_PARTITION}"))


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
