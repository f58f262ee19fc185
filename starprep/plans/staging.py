"""Stage 1: load raw records into the staging table, one typed row per listing."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.functions.parsing import parse_number
from starprep.listings import inputs, schema
from starprep.listings.merged import MergedTables
from starprep.listings.schema import FIELDS, ID, NUMBERS, ORDER
from starprep.listings.warehouse import Warehouse
from starprep.operators.keys import require_primary_key
from starprep.operators.rows import dedup_by_key, require_columns
from starprep.runtime import (
    run_in_parallel,
    materialize,
    write_with_metrics,
    scratch_scope,
)
from starprep.sources.deliveries import parse_by_header, parse_records, scan_lines
from starprep.sources.tables import table_reload, table_scan


def cast_numeric_fields(records: DataFrame) -> DataFrame:
    """Cast the six numeric fields to unrounded doubles; unparseable values become null."""
    return records.withColumns({name: parse_number(name) for name in NUMBERS})


def filter_records_with_id(records: DataFrame) -> DataFrame:
    """Return the records with a non-null id, which staging requires."""
    return records.filter(F.col(ID).isNotNull())


def without_id(records: DataFrame) -> DataFrame:
    """Return the records with a null id, tagged with a quarantine ``reason``."""
    return records.filter(F.col(ID).isNull()).withColumn("reason", F.lit("missing_id"))


def first_records(records: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate by id, keeping the first record, and cast numeric fields. Drops null ids."""
    records_with_id = filter_records_with_id(records).select(*FIELDS, ORDER)
    return cast_numeric_fields(
        dedup_by_key(records_with_id, [ID], [ORDER], copies=copies)
    )


def ensure_staging_table(warehouse: Warehouse) -> str:
    """Create the staging table if it does not exist and return its catalog name."""
    return warehouse.table("staging", "annonces", schema.STAGED)


def stage_feed(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Reload the staging table from raw records, quarantining those without an id."""
    require_columns(feed, [*FIELDS, ORDER])
    return _reload_staging_table(
        filter_records_with_id(feed), without_id(feed), warehouse
    )


def stage_deliveries(
    input_dir: str, warehouse: Warehouse, by_header: bool = True
) -> DataFrame:
    """Reload the staging table from all CSV files under ``input_dir``, in file name order.

    Columns are mapped from each file's header, and an unrecognized header fails the load. If
    ``by_header`` is false, fields are mapped by position in the standard column order. Records with
    malformed quoting, too many fields or no id are quarantined with that reason.
    """
    parse = parse_by_header if by_header else parse_records
    with scratch_scope(warehouse.spark):
        return _reload_staging_table(
            *parse(scan_lines(warehouse.spark, input_dir), FIELDS, ID), warehouse
        )


def _reload_staging_table(
    accepted: DataFrame, rejected: DataFrame, warehouse: Warehouse
) -> DataFrame:
    table = ensure_staging_table(warehouse)
    stage_records(
        accepted, rejected, warehouse, lambda listings: table_reload(listings, table)
    )
    MergedTables(warehouse.spark, warehouse.root).hand_back("staging")
    return table_scan(warehouse.spark, table)


def stage_records(
    accepted: DataFrame,
    rejected: DataFrame,
    warehouse: Warehouse,
    reload: Callable[[DataFrame], None],
) -> None:
    """Deduplicate once, validate the primary key, ``reload`` the result and log record counts."""
    deduplicated = first_records(accepted, copies="records")
    with scratch_scope(warehouse.spark):
        quarantined_count, (listings, staged_count, accepted_count) = run_in_parallel(
            warehouse.spark,
            lambda: warehouse.quarantine("staging", rejected),
            lambda: write_with_metrics(
                deduplicated, materialize, F.count("*"), F.zeroifnull(F.sum("records"))
            ),
        )
        require_primary_key(listings, [ID], "the staging table")
        reload(listings)
    warehouse.record(
        "staging_reloaded",
        rows_read=accepted_count + quarantined_count,
        rows_staged=staged_count,
        repeats_dropped=accepted_count - staged_count,
        rows_quarantined=quarantined_count,
    )


def stage_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload the staging table from the feed, so that downstream stages see each listing once.

    Only a listing's first record is kept, even if a later one is more complete. String fields are
    unchanged and unparseable numbers become null. Records without an id go to
    ``quarantine/staging``, and a feed with a missing column is rejected. Returns the reloaded
    table: the 13 listing fields and ``row_ord``.
    """
    return stage_feed(inputs.feed(spark, data_dir), Warehouse(spark, output_dir))
