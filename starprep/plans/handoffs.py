"""Run the feature stage or star schema load from a CSV hand-off.

The files may have been written or edited outside the pipeline.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType

from starprep.functions.parsing import (
    parse_date,
    parse_date_strict,
    parse_number,
    parse_exact_integer,
)
from starprep.listings import schema
from starprep.listings.schema import ID, ORDER
from starprep.listings.warehouse import Warehouse
from starprep.operators.dimensions import Star
from starprep.plans.features import features_folder, export_features
from starprep.plans.star import reload_star
from starprep.runtime import logged_step, scratch_scope
from starprep.sources.deliveries import parse_by_header, scan_lines


def read_handoff(
    input_dir: str,
    expected_schema: StructType,
    warehouse: Warehouse,
    stage: str,
    strict: bool = False,
) -> DataFrame:
    """Read a CSV hand-off as typed records, with ``row_ord`` based on file name and row position.

    Columns are matched by header name, and all are required. Malformed records and those without an
    id are quarantined under ``stage``. Invalid numbers become null. Invalid dates become null, or
    raise an error if ``strict`` is set.
    """

    def parse_field(field: StructField) -> Column:
        if field.dataType == StringType():
            return F.col(field.name)
        if field.dataType == DateType():
            return (parse_date_strict if strict else parse_date)(field.name)
        if field.dataType == DoubleType():
            return parse_number(field.name)
        return parse_exact_integer(field.name).try_cast(field.dataType)

    lines = scan_lines(warehouse.spark, input_dir)
    records, rejected = parse_by_header(
        lines, expected_schema.names, ID, required=expected_schema.names
    )
    warehouse.record(
        "handoff_read", stage=stage, rejected=warehouse.quarantine(stage, rejected)
    )
    return records.select(
        *[parse_field(field).alias(field.name) for field in expected_schema], ORDER
    )


def enrich_handoff(
    clean_dir: str, warehouse: Warehouse, as_of_year: int | None = None
) -> str:
    """Rebuild the feature hand-off from clean CSV files, preserving row order; return its path."""
    with logged_step("features"), scratch_scope(warehouse.spark):
        clean = read_handoff(clean_dir, schema.CLEAN_FIELDS, warehouse, "features")
        export_features(clean.orderBy(ORDER), warehouse, as_of_year)
    return features_folder(warehouse)


def load_handoff(features_dir: str, warehouse: Warehouse) -> Star:
    """Reload the star schema from a feature hand-off without recomputing its features.

    Surrogate keys are assigned in order of first occurrence. An invalid date or a duplicate id
    fails the load before anything is overwritten.
    """
    with logged_step("star"), scratch_scope(warehouse.spark):
        features = read_handoff(
            features_dir, schema.FEATURES, warehouse, "star", strict=True
        )
        return reload_star(features, ORDER, warehouse)
