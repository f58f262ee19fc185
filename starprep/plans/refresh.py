"""Full refresh pipeline: staging, cleaning, features and star schema, resumable after any stage."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starprep.listings import inputs, schema
from starprep.listings.merged import MergedTables
from starprep.listings.warehouse import Warehouse
from starprep.operators.dimensions import Star
from starprep.plans import cleaning, features, staging, star
from starprep.runtime import log, logged_step, scratch_scope
from starprep.sources import files
from starprep.sources.csv_files import csv_scan
from starprep.sources.tables import table_scan

SourceFormat = Literal["csv", "fixed-csv", "multiline-csv", "parquet"]


@dataclass
class Refresh:
    """A full reload of a warehouse from a Parquet feed or a directory of CSV files.

    With ``csv`` columns are mapped by each file's header, and quoted fields may span lines.
    With ``fixed-csv`` the header is ignored, and each line holds the fields in the standard order.
    Both quarantine bad records, whereas ``multiline-csv`` requires the standard header and fails on
    the first bad record.

    Each stage reads persisted upstream output and fully overwrites its own. Completed stages are
    recorded in the warehouse log, which is the only state needed to resume.
    """

    warehouse: Warehouse
    source: str
    source_format: SourceFormat = "parquet"
    aliases_path: str | None = None
    as_of_year: int = field(default_factory=lambda: date.today().year)

    def run(self, resume: bool = False) -> Star:
        """Run the stages in order, re-raising the first failure.

        With ``resume``, skip stages that earlier runs completed on the same input.
        """
        signature = self._signature()
        runs = self.warehouse.history("refresh_started")
        run_number = len(runs) + 1
        is_resuming = resume and bool(runs) and runs[-1]["signature"] == signature
        first_run = runs[-1]["first_run"] if is_resuming else run_number
        self.warehouse.record(
            "refresh_started", run=run_number, first_run=first_run, signature=signature
        )
        completed_stages = get_completed_stages(self.warehouse)
        stages: dict[str, Callable[[], object]] = {
            "staging": self.stage,
            "clean": self.clean,
            "features": self.enrich,
            "star": self.load_star,
        }
        for name, run_stage in stages.items():
            if name in completed_stages:
                log.info("%s: kept from run %d", name, completed_stages[name])
                continue
            try:
                with logged_step(name), scratch_scope(self._spark):
                    run_stage()
            except BaseException as error:
                self.warehouse.record(
                    "refresh_failed", run=run_number, stage=name, error=repr(error)
                )
                raise
            self.warehouse.record("stage_finished", run=run_number, stage=name)
        self.warehouse.record("refresh_finished", run=run_number)
        return star.read_star(self.warehouse)

    def stage(self) -> None:
        """Stage 1: reload the staging table from the source."""
        if self.source_format in ("csv", "fixed-csv"):
            staging.stage_deliveries(
                self.source, self.warehouse, self.source_format == "csv"
            )
        elif self.source_format == "multiline-csv":
            records = csv_scan(
                self._spark, self.source, schema.TEXT_FIELDS, order=schema.ORDER
            )
            staging.stage_feed(records, self.warehouse)
        else:
            staging.stage_feed(
                inputs.read_feed(self._spark, self.source), self.warehouse
            )

    def clean(self) -> None:
        """Stage 2: write the clean table, its export, the outlier report and the aliases used."""
        staged = table_scan(self._spark, staging.ensure_staging_table(self.warehouse))
        cleaning.clean_staged(staged, self.stored_aliases(), self.warehouse)

    def enrich(self) -> None:
        """Stage 3: derive and export the features."""
        features.export_features(self.clean_table(), self.warehouse, self.as_of_year)

    def load_star(self) -> None:
        """Stage 4: validate the keys, then reload the dimension and fact tables."""
        # Recomputing the features from Parquet is cheaper than parsing their CSV export.
        enriched = features.with_features(self.clean_table(), self.as_of_year)
        star.reload_star(enriched, schema.DATE_ORDER, self.warehouse)

    def stored_aliases(self) -> DataFrame:
        """Copy the aliases into the warehouse for downstream jobs, unless already stored there."""
        return cleaning.store_aliases(self.warehouse, self.aliases_path)

    def clean_table(self) -> DataFrame:
        """Read the clean listings written by stage 2."""
        return cleaning.clean_table(self.warehouse)

    @property
    def _spark(self) -> SparkSession:
        return self.warehouse.spark

    def _signature(self) -> str:
        """Hash the settings and input file fingerprints so stale stage output is never reused."""
        paths = [path for path in (self.source, self.aliases_path) if path]
        state = [
            self.source_format,
            self.as_of_year,
            files.fingerprint_files(self._spark, paths),
        ]
        return hashlib.sha256(repr(state).encode()).hexdigest()


def get_completed_stages(warehouse: Warehouse) -> dict[str, int]:
    """Map each completed stage of the latest refresh to the number of the run that completed it."""
    runs = warehouse.history("refresh_started")
    return {
        entry["stage"]: entry["run"]
        for entry in warehouse.history("stage_finished")
        if entry["run"] >= runs[-1]["first_run"]
    }


def read_refreshed_star(warehouse: Warehouse) -> Star:
    """Read the merged star schema if present, otherwise the one written by a completed refresh."""
    if MergedTables(warehouse.spark, warehouse.root).note("star"):
        return inputs.star(warehouse.spark, warehouse.root)
    if "star" not in get_completed_stages(warehouse):
        raise RuntimeError(f"{warehouse.root} holds no finished refresh")
    return star.read_star(warehouse)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of_year: int | None = None,
) -> DataFrame:
    """Stage, clean and enrich the raw feed, then fully reload the star schema.

    This is the daily job. Each stage logs its outcome, the first failure aborts the run, and reruns
    are idempotent. Surrogate keys are assigned in publication order, and ages are relative to
    ``as_of_year`` (default: the current year). Returns one row per written fact, joined with its
    dimension attributes. Use `Refresh` for CSV input or to resume.
    """
    refresh = Refresh(
        Warehouse(spark, output_dir),
        inputs.table_path(data_dir, inputs.FEED),
        aliases_path=inputs.table_path(data_dir, inputs.ALIASES),
        as_of_year=as_of_year or date.today().year,
    )
    return refresh.run().flatten()
