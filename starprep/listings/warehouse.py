"""The output directory for tables, intermediate outputs, reports, quarantined rows and logs."""

from __future__ import annotations

import hashlib
import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starprep.runtime import log, write_with_metrics, new_scratch_path
from starprep.sources import files
from starprep.sources.tables import ensure_table, save


class Warehouse:
    """An output directory. ``root`` defaults to a new directory in shared scratch space.

    Its catalog namespaces are ``<name>_staging`` and ``<name>_star``. The name is derived from
    a hash of the root path, so that two warehouses never share a table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = files.qualify_path(
            spark, str(root or new_scratch_path(spark, "warehouse"))
        )
        self.name = f"listings_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"

    def path(self, *parts: str) -> str:
        return files.join(self.root, *parts)

    def table(self, layer: str, name: str, schema: StructType) -> str:
        """Create the table and its namespace if they do not exist; return the qualified name."""
        qualified_name = f"{self.name}_{layer}.{name}"
        ensure_table(self.spark, qualified_name, schema, self.path(layer))
        return qualified_name

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a report and return the saved data."""
        return save(df, self.path("reports", name))

    def quarantine(self, name: str, df: DataFrame) -> int:
        """Overwrite a quarantine table and return its row count."""
        table_dir = self.path("quarantine", name)
        return write_with_metrics(
            df, lambda observed_df: save(observed_df, table_dir), F.count("*")
        )[1]

    def record(self, event: str, **metrics) -> None:
        """Log an event and persist it to the event log, a directory of single-line JSON files."""
        log.info("%s: %s", event, metrics)
        now = datetime.now(UTC)
        entry = json.dumps({"event": event, "at": now.isoformat(), **metrics})
        filename = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}-{event}.json"
        files.write_text(self.spark, self.path("log", filename), entry + "\n")

    def history(self, event: str) -> list[dict]:
        """Return an event's log entries, oldest first, skipping partially written entries."""
        filenames = files.list_names(self.spark, self.path("log"))
        raw_entries = [
            files.read_text(self.spark, self.path("log", filename))
            for filename in filenames
            if filename.endswith(f"-{event}.json")
        ]
        return [json.loads(entry) for entry in raw_entries if entry.endswith("\n")]
