"""Incrementally loaded warehouse tables and the markers that track which are active.

Full refreshes and incremental loads write a layer to different paths. A marker file per layer
directs readers to the incremental tables; the next full refresh clears it.
"""

from __future__ import annotations

import json
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from starprep.listings import schema
from starprep.listings.schema import COLLECTED, ID, STAR
from starprep.operators.dimensions import Dimension, Star
from starprep.sources import files
from starprep.sources.versioned import KeyedTable, VersionedTable, keep_all

Layer = Literal["staging", "star"]

APPENDED = "annonces_appended"
UPSERTED = "annonces_merged"

# A row's position in its source feed. Null for the rows the table was initialised with.
FEED_ORDER = "feed_ord"
STAGING = StructType([*schema.STAGED, schema.RAW[COLLECTED]]).add(
    FEED_ORDER, LongType()
)


class MergedTables:
    """The merged staging, fact and dimension tables of the warehouse at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        star_dir = files.join(root, "merged_star")
        self.staging = KeyedTable(
            spark, files.join(root, "staging", UPSERTED), STAGING, ID
        )
        self.fact = KeyedTable(
            spark, files.join(star_dir, STAR.fact_table), schema.FACT, ID
        )
        self.dimensions = {
            dim: VersionedTable(
                spark,
                files.join(star_dir, dim.table),
                schema.DIMENSION_SCHEMAS[dim],
                keep_all,
            )
            for dim in STAR.dimensions
        }

    def star(self, *dimensions: Dimension) -> Star:
        """Read the facts with their latest ``action`` and the given dimensions (all by default)."""
        return Star(STAR, self.fact.read(), self.members(*dimensions))

    def members(self, *dimensions: Dimension) -> dict[Dimension, DataFrame]:
        """Read the given dimension tables (all by default)."""
        return {
            dim: self.dimensions[dim].read() for dim in dimensions or STAR.dimensions
        }

    def note(self, layer: Layer) -> dict:
        """Read the layer's marker, or return ``{}`` if it is missing, cleared or incomplete."""
        text = files.read_text(self.spark, self._note_path(layer), default="")
        return json.loads(text) if text.endswith("\n") else {}

    def take_over(self, layer: Layer, **metadata) -> None:
        """Write the marker that directs the layer's readers to the incremental tables."""
        files.write_text(
            self.spark, self._note_path(layer), json.dumps(metadata) + "\n"
        )

    def hand_back(self, layer: Layer) -> None:
        """Clear the marker so readers use the full-refresh tables. The next merge reinitialises."""
        if self.note(layer):
            self.take_over(layer)

    def _note_path(self, layer: Layer) -> str:
        return files.join(self.root, "in_use", f"{layer}.json")
