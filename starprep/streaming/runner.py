"""Read streaming file sources and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starprep.listings import inputs, schema
from starprep.listings.warehouse import Warehouse
from starprep.runtime import scratch_scope
from starprep.sources import files
from starprep.sources.versioned import MergeFunction, VersionedTable

BatchHandler = Callable[[DataFrame, int], object]

# Process a backlog in batches of this size to limit reprocessing after an interruption.
_MAX_BYTES_PER_BATCH = 64 << 30


@dataclass(frozen=True)
class Pace:
    """Trigger settings. By default, a stream processes all available files and then stops.

    With ``poll_seconds`` it keeps polling for new files. ``files_per_batch`` limits each batch by
    file count instead of by size.
    """

    files_per_batch: int | None = None
    poll_seconds: float | None = None


class StreamingJob:
    """A named streaming job whose checkpoint and tables share a warehouse directory."""

    def __init__(
        self, spark: SparkSession, name: str, output_dir: str | None, pace: Pace
    ):
        self.spark = spark
        self.name = name
        self.warehouse = Warehouse(spark, output_dir)
        self.pace = pace

    def path(self, name: str) -> str:
        """Return the path of ``name`` under this job's warehouse directory."""
        return self.warehouse.path("streams", self.name, name)

    def table(
        self, name: str, table_schema: StructType, merge_fn: MergeFunction | None = None
    ) -> VersionedTable:
        """Return a sink table for this job that commits each batch as one version."""
        return VersionedTable(self.spark, self.path(name), table_schema, merge_fn)

    def reader(self, source_schema: StructType | str) -> DataStreamReader:
        """Create a file stream reader with an explicit schema and this job's batch size limit."""
        reader = self.spark.readStream.schema(source_schema)
        if self.pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.pace.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", _MAX_BYTES_PER_BATCH)
        # By default, Spark skips new files whose modification time is over a week old.
        return reader.option("maxFileAge", "36500d")

    def read_table(
        self, data_dir: str, name: str, table_schema: StructType
    ) -> DataFrame:
        """Read a Parquet table in ``data_dir`` as a stream."""
        # Use a glob so that the name matches either a single file or a directory of incoming files.
        return self.reader(table_schema).parquet(
            files.join(data_dir, f"{{{name}.parquet}}")
        )

    def read_feed(self, data_dir: str) -> DataFrame:
        """Read the raw feed in ``data_dir`` as a stream."""
        return self.read_table(data_dir, inputs.FEED, schema.RAW)

    def run(
        self, rows: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> None:
        """Call ``handler(batch, batch_id)`` for each batch not committed by an earlier run.

        On restart, Spark replays the uncommitted batch with the same rows and batch ID.
        """

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                handler(batch, batch_id)

        writer = (
            rows.writeStream.outputMode(output_mode)
            .option("checkpointLocation", self.path("checkpoint"))
            .foreachBatch(process_batch)
        )
        if self.pace.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.pace.poll_seconds} seconds")
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
