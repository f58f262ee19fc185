"""Versioned Parquet tables for merges and streaming sinks.

Plain Parquet cannot update rows or overwrite a table that is being read, so each version writes
its own directory and then a commit marker. Readers see only committed versions: a failed write
leaves the previous snapshot readable, and replaying a version is a no-op.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from starprep.limits import PATCH_ROWS
from starprep.operators.joins import (
    fits_broadcast,
    materialize_for_lookup,
    estimate_size_bytes,
)
from starprep.operators.rows import dedup_by_key, project
from starprep.operators.sifting import bloom_filter_by_keys
from starprep.runtime import materialize, write_with_metrics, scratch_scope
from starprep.sources import files
from starprep.sources.tables import COMPACT_PARQUET_OPTIONS, empty_frame

MergeFunction = Callable[[DataFrame], DataFrame]

VERSION_COLUMN = "step"
ACTION_COLUMN = "action"
INSERTED = "inserted"
CHANGED = "changed"
REMOVED = "removed"
_CHANGED_IN_COLUMN = "changed_in"
# Above this fraction of the table, merging deltas on read costs more than one full rewrite.
_MAX_PATCH_FRACTION = 1 / 8


def latest_by(keys: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest version of each key."""
    return lambda rows: dedup_by_key(rows, keys, [VERSION_COLUMN], last=True)


def keep_all(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged, as a merge function that only compacts small versions."""
    return rows


class VersionedTable:
    """A table stored as snapshot and delta versions, numbered consecutively from 0.

    ``fold`` merges rows from several versions, identified by the ``step`` column; without it the
    table is append-only. The cost of writing a delta scales with its size, not the table's. With
    ``fold``, the table is compacted every ``fold_after`` versions to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        fold: MergeFunction | None = None,
        fold_after: int = 32,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.fold = fold
        self.fold_after = fold_after
        self.options = options or {}

    def read(
        self, before: int | None = None, initial: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest state, or the state ``before`` a version; ``initial`` if there is none."""
        versions = self.live_steps(before)
        rows = self.rows_of(versions) if versions or initial is None else initial
        return project(
            self.fold(rows) if self.fold and len(versions) > 1 else rows, self.schema
        )

    def replace(self, snapshot: DataFrame) -> None:
        """Commit ``snapshot`` as the next version. It may be derived from `read`."""
        version = self.next_step()
        self._write(snapshot, version, builds_on=version)

    def add(self, changes: DataFrame, version: int | None = None) -> bool:
        """Commit pre-merged ``changes``. Return False if ``version`` is already committed.

        Streams use the batch ID as the version. Only the latest version can be replayed.
        """
        versions = self.live_steps()
        version = versions.stop if version is None else version
        if version == versions.stop - 1:
            return False
        if version != versions.stop:
            raise ValueError(
                f"{self.folder} expects step {versions.stop}, not {version}"
            )
        if versions and self.fold and version % self.fold_after == 0:
            delta = project(changes, self.schema).withColumn(
                VERSION_COLUMN, F.lit(version)
            )
            self._write(
                self.fold(self.rows_of(versions).unionByName(delta)),
                version,
                builds_on=version,
            )
        else:
            self._write(changes, version, builds_on=versions.start)
        return True

    def superseded(self) -> list[str]:
        """Return the obsolete version directories that a retention policy can delete."""
        return [
            self._step_folder(version) for version in range(self.live_steps().start)
        ]

    def next_step(self) -> int:
        """Find the first uncommitted version by binary search, avoiding a directory listing."""
        upper = 1
        while self._marked(upper - 1):
            upper *= 2
        return bisect(
            range(upper - 1), False, upper // 2, key=lambda v: not self._marked(v)
        )

    def live_steps(self, before: int | None = None) -> range:
        """Return the versions that make up the latest state, or the state ``before`` a version."""
        stop = self.next_step() if before is None else min(self.next_step(), before)
        return range(int(self._marked(stop - 1)) if stop else 0, stop)

    def rows_of(self, versions: range) -> DataFrame:
        """Read the unmerged rows of ``versions``, with each row's version in ``step``."""
        schema = StructType([*self.schema, StructField(VERSION_COLUMN, LongType())])
        if not versions:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        if len(versions) <= self.fold_after:
            return reader.parquet(*map(self._step_folder, versions))
        return reader.parquet(self.folder).filter(
            F.col(VERSION_COLUMN).between(versions[0], versions[-1])
        )

    def _marker(self, version: int) -> str:
        return files.join(self.folder, "_steps", str(version))

    def _marked(self, version: int) -> str:
        """Read the commit marker, which holds the base version; empty if uncommitted."""
        text = files.read_text(self.spark, self._marker(version), default="")
        return text if text.endswith("\n") else ""

    def _step_folder(self, version: int) -> str:
        return files.join(self.folder, f"{VERSION_COLUMN}={version}")

    def _write(self, rows: DataFrame, version: int, builds_on: int) -> None:
        writer = project(rows, self.schema).write.options(**self.options)
        writer.parquet(self._step_folder(version), mode="overwrite")
        files.write_text(self.spark, self._marker(version), f"{builds_on}\n")


class KeyedTable:
    """A merge-on-read table with one row per ``key``, where each load writes only changed rows.

    Reads anti-join the base snapshot against the keys in later deltas. While the deltas are
    small, their keys are broadcast and the snapshot is not shuffled. Once large loads have
    changed much of the table, it is compacted so that readers need not merge them repeatedly.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: str,
        fold_after: int = 32,
    ):
        self.schema, self.key = schema, key
        metadata_fields = StructField(ACTION_COLUMN, StringType()), StructField(
            _CHANGED_IN_COLUMN, LongType()
        )
        storage_schema = StructType([*schema, *metadata_fields])
        self.steps = VersionedTable(
            spark,
            folder,
            storage_schema,
            self._latest,
            fold_after,
            COMPACT_PARQUET_OPTIONS,
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self.steps.replace(
            rows.withColumns(
                dict.fromkeys((ACTION_COLUMN, _CHANGED_IN_COLUMN), F.lit(None))
            )
        )

    def apply(
        self, changes: DataFrame, actions_to_count: Sequence[str]
    ) -> dict[str, int]:
        """Commit ``changes``, at most one per key, and return counts for ``actions_to_count``.

        A change whose ``action`` is `REMOVED` deletes its key; any other is an upsert.
        `INSERTED` must only be used for keys that are not already in the table.
        """
        version = self.steps.next_step()
        _, change_count, *counts = write_with_metrics(
            changes.withColumn(_CHANGED_IN_COLUMN, F.lit(version)),
            lambda rows: self.steps.add(rows, version),
            F.count("*"),
            *_count_actions(actions_to_count),
        )
        if change_count > PATCH_ROWS.of(changes):
            self._absorb_large_changes()
        return dict(zip(actions_to_count, counts))

    def align_with(self, rows: DataFrame) -> dict[str, int]:
        """Sync the table to ``rows`` and return the inserted, changed and removed counts.

        ``rows`` must be unique by key and is read twice. The diff shuffles only keys and 64-bit
        row hashes. If the diff is large, the table is overwritten with `replace`.
        """
        actions_to_count = (INSERTED, CHANGED, REMOVED)
        with scratch_scope(self.steps.spark):
            if self.steps.rows_of(self.steps.live_steps()).isEmpty():
                _, inserted_count = write_with_metrics(rows, self.replace, F.count("*"))
                return {INSERTED: inserted_count, CHANGED: 0, REMOVED: 0}
            actions, key_count, *counts = write_with_metrics(
                self._compared_with(project(rows, self.schema)),
                lambda diff: materialize(
                    diff.dropna(subset=ACTION_COLUMN), COMPACT_PARQUET_OPTIONS
                ),
                F.count("*"),
                *_count_actions(actions_to_count),
            )
            if sum(counts) > max(PATCH_ROWS.of(rows), key_count * _MAX_PATCH_FRACTION):
                self.replace(rows)
            else:
                upserts = bloom_filter_by_keys(rows, actions, self.key, "semi")
                self.apply(actions.join(upserts, self.key, "left"), actions_to_count)
        return dict(zip(actions_to_count, counts))

    def read(self, named_by: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered to the keys in the materialized table ``named_by``.

        ``action`` reflects the latest load and is null for rows that load did not change.
        """
        live_versions = self.steps.live_steps()
        if named_by is not None and not fits_broadcast(named_by.select(self.key)):
            # Most keys in a large load are new and can be pruned by scanning only the key column.
            existing_keys = self.steps.rows_of(live_versions).select(self.key)
            named_by = materialize(
                bloom_filter_by_keys(existing_keys, named_by, self.key, "semi")
            )

        def read_versions(versions: range) -> DataFrame:
            rows = self.steps.rows_of(versions)
            return (
                rows
                if named_by is None
                else bloom_filter_by_keys(rows, named_by, self.key, "semi")
            )

        rows = read_versions(live_versions[:1])
        if len(live_versions) > 1:
            updates_and_deletes = self.steps.rows_of(live_versions[1:]).filter(
                ~F.col(ACTION_COLUMN).eqNullSafe(INSERTED)
            )
            unchanged = bloom_filter_by_keys(
                rows,
                materialize_for_lookup(updates_and_deletes.select(self.key)),
                self.key,
                "anti",
            )
            # A single delta has at most one change per key, so it needs no deduplication shuffle.
            merge_fn = self._latest if len(live_versions) > 2 else _drop_tombstones
            rows = unchanged.unionByName(merge_fn(read_versions(live_versions[1:])))
        action = F.when(
            F.col(_CHANGED_IN_COLUMN) == live_versions.stop - 1, F.col(ACTION_COLUMN)
        )
        return rows.select(*self.schema.names, action.alias(ACTION_COLUMN))

    def _compared_with(self, rows: DataFrame) -> DataFrame:
        """Diff the table against ``rows``, returning each key's ``action`` (null if unchanged)."""
        # xxhash64 skips nulls, so include a null indicator for each column.
        row_hash = F.xxhash64(
            *self.schema.names, *[F.isnull(name) for name in self.schema.names]
        )
        old_hash = F.max(F.when(~F.col("_new"), F.col("_digest")))
        new_hash = F.max_by("_digest", "_new")
        action = (
            F.when(old_hash.isNull(), INSERTED)
            .when(~F.bool_or("_new"), REMOVED)
            .when(old_hash != new_hash, CHANGED)
        )
        before, after = [
            df.select(self.key, row_hash.alias("_digest"), F.lit(is_new).alias("_new"))
            for df, is_new in ((self.read(), False), (rows, True))
        ]
        # Keys are unique on each side, so map-side aggregation would only waste memory.
        return (
            before.union(after)
            .repartition(self.key)
            .groupBy(self.key)
            .agg(action.alias(ACTION_COLUMN))
        )

    def _absorb_large_changes(self) -> None:
        """Compact the table, keeping the latest actions, if deltas are large relative to the base."""
        live_versions = self.steps.live_steps()
        base_bytes, delta_bytes = [
            estimate_size_bytes(self.steps.rows_of(versions))
            for versions in (live_versions[:1], live_versions[1:])
        ]
        if delta_bytes > base_bytes * _MAX_PATCH_FRACTION:
            with scratch_scope(self.steps.spark):
                self.steps.replace(
                    self.read().withColumn(
                        _CHANGED_IN_COLUMN, F.lit(live_versions.stop)
                    )
                )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return _drop_tombstones(latest_by([self.key])(rows))


def _count_actions(actions: Sequence[str]) -> list[Column]:
    return [F.count_if(F.col(ACTION_COLUMN) == action) for action in actions]


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col(ACTION_COLUMN).eqNullSafe(REMOVED))
