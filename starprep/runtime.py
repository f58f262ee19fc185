"""Utilities for Spark sessions, shared scratch storage, concurrent actions and step logging."""

from __future__ import annotations

import logging
import tempfile
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starprep.sources import files

log = logging.getLogger("starprep")

_materialized: ContextVar[list[str]] = ContextVar("materialized")

# Small row groups allow parallel reads of a scratch file that one task wrote after exploding rows.
_ROW_GROUP_BYTES = 8 << 20

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Streaming state grows with the number of listings, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # A refresh generates far more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings do not affect results, so any session works."""
    builder = SparkSession.builder.appName("starprep")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, also used to size range partitioning and salting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starprep-"))
        root = sc.getCheckpointDir()
    return files.join(root, f"starprep-{label}-{uuid.uuid4().hex}")


def write_scratch(
    spark: SparkSession, label: str, write_fn: Callable[[str], None]
) -> str:
    """Call ``write_fn`` on a new scratch path and return the path. See `materialize` for cleanup."""
    folder = new_scratch_path(spark, label)
    write_fn(folder)
    fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    _materialized.get([]).append(folder)
    return folder


def materialize(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to shared scratch storage with the given Parquet ``options`` and read it back.

    The result is computed once, survives executor loss, has no lineage and has a known size.
    Its folder is deleted when the enclosing `scratch_scope` exits, or otherwise at shutdown.
    """
    spark = df.sparkSession
    writer = df.write.options(
        **{"parquet.block.size": _ROW_GROUP_BYTES, **(options or {})}
    )
    folder = write_scratch(spark, "step", writer.parquet)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in this block on exit. Use for jobs that write out their results."""
    folders: list[str] = []
    token = _materialized.set(folders)
    try:
        yield
    finally:
        _materialized.reset(token)
        for folder in folders:
            fs, hadoop_path = files.resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


def materialize_with_cleanup(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete its intermediate scratch data."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(materialize, compute_fn())


def write_with_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], Any], *metrics: Column
) -> tuple:
    """Call ``write_fn`` on ``df``; return its result followed by metrics from the same pass."""
    observation = Observation()
    result = write_fn(
        df.observe(
            observation, *[metric.alias(str(i)) for i, metric in enumerate(metrics)]
        )
    )
    return result, *[observation.get[str(i)] for i in range(len(metrics))]


def materialize_with_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the count of all rows, or of those matching ``where``."""
    return write_with_metrics(
        df, materialize, F.count("*") if where is None else F.count_if(where)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        with_session = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, with_session(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def logged_step(name: str) -> Iterator[None]:
    """Log a step's start, outcome and duration. Exceptions are re-raised."""
    log.info("%s: started", name)
    start_time = time.monotonic()
    try:
        yield
    except BaseException as error:
        log.error(
            "%s: failed after %.1f s: %s", name, time.monotonic() - start_time, error
        )
        raise
    log.info("%s: finished in %.1f s", name, time.monotonic() - start_time)
