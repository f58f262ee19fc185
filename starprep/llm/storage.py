"""Materialize intermediate tables for corpus jobs, whose shuffles are roughly corpus-sized."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.runtime import materialize, write_with_metrics

_STORE_CONF = {
    # Shuffle files are no longer needed once the result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: sending one to Python holds several copies of it, all off-heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}


def store(df: DataFrame, options: Mapping[str, object] | None = None) -> DataFrame:
    """`materialize` ``df`` with temporary settings that reduce executor disk and memory usage."""
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _STORE_CONF}
    try:
        for name, value in _STORE_CONF.items():
            conf.set(name, value)
        return materialize(df, options)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def store_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with `store` and return the result and its row count."""
    return write_with_metrics(df, store, F.count("*"))
