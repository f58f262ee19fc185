"""Number rows in source file order, which Spark scans do not preserve.

A file too large for a single writer may be split into chunks, each in its own folder:
``file=<hex-encoded UTF-8 file name>/first_line=<the chunk's starting line number>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starprep.operators.joins import lookup
from starprep.operators.ordering import RunningAggregate, with_running_aggregates
from starprep.runtime import materialize, materialize_with_count

_BLOCK_KEYS = ["_path", "_block"]
_CHUNK_PATH_PATTERN = r"/file=([0-9A-Fa-f]++)/first_line=(-?[0-9]++)/[^/]++\z"


def file_block_columns() -> list[Column]:
    """Return the file path and block offset columns for a batch or streaming file source."""
    return [
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    ]


def number_rows(scan_df: DataFrame) -> DataFrame:
    """Replace a scan's `file_block_columns` with ``file_name``, ``line_no`` and ``row_ord``.

    ``line_no`` is 1-based within each file; ``row_ord`` is 1-based across all files sorted by name.
    Tasks read each block sequentially, so only per-block counts are shuffled. Rows are materialized
    once with a monotonically increasing ID, which keeps the numbering stable across reads.
    """
    rows_df = materialize(
        scan_df.withColumn("_counter", F.monotonically_increasing_id())
    )
    is_chunk = F.col("_path").rlike(_CHUNK_PATH_PATTERN)
    encoded_name = F.replace(
        F.substring_index("_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    original_name = F.when(
        is_chunk,
        F.unhex(F.regexp_extract("_path", _CHUNK_PATH_PATTERN, 1)).cast("string"),
    )
    first_line = F.when(
        is_chunk, F.regexp_extract("_path", _CHUNK_PATH_PATTERN, 2).cast("long")
    ).otherwise(1)
    cumulative_rows = F.sum("_rows").over(Window.partitionBy("_path").orderBy("_block"))
    blocks_df, block_count = materialize_with_count(
        rows_df.groupBy(*_BLOCK_KEYS)
        .agg(F.count("*").alias("_rows"), F.max("_counter").alias("_last_counter"))
        .withColumns(
            {
                "file_name": original_name.otherwise(F.url_decode(encoded_name)),
                "_whole_path": F.regexp_replace("_path", _CHUNK_PATH_PATTERN, ""),
                "_last_in_file": first_line - 1 + cumulative_rows,
            }
        )
    )
    aggregates = {"_last_overall": RunningAggregate("sum", "_rows")}
    sort_keys = ["file_name", "_whole_path", "_last_in_file"]
    blocks_df = materialize(
        with_running_aggregates(blocks_df, aggregates, sort_keys, rows=block_count)
    )
    remaining_rows = F.col("_last_counter") - F.col("_counter")
    return lookup(rows_df, blocks_df, _BLOCK_KEYS, match_nulls=False).select(
        "file_name",
        (F.col("_last_in_file") - remaining_rows).alias("line_no"),
        *scan_df.drop(*_BLOCK_KEYS).columns,
        (F.col("_last_overall") - remaining_rows).alias("row_ord"),
    )
