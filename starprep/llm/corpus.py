"""Corpus table reader and column helpers shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.sources import files


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to their standard types, plus any ``extra_cols``."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("string"), *extra_cols
    )


def split_words(text: Column, separators: str) -> Column:
    """Split ``text`` on any of the ASCII ``separators``, dropping empty tokens.

    In Java, splitting on separators is several times faster than matching runs of non-separators.
    """
    char_class = "".join(f"\\x{ord(separator):02X}" for separator in separators)
    return F.array_remove(F.split(text, f"[{char_class}]"), "")


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether a row is in ``fold``, by the CRC-32 of its ``doc_id`` string; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
