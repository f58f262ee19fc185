"""Detect benchmark passages in documents with a prefix-filtered join in pure Spark SQL functions.

Each window of a benchmark item is a set of short shingles, ordered by corpus frequency. A document
that contains the window contains all of its shingles, so the rarest one is enough as the join
prefix. Its offset in the window determines where the window would start in the document; if the
window is within the document's bounds, the words at that position are compared exactly.

The benchmark is broadcast in chunks based on its measured size. Documents are scanned twice per
chunk, once to count shingles and once to match, and only their hits are shuffled.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.limits import SizeLimit
from starprep.llm.corpus import id_and_text, split_words
from starprep.llm.storage import store
from starprep.operators.joins import fits_broadcast
from starprep.runtime import materialize_with_cleanup, write_with_metrics

# Target size in bytes of each broadcast chunk of benchmark windows.
INDEX_BYTES = SizeLimit("spark.starprep.llm.indexBytes", 64 << 20)

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_SHINGLE_WORDS = 3
_ROW_BYTES = 96

# Every document has a sentinel row at this position, representing the document itself.
_DOCUMENT_ROW_SENTINEL = -1


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Find all matches of ``window`` consecutive words of a benchmark item (``item_id``, ``text``).

    A shorter item forms a single window. Words are runs of letters, digits and non-ASCII
    characters, with A-Z lowercased. Returns one row per row of ``docs``: ``doc_id``, ``n_words``,
    and the sorted arrays ``hit_words`` (zero-based positions of matched words) and ``item_ids``.

    Texts that are null or have no words never match, on either side. Items that share an id are
    listed once; an item with a null id adds to ``hit_words`` but not ``item_ids``. Duplicate rows
    are preserved, long texts are not truncated, and extra columns are ignored. An empty benchmark
    produces no hits, and empty ``docs`` produce no rows.
    """
    hits = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_hits_per_row(docs, benchmark, window)
    )
    repeat_index = F.explode(F.sequence(F.lit(1), "repeats"))
    return hits.withColumn("repeats", repeat_index).drop("text_hash", "repeats")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the rows of ``docs`` that contain any benchmark window, preserving all columns.

    Each row is checked on its own text, even if its id is null or duplicated. Null texts are kept.
    """

    def find_contaminated_keys() -> DataFrame:
        hits = _find_hits_per_row(docs, benchmark, window).filter(
            F.size("hit_words") > 0
        )
        return hits.select(F.array("doc_id", "text_hash").alias("row"))

    drop_keys = materialize_with_cleanup(docs.sparkSession, find_contaminated_keys)
    join_condition = (
        F.array("doc_id", F.xxhash64("text")).cast("array<bigint>") == drop_keys["row"]
    )
    return docs.join(
        F.broadcast(drop_keys) if fits_broadcast(drop_keys) else drop_keys,
        join_condition,
        "anti",
    )


def _find_hits_per_row(docs: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """Aggregate hits by ``doc_id`` and ``text_hash``, with the input row count as ``repeats``."""
    row_bytes = F.octet_length("window") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    windows, total_bytes, widths = write_with_metrics(
        _item_windows(benchmark, window),
        store,
        F.sum(row_bytes + _ROW_BYTES),
        F.collect_set("width"),
    )
    num_chunks = max(math.ceil((total_bytes or 0) / INDEX_BYTES.of(docs)), 1)
    chunk_id = F.pmod(F.xxhash64("window", "item_id"), F.lit(num_chunks))
    shingles = _document_shingles(id_and_text(docs), sorted(widths) or [_SHINGLE_WORDS])

    chunk_hits = []
    for i in range(num_chunks):
        hits = _find_occurrences(
            shingles, _prefixes(windows.filter(chunk_id == i), shingles)
        )
        chunk_hits.append(store(hits.filter(~F.col("is_own_row")) if i else hits))

    positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    return (
        reduce(DataFrame.union, chunk_hits)
        .groupBy("doc_id", "text_hash", "n_words")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(positions)))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.count_if("is_own_row").alias("repeats"),
        )
    )


def _words() -> Column:
    text = F.coalesce(F.col("text"), F.lit(""))
    # `lower` is much faster but also lowercases non-ASCII letters, so use it only for ASCII text.
    lowercased = F.when(
        F.length(text) == F.octet_length(text), F.lower(text)
    ).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return split_words(lowercased, _SEPARATORS).alias("words")


def _shingle_hash(start: Column) -> Column:
    """Hash the ``width`` words beginning at position ``start``."""
    offsets = range(_SHINGLE_WORDS)
    return F.xxhash64(
        *[F.when(F.col("width") > i, F.get("words", start + i)) for i in offsets]
    )


def _item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return each item's distinct windows, with their ``length`` and shingle ``width``."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    length = F.least(F.size("words"), F.lit(window))
    return (
        benchmark.select("item_id", _words())
        .select("item_id", "words", F.explode(starts).alias("start"))
        .select(
            "item_id",
            F.concat_ws(" ", F.slice("words", F.col("start"), window)).alias("window"),
            length.alias("length"),
            F.least(length, F.lit(_SHINGLE_WORDS)).alias("width"),
        )
        .filter(F.col("length") > 0)
        .distinct()
    )


def _document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``docs`` into one row per word and shingle width. These rows are never shuffled."""
    positions = F.sequence(F.lit(_DOCUMENT_ROW_SENTINEL), F.size("words") - 1)
    is_sentinel = (F.col("place") == _DOCUMENT_ROW_SENTINEL) & (
        F.col("width") == widths[0]
    )
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words())
        .withColumn("width", F.explode(F.lit(list(widths))))
        .withColumn("place", F.explode(positions))
        .withColumns(
            {"shingle": _shingle_hash(F.col("place")), "is_own_row": is_sentinel}
        )
    )


def _prefixes(windows: DataFrame, document_shingles: DataFrame) -> DataFrame:
    """Return each window with its rarest shingle as ``prefix``, and that shingle's ``offset``."""
    window_shingles = (
        windows.withColumn("words", F.split("window", " "))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("width")))
        )
        .withColumn("shingle", _shingle_hash(F.col("offset")))
    )
    shingle_keys = F.broadcast(window_shingles.select("shingle").distinct())
    frequencies = (
        document_shingles.join(shingle_keys, "shingle", "semi")
        .groupBy("shingle")
        .count()
    )
    sort_key = F.struct(
        F.coalesce("count", F.lit(0)), F.col("shingle").alias("prefix"), "offset"
    )
    return (
        window_shingles.join(F.broadcast(store(frequencies)), "shingle", "left")
        .groupBy("item_id", "window", "length")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "window", "length", "rarest.prefix", "rarest.offset")
    )


def _find_occurrences(document_shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return one row per verified window match, plus each document's sentinel row."""
    start = F.col("place") - F.col("offset")
    length = F.col("length")
    n_words = F.size("words")
    in_bounds = (start >= 0) & (start + length <= n_words)
    candidate_text = F.concat_ws(" ", F.slice("words", start + 1, length))
    is_exact_match = F.when(in_bounds, candidate_text == F.col("window"))
    join_condition = (F.col("shingle") == F.col("prefix")) & is_exact_match
    return (
        document_shingles.join(F.broadcast(prefixes), join_condition, "left")
        .filter(F.col("is_own_row") | length.isNotNull())
        .withColumns({"n_words": n_words.cast("bigint"), "start": start})
        .select(
            "doc_id", "text_hash", "n_words", "is_own_row", "start", "length", "item_id"
        )
    )
