"""Exact Jaccard similarity join on document word shingles, using a size-aware overlap join.

Shingles are ordered by corpus frequency, rarest first. Two similar sets must then share two
shingles in their short prefixes, which reduces the Jaccard join to an overlap join. The algorithm
follows Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees" (2018):

- small prefixes enumerate their two-shingle subsets and join with each other on those subsets;
- large prefixes probe the posting lists of their shingles and count hits against all other sets;
- the size boundary between small and large is chosen to minimize the total cost.

Every candidate pair is verified on the full sets. Identical sets are deduplicated, and large groups
of near duplicates are pre-clustered to avoid comparing their members pairwise. A bitmap filter
(Sandes, Teodoro and Melo, 2020) prunes pairs just below the threshold before they are emitted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.llm.blocks import Blocks, Columns, KeyGroups, rebatch
from starprep.llm.corpus import id_and_text
from starprep.llm.storage import store, store_with_count
from starprep.llm.words import (
    LOWERCASE_TABLE,
    Words,
    run_offsets,
    enumerate_runs,
    run_start_mask,
    run_sums,
    window_hashes,
)
from starprep.operators.components import connected_components
from starprep.operators.joins import filter_by_keys, salted_lookup
from starprep.runtime import log, materialize_with_cleanup

# Minimum number of shingles that similar prefixes share, and thus the enumerated subset size.
_OVERLAP = 2

# Largest size boundary considered. Bounds the cost table and the number of subsets per row.
_MAX_BOUNDARY = 256

# Cost of shuffling and sorting one subset, relative to scanning one posting list entry.
_SUBSET_COST = 20

_BITMAP_WORDS = 8

# Shingling uses about 20x the text size in memory, so blocks are shingled in slices.
_SLICE_BYTES = 256 << 10

# Posting lists longer than this may contain a large group of near duplicates.
_LONG_LIST_THRESHOLD = 8


@dataclass(frozen=True)
class JaccardJoin:
    """Materialized state for finding near-duplicate pairs and clusters.

    A document's set holds its distinct shingles of ``words`` words, split on ASCII whitespace and
    with A-Z lowercased; a shorter text forms a single shingle. Two documents match if their
    intersection is at least ``percent`` of their union. Shingles are compared by 64-bit hash.

    Texts that are null or have no words produce empty sets and, like rows with a null id, never
    match. Rows that share an id are treated as one document with the matches of all those rows.
    Long texts are not truncated, extra columns are ignored, and empty input produces no rows.
    """

    rows: DataFrame
    sets: DataFrame
    percent: int
    boundary: int | None

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        words: int = 5,
        percent: int = 75,
        boundary: int | None = None,
    ) -> JaccardJoin:
        """Prepare the join. ``boundary`` overrides the cost-based choice; results are the same."""
        if not 50 < percent <= 100:
            raise ValueError("the similarity must be above 50 and at most 100 percent")
        rows = materialize_with_cleanup(
            docs.sparkSession, lambda: _ordered_sets(docs, words, percent)
        )
        distinct_sets = store(
            rows.filter(F.col("digest").isNotNull())
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("id"),
                F.min("n_shingles").alias("size"),
                F.first("shared").alias("shared"),
                F.first("bitmap").alias("bitmap"),
            )
        )
        return cls(rows, distinct_sets, percent, boundary)

    def copies(self) -> DataFrame:
        """Map each duplicate ``doc_id`` to ``copy_of``, the smallest id with an identical set."""
        doc_digests = self.rows.filter(F.col("digest").isNotNull()).select(
            "doc_id", "digest"
        )
        canonical_ids = self.sets.select("digest", F.col("id").alias("copy_of"))
        matched = salted_lookup(doc_digests, canonical_ids, ["digest"])
        return matched.filter(F.col("doc_id") != F.col("copy_of")).drop("digest")

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``doc_id`` < ``other_id``, and ``jaccard``.

        A set is identified by its smallest document id; see `copies` for the others. The number of
        pairs is quadratic in the near duplicates of a text; `classes` avoids enumerating them.
        """
        return self._links_across_classes(self.sets.withColumn("class", F.col("id")))

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (min reachable id) per input row.

        Sets in a long posting list are first compared with a single leader, which clusters near
        duplicates in linear time. The join then finds all matches between different clusters.
        """
        preclusters = _connected_components(
            self._verified(self._candidates_with_leaders())
        ).toDF("id", "class")
        clustered_sets = self.sets.join(preclusters, "id", "left")
        edges = (
            self._links_across_classes(
                clustered_sets.withColumn("class", F.coalesce("class", "id"))
            )
            .drop("jaccard")
            .union(preclusters.filter(F.col("id") != F.col("class")))
            .union(self.copies())
        )
        return (
            self.rows.select("doc_id", "n_shingles")
            .join(
                _connected_components(edges).toDF("doc_id", "component_id"),
                "doc_id",
                "left",
            )
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        )

    def _postings(self, sets: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode each set's prefix into one row per ``shingle``.

        ``reach`` is the maximum size of an intersection that has this shingle among its first two.
        """
        set_cols = ["id", "size", *extra_cols]
        num_shared = F.col("listed")
        prefix_len = (
            F.size("shared") - F.ceil(F.col("size") * self.percent / 100) + _OVERLAP
        )
        prefix = F.posexplode(F.slice("shared", 1, prefix_len.cast("int"))).alias(
            "place", "shingle"
        )
        max_overlap = F.least(
            num_shared - F.col("place") + (_OVERLAP - 1), num_shared
        ).alias("reach")
        postings = sets.select(*set_cols, F.size("shared").alias("listed"), prefix)
        return postings.select(*set_cols, "shingle", max_overlap)

    def _candidates_with_leaders(self) -> DataFrame:
        """Pair the sets in each long posting list with the one having the fewest rarer shingles."""
        postings = self._postings(self.sets)
        sort_key = F.struct(
            F.col("size") - F.col("reach"), *_alias_as_other("id", "size", "reach")
        )
        leaders = store(
            postings.groupBy("shingle")
            .agg(F.min(sort_key).alias("leader"), F.count("*").alias("entries"))
            .filter(F.col("entries") > _LONG_LIST_THRESHOLD)
            .select(
                "shingle", "leader.other_id", "leader.other_size", "leader.other_reach"
            )
        )
        candidates = salted_lookup(postings, leaders, ["shingle"])
        return candidates.filter(
            (F.col("id") != F.col("other_id")) & self._within_reach()
        )

    def _prefixes(self, clustered_sets: DataFrame) -> DataFrame:
        """Materialize each set's ``prefix``, keeping only shingles that can match across clusters.

        ``list_entries`` estimates how many postings from other clusters the prefix would scan.
        """
        postings = store(self._postings(clustered_sets, "class"))
        num_probes = F.col("readers").cast("double")
        num_indexed = F.col("filed")
        scan_cost = F.sum(num_indexed) - F.sum(num_probes * num_indexed) / F.sum(
            num_probes
        )
        cross_cluster_shingles = store(
            postings.groupBy("shingle", "class")
            .agg(
                F.count("*").alias("readers"),
                F.count_if(self._is_filed()).alias("filed"),
            )
            .groupBy("shingle")
            .agg(
                F.when((F.count("*") > 1) & (F.sum(num_indexed) > 0), scan_cost).alias(
                    "foreign"
                )
            )
            .filter(F.col("foreign").isNotNull())
        )
        return store(
            salted_lookup(postings, cross_cluster_shingles, ["shingle"])
            .filter(F.col("foreign").isNotNull())
            .groupBy("id", "size", "class")
            .agg(
                F.sort_array(F.collect_list(F.struct("shingle", "reach"))).alias(
                    "prefix"
                ),
                F.sum("foreign").alias("list_entries"),
            )
            .filter(F.size("prefix") >= _OVERLAP)
            .join(self.sets.select("id", "size", "bitmap"), ["id", "size"])
        )

    def _links_across_classes(self, clustered_sets: DataFrame) -> DataFrame:
        """Run the size-aware join between sets with different ``class`` values."""
        prefixes = self._prefixes(clustered_sets)
        boundary = self.boundary
        if boundary is None:
            by_size = prefixes.groupBy(F.least(F.size("prefix"), F.lit(_MAX_BOUNDARY)))
            boundary = find_min_cost_boundary(
                by_size.agg(F.count("*"), F.sum("list_entries")).collect()
            )
            log.info(
                "prefixes of fewer than %d shingles enumerate their subsets", boundary
            )
        prefixes = prefixes.withColumn("is_large", F.size("prefix") >= boundary)

        # Each posting list has one copy for large probes and one for small probes. Small sets are
        # excluded from the second, because they already join with each other on their subsets.
        probes = _build_index_entries(prefixes, F.array("is_large"))
        index = _build_index_entries(
            prefixes, F.array_distinct(F.array(F.lit(True), ~F.col("is_large")))
        )
        index = index.filter(self._is_filed())
        index = index.select(
            "key", *_alias_as_other("id", "size", "reach", "class", "bitmap")
        )

        # Probe a per-cluster summary of each posting list first, so a set can skip its own cluster
        # in one step, as well as any cluster whose best case cannot meet the threshold.
        cluster_bounds = index.groupBy("key", "other_class").agg(
            F.min("other_size").alias("other_size"),
            F.max("other_reach").alias("other_reach"),
            F.when(F.count("*") == 1, F.first("other_bitmap")).alias("other_bitmap"),
        )
        can_match = self._within_reach() & self._bitmaps_agree()
        candidate_clusters = (
            probes.join(cluster_bounds, "key")
            .filter((F.col("class") != F.col("other_class")) & can_match)
            .drop("other_size", "other_reach", "other_bitmap")
        )
        other_is_smaller = F.array("other_size", "other_id") < F.array("size", "id")
        return self._verified(
            candidate_clusters.join(index, ["key", "other_class"])
            .filter(other_is_smaller & can_match)
            .groupBy("id", "other_id")
            .agg(F.sum("hits").alias("hits"))
            .filter(F.col("hits") >= _OVERLAP)
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        ordered_ids = F.least("id", "other_id").alias("id"), F.greatest(
            "id", "other_id"
        ).alias("other_id")
        pairs = store(candidates.select(*ordered_ids).distinct())
        set_cols = "id", "size", "shared"
        for lookup in (
            self.sets.select(*set_cols),
            self.sets.select(*_alias_as_other(*set_cols)),
        ):
            pairs = salted_lookup(pairs, lookup, lookup.columns[:1])
        overlap = F.col("common")
        total_size = F.col("size") + F.col("other_size")
        return (
            pairs.withColumn(
                "common", F.size(F.array_intersect("shared", "other_shared"))
            )
            .filter(self._enough(overlap, total_size))
            .select("id", "other_id", overlap / (total_size - overlap))
            .toDF("doc_id", "other_id", "jaccard")
        )

    def _is_filed(self) -> Column:
        """Test for the shorter indexing prefix: only the smaller set of a pair is looked up."""
        return self._enough(F.col("reach"), 2 * F.col("size"))

    def _within_reach(self) -> Column:
        return self._enough(
            F.least("reach", "other_reach"), F.col("size") + F.col("other_size")
        )

    def _bitmaps_agree(self) -> Column:
        """Apply the bitmap filter: each differing bit means one set lacks a ``shared`` shingle."""
        left = F.col("bitmap")
        right = F.col("other_bitmap")
        xor_words = [
            left["bits"][i].bitwiseXOR(right["bits"][i]) for i in range(_BITMAP_WORDS)
        ]
        max_overlap = (
            left["shingles"] + right["shingles"] - sum(map(F.bit_count, xor_words))
        ) / 2
        return right.isNull() | self._enough(
            max_overlap, F.col("size") + F.col("other_size")
        )

    def _enough(self, overlap: Column, total_size: Column) -> Column:
        return overlap.cast("long") * (100 + self.percent) >= total_size * self.percent


def find_min_cost_boundary(costs: Iterable[tuple[int, int, float]]) -> int:
    """Return the cheapest prefix size for switching from subset enumeration to posting list scans.

    ``costs`` holds tuples of (prefix size, number of prefixes, postings that they would scan).
    """
    boundary, savings, max_savings = _OVERLAP, 0, 0
    for size, num_prefixes, num_postings in sorted(costs):
        savings += num_postings - _SUBSET_COST * num_prefixes * math.comb(
            size, _OVERLAP
        )
        if size < _MAX_BOUNDARY and savings > max_savings:
            boundary, max_savings = size + 1, savings
    return boundary


def near_duplicate_classes(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Materialize `JaccardJoin.classes` for ``docs`` and clean up the intermediate tables."""
    spark = docs.sparkSession
    return materialize_with_cleanup(
        spark, lambda: JaccardJoin.of(docs, words, percent).classes()
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Texts with no words and rows with a null id are kept. If several rows share an id, the one whose
    text sorts first is kept.
    """
    clusters = near_duplicate_classes(docs, words, percent).filter(
        F.col("doc_id").isNotNull()
    )
    is_canonical = F.col("doc_id") == F.col("component_id")
    rows_per_id = clusters.filter(is_canonical).groupBy("doc_id").count()
    repeated_ids, num_repeated = store_with_count(
        rows_per_id.filter(F.col("count") > 1).select("doc_id")
    )
    drop_ids = store(
        clusters.filter(~is_canonical).select("doc_id").union(repeated_ids)
    )
    unique_docs = filter_by_keys(docs, drop_ids, "doc_id", "anti")
    if not num_repeated:
        return unique_docs
    row = F.struct("*").alias("row")
    repeated_rows = filter_by_keys(docs, repeated_ids, "doc_id", "semi").select(
        "doc_id", "text", row
    )
    first_row = F.min_by("row", F.struct("text", F.to_json("row"))).alias("row")
    return unique_docs.union(
        repeated_rows.groupBy("doc_id").agg(first_row).select("row.*")
    )


def _shingle_sets(block: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in ascending order, and the shingle count per text."""
    slices = rebatch(block.to_batches(), _SLICE_BYTES)
    shingles, sizes = zip(
        *(_compute_shingles(table["text"], width) for table in slices)
    )
    return np.concatenate(shingles), np.concatenate(sizes)


def _compute_shingles(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, LOWERCASE_TABLE)
    counts = np.where(words.counts < width, words.counts > 0, words.counts - width + 1)
    text_indices, positions = enumerate_runs(counts)
    starts = words.first[text_indices] + positions
    widths = np.minimum(words.counts, width)
    shingles = np.empty(len(text_indices), np.uint64)
    for shingle_width in set(widths.tolist()):
        mask = (widths == shingle_width)[text_indices]
        shingles[mask] = window_hashes(words.hashes, starts[mask], shingle_width)
    for text_shingles in np.split(shingles, run_offsets(counts)[1:-1]):
        text_shingles.sort()
    distinct_mask = run_start_mask(text_indices, shingles)
    return shingles[distinct_mask], np.bincount(
        text_indices[distinct_mask], minlength=len(counts)
    )


def _parity_bits(shingles: np.ndarray) -> np.ndarray:
    bucket_counts = np.bincount(
        shingles % (64 * _BITMAP_WORDS), minlength=64 * _BITMAP_WORDS
    )
    return np.packbits(bucket_counts % 2).view(np.int64)


def _ordered_sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute each row's set size and, if it could match, its digest and ``shared`` shingles.

    Shingles unique to one row cannot be in any intersection, so only the rest are listed, rarest
    first, and each flips one bit of the ``bitmap``. Most documents share too few to match.
    """

    def extract_entries(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        shingles, _ = _shingle_sets(block, width)
        return shingles, np.ones(len(shingles), bool)

    def order_by_frequency(block: pa.Table, totals: np.ndarray) -> Columns:
        shingles, sizes = _shingle_sets(block, width)
        frequencies = totals[KeyGroups(shingles).numbers()]
        bounds = run_offsets(sizes)
        num_shared = run_sums(frequencies > 1, bounds)
        can_match = (sizes > 0) & (100 * num_shared >= percent * sizes)
        can_match &= block["doc_id"].is_valid().to_numpy()
        digests, shared_shingles, bitmaps = ([None] * len(sizes) for _ in range(3))
        for i in np.flatnonzero(can_match):
            row_slice = slice(bounds[i], bounds[i + 1])
            digests[i] = xxhash.xxh3_128_digest(shingles[row_slice])
            sort_order = np.argsort(frequencies[row_slice], kind="stable")
            shared_shingles[i] = shingles[row_slice].view(np.int64)[
                sort_order[-num_shared[i] :]
            ]
            bitmaps[i] = num_shared[i], _parity_bits(shared_shingles[i])
        return {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "shared": shared_shingles,
            "bitmap": bitmaps,
        }

    blocks = Blocks.of(id_and_text(docs))
    schema = (
        "doc_id bigint, n_shingles bigint, digest binary, shared array<bigint>, "
        "bitmap struct<shingles bigint, bits array<bigint>>"
    )
    return blocks.map(order_by_frequency, schema, blocks.tally(extract_entries))


def _build_index_entries(prefixes: DataFrame, probe_types: Column) -> DataFrame:
    """Emit a join ``key`` per posting list of each prefix, and per subset of each small prefix."""
    set_cols = ["id", "size", "class", "bitmap"]
    posting_entries = (
        prefixes.select(*set_cols, "prefix", F.explode(probe_types).alias("reader"))
        .select(*set_cols, "reader", F.inline("prefix"))
        .select(*set_cols, F.xxhash64("shingle", "reader"), "reach", F.lit(1))
    )
    prefix_tail = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    subset_key = F.xxhash64("first.shingle", "shingle")
    max_overlap = F.least("first.reach", "reach")
    subset_entries = (
        prefixes.filter(~F.col("is_large"))
        .select(*set_cols, "prefix", F.posexplode("prefix").alias("place", "first"))
        .select(*set_cols, "first", F.inline(prefix_tail))
        .select(*set_cols, subset_key, max_overlap, F.lit(_OVERLAP))
    )
    return posting_entries.union(subset_entries).toDF(*set_cols, "key", "reach", "hits")


def _alias_as_other(*col_names: str) -> list[Column]:
    return [F.col(name).alias(f"other_{name}") for name in col_names]


def _connected_components(edges: DataFrame) -> DataFrame:
    """Materialize a mapping from each document in ``edges`` to the smallest id in its component."""
    return store(
        connected_components(edges.select("doc_id", "other_id", F.lit(0))).drop("size")
    )
