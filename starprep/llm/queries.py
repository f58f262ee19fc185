"""Jobs that run each corpus operator over the full ``documents`` table in a data directory.

The jobs use production settings and return one compact row per document or chunk. Large outputs
are replaced by digests, so two runs can be compared without storing the outputs themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.corpus import id_and_text, in_fold, read_table
from starprep.llm.decontamination import find_contamination
from starprep.llm.jaccard import near_duplicate_classes
from starprep.llm.language_model import score_texts
from starprep.llm.license_templates import CATEGORIES
from starprep.llm.licenses import scan_licenses
from starprep.llm.packing import pack_pieces
from starprep.llm.pii import find_personal_data
from starprep.llm.pii_patterns import BASE_KINDS
from starprep.llm.quality_model import fit_quality_model, score_quality
from starprep.llm.quality_rules import RuleCascade
from starprep.llm.sharding import assign_shards
from starprep.llm.storage import store
from starprep.llm.substrings import remove_repeated_passages
from starprep.llm.tokens import tokenize_and_chunk

SEQUENCE_TOKENS = 2_048


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the connected component's smallest id).
    """
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), words=5, percent=75
    )


def quality_classifier(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score every document with a model trained on ``labels``, holding out a quarter of them.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 if the score is at
    least ``threshold``).
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    scores = score_quality(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of near-equal byte size, co-locating identical texts.

    Returns ``doc_id``, ``size`` (text bytes plus a newline), ``text_crc32``, ``shard`` and
    ``slot``; null text is treated as empty. ``law`` is the balancing metric, always ``bytes``.
    Adding a shard requires a full reassignment, so ``grown_shard`` is null.
    """
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    manifest = id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    return assign_shards(manifest, shards, F.col("size"), F.col("digest")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack the documents' tokens into training sequences; see `packing_manifest`."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return the location of each document chunk in the packed training sequences.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``. Only documents longer than a sequence are split.
    """
    chunks = (
        tokenize_and_chunk(docs, capacity)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(chunks, capacity)


def packed_tokens(docs: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Return the columns of `packing_manifest`, followed by each chunk's token ``ids``.

    Chunks are packed without their token ids, so the ids are shuffled only once.
    """
    chunks = store(
        tokenize_and_chunk(docs, capacity).withColumn(
            "key", F.monotonically_increasing_id()
        )
    )
    packed = pack_pieces(chunks.drop("ids"), capacity).join(
        chunks.select("key", "ids"), "key"
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on four fifths of the corpus.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens`` and the log10
    probabilities ``base_score`` (unigram) and ``score`` (trigram).
    """
    scores = score_texts(
        read_table(spark, data_dir, "documents"), ~in_fold(1, 5), order=3
    )
    return scores.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for every document and evaluate the quality rules.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (too short or too repetitive) and ``kept``.
    """
    docs = read_table(spark, data_dir, "documents")
    return RuleCascade.tuned(docs).report(docs)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share ten consecutive words with a ``benchmark`` item.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words in matching passages), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and comma-separated) and ``contaminated``.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, window=10).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect personally identifiable information (PII) in every document.

    Returns ``doc_id``; the base pattern matches as ``n_email``, ``n_ip``, ``n_card``,
    ``n_phone`` and ``base_sha256``; and all ``spans``, as comma-separated ``kind:start:end``.
    """

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return _count(F.filter(base_spans, lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_matches, BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 13-word sequence that also appears in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256`` (of the remaining text).
    """
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13
    )
    return deduped.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the license notices in every document.

    Returns ``doc_id``, ``n_notices``, ``licenses`` (sorted, comma-separated), the most restrictive
    ``category`` and the highest ``containment``; the last two are null if no notice is found.
    """
    categories = F.array_intersect(F.lit(list(CATEGORIES)), "notices.category")
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        _count("notices").alias("n_notices"),
        F.array_join(F.sort_array(F.array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        F.try_element_at(categories, F.lit(-1)).alias("category"),
        F.array_max("notices.containment").alias("containment"),
    )


def _count(array: Column | str) -> Column:
    return F.size(array).cast("bigint")
