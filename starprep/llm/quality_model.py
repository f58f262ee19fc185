"""Quality scoring with an additive model trained on document-level text statistics.

Features are computed in Spark, the model is fitted on a bounded sample of labelled documents, and
each document is then scored within its partition, without a shuffle. Features are language-agnostic.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starprep.llm.additive import AdditiveModel, BoostingConfig
from starprep.llm.blocks import Columns, map_texts
from starprep.llm.corpus import id_and_text
from starprep.llm.words import (
    LOWERCASE_TABLE,
    Words,
    run_start_mask,
    run_sums,
    window_hashes,
    windows,
)

# Each byte class contributes one feature: its fraction of the text's word bytes.
_BYTE_CLASSES = {
    "capital_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "full_stop_share": b".",
    "comma_share": b",;:",
    "exclamation_share": b"!?",
    "symbol_share": b"#*$%&|<>@^~=+\\_{}[]",
    "non_ascii_share": bytes(range(128, 256)),
}
_NGRAM_SIZES = (1, 2, 3, 5)

FEATURES = (
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "words_per_line",
    "distinct_line_share",
    "top_word_share",
    *(f"distinct_{width}_gram_share" for width in _NGRAM_SIZES),
    *_BYTE_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit a model that predicts ``quality`` (0 or 1) on at most ``sample_rows`` labelled documents.

    Sampling uses a hash of ``doc_id``, so training is deterministic. Labels with a null id or any
    other ``quality`` value are ignored, and rows are deduplicated. If there are no labels, every
    text scores 0.5.
    """

    def sample_by_hash(df: DataFrame) -> DataFrame:
        return (
            df.distinct().orderBy(F.xxhash64("doc_id"), *df.columns).limit(sample_rows)
        )

    def extract_features(batch: pa.Table) -> Columns:
        features = list(text_features(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "quality": batch["quality"],
            "values": features,
        }

    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").cast("double").isin(0, 1)
    )
    valid_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int")
    ).distinct()
    # Downsample within partitions so the task applying the limit reads few extra rows.
    downsample_factor = max(valid_labels.count() // (2 * sample_rows), 1)
    sampled_labels = sample_by_hash(
        valid_labels.filter(F.xxhash64("doc_id") % downsample_factor == 0)
    )
    labelled_docs = id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    schema = "doc_id bigint, quality int, values array<double>"
    sample = sample_by_hash(
        map_texts(labelled_docs, extract_features, schema)
    ).toArrow()
    features = pc.list_flatten(sample["values"]).to_numpy().reshape(-1, len(FEATURES))
    return AdditiveModel.fit(features, sample["quality"].to_numpy(), config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its text is of good quality.

    Null text is treated as empty, and identical texts get identical scores regardless of id.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.Table) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            "score": model.probability(text_features(batch["text"])),
        }

    return map_texts(id_and_text(docs), score_batch, "doc_id bigint, score double")


def text_features(texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Ratios with a zero denominator are 0."""
    words = Words.of(texts, LOWERCASE_TABLE)
    lengths = words.ends - words.starts
    word_bytes = run_sums(lengths, words.first)
    raw_texts = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    lines, distinct_lines = np.transpose([_line_counts(text) for text in raw_texts])
    ngram_stats = {width: _ngram_repeat_stats(words, width) for width in _NGRAM_SIZES}
    fractions = [
        (words.counts, 1),
        (word_bytes, words.counts),
        (run_sums(lengths <= 3, words.first), words.counts),
        (run_sums(lengths >= 16, words.first), words.counts),
        (words.counts, lines),
        (distinct_lines, lines),
        (ngram_stats[1][1], words.counts),
        *((ngram_stats[width][0], words.counts - width + 1) for width in _NGRAM_SIZES),
        *((counts, word_bytes) for counts in _byte_class_counts(raw_texts).T),
    ]
    return np.column_stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in fractions]
    )


def _line_counts(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _ngram_repeat_stats(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct n-gram count and highest n-gram frequency, for n = ``width``."""
    text_indices, starts = windows(words.first, width)
    # Pack the text index into the high bits so a single sort orders the n-grams within each text.
    index_bits = len(words.counts).bit_length()
    keys = window_hashes(words.hashes, starts, width) >> index_bits
    keys |= text_indices.astype(np.uint64) << (64 - index_bits)
    group_starts = np.flatnonzero(run_start_mask(np.sort(keys)))
    max_counts = np.zeros(len(words.counts), np.int64)
    np.maximum.at(
        max_counts, text_indices[group_starts], np.diff(group_starts, append=len(keys))
    )
    return (
        np.bincount(text_indices[group_starts], minlength=len(words.counts)),
        max_counts,
    )


def _byte_class_counts(texts: list[bytes]) -> np.ndarray:
    num_classes = len(_BYTE_CLASSES)
    class_by_byte = np.full(256, num_classes, np.uint8)
    for class_id, members in enumerate(_BYTE_CLASSES.values()):
        class_by_byte[list(members)] = class_id
    class_ids = (
        np.frombuffer(text.translate(class_by_byte), np.uint8) for text in texts
    )
    return np.array(
        [np.bincount(ids, minlength=num_classes + 1)[:num_classes] for ids in class_ids]
    )
