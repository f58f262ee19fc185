"""Fuzzy matching of misspelt names against a reference list, without a cross join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starprep.runtime import materialize


def fuzzy_match(texts: DataFrame, known_names: DataFrame, max_edits: int) -> DataFrame:
    """Return every ``text`` and ``known`` name pair within ``max_edits``, with its edit ``distance``.

    Both inputs have one column. Uses the symmetric delete algorithm: matching strings become equal
    after at most ``max_edits`` deletions from each, so joining on deletion variants finds every pair.
    """
    texts = texts.toDF("text")
    known_names = known_names.toDF("known")
    # A string that exceeds the longest known name by more than max_edits characters cannot match.
    max_length = known_names.agg(F.max(F.length("known")) + max_edits).scalar()
    candidates = _with_deletion_variants(
        texts.filter(F.length("text") <= max_length), "text", max_edits
    ).join(
        materialize(_with_deletion_variants(known_names, "known", max_edits)), "remnant"
    )
    return (
        candidates.select(
            "text", "known", F.levenshtein("text", "known").alias("distance")
        )
        .filter(F.col("distance") <= max_edits)
        .distinct()
    )


def _with_deletion_variants(
    df: DataFrame, column: str, max_deletions: int
) -> DataFrame:
    def generate_deletions(text: Column) -> Column:
        """Return every single-character deletion of ``text``, plus ``text`` itself."""
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, F.lit(1)),
        )

    variants = F.array(column)
    for _ in range(max_deletions):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return df.withColumn("remnant", F.explode(variants))
