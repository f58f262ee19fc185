"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve their input columns. Every result is checkpointed to Parquet, so losing an executor
recomputes at most part of one stage.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.llm.corpus import read_table
from starprep.llm.decontamination import drop_contaminated
from starprep.llm.jaccard import drop_near_duplicates
from starprep.llm.pii import redacted
from starprep.llm.quality_rules import RuleCascade
from starprep.llm.queries import packed_tokens
from starprep.llm.storage import store
from starprep.runtime import (
    build_session,
    logged_step,
    materialize_with_cleanup,
    scratch_scope,
)
from starprep.sources import files


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    The rules depend only on a row's full text, so duplicate rows are all kept or all dropped.
    """
    return RuleCascade.tuned(docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and one row per duplicated id.

    Rows with a null id or no words are never treated as duplicates and are kept.
    """
    return drop_near_duplicates(docs, words=5, percent=75)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that share a word 10-gram with a ``benchmark`` item; null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type, and recompute ``n_chars`` if present.

    No rows are dropped. Null text stays null and has a null length.
    """
    # Materialize here, because a downstream writer would send the texts in far larger batches.
    docs = store(
        docs.withColumn("text", redacted(F.col("text"))), {"compression": "zstd"}
    )
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2,048-token sequence, treating null text as empty.

    Each chunk keeps its token ``ids``, which `packing.assemble_sequences` joins into sequences.
    """
    return packed_tokens(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("personal_data", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    If ``output_dir`` is set, each stage's output is saved in a new subdirectory named after it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with logged_step(name):
            if output_dir is None:
                docs = materialize_with_cleanup(
                    spark, partial(stage, spark, docs, sf_dir)
                )
            else:
                with scratch_scope(spark):
                    stage(spark, docs, sf_dir).write.parquet(
                        files.join(output_dir, name)
                    )
                docs = spark.read.parquet(files.join(output_dir, name))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder for the result of each stage")
    options = parser.parse_args()
    run(build_session(), options.data_dir, options.output_dir)
