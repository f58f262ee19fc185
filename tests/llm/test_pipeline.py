"""Tests that each pipeline stage's changes reach the packed output. All texts are synthetic."""

import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starprep.llm.__main__ import JOBS, main
from starprep.llm.packing import assemble_sequences
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.llm.test_packing import validate_and_count_sequences, reference_chunks
from tests.support import assert_same_rows, rows_of

QUESTION = random_text(70, 25)


def write_corpus_dir(spark, data_dir, rows) -> str:
    docs = frame(spark, rows).withColumn("n_chars", F.length("text").cast("bigint"))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    items = spark.createDataFrame(
        [(1, QUESTION), (None, None)], "item_id long, text string"
    )
    items.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_or_redacts_expected_rows(spark, tmp_path):
    rows = [
        (1, random_text(11, 100)),
        (2, random_text(11, 97)),
        (3, "buy now " * 60),
        (4, f"{random_text(12, 60)} {QUESTION}"),
        (5, f"{random_text(13, 60)} mail jane@example.org today"),
        # Document 6 fails a quality rule, so deduplication keeps its near duplicate, document 7.
        (6, random_text(14, 49)),
        (7, random_text(14, 52)),
        *make_edge_case_rows(),
    ]
    data_dir = write_corpus_dir(spark, tmp_path / "in", rows)
    chunks = corpus_pipeline.run(spark, data_dir, str(tmp_path)).collect()

    *stage_dfs, _ = [
        spark.read.parquet(str(tmp_path / name)) for name, _ in corpus_pipeline.STAGES
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs)
    assert [[row[0] for row in rows_of(df.select("doc_id"))] for df in stage_dfs] == [
        [1, 2, 4, 5, 7, 9_004, 9_007, 9_007, None],
        [1, 4, 5, 7, 9_004, 9_007, None],
        [1, 5, 7, 9_004, 9_007, None],
        [1, 5, 7, 9_004, 9_007, None],
    ]
    final_rows = rows_of(stage_dfs[-1].select("doc_id", "text"))
    assert dict(final_rows).items() - dict(rows).items() == {
        (5, f"{random_text(13, 60)} mail [EMAIL] today")
    }
    assert stage_dfs[-1].filter("n_chars <> length(text)").isEmpty()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(final_rows, 2_048)
    ]
    assert_same_rows([row[:5] for row in chunks], expected)
    validate_and_count_sequences(chunks, 2_048)


def test_pack_stage_preserves_token_ids(spark):
    rows = [
        (1, random_text(11, 3_000)),
        (1, random_text(12, 40)),
        (None, random_text(13, 40)),
        *make_edge_case_rows(),
    ]
    packed = corpus_pipeline.pack(spark, frame(spark, rows), "unused")
    chunks = packed.orderBy("sequence_id", "offset").collect()
    assert_same_rows(
        [(*row[:4], row.ids) for row in chunks], list(reference_chunks(rows, 2_048))
    )
    validate_and_count_sequences(chunks, 2_048)
    sequences = assemble_sequences(packed).orderBy("sequence_id").collect()
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in chunks)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_empty_or_fully_filtered_corpus(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_corpus_dir(spark, tmp_path, rows)).isEmpty()


def test_redaction_leaves_edge_case_rows_unchanged(spark):
    docs = frame(spark, make_edge_case_rows())
    assert rows_of(corpus_pipeline.redact(spark, docs, "unused")) == rows_of(docs)


def test_redaction_limits_arrow_batch_size_regardless_of_consumer(spark, monkeypatch):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([str(texts.nbytes)] * len(texts))

    monkeypatch.setattr(
        corpus_pipeline, "redacted", F.arrow_udf(get_batch_bytes, "string")
    )
    text_col = F.rpad(F.col("id").cast("string"), 4_000, "x").alias("text")
    docs = spark.range(3_000, numPartitions=1).select(
        F.col("id").alias("doc_id"), text_col
    )
    batch_sizes = [
        int(row.text) for row in corpus_pipeline.redact(spark, docs, "unused").collect()
    ]
    assert len(batch_sizes) == 3_000 and max(batch_sizes) < 3 << 20


def test_cli_runs_single_job(spark, tmp_path):
    data_dir = write_corpus_dir(
        spark, tmp_path, [(1, "Released under the MIT License.")]
    )
    main(["license_scan", "--input", data_dir, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).first().licenses == "MIT"
    assert len(JOBS) == 10
