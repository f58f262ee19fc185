"""Tests that sequence packing preserves every document's tokens with little unused capacity."""

import os
import zlib
from collections import defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starprep.llm import queries
from starprep.llm.packing import (
    Match,
    assemble_sequences,
    pack_pieces,
    match_pieces_to_gaps,
)
from starprep.llm.tokens import DEFAULT_TOKENIZER, tokenize_and_chunk
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_chunks(
    rows, capacity: int, tokenizer_name: str = DEFAULT_TOKENIZER
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for chunk_index, (start, stop) in enumerate(zip(boundaries, boundaries[1:])):
            chunks.append(
                (doc_id, chunk_index, start, stop - start, ids[start:stop].tobytes())
            )
    return chunks


def validate_and_count_sequences(rows, capacity: int) -> int:
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(cramped, name):
    rng = Random(0)
    chars = [
        *map(chr, range(0x530)),
        *map(chr, range(0x1E00, 0x2070)),
        *"の漢 \n\t'st1" * 60,
    ]
    texts = ["".join(rng.choices(chars, k=60)) for _ in range(1_500)]
    texts += ["a<|endoftext|>b", " " * 3_000, " a" * 63, " a" * 64, " a" * 127]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result = tokenize_and_chunk(frame(cramped, rows), 64, tokenizer_file(name))
    assert_same_rows(rows_of(result), reference_chunks(rows, 64, name))


def test_gap_assignment_matches_hand_computed_result():
    pending_by_length = {2: range(0, 3), 5: range(3, 6)}
    gap_counts = {4: 1, 5: 2, 9: 2}
    assert match_pieces_to_gaps(pending_by_length, gap_counts, capacity=10) == [
        Match(size=5, first_gap=1, gaps=2, length=5, each=1, first_piece=3),
        Match(size=9, first_gap=3, gaps=1, length=5, each=1, first_piece=5),
        Match(size=4, first_gap=0, gaps=1, length=2, each=2, first_piece=0),
        Match(size=9, first_gap=4, gaps=1, length=2, each=1, first_piece=2),
    ]


def test_chunks_round_trip_through_packed_sequences(session):
    rows = [(n, random_text(n, n % 90)) for n in range(400)] + make_edge_case_rows()
    packed = pack_pieces(tokenize_and_chunk(frame(session, rows), 128), 128)
    chunks = packed.collect()
    num_sequences = validate_and_count_sequences(chunks, 128)
    assert num_sequences <= 1.01 * sum(row.length for row in chunks) / 128 + 1
    ids = {
        row.sequence_id: bytes(row.ids) for row in assemble_sequences(packed).collect()
    }
    unpacked = [
        (*row[:4], ids[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in chunks
    ]
    assert_same_rows(unpacked, reference_chunks(rows, 128))


def test_complementary_lengths_fill_every_sequence(spark):
    lengths = [70] * 300 + [30] * 300 + [55] * 40 + [15] * 120 + [100] * 5
    chunks = frame(spark, list(enumerate("x" * length for length in lengths)))
    chunks = chunks.withColumn("length", F.length("text"))
    packed = pack_pieces(
        chunks.withColumn("offset", F.lit("old")), 100, order=["doc_id"]
    )
    assert validate_and_count_sequences(packed.collect(), 100) == 345
    assert rows_of(packed.drop("sequence_id", "offset")) == rows_of(chunks)


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.packing_manifest(frame(spark, [])).isEmpty()
    rows = [(1, 0, length) for length in (0, 5, 11, None)]
    chunks = spark.createDataFrame(rows, ["doc_id", "piece", "length"])
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(chunks, 10)


def test_packing_job_matches_reference_with_low_overhead(spark, medium_data, realistic):
    chunks = queries.best_fit_packing(spark, medium_data).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in reference_chunks(realistic, 2_048)
    ]
    assert_same_rows([row[:5] for row in chunks], expected)
    assert (
        validate_and_count_sequences(chunks, 2_048)
        <= 1.01 * sum(row.length for row in chunks) / 2_048
    )
