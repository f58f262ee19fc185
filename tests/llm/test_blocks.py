"""Tests for array-based word tokenization and aggregation across blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starprep.llm.blocks import Blocks, KeyGroups
from starprep.llm.corpus import id_and_text
from starprep.llm.words import (
    PRESERVE_CASE_TABLE,
    LOWERCASE_TABLE,
    LOWERCASE_NO_PUNCT_TABLE,
    Words,
)
from tests.llm import plain
from tests.llm.corpora import frame, make_edge_case_rows, random_text
from tests.support import assert_same_rows, rows_of


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text("aAé \n\x00 .", max_size=90), min_size=1)
)
def test_tokenization_matches_regex_without_hash_collisions(texts):
    for translation_table, tokenize in (
        (PRESERVE_CASE_TABLE, plain.words),
        (LOWERCASE_TABLE, lambda text: plain.words(plain.ascii_lower(text))),
        (LOWERCASE_NO_PUNCT_TABLE, plain.bare_words),
    ):
        words = Words.of(pa.array(texts, pa.string()), translation_table)
        expected = [word for text in texts for word in tokenize(text)]
        decoded = [
            bytes(words.data[a:b]).decode() for a, b in zip(words.starts, words.ends)
        ]
        assert decoded == expected
        assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert (
            len(set(zip(expected, words.hashes)))
            == len(set(expected))
            == len(set(words.hashes))
        )


def test_wide_keys_sharing_one_half_are_grouped_separately():
    groups = KeyGroups(np.array([[7, 2], [7, 1], [3, 9], [7, 2], [7, 1]], np.uint64))
    assert groups.numbers().tolist() == [2, 1, 0, 2, 1]
    assert groups.combine(np.array([5, 4, 3, 2, 1]), np.minimum).tolist() == [3, 1, 2]


def test_every_block_receives_global_counts(cramped):
    rows = [
        (n, f"hot {random_text(n, 80, vocabulary=300)}") for n in range(300)
    ] + make_edge_case_rows()

    def emit_word_counts(block):
        hashes = Words.of(block["text"], PRESERVE_CASE_TABLE).hashes
        return hashes, np.ones(len(hashes), bool)

    def get_frequencies(block, totals):
        words = Words.of(block["text"], PRESERVE_CASE_TABLE)
        frequencies = np.split(
            totals[KeyGroups(words.hashes).numbers()], words.first[1:-1]
        )
        return {"doc_id": block["doc_id"], "frequencies": frequencies}

    blocks = Blocks.of(id_and_text(frame(cramped, rows)))
    global_counts = blocks.tally(emit_word_counts)
    expected_counts = Counter(word for _, text in rows for word in plain.words(text))
    assert blocks.key_ranges > 10 and blocks.rows.count() > 5
    assert global_counts.summary() == (len(expected_counts), expected_counts.total())
    assert_same_rows(
        rows_of(
            blocks.map(
                get_frequencies,
                "doc_id bigint, frequencies array<bigint>",
                global_counts,
            )
        ),
        [
            (doc_id, [expected_counts[word] for word in plain.words(text)])
            for doc_id, text in rows
        ],
    )
