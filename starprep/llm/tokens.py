"""Tokenize documents and split them into chunks that fit in a training sequence."""

from __future__ import annotations

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starprep.llm.blocks import SLICE_BYTES, Columns, map_texts, pack
from starprep.llm.corpus import id_and_text
from starprep.llm.words import run_offsets, enumerate_runs

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Bytes that map to their own code point in a byte-level vocabulary; the rest map to 256 and up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Fall back to the tokenizers library for texts with very long whitespace or non-whitespace runs,
# on which tiktoken is slow, or with characters whose class depends on the Unicode version.
_STABLE_UNICODE_RANGES = (
    r"\x00-\x{052F}\x{1E00}-\x{206F}\x{3040}-\x{30FF}\x{4E00}-\x{9FA5}"
)
_FALLBACK_PATTERN = rf"\S{{256}}|[\s\v\x85\pZ]{{256}}|[^{_STABLE_UNICODE_RANGES}]"


def tokenize_and_chunk(
    docs: DataFrame, capacity: int, tokenizer_file: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split into chunks of at most ``capacity`` tokens.

    All chunks of a split document are full, except possibly the first. Returns one row per chunk:
    ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers). Null or empty text produces one chunk with
    just ``eos_id``, and duplicate rows produce duplicate chunks. Other columns are ignored.

    ``tokenizer_file`` is a local ``tokenizers`` file, by default `DEFAULT_TOKENIZER` in the
    ``TOKENIZER_DIR`` directory. The ids match that library's output without added special tokens.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(tokenizer.to_str())
    added_tokens = [token["content"] for token in config["added_tokens"]]
    sc = docs.sparkSession.sparkContext
    tokenizer_bc = sc.broadcast(tokenizer)
    tiktoken_bc = sc.broadcast(_build_tiktoken_encoder(config))

    def encode(text: str, needs_fallback: bool) -> np.ndarray:
        if needs_fallback or tiktoken_bc.value is None:
            return np.array(
                tokenizer_bc.value.encode(text, add_special_tokens=False).ids, "<u4"
            )
        return tiktoken_bc.value.encode_to_numpy(text, disallowed_special=())

    def tokenize_block(block: pa.Table) -> Columns:
        texts = block["text"].fill_null("")
        needs_fallback = pc.match_substring_regex(texts, _FALLBACK_PATTERN)
        for added_token in added_tokens:
            needs_fallback = pc.or_(
                needs_fallback, pc.match_substring(texts, added_token)
            )
        encoded = list(map(encode, texts.to_pylist(), needs_fallback.to_pylist()))
        eos = np.array([eos_id], "<u4")
        ids = np.concatenate(
            [part for tokens in encoded for part in (tokens, eos)], dtype="<u4"
        )

        token_counts = np.array([len(tokens) + 1 for tokens in encoded])
        row_idx, chunk_idx = enumerate_runs(-(-token_counts // capacity))
        stop = ((token_counts - 1) % capacity + 1)[row_idx] + chunk_idx * capacity
        length = np.minimum(stop, capacity)
        return {
            "doc_id": block["doc_id"].take(row_idx),
            "piece": chunk_idx,
            "start": stop - length,
            "length": length,
            "ids": pack(ids, run_offsets(length)),
        }

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_texts(id_and_text(docs), tokenize_block, schema, SLICE_BYTES)


def _build_tiktoken_encoder(config: dict) -> tiktoken.Encoding | None:
    """Build a ``tiktoken`` encoder for the same vocabulary, which is several times faster.

    Returns None unless the tokenizer is plain byte-level BPE whose ids follow its merge order.
    """
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or any(model.get(option) for option in unsupported_options)
        or (pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
        != ("ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
    ):
        return None
    non_printable = [code for code in range(256) if code not in _PRINTABLE_BYTES]
    char_to_byte = {chr(code): code for code in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): code for index, code in enumerate(non_printable)}
    vocab = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    in_merge_order = all(
        vocab[prev] < vocab[curr] for prev, curr in zip(merged, merged[1:])
    )
    if not in_merge_order or not char_to_byte.keys() <= vocab.keys():
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocab[token]
        for token in [*char_to_byte, *merged]
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
