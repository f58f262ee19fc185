"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = Sequence[tuple[int | None, str | None]]

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block",
    "count",
    "digest",
    "id",
    "size",
    "words",
    "place",
    "width",
    "row",
    "group",
    "rank",
    "score",
    "spans",
    "kept",
    "n_words",
    "component_id",
    "quality",
    "trained",
    "_salt",
    "a.b",
)


def random_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate seeded random text with words of three to eight letters."""
    rng = Random(seed)

    def make_word(index: int) -> str:
        return (
            "".join("abcdefghij"[int(digit)] for digit in f"{index:03d}")
            + "stuv"[: index % 5]
        )

    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, empty or long texts, unusual characters, extreme IDs and duplicates."""
    duplicate_row = (9_007, random_text(1, 60))
    return [
        (9_000, None),
        (9_001, ""),
        (9_002, " \t\r\n\v\f"),
        (9_003, "x" * 70_000),
        (9_004, random_text(2, 30_000)),
        (9_005, "Émile ÉMILE İstanbul ΣΟΦΟΣ\xa0no break \x00 \x1c 😀 漢字 " * 9),
        (9_006, "la " * 500),
        duplicate_row,
        duplicate_row,
        (None, random_text(1, 60)),
        (-(2**63), "one"),
        (2**63 - 1, "ONE"),
    ]


def frame(session: SparkSession, rows: Rows) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"text": pa.array(texts, pa.string()), "doc_id": pa.array(ids, pa.int64())}
    )
    extra_cols = [F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS]
    return session.createDataFrame(table).repartition(3).select("*", *extra_cols)
