"""Tests that splitting on separators yields the same words as regex matching."""

import re
import string

from pyspark.sql import functions as F

from starprep.llm.corpus import split_words
from tests.llm.corpora import frame
from tests.support import rows_of


def test_splits_only_on_given_separators(spark):
    chars = ["", *map(chr, range(0x100)), "\N{EM SPACE}", "\N{GRINNING FACE}"]
    texts = [*chars, *(f"{char}one{char}{char}two{char}" for char in chars)]
    docs = frame(spark, list(enumerate(texts)))
    result = docs.select("doc_id", split_words(F.col("text"), string.whitespace))
    assert rows_of(result) == [
        (n, re.findall(r"[^ \t-\r]+", text)) for n, text in enumerate(texts)
    ]
