"""Small tables with odd rows that every operator must take."""

from __future__ import annotations

import os

import pytest

#: Column names that operators use for their own results or steps.
CLASHING = ("judged", "scan", "encoded", "kept", "fingerprint_", "word", "length", "key", "at", "row")


@pytest.fixture(scope="session")
def odd_rows():
    """Ids and texts, made up for the tests: null, empty and blank texts, a
    long one, repeated rows, a null id, and a few ordinary ones."""
    prose = "The river rose in spring and the old bridge near the mill was closed to carts until June. "
    return [
        (1, None), (2, ""), (3, " \t\n "), (4, "one"), (5, prose * 400), (6, prose), (6, prose), (None, prose + "Ende"),
        (8, "été 漢字 👍🏽 Straße <|endoftext|> İ"), (9, prose.upper()), (10, "a\x00b \x1c c"), (11, "word " * 60),
    ]


@pytest.fixture
def odd_documents(spark, odd_rows):
    """Those rows as documents with further columns, some null."""
    rows = [(i, t, None if i == 2 else "en", "s", len(t or ""), *map(str, range(len(CLASHING)))) for i, t in odd_rows]
    columns = ["doc_id long", "text string", "lang string", "source string", "n_chars long", *(f"{c} string" for c in CLASHING)]
    return spark.createDataFrame(rows, ", ".join(columns)).repartition(3)


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
