"""A small table of odd documents: NULLs, repeats, ties, a very long text, and columns named like internal ones."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, row string, key string, lines string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    prose = " ".join(f"word{i % 97}" for i in range(60))
    texts = [None, "", "   \n ", "One two", "ONE TWO", prose, prose.upper(), prose + " tail", "x" * 30_000, "lone " * 50_000, "é ñ 日本 \x1c!", prose]
    rows = [(i, t, "en" if i % 3 else None, "site" if i % 4 else None, None if i % 5 == 0 else i, 7, "r", None, "l") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)
