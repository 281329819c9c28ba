"""Small document tables that the tests build themselves."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text) or longer rows, with columns whose names the operators also use."""

    def make(rows):
        full = [(*r, *("en", "src1", 1)[len(r) - 2 :]) for r in rows]
        extra = "fingerprint string, kind string, tokens string, counts string, moved string, component string"
        return spark.createDataFrame([(*r, *"abcdef") for r in full], f"{DOCS}, {extra}")

    return make
