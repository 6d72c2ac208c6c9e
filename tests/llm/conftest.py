"""Small document tables with odd rows."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Extra columns whose names operators might use for their own.
CLASHING = "fingerprint string, component_id long, keep_id long, group_size long, score double, length long, words string"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from (doc_id, text) pairs to a document table with clashing extra columns."""

    def make(rows):
        full = [(i, t, "en", f"src{(i or 0) % 3}", len(t or ""), "x", 1, 2, 3, 0.5, 4, "w") for i, t in rows]
        return spark.createDataFrame(full, f"{SCHEMA}, {CLASHING}")

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty and very long texts, repeated rows and repeated ids."""
    long_text = " ".join(f"word{i % 977} and" for i in range(40_000))
    return [(1, "One Two three four"), (2, "one two THREE four"), (2, "one two THREE four"), (None, "one two three four"),
            (3, None), (4, ""), (5, "  \n"), (6, long_text), (7, "Ünïcode É text"), (8, "ünïcode é text"), (2, "another text here")]
