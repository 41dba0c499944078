from __future__ import annotations

import pytest

# Columns whose names the operators use themselves.
EXTRA = ("id", "words", "size", "key", "digest", "kept", "first", "head", "quality", "target", "weight", "block")


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, with extra columns in the way."""

    def make(rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, *[None] * len(EXTRA)) for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in EXTRA))

    return make
