"""Fixtures of the corpus operators' tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from texts; ids count from 1."""

    def build(texts, source="s"):
        rows = [(i, text, "en", source, None if text is None else len(text)) for i, text in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
