"""Builders of small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts (ids count from 0) or from (id, text) pairs."""

    def build(texts):
        pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        # The extra columns carry names that operators might use themselves.
        rows = [(i, t, "en", "web", len(t or ""), "x", 0, "c", "f", 1) for i, t in pairs]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, line string, rank int, "
                  "_cut string, firsts string, first_id long").repartition(3)

    return build
