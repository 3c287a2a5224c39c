import pytest


@pytest.fixture
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with source and language filled in."""

    def build(rows, source="web"):
        rows = [(*r, "en", source if len(r) == 2 else None, len(r[1] or "")) for r in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
