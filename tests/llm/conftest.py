import pytest


@pytest.fixture
def docs(spark):
    """Build a table of documents from (doc_id, text) pairs, with columns that operators use for themselves."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 7) for i, t in rows], "doc_id long, text string, key string, rank int")
    return make
