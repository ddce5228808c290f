"""A frame builder for small made-up rows."""

import pytest


@pytest.fixture
def documents(spark):
    """Documents (doc_id, text) with columns whose names clash with those that operators add."""

    def build(rows):
        rows = [(*row, "x", 1.5, "y") for row in rows]
        return spark.createDataFrame(rows, "doc_id bigint, text string, text_key string, score double, class string")

    return build
