import os

import pytest


@pytest.fixture(scope="session")
def documents(spark, data_root):
    """The small document table, read once."""
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).cache()


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: null, empty and repeated rows, and columns named like results."""
    rows = [(1, "alpha beta gamma delta epsilon", "a", 7), (1, "alpha beta gamma delta epsilon", "a", 7),
            (2, None, None, None), (3, "", "a", 1), (None, "a text without an id, and long enough to count as one", "b", 2),
            (4, "one", "b", None), (5, "word " * 30_000, "b", 3), (6, " \n\t ", None, 4)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, shard int").selectExpr(
        "*", "1 AS score", "'x' AS fingerprint", "2 AS length", "3 AS id", "'r' AS row")
