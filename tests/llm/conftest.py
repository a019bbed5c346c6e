import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture
def docs(spark):
    """The made-up documents, with a column that has the name of a result."""
    from texts import documents
    return spark.createDataFrame([(i, t, "x") for i, t in documents()], "doc_id long, text string, kept string")
