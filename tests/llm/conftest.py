"""Small made-up tables with odd rows, shared by the tests of the corpus operators."""

import pytest
from made_up import prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, repeated and very long texts, a null id, and columns whose names the operators use themselves."""
    rows = [(1, prose(1, 80)), (2, None), (3, ""), (4, " \n\t "), (5, prose(5, 40_000)), (6, prose(1, 80)), (6, prose(1, 80)), (None, prose(7, 30)), (8, "one two")]
    return spark.createDataFrame([(i, t, "en", None, 0, "x", 1.0, "y") for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, kept string, score double, words string")
