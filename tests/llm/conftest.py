import pytest

from tillwatch.session import ship_library

# Texts made up for these tests: empty, odd white space, other scripts, very long.
ODD_TEXTS = [None, "", " ", "\n", "\n\n a \n", "one", "two words", "café über 中文 \U0001f600!",
             "\x1c\x0b  x\r\n y", "á İ K", "'s don't \n\n\n  end  ", "9" * 3000, "ab " * 30000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and a column whose name the operators use themselves."""
    ship_library(spark)
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(5, "one", "x"), (None, "no id here", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id string")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], "doc_id long, text string, id string")
