import os

import pytest

from towerlake.llm.corpus import share_package

# Texts made up for the tests: empty, blank, repeated, very long, and odd characters.
ODD_ROWS = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "the same text " * 30),
            (6, "the same text " * 30), (6, "the same text " * 30), (7, "word " * 30_000),
            (8, "x" * 100_000), (9, "İ Σς é́ 😀 \x00 \x01 \xa0 <|endoftext|> it's"),
            (10, " ".join(f"w{i}" for i in range(500))), (None, "no id here")]


@pytest.fixture(scope="session")
def rows():
    return ODD_ROWS


@pytest.fixture(scope="session")
def odd_documents(spark):
    """The odd rows with further columns whose names operators use themselves."""
    share_package(spark)
    return spark.createDataFrame(
        [(i, t, "s", 1, 2.0) for i, t in ODD_ROWS],
        "doc_id long, text string, tokens string, n long, score double").repartition(3)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture(scope="session")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, (i + 1) % 2) for i in range(1, 11)] + [(None, 1, 1)],
                                 "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
