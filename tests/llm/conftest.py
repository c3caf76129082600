import pytest


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up texts with the cases that every operator must stand: nulls, empty and long texts, repeats."""
    sentence = " ".join(f"word{i}" for i in range(80))
    return [(1, sentence, "a"), (2, None, "b"), (3, "", None), (4, sentence, "a"), (4, sentence, "a"), (None, "no id", "c"),
            (5, "  two   spaces\tand a tab \n", "c"), (6, "x" * 50_000, "d"), (7, "é日本語 " * 300, "d"), (8, "one", "e"), (8, "two", "e")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, "doc_id long, text string, start string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
