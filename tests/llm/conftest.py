import pytest

#: Texts that every operator must bear: null, empty, without letters, repeated, very long, clashing names.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "12 34"), (5, "Same words here again and again."), (5, "Same words here again and again."),
       (6, "Same words here again and again."), (None, "No id but some words in it."), (7, "word " * 30_000), (8, "日本語の文章です。")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", "s", 0, "x", "y") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, ids string, hash string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
