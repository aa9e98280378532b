import pytest

DOCUMENTS = "doc_id bigint, text string, source string, digest int, component int"


@pytest.fixture(scope="session")
def documents(spark):
    """A table of documents from (doc_id, text, source) rows, with extra columns named like results."""

    def make(rows):
        return spark.createDataFrame([(i, text, source, 1, 2) for i, text, source in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: null and repeated ids, null, empty and long texts, all kinds of white space, repeated rows."""
    return [(1, "one two three four", "a"), (1, "one two three four", "a"), (2, None, None), (3, "", "b"),
            (None, "one  two\tthree\nfour", "a"), (5, " \n ", None), (6, "word " * 30_000, "b"),
            (7, "é 漢字 \x1c x y", "a"), (8, "ONE TWO THREE FOUR", ""), (9, "x" * 5_000, "b")]
