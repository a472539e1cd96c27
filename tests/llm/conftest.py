import pytest

LONG = "word " * 30000


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeats, and a column with a clashing name."""
    base = "the quick brown fox jumps over the lazy dog while many small birds watch from the old stone wall"
    rows = [(1, base, "en", "a", 9), (2, base, "en", "a", 9), (3, base.upper(), None, "b", 9), (4, None, "en", None, None),
            (5, "", "en", "b", 0), (6, LONG, "de", "b", 9), (7, base + " again", "en", "b", 9), (8, "two words", "fr", "c", 9),
            (8, "two words", "fr", "c", 9), (9, "  \n\t ", None, None, 5), (10, "äöü 😀 \x00 ß", "de", "c", 9)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n long")
