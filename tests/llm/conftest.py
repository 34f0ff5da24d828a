import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Makes a documents table from texts, numbered from 0."""

    def make(texts, langs=None, source="site"):
        rows = [(i, t, langs[i] if langs else "en", source, len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS)

    return make


# Made up for the tests: nulls, blanks, one word, repeats, mixed scripts and a very long text.
ODD_TEXTS = [None, "", " \n\t ", "one", "one", "a b", "Größe ñandú 東京 Ж", "x " * 70_000, "line\n\nline\nline", " ", "***"]


@pytest.fixture()
def odd_documents(documents):
    return documents(ODD_TEXTS)
