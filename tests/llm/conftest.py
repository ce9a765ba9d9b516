import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, score string, words string"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table with extra columns whose names operators use."""

    def make(rows):
        full = [(i, t, "en", s, len(t or ""), "r", "s", "w") for i, t, s in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts at the edges: null, empty, blank, one word, very long,
    other scripts, line ends, repeated."""
    return [None, "", " \t\n", "word", "a b c", "a b c", "Ärger über Größe hier", "日本語 テキスト 🙂 x", "x\r\ny\x0bz\x0cq", "go " * 60_000, "line one\nline one\nline one\n"]
