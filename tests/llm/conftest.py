import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c d e f", "a b c d e f", "x" * 50_000, "Ünï cödé 日本語 🎉", "a  b\t c\r\n d", "\0 a.b ,c", "word " * 20_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows: null, empty and very long texts, repeated rows, null ids, and columns named as the operators' own."""
    rows = [(k, t, ["en", None, "de"][k % 3], None if k == 4 else "src", "x", "y") for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], (None, "no id at all", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, digest string, fingerprint string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
