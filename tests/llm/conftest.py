"""Rows shared by the corpus operators' tests; all texts are made up."""

import pytest

ODD_TEXTS = [
    (1, "one two three four five six seven. " * 12, "en", "a"),
    (2, "One two three four five six seven! " * 12, "en", "a"),
    (3, "", "en", "a"),
    (4, None, None, None),
    (5, "  \n\t \n ", "de", "b"),
    (6, "word", None, "b"),
    (7, "line a b c\nline a b c\n\nother line x\nline a b c", "fr", "b"),
    (8, " ".join(f"w{i}" for i in range(30_000)), "en", "a"),
    (None, "a text without an id", "en", "c"),
    (9, "same row", "en", "c"),
    (9, "same row", "en", "c"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Nulls, empty and very long texts, repeated rows, and a column named like an operator's output."""
    return spark.createDataFrame([(*r, 7) for r in ODD_TEXTS],
                                 "doc_id long, text string, lang string, source string, n_words int").cache()
