"""Small document tables with the odd rows that real corpora hold."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row int"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """NULL, empty and blank texts, a very long one, repeated rows, a row without an id,
    and columns named like the operators' own results. All texts are made up."""
    lines = "the quick brown fox jumps over the lazy dog near the old river bank today"
    rows = [
        (1, None, "en", "a", "x", 1),
        (2, "", "en", "a", "x", 2),
        (3, " \t\n", None, None, None, None),
        (4, lines, "en", "a", "x", 4),
        (5, lines.replace(" ", "  "), "en", "b", "x", 5),
        (6, lines + " again", "en", "c", "x", 6),
        (7, "word " * 30_000, "en", "c", "x", 7),
        (8, "123 456 !!", "en", "c", "x", 8),
        (9, "Été à l'hôtel — ça va", "fr", "d", "x", 9),
        (9, "Été à l'hôtel — ça va", "fr", "d", "x", 9),
        (None, lines, "en", "e", "x", 10),
        (11, "one", "en", "e", "x", 11),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
