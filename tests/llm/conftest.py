from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, id string, n_words int, fp string, part string"
# Texts made up for the tests, odd ones among them.
WORDS = "The river bends twice before it meets the old mill and its quiet wheel".split()
TEXTS = [
    None,
    "",
    " \t\n",
    "One  text,\nwith breaks",
    "One text, with breaks",
    "one text, with breaks",
    "x" * 3000 + " end",
    " ".join(WORDS * 40),
    " ".join(WORDS * 40 + ["again"]),
    "héé Ünï 汉字 ½ 🙂 it's   they'll\x1cgo\x85now  ",
    "Released under the MIT License. Licensed under the Apache License, Version 2.0; cc by nc 4 0",
    "mit mit license license mit license",
]


@pytest.fixture(scope="session")
def odd_rows():
    """(doc_id, text) with nulls, repeats and a row without an id."""
    rows = [(i, text) for i, text in enumerate(TEXTS)]
    return [*rows, (3, TEXTS[3]), (20, TEXTS[7]), (21, TEXTS[7]), (None, "No id here"), (None, None)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, "a", 1, "b", None) for row in odd_rows], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
