"""Word splitting, counting and the text sink."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostlogs.operators import words as W

SPLITS = [
    ("a b", ["a", "b"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a  ", ["a"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("a b", ["a b"]),
    ("café café", ["café", "café"]),
]


@pytest.mark.parametrize("line,expected", SPLITS)
def test_split_words(spark, line, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(W.split_words("line").alias("w")).first().w == expected


def _text(spark, lines):
    return spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_path string, line_no bigint, line string")


def test_word_counts_sample(spark):
    # Five short lines of words, counted with case and punctuation kept.
    df = _text(spark, ["one alpha", "one two", "alpha one three", "two one", "alpha"])
    got = {r.word: r.n for r in W.word_counts(df).collect()}
    assert got == {"one": 4, "alpha": 3, "two": 2, "three": 1}


def test_token_total_law(spark):
    lines = ["a b", "", "   ", " x  y ", "The the THE", "a,b (c)"]
    df = _text(spark, lines)
    counts = W.word_counts(df)
    total = counts.agg(F.sum("n")).first()[0]
    brute = 0
    for line in lines:
        parts = line.split(" ")
        while parts and parts[-1] == "" and line != "":
            parts.pop()
        brute += len(parts)
    assert total == brute == W.tokenize(df).count()


def test_tokenize_positions(spark):
    df = _text(spark, [" a  b "])
    got = [(r.position, r.word) for r in W.tokenize(df).orderBy("position").collect()]
    assert got == [(0, ""), (1, "a"), (2, ""), (3, "b")]


def test_top_k_ties(spark):
    df = _text(spark, ["b a c", "a b", "d"])
    got = [(r.word, r.n, r.rank) for r in W.word_counts_top_k(W.word_counts(df), 3).orderBy("rank").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3)]
