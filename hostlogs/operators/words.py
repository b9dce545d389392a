"""Word counting over text lines, split on single spaces.

The split keeps case, punctuation and Unicode form; see
:func:`hostlogs.functions.text.split_words` for the exact token rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.functions.text import split_words
from hostlogs.sources.deliveries import first_deliveries


def tokenize(lines: DataFrame, column: str = "line", keys: tuple[str, ...] = ("file_path", "line_no")) -> DataFrame:
    """One row per token with its 0-based position: (*keys, position, word)."""
    return lines.select(
        *keys, F.posexplode(split_words(column)).alias("position", "word")
    ).withColumn("position", F.col("position").cast("bigint"))


def word_counts(lines: DataFrame, column: str = "line") -> DataFrame:
    """Occurrences per distinct word: (word, n).

    Counting is a hash aggregate combined map-side, so very frequent words
    ('the') send one row per task to the shuffle.
    """
    words = lines.select(F.explode(split_words(column)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def log_word_counts(log_lines: DataFrame) -> DataFrame:
    """Word counts over distinct raw log lines (a trailing CR stays in the last word)."""
    return word_counts(first_deliveries(log_lines.select("file_path", "line_no", "line")))


def word_counts_top_k(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent words, ties by word: (word, n, rank).

    ``orderBy().limit()`` becomes a per-task top-k followed by a final merge,
    so no full sort of the vocabulary happens.
    """
    top = counts.orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word"))).cast("bigint"))


def count_lines(counts: DataFrame) -> DataFrame:
    """Render (word, n) rows as '(word,n)' text lines, the sink format."""
    return counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("n")).alias("value"))
