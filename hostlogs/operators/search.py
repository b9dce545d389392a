"""A word index of the log, and searches that read the index instead of the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.runtime import tasks_for


def _postings(words: DataFrame) -> DataFrame:
    """The line numbers of each word in each file; words come first because they tell rows apart soonest."""
    found = words.groupBy("word", "file_path", "source").agg(F.sort_array(F.collect_set("line_no")).alias("line_nos"))
    return found.select("source", "file_path", "word", "line_nos")


def word_index(lines: DataFrame, long_file: int = 200_000) -> DataFrame:
    """The lines of each file that hold a word: (source, file_path, word, line_nos), numbers ascending.

    A word is a run of characters other than the space. Repeated deliveries and
    words repeated in a line make no difference.

    The lines of a file are brought together before they are split, so the path
    is not shuffled with every word. Files of more than ``long_file`` lines,
    which would burden a single task, are split first and shuffled by word.
    """
    tasks = tasks_for(lines, 100_000)
    long_files = F.broadcast(lines.groupBy("file_path").count().filter(F.col("count") > long_file).select("file_path"))
    split = F.explode(F.array_distinct(F.split("line", " ", -1))).alias("word")

    def words(some: DataFrame) -> DataFrame:
        return some.select("source", "file_path", "line_no", split).filter("word <> ''")

    short = lines.join(long_files, "file_path", "left_anti").select("source", "file_path", "line_no", "line")
    long = words(lines.join(long_files, "file_path", "left_semi"))
    return _postings(words(short.repartition(tasks, "file_path"))).unionByName(_postings(long.repartition(tasks, "file_path", "word")))


def find_lines(index: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Lines that contain every one of ``texts``, found in the index alone: (source, file_path, line_no).

    A text without spaces stands in a line exactly if it stands in one of its words.
    """
    if not texts or any(not text or " " in text for text in texts):
        raise ValueError("a search needs texts without spaces")
    holds = [F.col("word").contains(text).alias(f"holds_{i}") for i, text in enumerate(texts)]
    names = [f"holds_{i}" for i in range(len(texts))]
    words = index.select("source", "file_path", "line_nos", *holds).filter(" OR ".join(names))
    found = words.select("source", "file_path", F.explode("line_nos").alias("line_no"), *names)
    found = found.groupBy("source", "file_path", "line_no").agg(*[F.bool_or(name).alias(name) for name in names])
    return found.filter(" AND ".join(names)).select("source", "file_path", "line_no")
