"""Leaving out repeated deliveries while the scan reads them.

Few lines arrive more than once. Finding them takes a shuffle of line keys only.
The list of these lines, each with the place in the landed files of the copy that
counts, then goes to every scan task, so the text of all other lines never moves.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.runtime import write_and_reload
from hostlogs.sources.tables import LINE_KEY, distinct_lines

#: A longer list of repeated lines than this is not sent to every task.
LISTED_LINES = 5_000_000


def _with_place(lines: DataFrame) -> DataFrame | None:
    """The lines with the place of each row in the landed files, or None if they do not come straight from files."""
    try:
        return lines.withColumn("_place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return None


def first_deliveries(lines: DataFrame, listed_lines: int = LISTED_LINES) -> DataFrame:
    """Every line once, with all columns.

    If more than ``listed_lines`` lines are repeated, or the lines do not come
    straight from Parquet files, whole lines are shuffled to drop copies instead.
    """
    placed = _with_place(lines)
    if placed is None:
        return distinct_lines(lines, *lines.columns)
    counted = placed.groupBy(*LINE_KEY).agg(F.count("*").alias("n"), F.min("_place").alias("_first")).filter("n > 1")
    repeated = write_and_reload(counted.drop("n"), "repeated-lines")
    if repeated.count() > listed_lines:
        return distinct_lines(lines, *lines.columns)
    kept = placed.join(F.broadcast(repeated), LINE_KEY, "left").filter("_first IS NULL OR _first = _place")
    return kept.select(*lines.columns)
