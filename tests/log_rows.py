"""Small log_lines tables for the tests."""

from __future__ import annotations

LINES_SCHEMA = "source string, file_path string, line_no bigint, received_at timestamp, line string"


def make_lines(spark, lines, source="s", file_path="f", received_at=None):
    """Build a log_lines DataFrame with one row per text, positions 1..n in one file."""
    rows = [(source, file_path, i + 1, received_at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, LINES_SCHEMA)


def make_rows(spark, rows):
    """Build a log_lines DataFrame from (source, file_path, line_no, line) tuples."""
    return spark.createDataFrame([(s, f, n, None, l) for s, f, n, l in rows], LINES_SCHEMA)
