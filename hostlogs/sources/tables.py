"""Readers for the landed Parquet tables and the line-identity rule.

``log_lines`` may hold the same delivered line more than once; a line is
identified by ``(file_path, line_no)`` and all copies are identical. Jobs
therefore apply their row-local filters and projections first and deduplicate
afterwards, so the deduplication shuffle carries only the selected rows and the
columns still needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_KEY = ["file_path", "line_no"]

LOG_LINES_SCHEMA = "source string, file_path string, line_no bigint, received_at timestamp, line string"
LOG_SOURCES_SCHEMA = "source string, root_path string, hostname string, site string, added_on date"
WORD_LINES_SCHEMA = "file_path string, line_no bigint, line string"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered syslog lines: source, file_path, line_no, received_at, line."""
    return spark.read.schema(LOG_LINES_SCHEMA).parquet(table_path(tables_dir, "log_lines"))


def read_log_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source registry: source, root_path, hostname, site, added_on."""
    return spark.read.schema(LOG_SOURCES_SCHEMA).parquet(table_path(tables_dir, "log_sources"))


def read_word_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain text lines for the word count: file_path, line_no, line."""
    return spark.read.schema(WORD_LINES_SCHEMA).parquet(table_path(tables_dir, "word_lines"))


def line_id(lines: DataFrame) -> list[str]:
    """The columns that name a line: its source and, unless it comes from a text folder, its position."""
    return [c for c in ("source", *LINE_KEY) if c in lines.columns]


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``(file_path, line_no)`` with ``source`` and the given columns.

    Rows that share a line key are copies of one delivery, so after projecting
    the wanted columns, removing identical rows is the same as keeping one row
    per key. Grouping on all projected columns lets Spark use a hash aggregate,
    combined map-side before the shuffle, where keeping the first copy of a
    string column would need a sort-based aggregate.

    Lines read from text folders have no position and no copies; all of them stay.
    """
    named = line_id(lines)
    kept = lines.select(*named, *[c for c in columns if c not in named])
    return kept.distinct() if set(LINE_KEY) <= set(named) else kept
