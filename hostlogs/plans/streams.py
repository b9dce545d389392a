"""Streaming jobs over a folder of landed tables.

Every function takes ``(spark, tables_dir)``, reads ``log_lines`` (or
``word_lines``) from ``tables_dir`` as a file stream with its declared schema,
runs the job to the end of the available input with checkpoints below the
session's checkpoint folder, and returns the final table. Tables and checkpoints
go to ``out_dir``; a later call with the same folder goes on where the last one
stopped. Without it each call starts anew in a folder of its own.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from hostlogs.runtime import new_run_dir
from hostlogs.sources.tables import LOG_LINES_SCHEMA, WORD_LINES_SCHEMA, read_log_sources
from hostlogs.streaming import jobs as J
from hostlogs.streaming.merge import merge_batches


def _is_local_dir(path: str) -> bool:
    parsed = urlparse(path)
    if parsed.scheme and parsed.scheme != "file":
        return False
    return os.path.isdir(parsed.path if parsed.scheme else path)


def line_stream(
    spark: SparkSession, folder: str, table: str = "log_lines", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table of ``folder`` as a file stream with its declared schema.

    The table may be one file ``<table>.parquet``, several files
    ``<table>*.parquet`` arriving over time, or a directory ``<table>.parquet/``
    of part files. ``max_files_per_trigger`` bounds the size of a micro-batch.
    """
    schema = LOG_LINES_SCHEMA if table == "log_lines" else WORD_LINES_SCHEMA
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = folder.rstrip("/")
    as_dir = f"{folder}/{table}.parquet"
    if _is_local_dir(as_dir):
        return reader.parquet(as_dir)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(folder)


def stream_dedupe_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = J.dedupe_lines(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_logs"))
    return out.select("source", "file_path", "line_no", "received_at", "line")


def stream_line_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    registry = read_log_sources(spark, tables_dir)
    return J.line_counts(line_stream(spark, tables_dir), registry, out_dir or new_run_dir(spark, "stream_line_counts"))


def stream_sessions_per_user(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.sessions_per_user(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_sessions"))


def stream_parse_with_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.parse_with_quarantine(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_parsed"))


def stream_error_counts_windowed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.error_counts_windowed(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_error_windows"))


def stream_new_user_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.new_user_alerts(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_alerts"))


def stream_top_errors(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.top_errors(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_top_errors"))


def stream_users_on_exactly(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.users_on_exactly(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "stream_user_sources"))


def stream_word_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return J.word_counts(line_stream(spark, tables_dir, "word_lines"), out_dir or new_run_dir(spark, "stream_words"))


def incremental_session_counts_merge(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return merge_batches(line_stream(spark, tables_dir), out_dir or new_run_dir(spark, "merged_counts"))
