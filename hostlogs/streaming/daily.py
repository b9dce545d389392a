"""Counts that a job publishes anew on each of its runs over the log stream.

A run is one start of the job, usually once a day. It reads only files that no
earlier run has read, takes the stored counts of what these lines touch, and adds
one partition to the published rows. Running it again without new files, or
repeating a batch after a failure, changes nothing.

Lines are told apart by file and position. Copies of a delivered line carry the same
receipt time, so a line is looked for only among lines received on its own day.
All counts are sums of what the runs bring, except for users: each name is stored
once for the source (and day) where it first started a session.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.stamps import DEFAULT_YEAR, event_time
from hostlogs.functions.text import DEFAULT_ERROR_KEYWORD, drop_last_char, is_error_line, is_session_start
from hostlogs.operators.parse import session_status, session_tokens
from hostlogs.operators.timeline import utc_date
from hostlogs.sources.tables import LINE_KEY
from hostlogs.streaming.merge import batch_key
from hostlogs.streaming.tables import BATCH_ID, RunningTable, read_batches, read_if_exists, run_to_end, write_batch

COUNTS = ("version", "n_new_lines", "n_lines", "n_errors", "n_sessions", "n_users")


def _line_facts(lines: DataFrame, names: list[str], year: int, keyword: str) -> DataFrame:
    """What the counts by ``names`` need to know of each line, without its text; only session starts have a username."""
    tokens = F.when(is_session_start("line"), session_tokens("line"))
    parsed = with_column_once(lines, "_tokens", tokens)
    starts = F.col("_tokens").isNotNull() & session_status(F.col("_tokens")).isNull()
    return parsed.select(
        batch_key(F.col("received_at")).alias("batch_key"),
        *LINE_KEY,
        *[utc_date(event_time("line", year)).alias("day") if name == "day" else name for name in names],
        is_error_line("line", keyword).alias("is_error"),
        F.when(starts, drop_last_char(F.get("_tokens", 10))).alias("username"),
    )


def _stored(spark: SparkSession, path: str, schema: str, before: int) -> DataFrame:
    """Rows of a table from batches before ``before``, which may be none: a repeated batch must not meet its first attempt."""
    try:
        return read_batches(spark, path, schema).filter(F.col(BATCH_ID) < before).drop(BATCH_ID)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _store(rows: DataFrame, path: str, by: list[str], batch_id: int) -> None:
    """Write a batch's rows into partitions of their own, replacing a previous attempt."""
    rows = rows.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by, BATCH_ID).parquet(path)


def _publish_run(
    lines: DataFrame, base: str, keys: dict[str, str], run_day: dt.date | None, touched_only: bool, year: int, keyword: str
) -> None:
    """Count what has arrived since the last run and publish the new sums per key.

    ``keys`` maps the grouping columns to their types. With ``touched_only`` a run
    publishes the keys of which it brings lines, otherwise every key so far.
    """
    names = list(keys)
    key_schema = ", ".join(f"{name} {kind}" for name, kind in keys.items())
    row_schema = ", ".join([key_schema, *(f"{c} bigint" for c in COUNTS)])
    line_schema = f"batch_key string, file_path string, line_no bigint, {key_schema}, is_error boolean, username string"
    user_schema = f"{key_schema}, username string, n_lines bigint, n_errors bigint, is_new boolean"
    latest = RunningTable(f"{base}/latest", row_schema, names)

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The delivered text is read once. Copies of a line are alike in all columns.
        _store(_line_facts(batch, names, year, keyword).distinct(), f"{base}/lines", ["batch_key"], batch_id)
        arrived = read_batches(spark, f"{base}/lines", line_schema).filter(F.col(BATCH_ID) == batch_id)
        touched = arrived.select("batch_key", *[c for c in names if c == "day"]).distinct().collect()
        received = F.col("batch_key").isin({row.batch_key for row in touched})
        on_days = F.col("day").isNull() | F.col("day").isin({row.day for row in touched if row.day}) if "day" in keys else F.lit(True)
        earlier = _stored(spark, f"{base}/lines", line_schema, batch_id).filter(received)
        new = arrived.filter(received).join(earlier, ["batch_key", *LINE_KEY], "left_anti")

        # One row per user, and one for all lines that start no session.
        by_user = new.groupBy(*names, "username").agg(F.count("*").alias("n_lines"), F.count_if("is_error").alias("n_errors"))
        known = _stored(spark, f"{base}/users", user_schema, batch_id).filter(on_days & F.col("is_new"))
        known = known.select(*[F.col(c).alias(f"_{c}") for c in (*names, "username")], F.lit(True).alias("_known"))
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*names, "username")]
        is_new = F.col("_known").isNull() & F.col("username").isNotNull()
        by_user = by_user.join(known, same, "left").select(*names, "username", "n_lines", "n_errors", is_new.alias("is_new"))
        _store(by_user, f"{base}/users", [c for c in names if c == "day"], batch_id)

        stored = read_batches(spark, f"{base}/users", user_schema).filter(on_days & (F.col(BATCH_ID) == batch_id))
        rows = stored.groupBy(*names).agg(
            F.lit(1).cast("bigint").alias("version"),
            F.sum("n_lines").alias("n_new_lines"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_errors").alias("n_errors"),
            F.sum(F.when(F.col("username").isNotNull(), F.col("n_lines")).otherwise(0)).alias("n_sessions"),
            F.count_if("is_new").alias("n_users"),
        )
        if batch_id:
            before = latest.read(spark, batch_id - 1).filter(on_days)
            rows = rows.unionByName(before.withColumn("n_new_lines", F.lit(0).cast("bigint")))
        rows = rows.groupBy(*names).agg(*[F.sum(c).alias(c) for c in COUNTS])
        if touched_only:
            rows = rows.filter("n_new_lines > 0")
        latest.write(rows, batch_id)
        written = read_batches(spark, latest.folder(batch_id), row_schema).filter(F.col(BATCH_ID) == batch_id).drop(BATCH_ID)
        write_batch(written.withColumn("run_day", F.lit(run_day).cast("date")), f"{base}/published", batch_id)

    run_to_end(lines.writeStream.foreachBatch(publish), f"{base}/_checkpoints/runs")


def _published(spark: SparkSession, base: str, keys: dict[str, str]) -> DataFrame:
    columns = [*(f"{name} {kind}" for name, kind in keys.items()), *(f"{c} bigint" for c in COUNTS), "run_day date"]
    found = read_if_exists(spark, f"{base}/published", ", ".join(columns))
    return spark.createDataFrame([], ", ".join(columns)) if found is None else found


SOURCE = {"source": "string"}
SOURCE_DAY = {"source": "string", "day": "date"}


def add_daily_totals(lines: DataFrame, base: str, run_day: dt.date | None, keyword: str = DEFAULT_ERROR_KEYWORD) -> None:
    """Add one run to the running totals of every source seen so far, also of those without new lines.

    ``lines`` is a stream of delivered lines and ``base`` the folder that all runs
    share; ``run_day`` labels the run.
    """
    _publish_run(lines, base, SOURCE, run_day, False, DEFAULT_YEAR, keyword)


def daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """The rows of all runs: day (of the run), source, n_new_lines, and n_lines, n_errors and n_users up to then."""
    rows = _published(spark, base, SOURCE)
    return rows.select(F.col("run_day").alias("day"), "source", "n_new_lines", "n_lines", "n_errors", "n_users")


def add_day_revisions(
    lines: DataFrame, base: str, run_day: dt.date | None, year: int = DEFAULT_YEAR, keyword: str = DEFAULT_ERROR_KEYWORD
) -> None:
    """Publish a new version of each source's day, by the stamps of its lines, for which further lines arrive.

    Lines without a possible stamp belong to the day null. ``<base>/latest`` keeps
    the newest version of each; a run reads the stored counts and users of the days it touches only.
    """
    _publish_run(lines, base, SOURCE_DAY, run_day, True, year, keyword)


def day_revisions(spark: SparkSession, base: str) -> DataFrame:
    """All versions: source, day, version (from 1), published_on, n_lines, n_errors, n_sessions, n_users."""
    rows = _published(spark, base, SOURCE_DAY)
    return rows.select(
        "source", "day", "version", F.col("run_day").alias("published_on"), "n_lines", "n_errors", "n_sessions", "n_users"
    )
