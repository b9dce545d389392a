"""Continuous versions of the log jobs, on Structured Streaming.

Every job takes a streaming DataFrame of delivered lines (the ``log_lines``
schema) or text lines, plus a folder for its tables and checkpoints. Jobs run
with the available-now trigger: they process everything that has arrived and
stop; running them again later resumes from the checkpoint. Repeated
deliveries are dropped with streaming deduplication on the line key (the state
store keeps the keys seen); selective jobs filter before deduplicating, so the
state holds only the keys of selected lines.

All functions return the final table as a batch DataFrame read back from what
the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.functions.text import DEFAULT_ERROR_KEYWORD, is_error_line, is_session_start
from hostlogs.operators import parse as P
from hostlogs.operators.errors import top_messages
from hostlogs.operators.words import split_words
from hostlogs.sources.tables import LINE_KEY, LOG_LINES_SCHEMA
from hostlogs.streaming.tables import (
    RunningTable,
    last_batch,
    read_batches,
    read_if_exists,
    run_to_end,
    summed_by_key,
    write_batch,
    write_batch_by_source,
)

SESSIONS_SCHEMA = (
    "source string, file_path string, line_no bigint, month string, day string, time string, host string, "
    "tag string, action string, session_id string, username string"
)
ERRORS_SCHEMA = (
    "source string, file_path string, line_no bigint, month string, day string, time string, host string, "
    "message string"
)
REJECTS_SCHEMA = "source string, file_path string, line_no bigint, line string, reason string"


def _checkpoint(base: str, name: str) -> str:
    return f"{base}/_checkpoints/{name}"


def _current_table(df: DataFrame, base: str, name: str, schema: str, keys: list[str]) -> DataFrame:
    """Run an update-mode aggregate to the end of its input and return its current rows."""
    table = RunningTable(f"{base}/{name}", schema, keys)
    run_to_end(df.writeStream.outputMode("update").foreachBatch(table.write), _checkpoint(base, name))
    return table.read(df.sparkSession, last_batch(df.sparkSession, _checkpoint(base, name)))


def dedupe_lines(lines: DataFrame, base: str) -> DataFrame:
    """Land arriving lines into a source-partitioned logs table, one row per line key.

    Each micro-batch of first deliveries is written with the rebalancing
    writer under its own batch partition, so a replayed batch replaces its own
    files and each task writes only a few sources.
    """
    spark = lines.sparkSession
    path = f"{base}/logs"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_by_source(batch, path, batch_id, ("file_path", "line_no"))

    run_to_end(lines.dropDuplicates(LINE_KEY).writeStream.foreachBatch(per_batch), _checkpoint(base, "logs"))
    return read_batches(spark, path, LOG_LINES_SCHEMA).drop("batch_id")


def line_counts(lines: DataFrame, registry: DataFrame, base: str) -> DataFrame:
    """Running line counts per source; the final table covers every registered source."""
    counts = lines.select("source", *LINE_KEY).dropDuplicates(LINE_KEY).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    current = _current_table(counts, base, "line_counts", "source string, n_lines bigint", ["source"])
    return registry.select("source").join(current, "source", "left").fillna(0, subset=["n_lines"])


def _session_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(is_session_start("line")).select("source", *LINE_KEY, "received_at", "line").dropDuplicates(
        LINE_KEY
    )


def sessions_per_user(lines: DataFrame, base: str) -> DataFrame:
    """Session-start counts per (source, username), with unparsable lines sent to a quarantine table.

    One query: after deduplicating the selected lines, every micro-batch writes
    its rejects and its own session counts as batch partitions (a replay
    replaces them). The current counts are the per-key sum over all batches,
    so no aggregation state is kept and the input is read once.
    """
    spark = lines.sparkSession
    schema = "source string, username string, n_sessions bigint"
    totals = RunningTable(f"{base}/session_counts", schema, ["source", "username"], summed_by_key)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            rejects = P.rejected_lines(batch, deduplicate=False).filter(F.col("reason").startswith("session_"))
            write_batch(rejects, f"{base}/quarantine", batch_id)
            counts = P.extract_sessions(batch, deduplicate=False).groupBy("source", "username").agg(
                F.count(F.lit(1)).alias("n_sessions")
            )
            totals.write(counts, batch_id)
        finally:
            batch.unpersist()

    run_to_end(_session_lines(lines).writeStream.foreachBatch(per_batch), _checkpoint(base, "sessions"))
    return totals.read(spark, last_batch(spark, _checkpoint(base, "sessions")))


def parse_with_quarantine(lines: DataFrame, base: str, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Append parsed sessions, errors and rejects per micro-batch; never abort on a bad line.

    Returns (table_name, source, n_rows) for the three tables after the stream.
    """
    spark = lines.sparkSession
    selected = (
        lines.filter(is_session_start("line") | is_error_line("line", keyword))
        .select("source", *LINE_KEY, "line")
        .dropDuplicates(LINE_KEY)
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(P.extract_sessions(batch, deduplicate=False), f"{base}/sessions", batch_id)
            write_batch(P.extract_errors(batch, keyword, deduplicate=False), f"{base}/errors", batch_id)
            write_batch(P.rejected_lines(batch, keyword, deduplicate=False), f"{base}/rejects", batch_id)
        finally:
            batch.unpersist()

    run_to_end(selected.writeStream.foreachBatch(per_batch), _checkpoint(base, "parsed"))
    frames = []
    for name, schema in (("sessions", SESSIONS_SCHEMA), ("errors", ERRORS_SCHEMA), ("rejects", REJECTS_SCHEMA)):
        table = read_batches(spark, f"{base}/{name}", schema)
        frames.append(
            table.groupBy("source").agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "source", "n_rows"
            )
        )
    return frames[0].unionByName(frames[1]).unionByName(frames[2])


WINDOW_SCHEMA = "source string, window_start timestamp, window_end timestamp, n_errors bigint"


def error_counts_windowed(
    lines: DataFrame, base: str, window: str = "10 minutes", lateness: str = "1 hour", keyword: str = DEFAULT_ERROR_KEYWORD
) -> DataFrame:
    """Error lines per source in fixed windows of receipt time.

    Every line counts once, however late it lands: line keys are remembered
    without expiry, and each micro-batch adds its own counts per window. The
    returned table sums them. A window is announced once, in
    ``<base>/announced_windows``, when the largest receipt time seen on any line is
    more than ``lateness`` past its end; lines that come later still change the table.
    """
    spark = lines.sparkSession
    received = lines.filter(F.col("received_at").isNotNull())
    errors = received.filter(is_error_line("line", keyword)).select("source", *LINE_KEY, "received_at").dropDuplicates(LINE_KEY)
    # All lines tell how far the stream has come; these rows belong to no source and count no errors.
    clock = received.select(F.lit(None).cast("string").alias("source"), "received_at", F.lit(0).alias("errors"))
    arrived = errors.select("source", "received_at", F.lit(1).alias("errors")).unionByName(clock)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("source", F.window("received_at", window)).agg(
            F.sum("errors").cast("bigint").alias("n_errors"), F.max("received_at").alias("last_received")
        )
        spans = F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
        write_batch(counts.select("source", *spans, "n_errors", "last_received"), f"{base}/error_windows", batch_id)

    run_to_end(arrived.writeStream.foreachBatch(per_batch), _checkpoint(base, "error_windows"))
    stored = read_if_exists(spark, f"{base}/error_windows", f"{WINDOW_SCHEMA}, last_received timestamp")
    if stored is None:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    keys = ["source", "window_start", "window_end"]
    totals = stored.filter("n_errors > 0").groupBy(*keys).agg(F.sum("n_errors").alias("n_errors"))
    reached = stored.agg((F.max("last_received") - F.expr(f"INTERVAL {lateness}")).alias("reached")).first()[0]
    closed = totals.filter(F.col("window_end") < F.lit(reached))
    announced = read_if_exists(spark, f"{base}/announced_windows", WINDOW_SCHEMA)
    if announced is not None:
        closed = closed.join(announced.select(*keys), keys, "left_anti")
    closed.write.mode("append").parquet(f"{base}/announced_windows")
    return totals


def new_user_alerts(lines: DataFrame, base: str) -> DataFrame:
    """One alert per (source, username) the first time it starts a session, across restarts.

    Alerts are appended as they happen (deduplicated on the pair in state, so
    never twice). The returned table gives, per pair, the session start with
    the smallest known receipt time (ties and unknown times broken by line key).
    """
    sessions = P.extract_sessions(
        lines.filter(is_session_start("line")).select("source", *LINE_KEY, "received_at", "line"),
        deduplicate=False,
        carry=("received_at",),
    )
    alerts = sessions.dropDuplicates(["source", "username"]).select(
        "source", "username", "received_at", *LINE_KEY
    )
    run_to_end(
        alerts.writeStream.format("parquet").outputMode("append").option("path", f"{base}/alerts"),
        _checkpoint(base, "alerts"),
    )
    first = sessions.groupBy("source", "username").agg(
        F.min(
            F.struct(
                F.col("received_at").isNull().alias("unknown"),
                F.col("received_at").alias("first_received"),
                F.col("file_path"),
                F.col("line_no"),
            )
        ).alias("first")
    ).select("source", "username", "first.first_received", "first.file_path", "first.line_no")
    schema = "source string, username string, first_received timestamp, file_path string, line_no bigint"
    return _current_table(first, base, "first_seen", schema, ["source", "username"])


def _error_rows(lines: DataFrame, keyword: str) -> DataFrame:
    selected = (
        lines.filter(is_error_line("line", keyword)).select("source", *LINE_KEY, "line").dropDuplicates(LINE_KEY)
    )
    return P.extract_errors(selected, keyword, deduplicate=False)


def top_errors(lines: DataFrame, base: str, k: int = 5, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Keep the k most frequent error messages per source current after every micro-batch.

    Counts per (source, message) live in the aggregation state and come out in
    update mode. Counts only grow, so a message that was not in the previous
    top k and did not change cannot enter it: each batch ranks only the
    previous top k plus the changed keys, and publishes that ranking as its
    own partition of the ranking table.
    """
    spark = lines.sparkSession
    counts = _error_rows(lines, keyword).groupBy("source", "message").agg(F.count(F.lit(1)).alias("n_errors"))
    ranking_path = f"{base}/ranking"
    schema = "source string, message string, n_errors bigint, rank bigint"

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        candidates = updates.select("source", "message", "n_errors", F.lit(1).alias("_fresh"))
        # Usually the previous ranking is the previous batch's partition; only when
        # that batch wrote nothing are the older partitions searched.
        prev = read_if_exists(spark, f"{ranking_path}/batch_id={batch_id - 1}", schema) if batch_id > 0 else None
        if prev is None:
            ranking = read_if_exists(spark, ranking_path, f"{schema}, batch_id bigint")
            if ranking is not None:
                older = ranking.filter(F.col("batch_id") < batch_id)
                last = older.agg(F.max("batch_id")).first()[0]
                if last is not None:
                    prev = older.filter(F.col("batch_id") == last).drop("batch_id")
        if prev is not None:
            candidates = candidates.unionByName(
                prev.select("source", "message", "n_errors", F.lit(0).alias("_fresh"))
            )
        newest = candidates.groupBy("source", "message").agg(
            F.max_by("n_errors", "_fresh").alias("n_errors")
        )
        write_batch(top_messages(newest, k), ranking_path, batch_id)

    run_to_end(counts.writeStream.outputMode("update").foreachBatch(per_batch), _checkpoint(base, "top_errors"))
    ranking = read_batches(spark, ranking_path, schema)
    last = ranking.agg(F.max("batch_id").alias("batch_id"))
    return ranking.join(last, "batch_id").select("source", "message", "n_errors", "rank")


def users_on_exactly(lines: DataFrame, base: str) -> DataFrame:
    """Per user, the set of sources with session starts, kept as state; sorted in the result."""
    sessions = P.extract_sessions(
        lines.filter(is_session_start("line")).select("source", *LINE_KEY, "line"), deduplicate=False
    )
    sets = sessions.groupBy("username").agg(F.collect_set("source").alias("sources"))
    current = _current_table(sets, base, "user_sources", "username string, sources array<string>", ["username"])
    return current.select("username", F.sort_array("sources").alias("sources"))


def word_counts(text_lines: DataFrame, base: str) -> DataFrame:
    """Running word counts over arriving text lines (word_lines schema)."""
    counts = text_lines.select(F.explode(split_words("line")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")
    )
    return _current_table(counts, base, "word_counts", "word string, n bigint", ["word"])
