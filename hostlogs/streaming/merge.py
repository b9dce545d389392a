"""Batch-by-batch upsert of session counts into a keyed target table.

Lines belong to batches by the UTC day they were received (lines without a
receipt time form one more batch). A run reads only files that no earlier run has
read; the stream's checkpoint is the ledger of files. Each session start that was
not counted before adds one to its (source, username) in the target.

Counted session starts are remembered by line key, in one partition for each
batch. Copies of a delivered line carry the same receipt time, so a copy in a
later file is found among the lines of its own day, and no other day is read.
Applying a batch again therefore changes nothing, and lines that land late count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.text import drop_last_char, is_session_start
from hostlogs.operators.parse import session_status, session_tokens
from hostlogs.operators.timeline import utc_date
from hostlogs.sources.tables import LINE_KEY
from hostlogs.streaming.tables import (
    BATCH_ID,
    RunningTable,
    last_batch,
    read_batches,
    read_if_exists,
    run_to_end,
    summed_by_key,
)

TARGET_SCHEMA = "source string, username string, n_sessions bigint"
ARRIVED_SCHEMA = "batch_key string, source string, file_path string, line_no bigint, username string"
NO_RECEIPT_TIME = "no-receipt-time"


def batch_key(received_at: F.Column) -> F.Column:
    """The batch a line belongs to: its UTC receipt day, or one batch for unknown receipt times."""
    return F.coalesce(utc_date(received_at).cast("string"), F.lit(NO_RECEIPT_TIME))


def applied_batches(spark: SparkSession, base: str) -> DataFrame | None:
    """One row per batch already merged, or None before the first merge."""
    counted = read_if_exists(spark, f"{base}/counted", f"{ARRIVED_SCHEMA}, {BATCH_ID} bigint")
    return None if counted is None else counted.select("batch_key").distinct()


def _arrived(lines: DataFrame) -> DataFrame:
    """Session starts by batch; all other lines only tell that their batch has been seen."""
    tokens = F.when(is_session_start("line"), session_tokens("line"))
    parsed = with_column_once(lines.select("source", *LINE_KEY, "received_at", "line"), "_tokens", tokens)
    starts = F.col("_tokens").isNotNull() & session_status(F.col("_tokens")).isNull()
    parsed = parsed.withColumn("username", drop_last_char(F.get("_tokens", 10)))
    kept = [F.when(starts, F.col(c)).alias(c) for c in ("source", *LINE_KEY, "username")]
    return parsed.select(batch_key(F.col("received_at")).alias("batch_key"), *kept)


def merge_batches(lines: DataFrame, base: str) -> DataFrame:
    """Merge what a stream of landed lines brings since the last run; return the target.

    ``base`` holds the target, the counted session starts and the stream's checkpoint.
    """
    spark = lines.sparkSession
    checkpoint = f"{base}/_checkpoints/merge"
    target = RunningTable(f"{base}/target", TARGET_SCHEMA, ["source", "username"], summed_by_key)

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.distinct().write.mode("overwrite").parquet(f"{base}/arrived/{batch_id}")
        arrived = session.read.schema(ARRIVED_SCHEMA).parquet(f"{base}/arrived/{batch_id}")
        touched = [row.batch_key for row in arrived.select("batch_key").distinct().collect()]
        counted = read_if_exists(session, f"{base}/counted", f"{ARRIVED_SCHEMA}, {BATCH_ID} bigint")
        fresh = arrived
        if counted is not None:
            # A replayed batch must not meet what its first attempt has written.
            before = counted.filter(F.col("batch_key").isin(touched) & (F.col(BATCH_ID) < batch_id))
            same = [arrived[c].eqNullSafe(before[c]) for c in ("batch_key", *LINE_KEY)]
            fresh = arrived.join(before, same, "left_anti")
        (
            fresh.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_key", BATCH_ID)
            .parquet(f"{base}/counted")
        )
        written = read_batches(session, f"{base}/counted", ARRIVED_SCHEMA)
        new = written.filter(F.col("batch_key").isin(touched) & (F.col(BATCH_ID) == batch_id) & F.col("username").isNotNull())
        target.write(new.groupBy("source", "username").agg(F.count("*").alias("n_sessions")), batch_id)

    run_to_end(_arrived(lines).writeStream.foreachBatch(merge), checkpoint)
    return target.read(spark, last_batch(spark, checkpoint))
