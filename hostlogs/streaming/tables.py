"""Idempotent tables fed by micro-batches.

Structured Streaming may replay a micro-batch after a failure, with the same
batch id and the same input. Writers here therefore key every write by batch
id and replace that batch's partition, so a replay overwrites instead of
appending twice. Tables whose rows later batches change are kept as the rows that
each batch brought, with a fresh snapshot from time to time (see
:class:`RunningTable`), which makes both replays and restarts harmless.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_ID = "batch_id"
#: Batches that a running table gathers before it starts a new folder with a snapshot.
BATCHES_PER_SNAPSHOT = 50


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as partition ``batch_id=<id>`` of ``path``, replacing a previous attempt."""
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_ID)
        .parquet(path)
    )


def write_batch_by_source(df: DataFrame, path: str, batch_id: int, sort_cols: Sequence[str] = ()) -> None:
    """Write one micro-batch under ``source=<s>/batch_id=<id>``, replacing a previous attempt.

    Rows are rebalanced by source like the batch writers, so a micro-batch
    makes few files per source and a large source is spread over several tasks.
    """
    (
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        .hint("rebalance", "source")
        .sortWithinPartitions("source", *sort_cols)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source", BATCH_ID)
        .parquet(path)
    )


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All micro-batches written by :func:`write_batch`, with their ``batch_id``."""
    return spark.read.schema(f"{schema}, {BATCH_ID} bigint").parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A Parquet table with the given schema, or None when nothing was written at ``path`` yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(1).count()
        return df
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return None
        raise


def latest_by_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an update log (largest ``batch_id`` wins)."""
    values = [c for c in log.columns if c not in (*keys, BATCH_ID)]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_ID)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def summed_by_key(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The sum of every other column per key."""
    values = [c for c in deltas.columns if c not in (*keys, BATCH_ID)]
    return deltas.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])


class RunningTable:
    """A keyed table that micro-batches change and that stays quick to read.

    Each batch adds its rows; ``combine`` turns the rows of many batches into the
    current ones (:func:`latest_by_key` for new values, :func:`summed_by_key` for
    increases). Every ``batches_per_snapshot`` batches a new folder starts with the
    current rows in place of all earlier batches. Reading looks at the newest folder
    only, so its cost depends on the number of keys, not on the age of the stream.
    """

    def __init__(
        self, path: str, schema: str, keys: Sequence[str],
        combine: Callable[[DataFrame, Sequence[str]], DataFrame] = latest_by_key,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ):
        self.path, self.schema, self.keys, self.combine = path, schema, keys, combine
        self.batches_per_snapshot = batches_per_snapshot

    def folder(self, batch_id: int) -> str:
        """Where the rows of a batch are."""
        return f"{self.path}/from-batch-{batch_id - batch_id % self.batches_per_snapshot}"

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of one batch, replacing a previous attempt."""
        if batch_id and batch_id % self.batches_per_snapshot == 0:
            write_batch(self.read(rows.sparkSession, batch_id - 1), self.folder(batch_id), batch_id - 1)
        write_batch(rows, self.folder(batch_id), batch_id)

    def read(self, spark: SparkSession, last_batch: int | None) -> DataFrame:
        """The current rows after ``last_batch``; none if it is None."""
        if last_batch is None:
            return spark.createDataFrame([], self.schema)
        # A batch that failed half-way may have left rows of its own.
        rows = read_batches(spark, self.folder(last_batch), self.schema).filter(F.col(BATCH_ID) <= last_batch)
        return self.combine(rows, self.keys)


def last_batch(spark: SparkSession, checkpoint: str) -> int | None:
    """The last micro-batch that a stream has finished, or None. A checkpoint keeps a file for each recent one."""
    try:
        finished = spark.read.text(f"{checkpoint}/commits")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return finished.agg(F.max(F.col("_metadata.file_name").cast("long"))).first()[0]


def run_to_end(writer, checkpoint: str):
    """Start a stream writer that processes everything available, then wait for it.

    The checkpoint keeps source offsets and operator state, so running the same
    writer again later resumes where this run stopped.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
