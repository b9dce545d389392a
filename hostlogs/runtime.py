"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs: adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, skewed join partitions are
# split, timestamps are read and shown in UTC, and streaming state (the keys of
# lines already seen) lives in RocksDB on local disk rather than in memory.
RECOMMENDED_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with the recommended settings, for scripts and local runs."""
    builder = (
        SparkSession.builder.master(master)
        .appName("hostlogs")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it. When the setting
    is missing on a local master a private folder is created for this session;
    on a cluster a missing setting is an error, because executors must share it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="hostlogs-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, not yet existing folder for one run of a job."""
    return f"{checkpoint_root(spark)}/hostlogs/{job}/run-{uuid.uuid4().hex}"


def write_and_reload(df: DataFrame, job: str) -> DataFrame:
    """Write rows to a new folder below the shared one and read them back.

    Cuts lineage and saves recomputation like a checkpoint, but keeps the rows
    columnar and their size known to the planner. The copy is in shared storage,
    so it outlives the executors that wrote it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tasks_for(rows: DataFrame, rows_per_task: int = 200_000) -> int:
    """How many tasks to deal ``rows`` to, so that the share of one stays the same however many rows there are.

    Counting rows that come straight from Parquet files reads only their footers.
    """
    return max(1, math.ceil(rows.count() / rows_per_task))
