"""Streaming jobs: results equal the batch jobs, also across a stop and restart."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import diff
from log_rows import LINES_SCHEMA
from pyspark.sql import functions as F

from hostlogs.operators import counts as C
from hostlogs.operators import parse as P
from hostlogs.operators import users as U
from hostlogs.operators import words as W
from hostlogs.plans.streams import line_stream
from hostlogs.sources.tables import LOG_LINES_SCHEMA
from hostlogs.streaming import jobs as J
from hostlogs.streaming.merge import applied_batches, merge_batches
from hostlogs.streaming.tables import RunningTable, latest_by_key, summed_by_key

T0 = dt.datetime(2026, 3, 20, 3, 0, 0, tzinfo=dt.timezone.utc)
USERS = ["ann", "bob", "opsbatch", "Zed", "joanna"]
SOURCES = ["alpha", "beta", "gamma"]


def _line(i: int) -> tuple[str, str, int, dt.datetime | None, str]:
    """Made-up syslog deliveries: sessions, errors, rejects, blanks, across sources and files."""
    source = SOURCES[i % 3]
    user = USERS[(i * 7) % 5]
    stamp = (T0 + dt.timedelta(minutes=3 * i)).strftime("%b %e %H:%M:%S")
    kinds = [
        f"{stamp} {source} systemd: Starting Session {i} of user {user}.",
        f"{stamp} {source} app[{i % 4}]: ERROR code {i % 3}",
        f"{stamp} {source} systemd: Starting Session {i} of user",
        f"{stamp} {source} kernel: I/O error on disk",
        "",
        f"{stamp} {source} systemd: Started Session {i} of user {user}.",
        f"last error repeated {i} times",
    ]
    received = None if i % 11 == 0 else T0 + dt.timedelta(minutes=3 * i, seconds=5)
    return source, f"/srv/{source}/messages-{i // 20}", i, received, kinds[i % len(kinds)]


def _write(folder, name, rows):
    table = pa.table(
        {
            "source": [r[0] for r in rows],
            "file_path": [r[1] for r in rows],
            "line_no": pa.array([r[2] for r in rows], pa.int64()),
            "received_at": pa.array([r[3] for r in rows], pa.timestamp("us", tz="UTC")),
            "line": [r[4] for r in rows],
        }
    )
    pq.write_table(table, str(folder / f"log_lines-{name}.parquet"))


@pytest.fixture
def arriving(tmp_path):
    """A landing folder and a function that drops the next file of deliveries into it."""
    folder = tmp_path / "landing"
    folder.mkdir()
    rows = [_line(i) for i in range(120)]
    # Second deliveries of some lines arrive in later files.
    chunks = [rows[0:40], rows[40:80] + rows[10:15], rows[80:120] + rows[50:52], rows[0:3]]
    state = {"next": 0}

    def deliver(n=1):
        for _ in range(n):
            i = state["next"]
            _write(folder, f"{i:03d}", chunks[i])
            state["next"] += 1

    deliver.folder = folder
    deliver.remaining = lambda: len(chunks) - state["next"]
    return deliver


def _run_twice(spark, arriving, job, base):
    arriving(2)
    job(line_stream(spark, str(arriving.folder), max_files_per_trigger=1), base)
    arriving(arriving.remaining())
    return job(line_stream(spark, str(arriving.folder), max_files_per_trigger=1), base)


def _all_lines(spark, arriving):
    return spark.read.parquet(str(arriving.folder))


def test_dedupe_lines_across_restart(spark, arriving, tmp_path):
    out = _run_twice(spark, arriving, J.dedupe_lines, str(tmp_path / "out"))
    ref = _all_lines(spark, arriving).distinct()
    assert diff(out.select(*ref.columns).collect(), ref.collect()) == ""


def test_counts_and_users_across_restart(spark, arriving, tmp_path):
    registry = spark.createDataFrame([(s,) for s in SOURCES + ["empty"]], "source string")
    counts = _run_twice(spark, arriving, lambda s, b: J.line_counts(s, registry, b), str(tmp_path / "c"))
    lines = _all_lines(spark, arriving)
    assert diff(counts.collect(), C.line_counts(lines, registry).collect()) == ""
    per_user = J.sessions_per_user(line_stream(spark, str(arriving.folder)), str(tmp_path / "u"))
    assert diff(per_user.collect(), U.sessions_per_user(P.extract_sessions(lines)).collect()) == ""
    quarantine = spark.read.parquet(str(tmp_path / "u" / "quarantine")).drop("batch_id")
    assert quarantine.count() == P.rejected_lines(lines).filter("reason like 'session_%'").count() > 0


def test_parse_with_quarantine_across_restart(spark, arriving, tmp_path):
    out = _run_twice(spark, arriving, J.parse_with_quarantine, str(tmp_path / "p"))
    lines = _all_lines(spark, arriving)
    tables = {
        "sessions": P.extract_sessions(lines),
        "errors": P.extract_errors(lines),
        "rejects": P.rejected_lines(lines),
    }
    expected = [
        (name, r["source"], r["count"]) for name, df in tables.items() for r in df.groupBy("source").count().collect()
    ]
    assert diff(out.collect(), expected) == ""


def test_alerts_once_per_pair(spark, arriving, tmp_path):
    base = str(tmp_path / "a")
    first = _run_twice(spark, arriving, J.new_user_alerts, base)
    lines = _all_lines(spark, arriving)
    pairs = U.user_pairs(P.extract_sessions(lines)).count()
    alerts = spark.read.parquet(f"{base}/alerts")
    assert alerts.count() == alerts.select("source", "username").distinct().count() == pairs == first.count()


def test_windowed_error_counts(spark, arriving, tmp_path):
    arriving(arriving.remaining())
    out = J.error_counts_windowed(line_stream(spark, str(arriving.folder)), str(tmp_path / "w"))
    lines = _all_lines(spark, arriving).filter("received_at is not null and lower(line) like '%error%'").dropDuplicates(
        ["file_path", "line_no"]
    )
    ref = lines.groupBy("source", F.window("received_at", "10 minutes")).count().select(
        "source", "window.start", "window.end", "count"
    )
    assert diff(out.collect(), ref.collect()) == ""


def test_word_counts_stream(spark, tmp_path):
    folder = tmp_path / "words"
    folder.mkdir()
    texts = ["the cat", "", "   ", "the  dog ", "Café café"]
    for i, t in enumerate(texts):
        pq.write_table(
            pa.table({"file_path": ["f"], "line_no": pa.array([i + 1], pa.int64()), "line": [t]}),
            str(folder / f"word_lines-{i}.parquet"),
        )
    out = J.word_counts(line_stream(spark, str(folder), "word_lines", 2), str(tmp_path / "wc"))
    ref = W.word_counts(spark.read.parquet(str(folder)))
    assert diff(out.collect(), ref.collect()) == ""


def test_merge_batches_is_idempotent(spark, arriving, tmp_path):
    arriving(arriving.remaining())
    lines = _all_lines(spark, arriving)
    base = str(tmp_path / "m")
    first = merge_batches(line_stream(spark, str(arriving.folder)), base).collect()
    again = merge_batches(line_stream(spark, str(arriving.folder)), base).collect()
    expected = U.sessions_per_user(P.extract_sessions(lines)).collect()
    assert diff(first, expected) == "" and diff(again, expected) == ""
    assert applied_batches(spark, base).count() == 2


def test_sessions_per_user_across_restart(spark, arriving, tmp_path):
    out = _run_twice(spark, arriving, J.sessions_per_user, str(tmp_path / "s"))
    lines = _all_lines(spark, arriving)
    assert diff(out.collect(), U.sessions_per_user(P.extract_sessions(lines)).collect()) == ""
    quarantine = spark.read.parquet(str(tmp_path / "s" / "quarantine")).drop("batch_id")
    expected = P.rejected_lines(lines).filter("reason like 'session_%'")
    assert diff(quarantine.collect(), expected.collect()) == ""


def test_stream_reads_a_table_directory(spark, tmp_path):
    folder = tmp_path / "tables"
    table_dir = folder / "word_lines.parquet"
    table_dir.mkdir(parents=True)
    for i, text in enumerate(["a b", "b"]):
        pq.write_table(
            pa.table({"file_path": ["f"], "line_no": pa.array([i + 1], pa.int64()), "line": [text]}),
            str(table_dir / f"part-{i}.parquet"),
        )
    out = J.word_counts(line_stream(spark, str(folder), "word_lines"), str(tmp_path / "wc"))
    assert sorted((r.word, r.n) for r in out.collect()) == [("a", 1), ("b", 2)]


def test_first_alert_fields_across_restart(spark, arriving, tmp_path):
    from pyspark.sql import Window

    out = _run_twice(spark, arriving, J.new_user_alerts, str(tmp_path / "fa"))
    lines = _all_lines(spark, arriving)
    sessions = P.extract_sessions(lines, carry=("received_at",))
    order = Window.partitionBy("source", "username").orderBy(
        F.col("received_at").isNull(), "received_at", "file_path", "line_no"
    )
    ref = (
        sessions.withColumn("_r", F.row_number().over(order))
        .filter("_r = 1")
        .select("source", "username", F.col("received_at").alias("first_received"), "file_path", "line_no")
    )
    assert diff(out.collect(), ref.collect()) == ""


def test_merge_counts_lines_that_land_late(spark, tmp_path):
    from datetime import datetime

    landing = tmp_path / "landing"
    landing.mkdir()
    text = "Mar  1 10:00:00 h systemd: Starting Session 1 of user ann."
    day = datetime(2026, 3, 1, 12)
    rows = [("s", "f", i, day if i % 2 else None, text) for i in range(1, 7)] + [("s", "f", 9, datetime(2026, 3, 2), "x")]
    for landed in (2, 6, 7, 7):
        _write(landing, landed, rows[:landed])
        merged = merge_batches(line_stream(spark, str(landing)), str(tmp_path / "m"))
        assert [r.n_sessions for r in merged.collect()] == [min(landed, 6)]
    assert applied_batches(spark, str(tmp_path / "m")).count() == 3


def test_merge_reads_only_new_files(spark, arriving, tmp_path):
    base = str(tmp_path / "m")
    arriving(2)
    merge_batches(line_stream(spark, str(arriving.folder)), base)
    for file in arriving.folder.iterdir():
        # Unreadable from now on: a run that opened the file again would fail.
        file.write_bytes(b"no longer a table")
    arriving(2)
    merged = merge_batches(line_stream(spark, str(arriving.folder)), base)
    rows = {_line(i) for i in range(120)}
    lines = spark.createDataFrame(list(rows), LOG_LINES_SCHEMA)
    assert diff(merged.collect(), U.sessions_per_user(P.extract_sessions(lines)).collect()) == ""


@pytest.mark.parametrize("combine, expected", [(latest_by_key, {"a": 6, "b": 5}), (summed_by_key, {"a": 12, "b": 9})])
def test_running_table_reads_one_folder(spark, tmp_path, combine, expected):
    table = RunningTable(str(tmp_path / "t"), "k string, n bigint", ["k"], combine, batches_per_snapshot=3)
    assert table.read(spark, None).collect() == []
    for batch_id in range(7):
        table.write(spark.createDataFrame([("ab"[batch_id % 2], batch_id)], "k string, n bigint"), batch_id)
        table.write(spark.createDataFrame([("ab"[batch_id % 2], batch_id)], "k string, n bigint"), batch_id)
    current = table.read(spark, 6)
    assert {r.k: r.n for r in current.collect()} == expected
    assert {file.split("/")[-3] for file in current.inputFiles()} == {"from-batch-6"}


def test_packaged_streams_go_on_in_their_folder(spark, data_dir, tmp_path):
    from compare import diff

    from hostlogs.plans import streams
    from hostlogs.sources.tables import read_log_lines, read_log_sources, read_word_lines

    source, grown, whole = f"{data_dir}/sf0.001", tmp_path / "grown", tmp_path / "whole"
    jobs = [
        streams.stream_dedupe_lines, streams.stream_line_counts, streams.stream_sessions_per_user,
        streams.stream_parse_with_quarantine, streams.stream_error_counts_windowed, streams.stream_new_user_alerts,
        streams.stream_top_errors, streams.stream_users_on_exactly, streams.stream_word_counts,
        streams.incremental_session_counts_merge,
    ]
    registry = read_log_sources(spark, source)
    for folder in (grown, whole):
        registry.write.parquet(str(folder / "log_sources.parquet"))
    for part in range(2):
        for name, table in (("log_lines", read_log_lines(spark, source)), ("word_lines", read_word_lines(spark, source))):
            half = table.filter(f"line_no % 2 = {part}").coalesce(1)
            for folder in (grown, whole):
                half.write.mode("append").parquet(str(folder / f"{name}.parquet"))
        again = {job.__name__: job(spark, str(grown), str(tmp_path / job.__name__)) for job in jobs}
    for job in jobs:
        assert diff(again[job.__name__].collect(), job(spark, str(whole)).collect()) == "", job.__name__


def test_any_line_closes_a_window_and_each_is_announced_once(spark, tmp_path):
    folder, base = tmp_path / "lines", str(tmp_path / "w")

    def arrive(*rows):
        stamped = [("s", "f", n, dt.datetime.fromisoformat(f"2026-03-01T{t}+00:00"), line) for n, t, line in rows]
        spark.createDataFrame(stamped, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "log_lines.parquet"))
        out = J.error_counts_windowed(line_stream(spark, str(folder)), base)
        return sum(r.n_errors for r in out.collect()), [
            (r.window_end.astimezone(dt.timezone.utc).strftime("%H:%M"), r.n_errors) for r in spark.read.parquet(f"{base}/announced_windows").collect()
        ]

    assert arrive((1, "10:01:00", "an error"), (2, "11:10:00", "all well")) == (1, [])  # exactly one hour past the end
    assert arrive((3, "11:10:01", "all well")) == (1, [("10:10", 1)])
    assert arrive((4, "10:02:00", "late error"), (5, "12:00:00", "all well")) == (2, [("10:10", 1)])
