"""Event times from year-less stamps and the time-based jobs."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from log_rows import make_rows

from hostlogs.functions.stamps import event_time
from hostlogs.operators import timeline as TL

UTC = dt.timezone.utc
# Stamped lines made up for the test, with the event time each should give.
CASES = [
    ("Mar 20 03:20:01 h app: x", dt.datetime(2026, 3, 20, 3, 20, 1, tzinfo=UTC)),
    ("Mar  5 03:20:01 h app: x", dt.datetime(2026, 3, 5, 3, 20, 1, tzinfo=UTC)),
    ("Apr 19 23:59:59", dt.datetime(2026, 4, 19, 23, 59, 59, tzinfo=UTC)),
    ("Feb 30 01:00:00 h x", None),
    ("Feb 29 01:00:00 h x", None),
    ("Mar 20 24:00:00 h x", None),
    ("Mar 20 03:60:00 h x", None),
    ("Mar 20 03:20:60 h x", None),
    ("2026-03-20T03:20:01Z h app: x", None),
    ("mar 20 03:20:01 h x", None),
    ("Mar 20 03:20:01x", None),
    ("Mar 20 3:20:01 h", None),
    ("", None),
]


@pytest.mark.parametrize("line,expected", CASES)
def test_event_time(spark, line, expected):
    row = spark.createDataFrame([(line,)], "line string").select(event_time("line").alias("t")).first()
    got = row.t
    if got is not None:
        got = got.astimezone(UTC) if got.tzinfo else got.replace(tzinfo=dt.timezone.utc)
    assert got == expected


def test_out_of_order_needs_the_adjacent_line(spark):
    df = make_rows(spark, [
        ("s", "f", 1, "Mar 20 03:20:05 h a: x"),
        ("s", "f", 2, "Mar 20 03:20:01 h a: x"),
        ("s", "f", 2, "Mar 20 03:20:01 h a: x"),
        ("s", "f", 4, "Mar 20 03:19:00 h a: x"),
        ("s", "f", 5, "junk"),
        ("s", "f", 6, "Mar 20 03:00:00 h a: x"),
    ])
    got = [(r.line_no, r.back_seconds) for r in TL.out_of_order_lines(df).collect()]
    assert got == [(2, 4)]


def test_file_line_summary(spark):
    df = make_rows(spark, [
        ("s", "f", 1, "Mar 20 03:20:05 h a: x"),
        ("s", "f", 1, "Mar 20 03:20:05 h a: x"),
        ("s", "f", 4, "Mar 21 03:20:05 h a: x"),
        ("s", "f", 5, "junk"),
    ])
    r = TL.file_line_summary(df).first()
    assert (r.n_rows, r.n_lines, r.n_repeats, r.max_line_no, r.n_missing) == (4, 3, 1, 5, 2)
    assert r.first_event.day == 20 and r.last_event.day == 21


def test_late_lines_and_delay_stats(spark):
    stamp = dt.datetime(2026, 3, 20, 3, 20, 0, tzinfo=UTC)
    rows = [
        ("s", "f", 1, stamp + dt.timedelta(seconds=601, microseconds=5), "Mar 20 03:20:00 h a: x"),
        ("s", "f", 2, stamp + dt.timedelta(seconds=600), "Mar 20 03:20:00 h a: x"),
        ("s", "f", 3, stamp - dt.timedelta(seconds=3), "Mar 20 03:20:00 h a: x"),
        ("s", "f", 4, None, "Mar 20 03:20:00 h a: x"),
    ]
    df = spark.createDataFrame(rows, "source string, file_path string, line_no bigint, received_at timestamp, line string")
    late = TL.late_lines(df).collect()
    assert [(r.line_no, r.delay_seconds) for r in late] == [(1, 601.000005)]
    registry = spark.createDataFrame([("s",), ("t",)], "source string")
    stats = {r.source: r for r in TL.receipt_delay_stats(df, registry).collect()}
    s = stats["s"]
    assert (s.n_timed, s.n_late, s.n_unreceived) == (3, 1, 1)
    assert s.min_delay == -3.0 and s.max_delay == pytest.approx(601.000005)
    t = stats["t"]
    assert (t.n_timed, t.n_late, t.n_unreceived, t.min_delay) == (0, 0, 0, None)


def test_hourly_counts_keep_unstamped_lines(spark):
    df = make_rows(spark, [
        ("s", "f", 1, "Mar 20 03:20:05 h a: error"),
        ("s", "f", 2, "Mar 20 03:59:59 h a: x"),
        ("s", "f", 3, "junk error"),
    ])
    got = {(r.hour.hour if r.hour else None): (r.n_lines, r.n_errors) for r in TL.hourly_line_counts(df).collect()}
    assert got == {3: (2, 1), None: (1, 1)}
    days = {str(r.day): r.n_errors for r in TL.daily_error_counts(df).collect()}
    assert days == {"2026-03-20": 1, "None": 1}


def test_session_gaps_match_a_window(spark):
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rng = random.Random(9)
    base = dt.datetime(2026, 3, 20, tzinfo=UTC)
    # Made-up session starts: a few users, one very busy, with repeated stamps.
    rows = []
    for i in range(600):
        user = "busy" if i % 3 else f"u{i % 7}"
        t = None if i % 50 == 0 else base + dt.timedelta(seconds=rng.randrange(0, 5000))
        rows.append(("s" if i % 5 else "t", user, f"f{i % 4}", i, t))
    df = spark.createDataFrame(rows, "source string, username string, file_path string, line_no bigint, event_time timestamp")
    got = {(r.source, r.username): (r.n_sessions, r.n_gaps, r.min_gap_seconds, r.max_gap_seconds)
           for r in TL.session_gaps(df).collect()}
    w = Window.partitionBy("source", "username").orderBy("event_time", "file_path", "line_no")
    ref = (
        df.filter("event_time is not null")
        .withColumn("gap", F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(w)))
        .groupBy("source", "username")
        .agg(F.count(F.lit(1)), F.count("gap"), F.min("gap"), F.max("gap"))
        .collect()
    )
    assert got == {(r[0], r[1]): (r[2], r[3], r[4], r[5]) for r in ref}


def test_login_ends_at_the_next_notice_only_if_that_is_a_logout(spark):
    # Notices made up for the test.
    df = make_rows(spark, [
        ("s", "f", 1, "Mar 20 03:20:05 h logind: New session 7 of user ann."),
        ("s", "f", 1, "Mar 20 03:20:05 h logind: New session 7 of user ann."),
        ("s", "f", 2, "Mar 20 03:21:05 h logind: Removed session 7."),
        ("s", "f", 3, "Mar 20 03:22:05 h logind: Removed session 7."),
        ("s", "f", 4, "Mar 20 04:00:00 h logind: New session 7 of user bob."),
        ("s", "f", 5, "Mar 20 04:00:01 h logind: New session 7 of user cy."),
        ("t", "g", 1, "Mar 20 04:00:02 h logind: Removed session 7."),
        ("t", "g", 2, "New session 9 of user dee."),
    ])
    got = {r.username: r.duration_seconds for r in TL.login_durations(df).collect()}
    assert got == {"ann": 60, "bob": None, "cy": None}


def test_errors_find_their_last_session_across_partitions(spark):
    start = dt.datetime(2026, 3, 20, tzinfo=UTC)
    at = lambda n: start + dt.timedelta(seconds=n)
    sessions = [("s", "a", n, at(n), f"u{n}") for n in (5, 6, 200)] + [("s", "b", 1, at(6), "tied"), ("s", "b", 2, None, "x")]
    errors = [("s", "e", n, at(n), "m") for n in range(300)] + [("s", "e", 999, None, "m"), ("t", "e2", 1, at(50), "m")]
    got = TL.errors_with_last_session(
        spark.createDataFrame(errors, "source string, file_path string, line_no bigint, event_time timestamp, message string"),
        spark.createDataFrame(sessions, "source string, file_path string, line_no bigint, event_time timestamp, username string"),
    )
    rows = {(r.source, r.line_no): (r.username, r.seconds_since) for r in got.collect()}
    expected = {("s", n): (None, None) if n < 5 else ("u5", 0) if n == 5 else ("tied", n - 6) if n < 200 else ("u200", n - 200)
                for n in range(300)}
    assert rows == expected | {("s", 999): (None, None), ("t", 1): (None, None)}


def test_out_of_order_lines_are_found_at_the_edge_of_a_block(spark):
    df = make_rows(spark, [("s", "f", n, f"Mar 20 03:{59 - n:02d}:00 h a: x") for n in range(1, 12)])
    got = TL.out_of_order_lines(df, block_lines=3).collect()
    assert sorted(r.line_no for r in got) == list(range(2, 12))
    assert {r.back_seconds for r in got} == {60}


def test_out_of_order_lines_take_more_tasks_for_more_lines(spark):
    lines = spark.range(450_000).selectExpr("'s' AS source", "'/f' AS file_path", "id AS line_no", "'Mar  1 10:00:00 h x: y' AS line")
    plan = TL.out_of_order_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(.*block#\d+L, 3\)", plan)
