"""Counts published by daily runs, against counting anew from all lines delivered so far."""

from __future__ import annotations

import datetime as dt

import pytest
from log_rows import LINES_SCHEMA
from pyspark.sql import functions as F

from hostlogs.plans.streams import line_stream
from hostlogs.streaming.daily import add_daily_totals, add_day_revisions, daily_totals, day_revisions

UTC = dt.timezone.utc
D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _at(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 12, tzinfo=UTC)


def _start(stamp: str, user: str) -> str:
    return f"{stamp} h systemd: Starting Session 7 of user {user}."


# Made-up deliveries: (source, file, line number, line), by the day they were received.
RUNS = {
    D1: [
        ("a", "a/1", 0, _start("Mar  1 10:00:00", "ann")),
        ("a", "a/1", 0, _start("Mar  1 10:00:00", "ann")),
        ("a", "a/1", 1, "Mar  1 10:00:01 h app: ERROR one"),
        ("b", "b/1", 0, "no stamp here"),
    ],
    D2: [
        ("a", "a/1", 2, _start("Mar  1 23:59:59", "ann")),
        ("a", "a/1", 3, _start("Mar  1 23:59:59", "bob")),
        ("a", "a/2", 0, _start("Mar  2 08:00:00", "ann")),
    ],
    D3: [("b", "b/1", 1, "error without stamp"), ("c", "c/1", 0, _start("Mar  2 09:00:00", "ann")), ("c", "c/1", 1, "")],
    None: [("a", "a/2", 1, "Mar  2 08:00:01 h app: last error")],
}
DAY_OF_LINE = {"Mar  1": D1, "Mar  2": D2}


def _counts(lines: set) -> tuple[int, int, int, int]:
    """Lines, errors, session starts and users."""
    users = [line[3].split()[-1][:-1] for line in lines if "Starting Session" in line[3]]
    return len(lines), sum("error" in line[3].lower() for line in lines), len(users), len(set(users))


def _deliver(spark, folder, job, result):
    """Run the job after each day's delivery, and once more without one."""
    for day, rows in RUNS.items():
        received = [(s, f, n, day and _at(day), line) for s, f, n, line in rows]
        spark.createDataFrame(received, LINES_SCHEMA).select("source", "file_path", "line_no", "received_at", "line").write.mode(
            "append"
        ).parquet(f"{folder}/in/log_lines.parquet")
        job(line_stream(spark, f"{folder}/in"), f"{folder}/job", day)
    before = sorted(map(str, result(spark, f"{folder}/job").collect()))
    job(line_stream(spark, f"{folder}/in"), f"{folder}/job", D3)
    rows = result(spark, f"{folder}/job").collect()
    assert sorted(map(str, rows)) == before
    return {tuple(row) for row in rows}


def test_totals_cover_all_sources_after_each_run(spark, tmp_path):
    got = _deliver(spark, tmp_path, add_daily_totals, daily_totals)
    seen, expected = set(), set()
    for day, rows in RUNS.items():
        seen |= set(rows)
        for source in {line[0] for line in seen}:
            n_lines, n_errors, _, n_users = _counts({line for line in seen if line[0] == source})
            expected.add((day, source, len({line for line in rows if line[0] == source}), n_lines, n_errors, n_users))
    assert got == expected


def test_days_get_a_version_whenever_lines_arrive(spark, tmp_path):
    got = _deliver(spark, tmp_path, add_day_revisions, day_revisions)
    seen, versions, expected = set(), {}, set()
    for run_day, rows in RUNS.items():
        seen |= set(rows)
        for source, day in {(line[0], DAY_OF_LINE.get(line[3][:6])) for line in rows}:
            versions[source, day] = versions.get((source, day), 0) + 1
            of_day = {line for line in seen if (line[0], DAY_OF_LINE.get(line[3][:6])) == (source, day)}
            expected.add((source, day, versions[source, day], run_day, *_counts(of_day)))
    assert got == expected


def test_no_deliveries_give_no_rows(spark, tmp_path):
    assert daily_totals(spark, f"{tmp_path}/none").count() == 0
    assert day_revisions(spark, f"{tmp_path}/none").count() == 0


@pytest.mark.parametrize("job", [add_daily_totals, add_day_revisions])
def test_a_run_reads_the_text_of_each_line_once(spark, tmp_path, job):
    rows = [("a", "a/1", n, _at(D1), _start("Mar  1 10:00:00", f"user{n}")) for n in range(20)]
    spark.createDataFrame(rows, LINES_SCHEMA).write.parquet(f"{tmp_path}/in/log_lines.parquet")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    job(line_stream(spark, f"{tmp_path}/in").withColumn("line", counted("line")), f"{tmp_path}/job", D1)
    assert read.value == len(rows)
