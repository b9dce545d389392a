"""Every batch job with reference SQL agrees with DuckDB on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from compare import diff, duckdb_rows
from pyspark.sql import functions as F

from hostlogs.plans import batch
from hostlogs.plans.reference_sql import EXTRACT_ERRORS_SQL, EXTRACT_SESSIONS_SQL, REFERENCE_SQL
from hostlogs.plans.report import two_source_report


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _job(name):
    return two_source_report if name == "two_source_report" else getattr(batch, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, tables, name):
    got = _job(name)(spark, tables).collect()
    assert diff(got, duckdb_rows(tables, REFERENCE_SQL[name])) == ""


def test_odd_tables_match_reference(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    for name in ("line_counts", "sessions_per_user", "top_errors", "rejected_lines", "word_counts", "users_on_exactly"):
        got = _job(name)(spark, odd).collect()
        assert diff(got, duckdb_rows(odd, REFERENCE_SQL[name])) == "", name


def test_approx_distinct_users_within_bound(spark, tables):
    est = {r.source: r.n_users_est for r in batch.approx_distinct_users_per_source(spark, tables).collect()}
    exact = {r.source: r.n_users for r in batch.distinct_messages_per_source(spark, tables).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def test_approx_top_errors_bounds(spark, tables):
    errors = duckdb_rows(tables, EXTRACT_ERRORS_SQL)
    per_source = {}
    for r in errors:
        per_source.setdefault(r[0], {}).setdefault(r[7], 0)
        per_source[r[0]][r[7]] += 1
    got = batch.approx_top_errors(spark, tables).collect()
    eps, k = 0.001, 5
    for source, counts in per_source.items():
        n = sum(counts.values())
        ranked = sorted(counts.values(), reverse=True)
        ck = ranked[min(k, len(ranked)) - 1]
        mine = {r.message: r.n_errors_est for r in got if r.source == source}
        assert len(mine) == min(k, len(counts))
        for m, est in mine.items():
            assert abs(est - counts[m]) <= eps * n
            assert counts[m] >= ck - 2 * eps * n
        for m, c in counts.items():
            if c > ck + 2 * eps * n:
                assert m in mine


def test_sample_is_reproducible_and_sized(spark, tables):
    a = batch.sample_lines_per_source(spark, tables, 0.05, seed=3)
    b = batch.sample_lines_per_source(spark, tables, 0.05, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    sizes = {r.source: r.n for r in a.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    lines = {r.source: r.n_lines for r in batch.line_counts(spark, tables).collect()}
    for s, n in lines.items():
        f = 0.05
        assert abs(sizes.get(s, 0) - f * n) <= 4 * (f * (1 - f) * n) ** 0.5 + 1
    assert batch.sample_lines_per_source(spark, tables, 0.05, seed=4).collect() != a.collect()


def test_user_first_last_seen_agrees_with_sessions(spark, tables):
    got = {(r.source, r.username): r.n_sessions for r in batch.user_first_last_seen(spark, tables).collect()}
    ref = {(r[0], r[1]): r[2] for r in duckdb_rows(tables, REFERENCE_SQL["sessions_per_user"])}
    assert got == ref
    assert len(duckdb_rows(tables, EXTRACT_SESSIONS_SQL)) == sum(ref.values())


def test_approx_distinct_messages_within_bound(spark, tables):
    est = {r.source: r.n_messages_est for r in batch.approx_distinct_messages_per_source(spark, tables).collect()}
    exact = {r.source: r.n_messages for r in batch.distinct_messages_per_source(spark, tables).collect()}
    assert set(est) == set(exact)
    for s, n in exact.items():
        assert abs(est[s] - n) <= 0.05 * n


def test_line_length_quantiles_rank_bound(spark, tables):
    rows = duckdb_rows(tables, REFERENCE_SQL["load_log_lines"])
    lengths = {}
    for r in rows:
        lengths.setdefault(r[0], []).append(len(r[4]))
    got = batch.approx_line_length_quantiles(spark, tables).collect()
    assert {r.source for r in got} == set(lengths)
    for r in got:
        values = sorted(lengths[r.source])
        n = len(values)
        assert r.n_lines == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            bound = max(0.01 * n, 1)  # below 100 lines no rank may lie within 1 % of q * n
            assert lo - bound <= q * n <= hi + bound


def test_approx_word_counts_bounds(spark, tables):
    est = {r.word: r.n_est for r in batch.approx_word_counts(spark, tables).collect()}
    exact = {r[0]: r[1] for r in duckdb_rows(tables, REFERENCE_SQL["word_counts"])}
    total = sum(exact.values())
    eps = 0.0005
    c100 = sorted(exact.values(), reverse=True)[99]
    assert len(est) == 100
    for w, n in est.items():
        assert abs(n - exact[w]) <= eps * total and exact[w] >= c100 - 2 * eps * total
    for w, c in exact.items():
        if c > c100 + 2 * eps * total:
            assert w in est


def test_publish_counts_match_tables(spark, tables):
    got = batch.publish_parsed_tables(spark, tables).collect()
    expected = []
    for table, name in (("logs", "load_log_lines"), ("sessions", "extract_sessions"), ("errors", "extract_errors"),
                        ("rejects", "rejected_lines")):
        per_source = {}
        for r in duckdb_rows(tables, REFERENCE_SQL[name]):
            per_source[r[0]] = per_source.get(r[0], 0) + 1
        expected += [(table, s, n) for s, n in per_source.items()]
    assert diff(got, expected) == ""


def test_error_bursts_on_tables(spark, data_dir):
    from hostlogs.functions.stamps import event_time
    from hostlogs.functions.text import is_error_line

    tables = os.path.join(data_dir, "sf0.1")
    lines = spark.read.parquet(os.path.join(tables, "log_lines.parquet"))
    stamped = (
        lines.filter(is_error_line("line"))
        .dropDuplicates(["file_path", "line_no"])
        .select("source", "file_path", "line_no", event_time("line").alias("t"))
        .filter("t is not null")
        .collect()
    )
    per_source = {}
    for r in stamped:
        per_source.setdefault(r.source, []).append((r.t.timestamp(), r.file_path, r.line_no))
    expected = []
    for source, points in per_source.items():
        points.sort()
        run = [points[0]]
        for p in points[1:] + [None]:
            if p is not None and p[0] - run[-1][0] <= 300:
                run.append(p)
                continue
            if len(run) >= 3:
                expected.append((source, run[0][0], run[-1][0], len(run)))
            run = [p] if p else []
    got = [(r.source, r.burst_start.timestamp(), r.burst_end.timestamp(), r.n_lines)
           for r in batch.error_bursts(spark, tables).collect()]
    assert sorted(got) == sorted(expected) and expected


def test_approx_daily_active_users_within_bound(spark, tables):
    from pyspark.sql import functions as F

    from hostlogs.functions.stamps import event_time
    from hostlogs.operators import parse as P
    from hostlogs.operators.timeline import utc_date

    lines = spark.read.parquet(os.path.join(tables, "log_lines.parquet"))
    timed = P.extract_sessions(lines.withColumn("event_time", event_time("line")), carry=("event_time",))
    exact = {
        r.day: r.n
        for r in timed.filter("event_time is not null")
        .groupBy(utc_date(F.col("event_time")).alias("day"))
        .agg(F.countDistinct("username").alias("n"))
        .collect()
    }
    est = {r.day: r.n_users_est for r in batch.approx_daily_active_users(spark, tables).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - n) <= 0.05 * n for d, n in exact.items())
