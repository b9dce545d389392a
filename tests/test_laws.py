"""Laws that tie the jobs together, on generated lines and on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from log_rows import make_rows
from hypothesis import strategies as st
from hostlogs.plans import batch

# Pieces of made-up syslog lines, mixed so that many lines parse and some do not.
STAMPS = ["Mar 20 03:20:01", "Mar  5 03:20:01", "2024-03-20T03:20:01Z", "junk"]
HOSTS = ["h1", "terror", "relay"]
USERS = ["ann", "an", "joanna", "Zed", "", "opsbatch"]
BODIES = [
    "systemd: Starting Session {i} of user {u}.",
    "systemd: Starting Session {i} of user {u}",
    "systemd:  Starting Session {i} of user {u}.",
    "systemd: Started Session {i} of user {u}.",
    "app[{i}]: <warn>  ERROR   code {i}",
    "kernel: I/O Error on disk",
    "last error repeated {i} times",
    "app: 0 errors ",
    "",
]

line_spec = st.tuples(
    st.sampled_from(["L", "R", "Q"]),
    st.integers(0, 5),
    st.sampled_from(STAMPS),
    st.sampled_from(HOSTS),
    st.sampled_from(BODIES),
    st.sampled_from(USERS),
    st.integers(0, 3),
    st.booleans(),
)


def _build(spark, specs):
    rows = []
    for n, (source, f, stamp, host, body, user, i, repeat) in enumerate(specs):
        line = f"{stamp} {host} {body.format(i=i, u=user)}" if body else ""
        key = (source, f"{source}/f{f}", n + 1, line)
        rows.append(key)
        if repeat:
            rows.append(key)
    return make_rows(spark, rows)


def _set(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_laws_on_tables(spark, tables):
    lines_per_source = {r.source: r.n_lines for r in batch.line_counts(spark, tables).collect()}
    landed = {r.source: r["count"] for r in batch.load_log_lines(spark, tables).groupBy("source").count().collect()}
    assert {s: n for s, n in lines_per_source.items() if n} == landed

    user_sessions = {r.source: r.n_sessions for r in batch.user_session_counts(spark, tables).collect()}
    containing = {r.source: r["count"] for r in batch.lines_containing_all(spark, tables).groupBy("source").count().collect()}
    assert {s: n for s, n in user_sessions.items() if n} == containing

    errors = {r.source: r.n_errors for r in batch.error_counts(spark, tables).collect()}
    error_lines = {r.source: r["count"] for r in batch.error_lines(spark, tables).groupBy("source").count().collect()}
    assert {s: n for s, n in errors.items() if n} == error_lines

    by_count = {r.n_sources: r.n_users for r in batch.users_by_source_count(spark, tables).collect()}
    assert by_count.get(2, 0) == batch.users_on_exactly(spark, tables, 2).count()
    assert by_count.get(3, 0) == batch.users_on_exactly(spark, tables, 3).count()

    overlap = {(r.source_a, r.source_b): r.n_shared for r in batch.source_pair_overlap(spark, tables).collect()}
    left, right = sorted([batch.DEFAULT_LEFT, batch.DEFAULT_RIGHT])
    assert overlap.get((left, right), 0) == batch.users_on_both(spark, tables, left, right).count()

    totals = {r.username: r.n_sessions for r in batch.sessions_per_user_total(spark, tables).collect()}
    per_user = {}
    for r in batch.sessions_per_user(spark, tables).collect():
        per_user[r.username] = per_user.get(r.username, 0) + r.n_sessions
    assert totals == per_user

    components = batch.user_source_components(spark, tables).collect()
    assert sum(1 for r in components if r.source == r.component) == len({r.component for r in components})
