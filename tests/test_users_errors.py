"""Session-user and error-message questions on small tables made up for the test."""

from __future__ import annotations

import random
from hostlogs.operators import graph as G
from hostlogs.operators import users as U

SESSIONS_SCHEMA = "source string, username string, line_no bigint"
ERRORS_SCHEMA = "source string, message string, host string, line_no bigint"


def sessions(spark, pairs):
    return spark.createDataFrame([(s, u, i) for i, (s, u) in enumerate(pairs)], SESSIONS_SCHEMA)


def errors(spark, pairs):
    return spark.createDataFrame([(s, m, "h", i) for i, (s, m) in enumerate(pairs)], ERRORS_SCHEMA)


def test_unequal_totals(spark):
    df = sessions(spark, [("L", "ann"), ("L", "ann"), ("L", "bob"), ("R", "ann"), ("R", "cy")])
    assert [r.username for r in U.users_on_both(df, "L", "R").collect()] == ["ann"]
    assert sorted((r.username, r.source) for r in U.users_on_one(df, "L", "R").collect()) == [("bob", "L"), ("cy", "R")]
    pres = {r.username: (r.in_left, r.in_right) for r in U.user_presence(df, "L", "R").collect()}
    assert pres == {"ann": (True, True), "bob": (True, False), "cy": (False, True)}


def test_same_source_twice(spark):
    df = sessions(spark, [("L", "ann"), ("L", "bob"), ("R", "cy")])
    assert sorted(r.username for r in U.users_on_both(df, "L", "L").collect()) == ["ann", "bob"]
    assert U.users_on_one(df, "L", "L").count() == 0


def test_user_index_code_point_order(spark):
    df = sessions(spark, [("s", "bob"), ("s", "Zed"), ("s", "ann"), ("s", ""), ("t", "x"), ("s", "bob")])
    got = {(r.source, r.username): r.user_index for r in U.user_index(df).collect()}
    assert got == {("s", ""): 0, ("s", "Zed"): 1, ("s", "ann"): 2, ("s", "bob"): 3, ("t", "x"): 0}


def test_user_lists_and_exactly(spark):
    df = sessions(spark, [("a", "u"), ("b", "u"), ("a", "v"), ("a", "u"), ("c", "w"), ("b", "w")])
    lists = {r.source: r.users for r in U.user_lists(df).collect()}
    assert lists == {"a": ["u", "v"], "b": ["u", "w"], "c": ["w"]}
    two = {r.username: r.sources for r in U.users_on_exactly(df, 2).collect()}
    assert two == {"u": ["a", "b"], "w": ["b", "c"]}
    by_count = {r.n_sources: r.n_users for r in U.users_by_source_count(df).collect()}
    assert by_count == {1: 1, 2: 2}


def test_components_and_pairs_against_brute_force(spark):
    rng = random.Random(3)
    sources = [f"s{i:02d}" for i in range(12)]
    pairs = {(rng.choice(sources), f"u{rng.randrange(30)}") for _ in range(40)}
    df = sessions(spark, sorted(pairs))
    # brute force: union-find over sources sharing a user
    parent = {s: s for s, _ in pairs}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_user = {}
    for s, u in pairs:
        by_user.setdefault(u, []).append(s)
    for ss in by_user.values():
        for s in ss[1:]:
            a, b = find(ss[0]), find(s)
            if a != b:
                parent[max(a, b)] = min(a, b)
    expected = {s: min(x for x in parent if find(x) == find(s)) for s in parent}
    got = {r.source: r.component for r in G.source_components(df).collect()}
    assert got == expected
    shared = {}
    for ss in by_user.values():
        ss = sorted(set(ss))
        for i in range(len(ss)):
            for j in range(i + 1, len(ss)):
                shared[(ss[i], ss[j])] = shared.get((ss[i], ss[j]), 0) + 1
    got_pairs = {(r.source_a, r.source_b): r.n_shared for r in G.source_pair_overlap(df, 3).collect()}
    assert got_pairs == shared


def test_error_clusters_merge_variable_tokens(spark):
    from hostlogs.operators.patterns import error_message_clusters

    msgs = [("s", f"sshd[{100 + i}]: error for user{chr(97 + i % 12)} from host{i % 10}") for i in range(40)]
    msgs += [("s", "storaged: smart poll error: device not ready")] * 5
    got = {r.template: (r.n_errors, r.n_messages) for r in error_message_clusters(errors(spark, msgs)).collect()}
    assert got["storaged: smart poll error: device not ready"] == (5, 1)
    assert got["sshd[<*>]: error for <*> from host<*>"] == (40, 40)


def test_error_rate_anomalies_flags_a_burst(spark):
    from log_rows import make_rows

    from hostlogs.operators.patterns import error_rate_anomalies

    rows = []
    for h in range(24):
        rows.append(("s", "f", len(rows) + 1, f"Mar 20 {h:02d}:00:00 h app: error x"))
    for i in range(30):
        rows.append(("s", "f", len(rows) + 1, f"Mar 20 07:10:{i:02d} h app: error burst"))
    got = error_rate_anomalies(make_rows(spark, rows)).collect()
    assert [(r.hour.hour, r.n_errors) for r in got] == [(7, 31)]


def test_persisted_sessions_give_same_answers(spark):
    from log_rows import make_lines

    from hostlogs.operators import parse as P

    lines = make_lines(spark, [f"Mar 20 03:20:01 h systemd: Starting Session {i} of user u{i % 3}." for i in range(30)])
    sessions = P.extract_sessions(lines)
    plain = sorted(U.sessions_per_user(sessions).collect())
    cached = sessions.persist()
    try:
        assert sorted(U.sessions_per_user(cached).collect()) == plain
        assert sorted(U.unique_users(cached).collect()) == sorted(U.unique_users(sessions).collect())
    finally:
        cached.unpersist()


def test_error_bursts_against_brute_force(spark):
    import datetime as dt

    from hostlogs.operators.patterns import error_bursts

    rng = random.Random(21)
    base = dt.datetime(2026, 3, 20, tzinfo=dt.timezone.utc)
    # Made-up error stamps: dense clusters on two sources plus scattered lines.
    rows = []
    for i in range(500):
        src = "a" if i % 3 else "b"
        offset = rng.choice([rng.randrange(0, 300), rng.randrange(5000, 5200), rng.randrange(0, 20000)])
        rows.append((src, f"f{i % 5}", i, base + dt.timedelta(seconds=offset)))
    df = spark.createDataFrame(rows, "source string, file_path string, line_no bigint, event_time timestamp")
    got = sorted((r.source, r.burst_start, r.burst_end, r.n_lines) for r in error_bursts(df, 30, 3).collect())
    expected = []
    for src in ("a", "b"):
        pts = sorted((t, f, n) for s, f, n, t in rows if s == src)
        run = [pts[0]]
        for p in pts[1:] + [None]:
            if p is not None and (p[0] - run[-1][0]).total_seconds() <= 30:
                run.append(p)
                continue
            if len(run) >= 3:
                expected.append((src, run[0][0], run[-1][0], len(run)))
            run = [p] if p is not None else []
    norm = sorted((s, a.timestamp(), b.timestamp(), n) for s, a, b, n in expected)
    got = sorted((s, a.timestamp(), b.timestamp(), n) for s, a, b, n in got)
    assert got == norm and len(got) > 3


def test_anonymize_lines_replaces_whole_words_of_the_message(spark):
    from log_rows import make_rows

    from hostlogs.operators.users import anonymize_lines

    index = spark.createDataFrame(
        [("s", "ann", 1), ("s", "", 0), ("s", "for", 2), ("s", "h", 3), ("t", "bob", 0), ("s", "z.", 4)],
        "source string, username string, user_index bigint",
    )
    # Log lines made up for the test, each with what should become of it.
    cases = [
        ("Mar 20 03:20:01 h su: (ann) for ann. Ann anna\tann..", "Mar 20 03:20:01 h su: (user-1) user-2 user-1. Ann anna\tann.."),
        ("ann:x ann", "user-1:x user-1"),
        ("h ann: h\x0bz..  ", "h ann: user-3\x0buser-4.  "),
        ("bob .", "bob ."),
        ("", ""),
    ]
    lines = make_rows(spark, [("s", "f", n, line) for n, (line, _) in enumerate(cases)] * 2)
    got = anonymize_lines(lines, index).orderBy("line_no").collect()
    assert [r.line for r in got] == [new for _, new in cases]
