"""Session and error extraction on hand-made edge-case lines."""

from __future__ import annotations

import pytest
from log_rows import make_lines, make_rows

from hostlogs.operators import counts as C
from hostlogs.operators import parse as P

PREFIX = "Mar 20 03:20:01 h1"

# Edge-case lines, made up for the test; each comment gives the expected session user or error message.
EDGE_LINES = [
    f"{PREFIX} systemd: Starting Session 1 of user ann.",  # E1: ann
    "Mar  5 03:20:01 h1 systemd: Starting Session c1 of user bob.",  # E2: bob, padded day
    f"{PREFIX} systemd: Started Session 1 of user ann.",  # E3: not selected
    f"{PREFIX} systemd: Starting Session 2 of user joanna.",  # E4: joanna
    f"{PREFIX} systemd: Starting Session 3 of user ann",  # E5: an
    f"{PREFIX} systemd: Starting  Session 4 of user ann.",  # E6: not selected
    f"{PREFIX} systemd[1]: Starting Session 5 of user a.b. extra",  # E7: a.b
    f"{PREFIX} systemd: Starting Session 6 of user ",  # E8: reject, empty user
    f"{PREFIX} systemd: Starting Session 7 of user",  # E9: reject, no match
    f"{PREFIX} systemd: Starting Session 8 of user .",  # E10: empty name
    f"{PREFIX} relay: systemd: Starting Session 9 of user ann.",  # E11: use
    f"junk {PREFIX} systemd: Starting Session 10 of user ann.",  # E12: ann
    f"{PREFIX} systemd-logind: New session 11 of user ann.",  # E13: not selected
    f"{PREFIX} app[7]: <warn>  ERROR   x",  # E14: app[7]: <warn> ERROR x
    f"{PREFIX} app: 0 errors ",  # E15: app: 0 errors + trailing space
    f"{PREFIX} last error repeated 2 times",  # E16: reject
    "2024-03-20T03:20:01Z h1 app: error",  # E17: reject
    "Mar 20 03:20:01 terror app: ok",  # E18: app: ok
    "",  # E19: nothing
]


@pytest.fixture(scope="module")
def edge(spark):
    return make_lines(spark, EDGE_LINES)


def test_session_users(edge):
    got = {r.line_no: r.username for r in P.extract_sessions(edge).collect()}
    assert got == {1: "ann", 2: "bob", 4: "joanna", 5: "an", 7: "a.b", 10: "", 11: "use", 12: "ann"}


def test_session_fields(edge):
    row = P.extract_sessions(edge).filter("line_no = 2").first()
    assert (row.month, row.day, row.time, row.host, row.tag, row.action, row.session_id) == (
        "Mar", "5", "03:20:01", "h1", "systemd:", "Starting", "c1",
    )
    assert P.extract_sessions(edge).filter("line_no = 7").first().tag == "systemd[1]:"


def test_error_messages(edge):
    got = {r.line_no: r.message for r in P.extract_errors(edge).collect()}
    assert got == {14: "app[7]: <warn> ERROR x", 15: "app: 0 errors ", 18: "app: ok"}
    host = P.extract_errors(edge).filter("line_no = 18").first().host
    assert host == "terror"


def test_rejects(edge):
    got = sorted((r.line_no, r.reason) for r in P.rejected_lines(edge).collect())
    assert got == [(8, "session_empty_user"), (9, "session_no_match"), (16, "error_no_match"), (17, "error_no_match")]


def test_counts_over_edge_lines(spark, edge):
    registry = spark.createDataFrame([("s",), ("empty",)], "source string")
    assert {r.source: r.n_lines for r in C.line_counts(edge, registry).collect()} == {"s": 19, "empty": 0}
    assert {r.source: r.n_errors for r in C.error_counts(edge, registry).collect()} == {"s": 5, "empty": 0}
    q2 = {r.source: r.n_sessions for r in C.user_session_counts(edge, registry, "ann").collect()}
    assert q2 == {"s": 6, "empty": 0}


def test_fail_mode_raises_even_under_count(edge):
    with pytest.raises(Exception, match="cannot parse session line"):
        P.extract_sessions(edge, on_malformed="fail").count()
    with pytest.raises(Exception, match="cannot parse error line"):
        P.extract_errors(edge, on_malformed="fail").count()


def test_fail_mode_passes_clean_input(spark):
    clean = make_lines(spark, [EDGE_LINES[0], EDGE_LINES[13]])
    assert P.extract_sessions(clean, on_malformed="fail").count() == 1
    assert P.extract_errors(clean, on_malformed="fail").count() == 1


def test_fail_mode_ignores_unselected_lines(spark):
    # A line that would not parse, but is not selected by either parser.
    lines = make_lines(spark, ["garbage without keywords", EDGE_LINES[0]])
    assert P.extract_sessions(lines, on_malformed="fail").count() == 1


def test_repeated_deliveries_count_once_identical_text_counts_twice(spark):
    line = EDGE_LINES[0]
    rows = [("s", "f", 1, line), ("s", "f", 1, line), ("s", "f", 2, line), ("s", "g", 1, line)]
    lines = make_rows(spark, rows)
    assert P.extract_sessions(lines).count() == 3
    registry = spark.createDataFrame([("s",)], "source string")
    assert C.line_counts(lines, registry).first().n_lines == 3


def test_long_single_token_line_is_fast(spark):
    # 20,000-character tokens must not trigger quadratic regex backtracking.
    lines = make_lines(spark, ["Starting Session of user error " + "x" * 20000, "y" * 20000 + " error"])
    assert P.rejected_lines(lines).count() == 3


def test_whitespace_variants(spark):
    lines = make_lines(spark, [
        "Mar 20 03:20:01\th1 systemd:\tStarting Session 1 of user ann.",
        "Mar 20 03:20:01 h1 systemd: Starting Session 1 of user ann.\r",
        "Mar 20 03:20:01 h1 systemd: Starting Session 1 of user Zoë.",
    ])
    got = sorted(r.username for r in P.extract_sessions(lines).collect())
    assert got == ["Zoë", "ann", "ann"]


def test_user_session_counts_many(spark, edge):
    registry = spark.createDataFrame([("s",)], "source string")
    got = {r.username: r.n_sessions for r in C.user_session_counts_many(edge, registry, ["ann", "an", "Zed"]).collect()}
    assert got == {"ann": 6, "an": 6, "Zed": 0}


def test_parse_quality_laws(spark, edge):
    registry = spark.createDataFrame([("s",)], "source string")
    r = C.parse_quality_report(edge, registry).first()
    assert r.n_lines == 19
    assert r.n_session_selected == r.n_sessions + r.n_session_no_match + r.n_session_empty_user == 10
    assert r.n_error_selected == r.n_errors + r.n_error_no_match == 5


def test_selection_is_on_raw_line(spark):
    lines = make_lines(spark, ["Mar 20 03:20:01 h1 systemd: Starting  Session 1 of user ann."])
    assert P.extract_sessions(lines).count() == 0


def test_parse_once_gives_the_same_tables(edge):
    parsed = P.parse_lines(edge)
    assert sorted(P.sessions_from_parsed(parsed).collect()) == sorted(P.extract_sessions(edge).collect())
    assert sorted(P.errors_from_parsed(parsed).collect()) == sorted(P.extract_errors(edge).collect())
    assert sorted(P.rejects_from_parsed(parsed).collect()) == sorted(P.rejected_lines(edge).collect())


def test_parsed_fail_mode(edge):
    parsed = P.parse_lines(edge)
    with pytest.raises(Exception, match="cannot parse session line"):
        P.sessions_from_parsed(parsed, "fail").count()
    with pytest.raises(Exception, match="cannot parse error line"):
        P.errors_from_parsed(parsed, "fail").count()
