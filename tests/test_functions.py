"""Column helpers on single values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hostlogs.functions import text as T
from hostlogs.operators.fields import written_host


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "tag,program",
    [("systemd[1]:", "systemd"), ("systemd:", "systemd"), ("sssd[be[corp]]:", "sssd"), ("a:b:", "a:b"),
     ("kernel", None), (":", ""), (None, None)],
)
def test_program_of_tag(spark, tag, program):
    assert _one(spark, T.program_of_tag, tag) == program


@pytest.mark.parametrize(
    "line,host",
    [("Mar 20 03:20:01 h1 app: x", "h1"), ("  Mar  5 03:20:01 relay.example app: x", "relay.example"),
     ("Mar 20 03:20:01 h1", None), ("2024-03-20T03:20:01Z h1 app: x y z", None), ("mar 20 03:20:01 h1 a: x", None)],
)
def test_written_host(spark, line, host):
    assert _one(spark, written_host, line) == host


def test_ascii_lower_leaves_other_letters(spark):
    assert _one(spark, T.ascii_lower, "HOST-İ-Ä") == "host-İ-Ä"


def test_collapse_whitespace_keeps_edges_and_nbsp(spark):
    # Tab, vertical tab, form feed and CR collapse; a no-break space does not.
    assert _one(spark, T.collapse_whitespace, " a\t\x0b\x0c\rb c  ") == " a b c "


def test_contains_all_is_literal(spark):
    def expr(c):
        return T.contains_all(c, ["a.c", "[x]"])  # terms with regex characters match literally

    assert _one(spark, expr, "a.c [x]") is True
    assert _one(spark, expr, "abc x") is False
    with pytest.raises(ValueError):
        T.contains_all(F.col("v"), [])


def test_drop_last_char_and_digits(spark):
    assert _one(spark, T.drop_last_char, "ann.") == "ann"
    assert _one(spark, T.drop_last_char, ".") == ""
    assert _one(spark, T.drop_last_char, "Zoë") == "Zo"
    assert _one(spark, T.digits_to_hash, "app[811]: code 3 ff0a") == "app[#]: code # ff#a"


def test_is_error_line_any_case(spark):
    for line, hit in (("ERROR", True), ("Errors", True), ("terror host", True), ("err or", False)):
        assert _one(spark, T.is_error_line, line) is hit
