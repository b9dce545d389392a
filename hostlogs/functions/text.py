"""Column expressions over raw syslog text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; nothing calls back into Python per row.

Regular expressions follow Java semantics (Spark evaluates them with
``java.util.regex``): ``\\s`` is exactly space, tab, LF, VT, FF and CR, ``\\S``
is its complement and ``\\d`` is ASCII ``[0-9]``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of syslog whitespace: space, tab, LF, VT, FF, CR.
WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"

# Session-start layout, e.g. "Mar 20 03:20:01 host systemd: Starting Session 7 of user ann."
# Groups: month, day, time, host, tag, action, filler, session id, filler, filler, user.
SESSION_PATTERN = (
    r"(\S+) (\d+) (\d+:\d+:\d+) (\S+) (\S+:) (\S+) (\S+) (\S+) (\S+) (\S+) (\S*)"
)
# Error layout: month, day, time, host, then the message (tag, PID and text).
ERROR_PATTERN = r"(\S+) (\d+) (\d+:\d+:\d+) (\S+) (\S+:.*)"

# Both patterns are searched unanchored and their first group is one or more
# non-space characters, so the leftmost match always starts at the beginning of
# the string or right after a space. Saying so in the pattern stops the regex
# engine from retrying inside long tokens, which is quadratic on 20,000-character
# tokens, without changing any captured group.
_TOKEN_START = r"(?:^| )"

SESSION_START_TERMS = ("Starting Session", "of user")
DEFAULT_ERROR_KEYWORD = "error"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def collapse_whitespace(line: Column | str) -> Column:
    """Replace every run of whitespace by one space, without trimming."""
    return F.regexp_replace(_col(line), WHITESPACE_RUN, " ")


def contains_all(line: Column | str, terms: Iterable[str]) -> Column:
    """True when the text holds every term as a literal, case-sensitive substring."""
    terms = list(terms)
    if not terms:
        raise ValueError("contains_all needs at least one term")
    cond = None
    for term in terms:
        test = _col(line).contains(F.lit(term))
        cond = test if cond is None else (cond & test)
    return cond


def is_session_start(line: Column | str) -> Column:
    """Session-start selection on the raw line: 'Starting Session' and 'of user'."""
    return contains_all(line, SESSION_START_TERMS)


def is_error_line(line: Column | str, keyword: str = DEFAULT_ERROR_KEYWORD) -> Column:
    """True when the lower-cased raw line contains the lower-cased keyword anywhere."""
    return F.lower(_col(line)).contains(F.lit(keyword.lower()))


def contains_any_case(line: Column | str, keyword: str) -> Column:
    """Case-insensitive literal substring test, the same rule as error selection."""
    return is_error_line(line, keyword)


def session_match(clean_line: Column | str) -> Column:
    """Whole leftmost session match of an already collapsed line, '' when none."""
    return F.regexp_extract(_col(clean_line), _TOKEN_START + SESSION_PATTERN, 0)


def error_match(clean_line: Column | str) -> Column:
    """Whole leftmost error match of an already collapsed line, '' when none."""
    return F.regexp_extract(_col(clean_line), _TOKEN_START + ERROR_PATTERN, 0)


def match_tokens(match: Column, limit: int = -1) -> Column:
    """Split a whole match into its groups.

    Every group before the last is free of spaces and groups are separated by
    exactly one space in a collapsed line, so splitting the match on single
    spaces yields the groups themselves; this runs the regex once instead of
    once per group.
    """
    return F.split(F.ltrim(match), " ", limit)


def drop_last_char(s: Column) -> Column:
    """The string without its final character ('ann.' -> 'ann', '.' -> '')."""
    n = F.char_length(s) - 1
    return F.when(n <= 0, F.lit("")).otherwise(s.substr(F.lit(1), n))


def split_words(line: Column | str) -> Column:
    """Tokens of a line split on U+0020 only, with trailing empty tokens dropped.

    This is the word-count split: leading and inner empty tokens stay, an empty
    line gives one empty token and a line of spaces only gives none. Tabs and
    no-break spaces are part of words.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(" "))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line after collapsing whitespace runs, keeping a leading ''."""
    return F.split(collapse_whitespace(line), " ", -1)


def ascii_lower(s: Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character alone."""
    return F.translate(s, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def program_of_tag(tag: Column) -> Column:
    """Program name of a syslog tag token such as 'sshd[811]:' -> 'sshd'.

    The token is cut before its first '[' or before its final ':', whichever
    comes first; tokens not ending with ':' have no program.
    """
    bracket = F.instr(tag, "[")
    return (
        F.when(~tag.endswith(":"), F.lit(None).cast("string"))
        .when(bracket > 0, tag.substr(F.lit(1), bracket - 1))
        .otherwise(tag.substr(F.lit(1), F.char_length(tag) - 1))
    )


def digits_to_hash(s: Column) -> Column:
    """Replace every maximal run of ASCII digits by '#'."""
    return F.regexp_replace(s, "[0-9]+", "#")
