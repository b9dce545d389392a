"""Extraction jobs: raw lines to session, error and reject tables.

Selection always looks at the raw line; whitespace is collapsed only for
parsing. Selected lines that cannot be parsed are not silently lost: they are
routed to the reject table, or, with ``on_malformed='fail'``, they stop the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.text import (
    DEFAULT_ERROR_KEYWORD,
    collapse_whitespace,
    drop_last_char,
    error_match,
    is_error_line,
    is_session_start,
    match_tokens,
    session_match,
)
from hostlogs.sources.tables import distinct_lines, line_id

SESSION_COLUMNS = [
    "source", "file_path", "line_no", "month", "day", "time", "host", "tag", "action", "session_id", "username",
]
ERROR_COLUMNS = ["source", "file_path", "line_no", "month", "day", "time", "host", "message"]
REJECT_COLUMNS = ["source", "file_path", "line_no", "line", "reason"]

SESSION_NO_MATCH = "session_no_match"
SESSION_EMPTY_USER = "session_empty_user"
ERROR_NO_MATCH = "error_no_match"

_MODES = ("drop", "fail")


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in _MODES:
        raise ValueError(f"on_malformed must be one of {_MODES}, got {on_malformed!r}")


def session_status(tokens: Column) -> Column:
    """Null for a parsed session line, else the reject reason."""
    return (
        F.when(F.size(tokens) < 11, F.lit(SESSION_NO_MATCH))
        .when(F.get(tokens, 10) == F.lit(""), F.lit(SESSION_EMPTY_USER))
    )


def session_tokens(line: Column | str) -> Column:
    """The eleven session groups of a raw line; fewer than eleven when it does not match."""
    return match_tokens(session_match(collapse_whitespace(line)))


def error_tokens(line: Column | str) -> Column:
    """Month, day, time, host and message of a raw line; fewer than five when it does not match."""
    return match_tokens(error_match(collapse_whitespace(line)), 5)


def error_parsed(tokens: Column) -> Column:
    return F.size(tokens) == 5


def _session_fields(tokens: Column) -> list[Column]:
    return [
        F.get(tokens, 0).alias("month"),
        F.get(tokens, 1).alias("day"),
        F.get(tokens, 2).alias("time"),
        F.get(tokens, 3).alias("host"),
        F.get(tokens, 4).alias("tag"),
        F.get(tokens, 5).alias("action"),
        F.get(tokens, 7).alias("session_id"),
        drop_last_char(F.get(tokens, 10)).alias("username"),
    ]


def _error_fields(tokens: Column) -> list[Column]:
    return [
        F.get(tokens, 0).alias("month"),
        F.get(tokens, 1).alias("day"),
        F.get(tokens, 2).alias("time"),
        F.get(tokens, 3).alias("host"),
        F.get(tokens, 4).alias("message"),
    ]


def _fail_on(df: DataFrame, bad: Column, what: str) -> DataFrame:
    """Raise on the first row where ``bad`` holds; the test and the raise share one expression."""
    return df.filter(
        F.when(bad, F.raise_error(F.concat(F.lit(f"cannot parse {what} line: "), F.col("line")))).otherwise(
            F.lit(True)
        )
    )


def session_candidates(lines: DataFrame, deduplicate: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Selected session-start lines, one row per line, with their parse tokens."""
    selected = lines.filter(is_session_start("line")).select(*line_id(lines), "line", *carry)
    if deduplicate:
        selected = distinct_lines(selected, "line", *carry)
    return with_column_once(selected, "_tokens", session_tokens("line"))


def extract_sessions(
    lines: DataFrame, on_malformed: str = "drop", deduplicate: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Session-start table: one row per selected line that parses.

    ``username`` is the last group minus its final character, whatever that is
    ('ann.' -> 'ann', 'ann' -> 'an', '.' -> ''). Lines whose last group is empty
    or that do not match are rejects (see :func:`rejected_lines`); with
    ``on_malformed='fail'`` the first of them aborts the job instead.
    Columns named in ``carry`` are passed through from the input.
    """
    _check_mode(on_malformed)
    cand = session_candidates(lines, deduplicate, carry)
    status = session_status(F.col("_tokens"))
    if on_malformed == "fail":
        cand = _fail_on(cand, status.isNotNull(), "session")
    return cand.filter(status.isNull()).select(
        *line_id(lines), *_session_fields(F.col("_tokens")), *carry
    )


def error_candidates(
    lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD, deduplicate: bool = True, carry: Sequence[str] = ()
) -> DataFrame:
    """Selected error lines, one row per line, with their parse tokens."""
    selected = lines.filter(is_error_line("line", keyword)).select(*line_id(lines), "line", *carry)
    if deduplicate:
        selected = distinct_lines(selected, "line", *carry)
    return with_column_once(selected, "_tokens", error_tokens("line"))


def extract_errors(
    lines: DataFrame,
    keyword: str = DEFAULT_ERROR_KEYWORD,
    on_malformed: str = "drop",
    deduplicate: bool = True,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Error table: one row per error line that parses.

    ``message`` is everything after the hostname: tag, PID and text, with case,
    Unicode and at most one trailing space kept.
    """
    _check_mode(on_malformed)
    cand = error_candidates(lines, keyword, deduplicate, carry)
    bad = ~error_parsed(F.col("_tokens"))
    if on_malformed == "fail":
        cand = _fail_on(cand, bad, "error")
    return cand.filter(~bad).select(*line_id(lines), *_error_fields(F.col("_tokens")), *carry)


def line_parse_status(
    lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD, deduplicate: bool = True, all_lines: bool = False
) -> DataFrame:
    """Per distinct line: which parsers select it and why each one rejects it.

    Columns: source, file_path, line_no, line, session_selected, session_reason,
    error_selected, error_reason; ``line`` is null unless a parser rejects it. The
    regexes run only for the parser that selected the line, and before copies are
    removed, so the shuffle carries the text of rejected lines only. By default
    only selected lines are kept; with ``all_lines`` every line stays (for totals).
    """
    s_sel = is_session_start("line")
    e_sel = is_error_line("line", keyword)
    selected = lines if all_lines else lines.filter(s_sel | e_sel)
    status = F.struct(
        s_sel.alias("session_selected"),
        e_sel.alias("error_selected"),
        F.when(s_sel, session_status(session_tokens("line"))).alias("session_reason"),
        F.when(e_sel & ~error_parsed(error_tokens("line")), F.lit(ERROR_NO_MATCH)).alias("error_reason"),
    )
    parsed = with_column_once(selected.select(*line_id(lines), "line"), "_status", status)
    rejected = F.col("_status.session_reason").isNotNull() | F.col("_status.error_reason").isNotNull()
    parsed = parsed.select(*line_id(lines), F.when(rejected, F.col("line")).alias("line"), "_status.*")
    return distinct_lines(parsed, *parsed.columns) if deduplicate else parsed


def session_and_error_fields(lines: DataFrame, *more: Column) -> DataFrame:
    """Every line's user name and error message, each null where its parser does not select or read the line.

    Further columns computed from ``line`` can be named in ``more``. Copies of a
    delivery are not removed, and the text is not kept.
    """
    tokens = F.struct(
        F.when(is_session_start("line"), session_tokens("line")).alias("s"),
        F.when(is_error_line("line"), error_tokens("line")).alias("e"),
    )
    parsed = with_column_once(lines.select(*line_id(lines), "line", *more), "_t", tokens)
    session, error = F.col("_t.s"), F.col("_t.e")
    starts = session.isNotNull() & session_status(session).isNull()
    return parsed.select(
        "*", F.when(starts, drop_last_char(F.get(session, 10))).alias("username"),
        F.when(error_parsed(error), F.get(error, 4)).alias("message"),
    ).drop("line", "_t")


def rejected_lines(lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD, deduplicate: bool = True) -> DataFrame:
    """Every selected line a parser cannot read, one row per (line, reason)."""
    rejected = line_parse_status(lines, keyword, deduplicate=False).filter("line IS NOT NULL")
    if deduplicate:
        rejected = distinct_lines(rejected, "line", "session_reason", "error_reason")
    reasons = F.array_compact(F.array(F.col("session_reason"), F.col("error_reason")))
    return rejected.select(*line_id(lines), "line", F.explode(reasons).alias("reason"))


PARSED_SCHEMA = (
    "source string, file_path string, line_no bigint, line string, session_selected boolean, "
    "error_selected boolean, session_tokens array<string>, error_tokens array<string>"
)


def parse_lines(lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD, deduplicate: bool = True) -> DataFrame:
    """Every line selected by either parser, with both parsers' tokens (null where not selected).

    This is the shared first step of the session, error and reject tables:
    computed (or written) once, it lets all three be derived without reading
    the raw text again. Columns follow ``PARSED_SCHEMA``.
    """
    s_sel = is_session_start("line")
    e_sel = is_error_line("line", keyword)
    sel = lines.select(
        "source", "file_path", "line_no", "line", s_sel.alias("session_selected"), e_sel.alias("error_selected")
    ).filter(F.col("session_selected") | F.col("error_selected"))
    if deduplicate:
        sel = distinct_lines(sel, "line", "session_selected", "error_selected")
    tokens = F.struct(
        F.when(F.col("session_selected"), session_tokens("line")).alias("s"),
        F.when(F.col("error_selected"), error_tokens("line")).alias("e"),
    )
    return with_column_once(sel, "_t", tokens).select(
        "source", "file_path", "line_no", "line", "session_selected", "error_selected",
        F.col("_t.s").alias("session_tokens"), F.col("_t.e").alias("error_tokens"),
    )


def sessions_from_parsed(parsed: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """The session table from :func:`parse_lines` output."""
    _check_mode(on_malformed)
    tokens = F.col("session_tokens")
    selected = parsed.filter(F.col("session_selected"))
    if on_malformed == "fail":
        selected = _fail_on(selected, session_status(tokens).isNotNull(), "session")
    return selected.filter(session_status(tokens).isNull()).select(
        "source", "file_path", "line_no", *_session_fields(tokens)
    )


def errors_from_parsed(parsed: DataFrame, on_malformed: str = "drop") -> DataFrame:
    """The error table from :func:`parse_lines` output."""
    _check_mode(on_malformed)
    tokens = F.col("error_tokens")
    selected = parsed.filter(F.col("error_selected"))
    if on_malformed == "fail":
        selected = _fail_on(selected, ~error_parsed(tokens), "error")
    return selected.filter(error_parsed(tokens)).select("source", "file_path", "line_no", *_error_fields(tokens))


def rejects_from_parsed(parsed: DataFrame) -> DataFrame:
    """The reject table from :func:`parse_lines` output."""
    reasons = F.array_compact(
        F.array(
            F.when(F.col("session_selected"), session_status(F.col("session_tokens"))),
            F.when(F.col("error_selected") & ~error_parsed(F.col("error_tokens")), F.lit(ERROR_NO_MATCH)),
        )
    )
    return parsed.select("source", "file_path", "line_no", "line", F.explode(reasons).alias("reason"))
