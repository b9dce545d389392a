"""The eight classic log questions for two sources or a set of text folders, answered as one long table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.functions.text import contains_all, is_error_line
from hostlogs.operators import counts as C
from hostlogs.operators import errors as E
from hostlogs.operators import parse as P
from hostlogs.operators import users as U
from hostlogs.plans.batch import DEFAULT_LEFT, DEFAULT_RIGHT
from hostlogs.runtime import write_and_reload
from hostlogs.sources.folders import read_log_folders, source_folders
from hostlogs.sources.tables import distinct_lines, read_log_lines, read_log_sources

REPORT_COLUMNS = ["question", "source", "item", "value"]


def _rows(df: DataFrame, *rows: tuple[str, object, object, object]) -> DataFrame:
    """One output row per input row and spec (question, source, item, value); specs share one scan of ``df``."""

    def col(v, kind):
        return (v if v is not None else F.lit(None)).cast(kind)

    specs = [
        F.struct(
            (q if not isinstance(q, str) else F.lit(q)).alias("question"),
            col(source, "string").alias("source"),
            col(item, "string").alias("item"),
            col(value, "bigint").alias("value"),
        )
        for q, source, item, value in rows
    ]
    return df.select(F.explode(F.array(*specs)).alias("r")).select("r.*")


def line_groups(lines: DataFrame, user: str = C.DEFAULT_USER) -> DataFrame:
    """Lines with one parsed user name and error message, which all questions are answered from.

    Returns (source, username, message, n_lines, n_user, n_error): username is
    null for lines that are no session start, message for those that are no
    error; n_user and n_error count the lines that the substring tests for
    sessions of ``user`` and for errors select. Text is read once, and the many
    plain lines of a source become one row.
    """
    fields = P.session_and_error_fields(
        lines, contains_all("line", (*C.USER_SESSION_TERMS, user)).alias("has_user"), is_error_line("line").alias("has_error")
    )
    fields = distinct_lines(fields, "username", "message", "has_user", "has_error")
    return fields.groupBy("source", "username", "message").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("has_user").alias("n_user"), F.count_if("has_error").alias("n_error")
    )


def _session_counts(groups: DataFrame) -> DataFrame:
    return groups.filter("username IS NOT NULL").groupBy("source", "username").agg(F.sum("n_lines").alias("n_sessions"))


def _answers_per_source(groups: DataFrame, registry: DataFrame, k: int) -> DataFrame:
    """Questions q1 to q6 for every source of the registry."""
    per_source = groups.groupBy("source").agg(
        F.sum("n_lines").alias("q1"), F.sum("n_user").alias("q2"), F.sum("n_error").alias("q5")
    )
    counts = [(q, F.col("source"), None, F.col(q)) for q in ("q1", "q2", "q5")]
    messages = groups.filter("message IS NOT NULL").groupBy("source", "message").agg(F.sum("n_lines").alias("n_errors"))
    parts = [
        _rows(C.fill_registry(registry, per_source, ["q1", "q2", "q5"]), *counts),
        _rows(
            _session_counts(groups),
            ("q3", F.col("source"), F.col("username"), None),
            ("q4", F.col("source"), F.col("username"), F.col("n_sessions")),
        ),
        _rows(E.top_messages(messages, k), ("q6", F.col("source"), F.col("message"), F.col("n_errors"))),
    ]
    return reduce(DataFrame.unionByName, parts)


def answer_questions(
    lines: DataFrame, registry: DataFrame, left: str, right: str, user: str = C.DEFAULT_USER
) -> DataFrame:
    """Questions q1 to q8 for sources ``left`` and ``right``: (question, source, item, value).

    q1 lines, q2 substring session lines of ``user`` and q5 error lines per
    source (item null); q3 users (value null); q4 sessions per user; q6 the
    five most frequent error messages with their counts; q7 users on both
    sources (source null); q8 users on exactly one, with that source. ``lines``
    are landed lines or those of :func:`hostlogs.sources.folders.read_log_folders`.

    Both labels are checked against the registry before anything runs. The
    scan is restricted to the two sources (the filter reaches the Parquet
    reader).
    """
    wanted = sorted({left, right})
    found = registry.filter(F.col("source").isin(*wanted)).select("source").distinct().count()
    if found != len(wanted):
        raise ValueError(f"sources not registered: {wanted}")
    reg = registry.filter(F.col("source").isin(*wanted)).select("source")
    groups = write_and_reload(line_groups(lines.filter(F.col("source").isin(*wanted)), user), "report")
    both = F.col("in_left") & F.col("in_right")
    shared = _rows(
        U.user_presence(_session_counts(groups), left, right),
        (
            F.when(both, F.lit("q7")).otherwise(F.lit("q8")),
            F.when(both, F.lit(None)).when(F.col("in_left"), F.lit(left)).otherwise(F.lit(right)),
            F.col("username"),
            None,
        ),
    )
    return _answers_per_source(groups, reg, 5).unionByName(shared)


def folder_report(
    spark: SparkSession, root: str, folders: Sequence[str] | None = None, user: str = C.DEFAULT_USER, k: int = 5
) -> DataFrame:
    """The eight questions for text folders ``root/<source>/``: (question, source, item, value).

    Answers are those of :func:`answer_questions`, but for any number of folders
    (all by default), with the ``k`` most frequent messages; q7 lists users on
    exactly two folders and q8 those on exactly one. Empty folders count 0.
    """
    names = [name for name in source_folders(spark, root) if folders is None or name in folders]
    if folders is not None and set(folders) - set(names):
        raise ValueError(f"no such folders: {sorted(set(folders) - set(names))}")
    registry = spark.createDataFrame([(name,) for name in names], "source string")
    lines = read_log_folders(spark, root)
    if folders is not None:
        lines = lines.filter(F.col("source").isin(*names))
    groups = write_and_reload(line_groups(lines, user), "folder-report")
    on = U.user_sources(_session_counts(groups)).filter(F.size("sources") <= 2)
    one = F.size("sources") == 1
    shared = _rows(
        on, (F.when(one, F.lit("q8")).otherwise(F.lit("q7")), F.when(one, F.get("sources", 0)), F.col("username"), None)
    )
    return _answers_per_source(groups, registry, k).unionByName(shared)


def report_sources(lines: DataFrame, registry: DataFrame) -> tuple[str, str]:
    """The two sources to report on when none are named.

    These are the usual two or, where the registry lacks one of them, the two
    registered sources with the most delivered lines.
    """
    usual = (DEFAULT_LEFT, DEFAULT_RIGHT)
    if registry.filter(F.col("source").isin(*usual)).select("source").distinct().count() == 2:
        return usual
    delivered = lines.groupBy("source").agg(F.count("*").alias("n"))
    busiest = registry.select("source").distinct().join(delivered, "source", "left").orderBy(F.desc_nulls_last("n"), "source")
    found = [row.source for row in busiest.limit(2).collect()]
    if len(found) < 2:
        raise ValueError("the registry has fewer than two sources")
    return found[0], found[1]


def two_source_report(
    spark: SparkSession,
    tables_dir: str,
    left: str | None = None,
    right: str | None = None,
    user: str = C.DEFAULT_USER,
) -> DataFrame:
    """:func:`answer_questions` for the landed tables of a folder, by default for :func:`report_sources`."""
    lines, registry = read_log_lines(spark, tables_dir), read_log_sources(spark, tables_dir)
    if left is None and right is None:
        left, right = report_sources(lines, registry)
    return answer_questions(lines, registry, left or DEFAULT_LEFT, right or DEFAULT_RIGHT, user)
