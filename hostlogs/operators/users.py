"""Questions about who started sessions where.

All functions take the session table produced by
:func:`hostlogs.operators.parse.extract_sessions`. Names compare exactly
(case, Unicode form, the empty name). One user owns a large share of all
session starts, so every job first reduces sessions to distinct
``(source, username)`` pairs or to per-pair counts, with map-side combining,
before any further shuffle, join or window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.operators.ranking import rank_within

# What parts the words of a log message: white space, brackets, quotes and , ; : = /
WORD_ENDS = r""" \t\n\x0B\f\r()\[\]{}<>"',;:=/"""
# The start of a line up to the first colon that white space follows.
LINE_HEAD = r"(?s)^.*?:(?=[ \t\n\x0B\f\r])"


def user_pairs(sessions: DataFrame) -> DataFrame:
    """Distinct (source, username) pairs."""
    return sessions.select("source", "username").distinct()


def unique_users(sessions: DataFrame) -> DataFrame:
    """Distinct user names per source: (source, username)."""
    return user_pairs(sessions)


def sessions_per_user(sessions: DataFrame) -> DataFrame:
    """Session starts per user and source: (source, username, n_sessions)."""
    return sessions.groupBy("source", "username").agg(F.count(F.lit(1)).alias("n_sessions"))


def sessions_per_user_total(sessions: DataFrame) -> DataFrame:
    """Per user over all sources: (username, n_sessions, n_sources)."""
    return (
        sessions_per_user(sessions)
        .groupBy("username")
        .agg(F.sum("n_sessions").alias("n_sessions"), F.count(F.lit(1)).alias("n_sources"))
    )


def top_users_per_source(sessions: DataFrame, k: int = 3) -> DataFrame:
    """The k users with most session starts per source, ties by name: (source, username, n_sessions, rank)."""
    counts = sessions_per_user(sessions)
    w = Window.partitionBy("source").orderBy(F.desc("n_sessions"), F.asc("username"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") <= k)


def user_lists(sessions: DataFrame) -> DataFrame:
    """Each source's distinct users as one sorted array: (source, users).

    The array holds one entry per distinct user of the source, so its size is
    bounded by the user vocabulary, not by the number of lines.
    """
    return sessions.groupBy("source").agg(F.sort_array(F.collect_set("username")).alias("users"))


def user_index(sessions: DataFrame) -> DataFrame:
    """0-based position of each user in its source's sorted user list: (source, username, user_index).

    Numbering uses a range-partitioned sort, so a source with very many users
    is spread over several tasks instead of one window partition.
    """
    ranked = rank_within(user_pairs(sessions), ["source"], [F.asc("username")], "user_index")
    return ranked.select("source", "username", (F.col("user_index") - 1).alias("user_index"))


def pseudonymize_sessions(sessions: DataFrame, index: DataFrame) -> DataFrame:
    """Session rows with the user name replaced by 'user-<index>' of its source.

    The join key (source, username) is skewed (one user owns a large share of
    sessions); adaptive execution splits skewed join partitions, and the index
    side holds one row per distinct pair only.
    """
    joined = sessions.join(index, ["source", "username"], "inner")
    return joined.select(
        "source", "file_path", "line_no", "month", "day", "time", "host", "session_id",
        F.concat(F.lit("user-"), F.col("user_index").cast("string")).alias("user_ref"),
    )


def anonymize_lines(lines: DataFrame, index: DataFrame) -> DataFrame:
    """Distinct log lines with each user name of their source replaced by 'user-<index>'.

    Names are replaced where they are whole words, with or without a final
    period, after the line's first colon that white space follows (in a line
    without one, anywhere). All other text stays. Takes the rows of
    :func:`user_index`; returns (source, file_path, line_no, line).

    Only words travel to the names, once per line; the text is rebuilt for lines
    that hold a name.
    """
    key = ["source", "file_path", "line_no"]
    head = F.regexp_extract("line", LINE_HEAD, 0)
    body = F.substr(F.col("line"), F.char_length(head) + 1)

    def name_of(word):
        return F.regexp_replace(word, r"\.$", "")

    words = F.regexp_extract_all(body, F.lit(f"[^{WORD_ENDS}]+"), F.lit(0))
    words = lines.select(*key, F.explode(F.array_distinct(F.transform(words, name_of))).alias("username"))
    names = index.filter("username <> ''").select("source", "username", "user_index")
    found = words.join(names, ["source", "username"]).select(
        *key, F.struct("username", F.concat(F.lit("user-"), F.col("user_index").cast("string"))).alias("name")
    )
    # A set, so copies of a delivery add nothing.
    found = found.groupBy(*key).agg(F.map_from_entries(F.collect_set("name")).alias("names"))
    pieces = F.regexp_extract_all(body, F.lit(f"[^{WORD_ENDS}]+|[{WORD_ENDS}]+"), F.lit(0))

    def replaced(piece):
        new = F.col("names")[name_of(piece)]
        return F.coalesce(F.concat(new, F.when(piece.endswith("."), ".").otherwise("")), piece)

    changed = F.concat(head, F.array_join(F.transform(pieces, replaced), ""))
    text = F.when(F.col("names").isNull(), F.col("line")).otherwise(changed)
    return lines.select(*key, "line").join(found, key, "left").select(*key, text.alias("line")).distinct()


def user_presence(sessions: DataFrame, left: str, right: str) -> DataFrame:
    """Names with sessions on source ``left`` or ``right``: (username, in_left, in_right).

    One grouping by name with a flag per side replaces a full outer join of the
    two user sets; the flags combine map-side, so the sessions are shuffled
    once and each task sends at most one row per name.
    """
    both = sessions.filter(F.col("source").isin(left, right)).select("username", "source")
    return both.groupBy("username").agg(
        F.bool_or(F.col("source") == F.lit(left)).alias("in_left"),
        F.bool_or(F.col("source") == F.lit(right)).alias("in_right"),
    )


def users_on_both(sessions: DataFrame, left: str, right: str) -> DataFrame:
    """Names with sessions on both sources: (username)."""
    return user_presence(sessions, left, right).filter("in_left and in_right").select("username")


def users_on_one(sessions: DataFrame, left: str, right: str) -> DataFrame:
    """Names with sessions on exactly one of the two sources: (username, source)."""
    pres = user_presence(sessions, left, right)
    return pres.filter(F.col("in_left") != F.col("in_right")).select(
        "username", F.when(F.col("in_left"), F.lit(left)).otherwise(F.lit(right)).alias("source")
    )


def user_sources(sessions: DataFrame) -> DataFrame:
    """Every user's sorted array of distinct sources: (username, sources).

    The set is built map-side first, so even the busiest user sends at most one
    entry per source from each task.
    """
    return sessions.groupBy("username").agg(F.sort_array(F.collect_set("source")).alias("sources"))


def users_on_exactly(sessions: DataFrame, n: int = 2) -> DataFrame:
    """Users whose sessions fall on exactly ``n`` distinct sources: (username, sources)."""
    return user_sources(sessions).filter(F.size("sources") == n)


def users_by_source_count(sessions: DataFrame) -> DataFrame:
    """How many users used one, two, three, ... sources: (n_sources, n_users)."""
    per_user = user_pairs(sessions).groupBy("username").agg(F.count(F.lit(1)).alias("n_sources"))
    return per_user.groupBy("n_sources").agg(F.count(F.lit(1)).alias("n_users"))


def session_id_reuse(sessions: DataFrame) -> DataFrame:
    """Session ids seen on two or more session-start lines of one source."""
    return (
        sessions.groupBy("source", "session_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.countDistinct("username").alias("n_users"))
        .filter(F.col("n_lines") >= 2)
    )


def session_starts_by_hour_of_day(sessions: DataFrame) -> DataFrame:
    """Session starts and distinct users per source and hour of day."""
    hour = F.split(F.col("time"), ":", 2).getItem(0).try_cast("int")
    return (
        sessions.select("source", "username", hour.alias("hour_of_day"))
        .groupBy("source", "hour_of_day")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.countDistinct("username").alias("n_users"))
    )
