"""Time questions: event times, hourly and daily counts, receipt delays, files.

Event times come from the year-less syslog stamp at the start of a line and a
caller-supplied year (see :func:`hostlogs.functions.stamps.event_time`). All
computations are over distinct lines; event times are computed before the
deduplication shuffle so that only keys and timestamps move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.stamps import DEFAULT_YEAR, event_time
from hostlogs.functions.text import DEFAULT_ERROR_KEYWORD, digits_to_hash, is_error_line
from hostlogs.operators.counts import fill_registry
from hostlogs.operators.ranking import with_latest, with_previous
from hostlogs.runtime import tasks_for, write_and_reload
from hostlogs.sources.tables import distinct_lines

# Notices that a login opened or closed a session; the first group is its id.
LOGIN_PATTERN = r"New session (\S+) of user (\S+)\."
LOGOUT_PATTERN = r"Removed session (\S+)\."


def micros_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Difference of two timestamps in whole microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def seconds_between(later: F.Column, earlier: F.Column) -> F.Column:
    """Difference of two timestamps in seconds, as a double with microsecond precision."""
    return micros_between(later, earlier).cast("double") / 1e6


def _delay_stats(micros: F.Column, late_after_seconds: float) -> list[F.Column]:
    """Count, min, max, mean and late count of delays given in microseconds (results in seconds).

    The mean divides an exact integer sum once, so it does not depend on the
    order in which partial sums are combined.
    """
    return [
        F.count(micros).alias("n_timed"),
        (F.min(micros).cast("double") / 1e6).alias("min_delay"),
        (F.max(micros).cast("double") / 1e6).alias("max_delay"),
        ((F.sum(micros.cast("decimal(38,0)")).cast("double") / F.count(micros)) / 1e6).alias("avg_delay"),
        F.count_if(micros > F.lit(int(round(late_after_seconds * 1e6)))).alias("n_late"),
    ]


def line_event_times(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every distinct line with its event time: (source, file_path, line_no, event_time)."""
    keyed = lines.select("source", "file_path", "line_no", "line")
    stamped = with_column_once(keyed, "event_time", event_time("line", year))
    return distinct_lines(stamped, "event_time")


def hourly_line_counts(lines: DataFrame, year: int = DEFAULT_YEAR, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Lines and error lines per source and event hour (null hour for unstamped lines)."""
    per_line = lines.select(
        "source", "file_path", "line_no",
        utc_hour(event_time("line", year)).alias("hour"),
        is_error_line("line", keyword).alias("_err"),
    )
    return (
        distinct_lines(per_line, "hour", "_err")
        .groupBy("source", "hour")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors"))
    )


def daily_error_counts(lines: DataFrame, year: int = DEFAULT_YEAR, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Error lines per source and UTC calendar day of their stamp (null day when unstamped)."""
    errors = lines.filter(is_error_line("line", keyword)).select(
        "source", "file_path", "line_no", utc_date(event_time("line", year)).alias("day")
    )
    return distinct_lines(errors, "day").groupBy("source", "day").agg(F.count(F.lit(1)).alias("n_errors"))


def utc_date(ts: F.Column) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: F.Column) -> F.Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def late_lines(lines: DataFrame, delay_seconds: float = 600.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Lines received more than ``delay_seconds`` after their stamp."""
    received = lines.select("source", "file_path", "line_no", "received_at", "line").filter(
        F.col("received_at").isNotNull()
    )
    per_line = with_column_once(received, "event_time", event_time("line", year)).drop("line")
    late = per_line.filter(
        F.col("event_time").isNotNull()
        & (F.unix_micros("received_at") - F.unix_micros("event_time") > F.lit(int(round(delay_seconds * 1e6))))
    )
    return distinct_lines(late, "event_time", "received_at").select(
        "source", "file_path", "line_no", "event_time", "received_at",
        seconds_between(F.col("received_at"), F.col("event_time")).alias("delay_seconds"),
    )


def receipt_delay_stats(
    lines: DataFrame, registry: DataFrame, late_after_seconds: float = 600.0, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Per registered source: timed lines, min/max/avg delay, late and unreceived lines."""
    per_line = distinct_lines(
        lines.select("source", "file_path", "line_no", "received_at", event_time("line", year).alias("event_time")),
        "received_at", "event_time",
    )
    micros = micros_between(F.col("received_at"), F.col("event_time"))
    stats = per_line.select("source", "received_at", micros.alias("_us")).groupBy("source").agg(
        *_delay_stats(F.col("_us"), late_after_seconds),
        F.count_if(F.col("received_at").isNull()).alias("n_unreceived"),
    )
    return fill_registry(registry.select("source"), stats, ["n_timed", "n_late", "n_unreceived"])


def late_lines_by_file(lines: DataFrame, late_after_seconds: float = 600.0, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per landed file: lines, lines received late, and the worst and average delay of timed lines.

    A line is late when it was received more than ``late_after_seconds`` after
    its stamp. Returns (file_path, source, n_lines, n_timed, n_late,
    max_delay, avg_delay); delays are in seconds, null when no line is timed.
    """
    per_line = distinct_lines(
        lines.select("source", "file_path", "line_no", "received_at", event_time("line", year).alias("event_time")),
        "received_at", "event_time",
    )
    micros = micros_between(F.col("received_at"), F.col("event_time"))
    stats = per_line.select("file_path", "source", micros.alias("_us")).groupBy("file_path", "source").agg(
        F.count(F.lit(1)).alias("n_lines"), *_delay_stats(F.col("_us"), late_after_seconds)
    )
    return stats.select("file_path", "source", "n_lines", "n_timed", "n_late", "max_delay", "avg_delay")


def file_line_summary(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per landed file: rows, distinct positions, repeats, gaps and event-time range."""
    per_row = lines.select("file_path", "source", "line_no", event_time("line", year).alias("event_time"))
    # A file holds the lines of one source, so grouping by (file_path, source)
    # is grouping by file and keeps both aggregates hash-based.
    per_line = per_row.groupBy("file_path", "source", "line_no").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("event_time").alias("event_time")
    )
    out = per_line.groupBy("file_path", "source").agg(
        F.sum("_copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("max_line_no"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    return out.select(
        "file_path", "source", "n_rows", "n_lines",
        (F.col("n_rows") - F.col("n_lines")).alias("n_repeats"),
        "max_line_no",
        (F.col("max_line_no") - F.col("n_lines")).alias("n_missing"),
        "first_event", "last_event",
    )


def out_of_order_lines(lines: DataFrame, year: int = DEFAULT_YEAR, block_lines: int = 1 << 16) -> DataFrame:
    """Lines stamped strictly earlier than the line right before them in the same file.

    A file is cut into blocks of ``block_lines`` positions, so a long one is
    spread over many tasks, and each block also gets the last line of the one
    before. Within a block the line at the position before is looked up in
    order, which needs a sort but no table of lines in memory; repeated
    deliveries are removed from the few lines found. More lines make more
    tasks, not larger ones.
    """
    stamped = with_column_once(lines, "event_time", event_time("line", year)).filter("event_time IS NOT NULL")
    own = F.floor(F.col("line_no") / block_lines)
    following = F.floor((F.col("line_no") + 1) / block_lines)
    blocks = stamped.select(
        "source", "file_path", "line_no", "event_time", F.explode(F.array_distinct(F.array(own, following))).alias("block")
    )
    blocks = blocks.repartition(tasks_for(lines), "file_path", "block")
    position_before = Window.partitionBy("file_path", "block").orderBy("line_no").rangeBetween(-1, -1)
    found = blocks.withColumn("before", F.max("event_time").over(position_before)).filter(
        (own == F.col("block")) & (F.col("event_time") < F.col("before"))
    )
    return distinct_lines(found, "event_time", "before").select(
        "source", "file_path", "line_no", "event_time",
        (F.unix_seconds("before") - F.unix_seconds("event_time")).alias("back_seconds"),
    )


def source_activity(lines: DataFrame, registry: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per registered source: files, lines, receipt range and event range."""
    per_line = distinct_lines(
        lines.select("source", "file_path", "line_no", "received_at", event_time("line", year).alias("event_time")),
        "received_at", "event_time",
    )
    per_file = per_line.groupBy("source", "file_path").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    stats = per_file.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
    )
    out = fill_registry(registry.select("source", "hostname", "site"), stats, ["n_files", "n_lines"])
    return out.select(
        "source", "hostname", "site", "n_files", "n_lines",
        "first_received", "last_received", "first_event", "last_event",
    )


def user_first_last_seen(sessions_with_time: DataFrame) -> DataFrame:
    """Per (source, username): first and last session start time and the session count.

    Takes session rows that carry an ``event_time`` column.
    """
    return sessions_with_time.groupBy("source", "username").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_sessions"),
    )


def session_gaps(sessions_with_time: DataFrame) -> DataFrame:
    """Time between consecutive session starts of each user on each source.

    Takes session rows carrying ``event_time``; rows without one are left out.
    Consecutive means adjacent in (event_time, file_path, line_no) order.
    Returns (source, username, n_sessions, n_gaps, min_gap_seconds,
    median_gap_seconds, max_gap_seconds); gap statistics are null for users
    with a single timed session. Short regular gaps point at scripted logins.
    """
    timed = sessions_with_time.filter(F.col("event_time").isNotNull()).select(
        "source", "username", "file_path", "line_no", "event_time"
    )
    paired = with_previous(
        timed, ["source", "username"], [F.asc("event_time"), F.asc("file_path"), F.asc("line_no")], ["event_time"]
    )
    gap = (F.unix_seconds("event_time") - F.unix_seconds("prev_event_time")).cast("bigint")
    return paired.select("source", "username", gap.alias("gap")).groupBy("source", "username").agg(
        F.count(F.lit(1)).alias("n_sessions"),
        F.count("gap").alias("n_gaps"),
        F.min("gap").alias("min_gap_seconds"),
        F.percentile_approx("gap", 0.5, 10000).alias("median_gap_seconds"),
        F.max("gap").alias("max_gap_seconds"),
    )


def login_durations(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every login with the end of its session: who was logged in where and how long.

    Per source and session id, login and logout notices are put in order of
    (event_time, file_path, line_no). A login ends at the next notice if that is
    a logout; otherwise logout_at and duration_seconds are null. Notices without
    an event time are left out.
    """
    login, logout = F.regexp_extract("line", LOGIN_PATTERN, 1), F.regexp_extract("line", LOGOUT_PATTERN, 1)
    notices = lines.filter(F.col("line").contains("New session ") | F.col("line").contains("Removed session "))
    notices = with_column_once(notices, "event_time", event_time("line", year)).filter("event_time IS NOT NULL").select(
        "source", "file_path", "line_no", "event_time",
        F.coalesce(F.nullif(login, F.lit("")), F.nullif(logout, F.lit(""))).alias("session_id"),
        F.nullif(F.regexp_extract("line", LOGIN_PATTERN, 2), F.lit("")).alias("username"),
    )
    notices = distinct_lines(notices.filter("session_id IS NOT NULL"), "session_id", "username", "event_time")
    notices = notices.withColumn("logout_at", F.when(F.col("username").isNull(), F.col("event_time")))
    # In descending order the row before is the notice that follows.
    latest_first = [F.desc("event_time"), F.desc("file_path"), F.desc("line_no")]
    paired = with_previous(notices, ["source", "session_id"], latest_first, ["logout_at"], prefix="next_")
    return paired.filter(F.col("username").isNotNull()).select(
        "source", "file_path", "line_no", "session_id", "username",
        F.col("event_time").alias("login_at"),
        F.col("next_logout_at").alias("logout_at"),
        (F.unix_seconds("next_logout_at") - F.unix_seconds("event_time")).alias("duration_seconds"),
    )


def errors_with_last_session(errors_with_time: DataFrame, sessions_with_time: DataFrame) -> DataFrame:
    """Each error with the session start that came last before it, or at the same second, on its source.

    Takes error and session rows that carry ``event_time``. Of session starts at
    one time the one with the greatest (file_path, line_no) counts. Errors
    without a time or an earlier session start have nulls.
    """
    started = F.struct("username", F.col("event_time").alias("session_at"))
    key = ["source", "event_time", "file_path", "line_no"]
    sessions = sessions_with_time.filter("event_time IS NOT NULL").select(
        *key, F.lit(None).cast("string").alias("message"), started.alias("session"), F.lit(False).alias("is_error")
    )
    errors = errors_with_time.select(*key, "message", F.lit(True).alias("is_error"))
    events = sessions.unionByName(errors, allowMissingColumns=True)
    order = [F.asc("event_time"), F.asc("is_error"), F.asc("file_path"), F.asc("line_no")]
    joined = with_latest(events, ["source"], order, "session", "last")
    return joined.filter("is_error").select(
        "source", "file_path", "line_no", "message", "event_time", "last.username", "last.session_at",
        (F.unix_seconds("event_time") - F.unix_seconds("last.session_at")).alias("seconds_since"),
    )


def weekly_error_changes(errors_with_time: DataFrame) -> DataFrame:
    """Errors per source, message template and week, next to those of the week before.

    Takes error rows that carry ``event_time``; rows without one are left out.
    Weeks start on Monday, UTC. A template that stopped has one more row with
    n_errors 0, unless that week lies after the last one with any error. is_new
    marks the first week in which the source has the template.
    """
    week = F.trunc(utc_date(F.col("event_time")), "week").alias("week_start")
    timed = errors_with_time.filter("event_time IS NOT NULL")
    counts = timed.groupBy("source", digits_to_hash(F.col("message")).alias("template"), week).agg(
        F.count(F.lit(1)).alias("n_errors")
    )
    counts = write_and_reload(counts, "weekly-errors")
    last_week = counts.agg(F.max("week_start")).first()[0]
    both = F.array(
        F.struct("week_start", "n_errors", F.lit(0).cast("bigint").alias("n_before")),
        F.struct(
            F.date_add("week_start", 7).alias("week_start"),
            F.lit(0).cast("bigint").alias("n_errors"),
            F.col("n_errors").alias("n_before"),
        ),
    )
    weeks = counts.select("source", "template", F.inline(both)).filter(F.col("week_start") <= F.lit(last_week))
    weeks = weeks.groupBy("source", "template", "week_start").agg(
        F.sum("n_errors").alias("n_errors"), F.sum("n_before").alias("n_before")
    )
    # A template has at most one row for each week.
    first = F.min("week_start").over(Window.partitionBy("source", "template"))
    return weeks.withColumn("is_new", F.col("week_start") == first)
