"""Ready-made batch jobs over a folder of landed tables.

Every function takes ``(spark, tables_dir)``, reads ``log_lines``,
``log_sources`` and/or ``word_lines`` from ``tables_dir`` and returns a lazy
DataFrame; parameters have keyword defaults. Jobs that must persist tables
write below the session's checkpoint folder (see
:func:`hostlogs.runtime.new_run_dir`) and return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.stamps import DEFAULT_YEAR, event_time
from hostlogs.functions.text import DEFAULT_ERROR_KEYWORD, contains_all, is_error_line, is_session_start
from hostlogs.operators import counts as C
from hostlogs.operators import errors as E
from hostlogs.operators import fields as FL
from hostlogs.operators import graph as G
from hostlogs.operators import incidents as I
from hostlogs.operators import parse as P
from hostlogs.operators import patterns as PT
from hostlogs.operators import sketches as S
from hostlogs.operators import timeline as TL
from hostlogs.operators import users as U
from hostlogs.operators import words as W
from hostlogs.operators.search import word_index
from hostlogs.runtime import new_run_dir, tasks_for, write_and_reload
from hostlogs.sources.sinks import replace_sources, write_by_source, write_counts_text
from hostlogs.sources.tables import (
    LOG_LINES_SCHEMA,
    distinct_lines,
    read_log_lines,
    read_log_sources,
    read_word_lines,
)

DEFAULT_LEFT = "sable-09"
DEFAULT_RIGHT = "nimbus-15"

SESSIONS_SCHEMA = (
    "source string, file_path string, line_no bigint, month string, day string, time string, host string, "
    "tag string, action string, session_id string, username string"
)
ERRORS_SCHEMA = (
    "source string, file_path string, line_no bigint, month string, day string, time string, host string, "
    "message string"
)
REJECTS_SCHEMA = "source string, file_path string, line_no bigint, line string, reason string"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_lines(spark, tables_dir)


def _registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_log_sources(spark, tables_dir)


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_sessions(_lines(spark, tables_dir))


def _session_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions for questions about sets of users, which repeated deliveries cannot change."""
    return P.extract_sessions(_lines(spark, tables_dir), deduplicate=False)


def _session_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions for counts per user: the text is parsed first, so that the shuffle carries only names."""
    return _session_users(spark, tables_dir).select("source", "file_path", "line_no", "username").distinct()


def _errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.extract_errors(_lines(spark, tables_dir))


# ---------------------------------------------------------------- landing and extraction


def land_logs(lines: DataFrame, path: str) -> None:
    """Write one row per (file_path, line_no), partitioned by source, sorted by file and position.

    One shuffle by ranges of the line key serves both steps: it brings the copies
    of a delivery together, and it gives each write task a few sources or a part
    of a large one. More lines make more tasks, not larger ones.
    """
    key = ("source", "file_path", "line_no")
    clean = lines.select(*key, "received_at", "line").repartitionByRange(tasks_for(lines), *key).distinct()
    (
        clean.sortWithinPartitions(*key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source")
        .parquet(path)
    )


def read_landed(spark: SparkSession, path: str, schema: str = LOG_LINES_SCHEMA) -> DataFrame:
    """A source-partitioned table written by these jobs, with its declared column types."""
    return spark.read.schema(schema).parquet(path)


def load_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land delivered lines as the clean logs table and return it."""
    path = new_run_dir(spark, "logs")
    land_logs(_lines(spark, tables_dir), path)
    return read_landed(spark, path).select("source", "file_path", "line_no", "received_at", "line")


def _write_with_quarantine(
    spark: SparkSession, selected: DataFrame, table_of, reject_filter, job: str, schema: str
) -> DataFrame:
    """Parse the selected lines once, write the table and its quarantine, return the table read back.

    The parsed candidates (selected lines only) are written to the shared folder
    first, so the raw lines are read once.
    """
    base = new_run_dir(spark, job)
    parsed = write_and_reload(P.parse_lines(selected), f"parsed-{job}")
    write_by_source(table_of(parsed), f"{base}/table", sort_cols=("file_path", "line_no"))
    rejects = P.rejects_from_parsed(parsed).filter(reject_filter)
    write_by_source(rejects, f"{base}/quarantine", sort_cols=("file_path", "line_no"))
    return read_landed(spark, f"{base}/table", schema)


def extract_sessions(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Write the session table and its quarantine of unparsable session lines; return the sessions."""
    selected = _lines(spark, tables_dir).filter(is_session_start("line"))
    table = _write_with_quarantine(
        spark, selected, lambda p: P.sessions_from_parsed(p, on_malformed), F.col("reason").startswith("session_"),
        "sessions", SESSIONS_SCHEMA,
    )
    return table.select(*P.SESSION_COLUMNS)


def extract_errors(spark: SparkSession, tables_dir: str, on_malformed: str = "drop") -> DataFrame:
    """Write the error table and its quarantine of unparsable error lines; return the errors."""
    selected = _lines(spark, tables_dir).filter(is_error_line("line"))
    table = _write_with_quarantine(
        spark, selected, lambda p: P.errors_from_parsed(p, on_malformed), F.col("reason") == P.ERROR_NO_MATCH,
        "errors", ERRORS_SCHEMA,
    )
    return table.select(*P.ERROR_COLUMNS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Selected lines that a parser cannot read, with the reason."""
    return P.rejected_lines(_lines(spark, tables_dir))


def publish_parsed_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Nightly job: land lines, parse them once, then write sessions, errors and rejects.

    All four tables are partitioned by source. A run replaces the parts of the
    sources it has lines of, in every table: a reject disappears once its line
    is corrected, and other sources stay as they are. The selected lines are
    parsed in one pass into an intermediate table, from which sessions, errors
    and rejects are derived. Returns this run's row counts per (table_name, source).
    """
    base = out_dir or new_run_dir(spark, "published")
    lines = _lines(spark, tables_dir)
    sources = write_and_reload(lines.select("source").distinct(), "published-sources")
    land_logs(lines, f"{base}/logs")

    def of_this_run(table: DataFrame) -> DataFrame:
        return table.join(sources, table["source"].eqNullSafe(sources["source"]), "left_semi")

    landed = of_this_run(read_landed(spark, f"{base}/logs"))
    parsed = write_and_reload(P.parse_lines(landed, deduplicate=False), "parsed-published")
    tables = {
        "sessions": P.sessions_from_parsed(parsed),
        "errors": P.errors_from_parsed(parsed),
        "rejects": P.rejects_from_parsed(parsed),
    }
    for name, table in tables.items():
        replace_sources(table, f"{base}/{name}", sources, sort_cols=("file_path", "line_no"))
    schemas = {
        "logs": LOG_LINES_SCHEMA,
        "sessions": SESSIONS_SCHEMA,
        "errors": ERRORS_SCHEMA,
        "rejects": REJECTS_SCHEMA,
    }
    counts = [
        of_this_run(read_landed(spark, f"{base}/{name}", schema))
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(F.lit(name).alias("table_name"), "source", "n_rows")
        for name, schema in schemas.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def session_start_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines announcing a session start, before parsing."""
    return distinct_lines(_lines(spark, tables_dir).filter(is_session_start("line")), "line")


def error_lines(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Raw lines mentioning the keyword in any case."""
    return distinct_lines(_lines(spark, tables_dir).filter(is_error_line("line", keyword)), "line")


def lines_containing_all(
    spark: SparkSession, tables_dir: str, terms: Sequence[str] = ("Starting", "Session", "opsbatch")
) -> DataFrame:
    """Raw lines holding every literal term, case-sensitive, in any order."""
    return distinct_lines(_lines(spark, tables_dir).filter(contains_all("line", terms)), "line")


def sample_lines_per_source(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of distinct lines.

    Each line is kept when a 64-bit hash of (seed, file_path, line_no) falls in
    the lowest ``fraction`` of the hash range, so the decision does not depend
    on partitioning or on repeated deliveries, and sampling happens before the
    deduplication shuffle.
    """
    h = F.xxhash64(F.lit(seed), F.col("file_path"), F.col("line_no"))
    u = (F.shiftrightunsigned(h, 11).cast("double")) / F.lit(float(1 << 53))
    kept = _lines(spark, tables_dir).filter(u < F.lit(fraction))
    return distinct_lines(kept, "line")


# ---------------------------------------------------------------- per-source counts


def line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.line_counts(_lines(spark, tables_dir), _registry(spark, tables_dir))


def error_counts(spark: SparkSession, tables_dir: str, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    return C.error_counts(_lines(spark, tables_dir), _registry(spark, tables_dir), keyword)


def user_session_counts(spark: SparkSession, tables_dir: str, user: str = C.DEFAULT_USER) -> DataFrame:
    return C.user_session_counts(_lines(spark, tables_dir), _registry(spark, tables_dir), user)


def user_session_counts_exact(spark: SparkSession, tables_dir: str, user: str = C.DEFAULT_USER) -> DataFrame:
    """Parsed session starts whose user name equals ``user`` exactly, per registered source."""
    hits = _sessions(spark, tables_dir).filter(F.col("username") == F.lit(user))
    counts = hits.groupBy("source").agg(F.count(F.lit(1)).alias("n_sessions"))
    return C.fill_registry(_registry(spark, tables_dir).select("source"), counts, ["n_sessions"])


def user_session_counts_many(
    spark: SparkSession, tables_dir: str, users: Sequence[str] = C.DEFAULT_USERS
) -> DataFrame:
    return C.user_session_counts_many(_lines(spark, tables_dir), _registry(spark, tables_dir), users)


def keyword_line_counts(
    spark: SparkSession, tables_dir: str, keywords: Sequence[str] = C.DEFAULT_KEYWORDS
) -> DataFrame:
    return C.keyword_line_counts(_lines(spark, tables_dir), _registry(spark, tables_dir), keywords)


def error_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.error_share_by_source(_lines(spark, tables_dir), _registry(spark, tables_dir))


def parse_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.parse_quality_report(_lines(spark, tables_dir), _registry(spark, tables_dir))


def line_counts_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.line_counts_by_site(_lines(spark, tables_dir), _registry(spark, tables_dir))


def empty_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.empty_sources(_lines(spark, tables_dir), _registry(spark, tables_dir))


def distinct_messages_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct error messages and distinct session users per registered source."""
    lines = _lines(spark, tables_dir)
    # Copies of a line cannot change what is distinct, so they may stay.
    msgs = E.distinct_messages(P.extract_errors(lines, deduplicate=False))
    users = U.user_pairs(P.extract_sessions(lines, deduplicate=False)).groupBy("source").agg(F.count(F.lit(1)).alias("n_users"))
    both = msgs.join(users, "source", "full")
    return C.fill_registry(_registry(spark, tables_dir).select("source"), both, ["n_messages", "n_users"])


# ---------------------------------------------------------------- users


def unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.unique_users(_session_users(spark, tables_dir))


def sessions_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.sessions_per_user(_session_names(spark, tables_dir))


def sessions_per_user_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.sessions_per_user_total(_session_names(spark, tables_dir))


def top_users_per_source(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return U.top_users_per_source(_session_names(spark, tables_dir), k)


def user_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_lists(_session_users(spark, tables_dir))


def user_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.user_index(_session_users(spark, tables_dir))


def user_presence(spark: SparkSession, tables_dir: str, left: str = DEFAULT_LEFT, right: str = DEFAULT_RIGHT) -> DataFrame:
    return U.user_presence(_session_users(spark, tables_dir), left, right)


def users_on_both(spark: SparkSession, tables_dir: str, left: str = DEFAULT_LEFT, right: str = DEFAULT_RIGHT) -> DataFrame:
    return U.users_on_both(_session_users(spark, tables_dir), left, right)


def users_on_one(spark: SparkSession, tables_dir: str, left: str = DEFAULT_LEFT, right: str = DEFAULT_RIGHT) -> DataFrame:
    return U.users_on_one(_session_users(spark, tables_dir), left, right)


def users_on_exactly(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    return U.users_on_exactly(_session_users(spark, tables_dir), n)


def users_by_source_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.users_by_source_count(_session_users(spark, tables_dir))


def session_id_reuse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.session_id_reuse(_sessions(spark, tables_dir))


def session_starts_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return U.session_starts_by_hour_of_day(_sessions(spark, tables_dir))


def pseudonymized_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the name-to-index mapping and the pseudonymised session table; return the latter."""
    sessions = _sessions(spark, tables_dir)
    base = new_run_dir(spark, "pseudonymized")
    index = U.user_index(sessions)
    index.write.mode("errorifexists").parquet(f"{base}/user_index")
    mapping = spark.read.parquet(f"{base}/user_index")
    table = U.pseudonymize_sessions(sessions, mapping)
    write_by_source(table, f"{base}/sessions", sort_cols=("file_path", "line_no"))
    schema = (
        "source string, file_path string, line_no bigint, month string, day string, time string, host string, "
        "session_id string, user_ref string"
    )
    return read_landed(spark, f"{base}/sessions", schema).select(
        "source", "file_path", "line_no", "month", "day", "time", "host", "session_id", "user_ref"
    )


def anonymized_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the name-to-index mapping and all log lines without user names, for sharing; return the latter."""
    base = new_run_dir(spark, "anonymized")
    user_index(spark, tables_dir).write.mode("errorifexists").parquet(f"{base}/user_index")
    table = U.anonymize_lines(_lines(spark, tables_dir), spark.read.parquet(f"{base}/user_index"))
    write_by_source(table, f"{base}/lines", sort_cols=("file_path", "line_no"))
    schema = "source string, file_path string, line_no bigint, line string"
    return read_landed(spark, f"{base}/lines", schema).select("source", "file_path", "line_no", "line")


def user_source_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.source_components(_session_users(spark, tables_dir))


def source_pair_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.source_pair_overlap(_session_users(spark, tables_dir))


def _timed_sessions(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Session rows carrying the event time of their line."""
    selected = _lines(spark, tables_dir).filter(is_session_start("line"))
    lines = with_column_once(selected, "event_time", event_time("line", year))
    return P.extract_sessions(lines, carry=("event_time",))


def _timed_errors(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Error rows carrying the event time of their line."""
    selected = _lines(spark, tables_dir).filter(is_error_line("line"))
    lines = with_column_once(selected, "event_time", event_time("line", year))
    return P.extract_errors(lines, carry=("event_time",))


def user_first_last_seen(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """First and last session start per (source, username), from the stamp of each session line."""
    return TL.user_first_last_seen(_timed_sessions(spark, tables_dir, year))


def session_gaps_per_user(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Gaps between consecutive session starts per (source, username)."""
    return TL.session_gaps(_timed_sessions(spark, tables_dir, year))


# ---------------------------------------------------------------- errors


def top_errors(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return E.top_errors(_errors(spark, tables_dir), k)


def error_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_message_counts(_errors(spark, tables_dir))


def top_errors_global(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return E.top_errors_global(_errors(spark, tables_dir), k)


def error_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_templates(_errors(spark, tables_dir))


def error_counts_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.error_counts_by_host(_errors(spark, tables_dir))


def error_message_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.error_message_clusters(_errors(spark, tables_dir))


def error_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return PT.error_rate_anomalies(_lines(spark, tables_dir))


def error_bursts(
    spark: SparkSession, tables_dir: str, max_gap_seconds: int = 300, min_lines: int = 3, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Bursts of error lines (in any case, as error_lines) per source, from their stamps."""
    errors = _lines(spark, tables_dir).filter(is_error_line("line"))
    keyed = errors.select("source", "file_path", "line_no", "line")
    stamped = with_column_once(keyed, "event_time", event_time("line", year))
    return PT.error_bursts(distinct_lines(stamped, "event_time"), max_gap_seconds, min_lines)


def errors_with_last_session(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every error with the user who had last started a session on its source."""
    return TL.errors_with_last_session(_timed_errors(spark, tables_dir, year), _timed_sessions(spark, tables_dir, year))


def weekly_error_changes(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """New, growing, shrinking and gone kinds of errors per source and week."""
    return TL.weekly_error_changes(_timed_errors(spark, tables_dir, year))


# ---------------------------------------------------------------- header fields


def host_mismatch_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.host_mismatch_lines(_lines(spark, tables_dir), _registry(spark, tables_dir))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FL.tag_counts(_lines(spark, tables_dir))


# ---------------------------------------------------------------- time


def line_event_times(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return TL.line_event_times(_lines(spark, tables_dir), year)


def hourly_line_counts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return TL.hourly_line_counts(_lines(spark, tables_dir), year)


def daily_error_counts(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    return TL.daily_error_counts(_lines(spark, tables_dir), year)


def late_lines(spark: SparkSession, tables_dir: str, delay_seconds: float = 600.0) -> DataFrame:
    return TL.late_lines(_lines(spark, tables_dir), delay_seconds)


def receipt_delay_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.receipt_delay_stats(_lines(spark, tables_dir), _registry(spark, tables_dir))


def late_lines_by_file(spark: SparkSession, tables_dir: str, late_after_seconds: float = 600.0) -> DataFrame:
    return TL.late_lines_by_file(_lines(spark, tables_dir), late_after_seconds)


def file_line_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.file_line_summary(_lines(spark, tables_dir))


def out_of_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.out_of_order_lines(_lines(spark, tables_dir))


def login_durations(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Who was logged in where and how long, from login and logout notices."""
    return TL.login_durations(_lines(spark, tables_dir), year)


def logins_after_failures(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Accepted remote logins with the failed attempts before them, to spot break-ins."""
    return I.logins_after_failures(_lines(spark, tables_dir), year)


def error_cascades(spark: SparkSession, tables_dir: str, span_seconds: int = 3600, year: int = DEFAULT_YEAR) -> DataFrame:
    """Which kinds of error come before or after which others, to tell causes from consequences."""
    return I.error_cascades(_timed_errors(spark, tables_dir, year), span_seconds)


def merged_daily_logs(
    spark: SparkSession, tables_dir: str, text_dir: str | None = None, year: int = DEFAULT_YEAR
) -> DataFrame:
    """One log per source and day in time order, also written as text files."""
    return I.merged_daily_logs(_lines(spark, tables_dir), text_dir or new_run_dir(spark, "merged_texts"), year)


def log_search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word index of the whole log, written as a table for :func:`hostlogs.operators.search.find_lines`."""
    return write_and_reload(word_index(_lines(spark, tables_dir)), "search-index")


def source_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.source_activity(_lines(spark, tables_dir), _registry(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_distinct_users_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    est = S.approx_distinct(_session_users(spark, tables_dir), ["source"], "username", name="n_users_est")
    return C.fill_registry(_registry(spark, tables_dir).select("source"), est, ["n_users_est"])


def approx_distinct_messages_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    errors = P.extract_errors(_lines(spark, tables_dir), deduplicate=False)
    est = S.approx_distinct(errors, ["source"], "message", name="n_messages_est")
    return C.fill_registry(_registry(spark, tables_dir).select("source"), est, ["n_messages_est"])


def approx_daily_active_users(spark: SparkSession, tables_dir: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated distinct users starting sessions per UTC day of their stamp."""
    sessions = _timed_sessions(spark, tables_dir, year).filter(F.col("event_time").isNotNull())
    days = sessions.select(TL.utc_date(F.col("event_time")).alias("day"), "username")
    return S.approx_distinct(days, ["day"], "username", name="n_users_est")


def approx_top_errors(spark: SparkSession, tables_dir: str, k: int = 5, epsilon: float = 0.001) -> DataFrame:
    top = S.heavy_hitters(_errors(spark, tables_dir), ["source"], "message", epsilon, k, "n_errors_est")
    return top.select("source", "message", "n_errors_est", "rank")


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_line = distinct_lines(_lines(spark, tables_dir).select(
        "source", "file_path", "line_no", F.char_length("line").cast("bigint").alias("length")
    ), "length")
    q = S.approx_quantiles(per_line, ["source"], "length", [0.5, 0.9, 0.99])
    return q.select(
        "source", F.col("n").alias("n_lines"),
        F.get("quantiles", 0).alias("p50"), F.get("quantiles", 1).alias("p90"), F.get("quantiles", 2).alias("p99"),
    )


def approx_word_counts(spark: SparkSession, tables_dir: str, k: int = 100, epsilon: float = 0.0005) -> DataFrame:
    words = read_word_lines(spark, tables_dir).select(F.explode(W.split_words("line")).alias("word"))
    return S.heavy_hitters(words, [], "word", epsilon, k, "n_est").select("word", "n_est")


# ---------------------------------------------------------------- words


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.word_counts(read_word_lines(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.tokenize(read_word_lines(spark, tables_dir))


def word_counts_top_k(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return W.word_counts_top_k(W.word_counts(read_word_lines(spark, tables_dir)), k)


def log_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.log_word_counts(_lines(spark, tables_dir))


def word_counts_sink(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write '(word,n)' text part files into a new folder and return the lines read back."""
    path = path or new_run_dir(spark, "word_counts")
    write_counts_text(W.word_counts(read_word_lines(spark, tables_dir)), path)
    return spark.read.schema("value string").option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
