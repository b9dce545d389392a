"""Per-source line counts: lines, errors, keyword hits and user substring hits.

Counts are taken over distinct lines. Each job computes its per-line flags
before deduplicating, so the shuffle carries the line key and a few booleans,
never the text. Sources come from the registry, so a registered source without
lines still gets a row with zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.functions.text import (
    DEFAULT_ERROR_KEYWORD,
    contains_all,
    contains_any_case,
    is_error_line,
)
from hostlogs.operators.parse import extract_sessions, line_parse_status
from hostlogs.sources.tables import distinct_lines

DEFAULT_USER = "opsbatch"
DEFAULT_USERS = ("opsbatch", "an", "Zed")
DEFAULT_KEYWORDS = ("error", "fail", "warn", "denied")
USER_SESSION_TERMS = ("Starting", "Session")


def fill_registry(registry: DataFrame, counts: DataFrame, count_columns: Sequence[str], keys=("source",)) -> DataFrame:
    """Left-join per-source counts onto the registry, turning missing counts into 0."""
    out = registry.join(counts, list(keys), "left")
    return out.fillna(0, subset=list(count_columns))


def line_counts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines per registered source: (source, n_lines)."""
    counts = distinct_lines(lines).groupBy("source").agg(F.count(F.lit(1)).alias("n_lines"))
    return fill_registry(registry.select("source"), counts, ["n_lines"])


def error_counts(lines: DataFrame, registry: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Lines mentioning the keyword in any case, per registered source: (source, n_errors)."""
    hits = distinct_lines(lines.filter(is_error_line("line", keyword)))
    counts = hits.groupBy("source").agg(F.count(F.lit(1)).alias("n_errors"))
    return fill_registry(registry.select("source"), counts, ["n_errors"])


def user_session_counts(lines: DataFrame, registry: DataFrame, user: str = DEFAULT_USER) -> DataFrame:
    """Raw lines holding 'Starting', 'Session' and the user name anywhere, per source.

    Plain substring tests without parsing, so 'an' also counts lines of
    'joanna' and unparsable lines count too: (source, n_sessions).
    """
    hits = distinct_lines(lines.filter(contains_all("line", (*USER_SESSION_TERMS, user))))
    counts = hits.groupBy("source").agg(F.count(F.lit(1)).alias("n_sessions"))
    return fill_registry(registry.select("source"), counts, ["n_sessions"])


def _names_grid(registry: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Every registered source paired with every value of a short parameter list."""
    return registry.select("source", F.explode(F.array(*[F.lit(v) for v in values])).alias(column))


def user_session_counts_many(
    lines: DataFrame, registry: DataFrame, users: Sequence[str] = DEFAULT_USERS
) -> DataFrame:
    """The substring session count for several users in one pass: (source, username, n_sessions)."""
    users = list(dict.fromkeys(users))
    base = lines.filter(contains_all("line", USER_SESSION_TERMS))
    matched = F.filter(
        F.array(*[F.lit(u) for u in users]), lambda u: F.col("line").contains(u)
    )
    per_line = base.select("source", "file_path", "line_no", F.explode(matched).alias("username"))
    counts = (
        per_line.distinct()
        .groupBy("source", "username")
        .agg(F.count(F.lit(1)).alias("n_sessions"))
    )
    return fill_registry(_names_grid(registry, "username", users), counts, ["n_sessions"], ("source", "username"))


def keyword_line_counts(
    lines: DataFrame, registry: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Lines containing each keyword in any case, per source, in one pass: (source, keyword, n_lines)."""
    keywords = list(dict.fromkeys(keywords))
    flags = [contains_any_case("line", k).alias(f"_k{i}") for i, k in enumerate(keywords)]
    names = [f"_k{i}" for i in range(len(keywords))]
    per_line = distinct_lines(lines.select("source", "file_path", "line_no", *flags), *names)
    counts = per_line.groupBy("source").agg(
        *[F.count_if(F.col(f"_k{i}")).alias(f"_k{i}") for i in range(len(keywords))]
    )
    stacked = counts.select(
        "source",
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("keyword"), F.col(f"_k{i}").alias("n_lines")) for i, k in enumerate(keywords)]
            )
        ).alias("kv"),
    ).select("source", "kv.keyword", "kv.n_lines")
    return fill_registry(_names_grid(registry, "keyword", keywords), stacked, ["n_lines"], ("source", "keyword"))


def line_and_error_counts(lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Per source with lines: (source, n_lines, n_errors), from one scan and one shuffle."""
    flagged = lines.select("source", "file_path", "line_no", is_error_line("line", keyword).alias("_err"))
    return (
        distinct_lines(flagged, "_err")
        .groupBy("source")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors"))
    )


def error_share_by_source(lines: DataFrame, registry: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Lines, error lines and their ratio for every registered source."""
    counts = line_and_error_counts(lines, keyword)
    out = fill_registry(registry.select("source", "site"), counts, ["n_lines", "n_errors"])
    share = F.when(F.col("n_lines") > 0, F.col("n_errors").cast("double") / F.col("n_lines"))
    return out.select("source", "site", "n_lines", "n_errors", share.alias("error_share"))


def parse_quality_report(lines: DataFrame, registry: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Selected, parsed and rejected line counts of both parsers, per registered source.

    Selected lines are parsed where they are read. One shuffle of line keys and
    outcomes removes copies, and every count comes out of one aggregate.
    """
    status = line_parse_status(lines, keyword, deduplicate=False, all_lines=True).drop("line")
    status = distinct_lines(status, *status.columns)
    per_source = status.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("session_selected").alias("n_session_selected"),
        F.count_if(F.col("session_selected") & F.col("session_reason").isNull()).alias("n_sessions"),
        F.count_if(F.col("session_reason") == "session_no_match").alias("n_session_no_match"),
        F.count_if(F.col("session_reason") == "session_empty_user").alias("n_session_empty_user"),
        F.count_if("error_selected").alias("n_error_selected"),
        F.count_if(F.col("error_selected") & F.col("error_reason").isNull()).alias("n_errors"),
        F.count_if(F.col("error_reason") == "error_no_match").alias("n_error_no_match"),
    )
    cols = [
        "n_lines", "n_session_selected", "n_sessions", "n_session_no_match", "n_session_empty_user",
        "n_error_selected", "n_errors", "n_error_no_match",
    ]
    out = fill_registry(registry.select("source"), per_source, cols)
    return out.select("source", *cols)


def line_counts_by_site(lines: DataFrame, registry: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Line, error and session counts rolled up from sources to sites."""
    per_source = line_and_error_counts(lines, keyword)
    sessions = extract_sessions(lines).groupBy("source").agg(F.count(F.lit(1)).alias("n_sessions"))
    joined = fill_registry(
        registry.select("source", "site"),
        per_source.join(sessions, "source", "full"),
        ["n_lines", "n_errors", "n_sessions"],
    )
    return joined.groupBy("site").agg(
        F.count(F.lit(1)).alias("n_sources"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_errors").alias("n_errors"),
        F.sum("n_sessions").alias("n_sessions"),
    )


def empty_sources(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry problems: sources without lines and line sources not registered."""
    seen = lines.select("source").distinct()
    reg = registry.select("source")
    missing = reg.join(seen, "source", "left_anti").withColumn("problem", F.lit("no_lines"))
    unknown = seen.join(reg, "source", "left_anti").withColumn("problem", F.lit("unregistered"))
    return missing.unionByName(unknown)
