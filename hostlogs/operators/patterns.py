"""Learned structure in error traffic: message templates and unusual error hours.

Neither job has a single right answer; both are defined by the parameters
documented on each function.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.stamps import DEFAULT_YEAR, event_time
from hostlogs.functions.text import DEFAULT_ERROR_KEYWORD, is_error_line, program_of_tag
from hostlogs.operators.errors import message_counts
from hostlogs.operators.ranking import rank_within
from hostlogs.operators.timeline import utc_hour
from hostlogs.sources.tables import distinct_lines

WILDCARD = "<*>"


def error_message_clusters(errors: DataFrame, max_values: int = 8, min_share: float = 0.5) -> DataFrame:
    """Group error messages into templates whose variable tokens are learned from the data.

    Messages are split on spaces and grouped by (program name, token count),
    the program being the first token without its process id.
    Inside a group, a token position is variable when it holds more than
    ``max_values`` distinct values (digit runs masked, so process ids and
    counters do not count as different values), or when no single value covers at least
    ``min_share`` of the group's rows. Variable tokens become ``<*>``, and in
    the other tokens every run of digits does (``sshd[811]:`` gives
    ``sshd[<*>]:``). The result has one row per
    (source, template) with n_errors, n_messages and the smallest example.

    Work is done on distinct messages with their counts; the per-position
    statistics are aggregates over exploded tokens, and the learned positions
    join back as one small row per group.
    """
    counts = message_counts(errors)
    msgs = counts.groupBy("message").agg(F.sum("n_errors").alias("_n"))
    tokens = F.split(F.col("message"), " ", -1)
    keyed = msgs.select("message", "_n", tokens.alias("_tok")).select(
        "message", "_n", "_tok",
        F.coalesce(program_of_tag(F.get(F.col("_tok"), 0)), F.get(F.col("_tok"), 0)).alias("_prog"),
        F.size("_tok").alias("_len"),
    )
    exploded = keyed.select("_prog", "_len", "_n", F.posexplode("_tok").alias("_pos", "_raw")).select(
        "_prog", "_len", "_n", "_pos", F.regexp_replace("_raw", "[0-9]+", WILDCARD).alias("_val")
    )
    per_value = exploded.groupBy("_prog", "_len", "_pos", "_val").agg(F.sum("_n").alias("_vn"))
    per_pos = per_value.groupBy("_prog", "_len", "_pos").agg(
        F.count(F.lit(1)).alias("_distinct"), F.max("_vn").alias("_top"), F.sum("_vn").alias("_rows")
    )
    variable = per_pos.filter(
        (F.col("_distinct") > max_values) | (F.col("_top") < F.col("_rows") * F.lit(min_share))
    ).groupBy("_prog", "_len").agg(F.collect_set("_pos").alias("_var"))
    with_var = keyed.join(variable, ["_prog", "_len"], "left")
    template = F.array_join(
        F.transform(
            "_tok",
            lambda t, i: F.when(F.coalesce(F.array_contains(F.col("_var"), i), F.lit(False)), F.lit(WILDCARD)).otherwise(
                F.regexp_replace(t, "[0-9]+", WILDCARD)
            ),
        ),
        " ",
    )
    templated = with_var.select("message", template.alias("template"))
    return (
        counts.join(templated, "message")
        .groupBy("source", "template")
        .agg(
            F.sum("n_errors").alias("n_errors"),
            F.count(F.lit(1)).alias("n_messages"),
            F.min("message").alias("example"),
        )
    )


def hourly_error_series(lines: DataFrame, year: int = DEFAULT_YEAR, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Error lines per source and UTC event hour, with a zero for every quiet hour.

    The hour grid runs from each source's first to last stamped hour; it is
    generated per source from two timestamps, so it grows with the time span,
    not with the data.
    """
    base = lines.select("source", "file_path", "line_no", "line", is_error_line("line", keyword).alias("_err"))
    per_line = with_column_once(base, "hour", utc_hour(event_time("line", year))).drop("line").filter(
        F.col("hour").isNotNull()
    )
    hourly = distinct_lines(per_line, "hour", "_err").groupBy("source", "hour").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors")
    )
    span = hourly.groupBy("source").agg(F.min("hour").alias("_from"), F.max("hour").alias("_to"))
    grid = span.select("source", F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(hourly, ["source", "hour"], "left").fillna(0, subset=["n_lines", "n_errors"])


def error_rate_anomalies(
    lines: DataFrame,
    year: int = DEFAULT_YEAR,
    threshold: float = 3.5,
    min_errors: int = 3,
    keyword: str = DEFAULT_ERROR_KEYWORD,
) -> DataFrame:
    """Hours whose error count departs strongly from the source's usual hourly level.

    The usual level is the median hourly error count of the source and the
    spread its median absolute deviation (scaled by 1.4826 to match a standard
    deviation, floored at 1 so quiet sources do not flag single errors). An hour
    is flagged when |n - median| / spread exceeds ``threshold`` and it has at
    least ``min_errors`` errors, or when it has none although the median is at
    least ``min_errors``. Returns (source, hour, n_lines, n_errors,
    expected_errors, spread, score) for flagged hours only.
    """
    series = hourly_error_series(lines, year, keyword)
    med = series.groupBy("source").agg(F.percentile_approx("n_errors", 0.5, 10000).alias("expected_errors"))
    dev = series.join(med, "source").withColumn("_dev", F.abs(F.col("n_errors") - F.col("expected_errors")))
    mad = dev.groupBy("source").agg(F.percentile_approx("_dev", 0.5, 10000).alias("_mad"))
    scored = dev.join(mad, "source").select(
        "source", "hour", "n_lines", "n_errors",
        F.col("expected_errors").cast("double").alias("expected_errors"),
        F.greatest(F.col("_mad") * F.lit(1.4826), F.lit(1.0)).alias("spread"),
    )
    scored = scored.withColumn("score", (F.col("n_errors") - F.col("expected_errors")) / F.col("spread"))
    flagged = ((F.col("score") > threshold) & (F.col("n_errors") >= min_errors)) | (
        (F.col("score") < -threshold) & (F.col("expected_errors") >= min_errors)
    )
    return scored.filter(flagged)


def error_bursts(error_times: DataFrame, max_gap_seconds: int = 300, min_lines: int = 3) -> DataFrame:
    """Runs of error lines on one source whose consecutive stamps are at most ``max_gap_seconds`` apart.

    Takes (source, file_path, line_no, event_time) rows of error lines; rows
    without an event time are left out. Lines are ordered per source by
    (event_time, file_path, line_no) and numbered with a range-partitioned
    sort; a line starts a burst when the previous line is missing or too far
    back. Bursts are contiguous in that order, so the burst opened by the k-th
    start ends right before the (k+1)-th start, or at the source's last line.
    Every step is a sort, an aggregate or an equi-join on (source, position),
    so the busiest source is spread over many tasks.

    Returns (source, burst_start, burst_end, n_lines) for bursts of at least
    ``min_lines`` lines.
    """
    order = [F.asc("event_time"), F.asc("file_path"), F.asc("line_no")]
    timed = error_times.filter(F.col("event_time").isNotNull()).select("source", "file_path", "line_no", "event_time")
    ranked = rank_within(timed, ["source"], order, "_pos").select("source", "_pos", "event_time")
    before = ranked.select("source", (F.col("_pos") + 1).alias("_pos"), F.col("event_time").alias("_prev"))
    gap = F.unix_seconds("event_time") - F.unix_seconds("_prev")
    starts = (
        ranked.join(before, ["source", "_pos"], "left")
        .filter(F.col("_prev").isNull() | (gap > max_gap_seconds))
        .select("source", F.col("_pos").alias("_start"), F.col("event_time").alias("burst_start"))
    )
    numbered = rank_within(starts, ["source"], [F.asc("_start")], "_k")
    following = numbered.select("source", (F.col("_k") - 1).alias("_k"), (F.col("_start") - 1).alias("_end"))
    last = ranked.groupBy("source").agg(F.max("_pos").alias("_last"))
    spans = (
        numbered.join(following, ["source", "_k"], "left")
        .join(last, "source")
        .select("source", "_start", "burst_start", F.coalesce("_end", "_last").alias("_end"))
        .filter(F.col("_end") - F.col("_start") + 1 >= min_lines)
    )
    ends = ranked.select("source", F.col("_pos").alias("_end"), F.col("event_time").alias("burst_end"))
    return spans.join(ends, ["source", "_end"]).select(
        "source", "burst_start", "burst_end", (F.col("_end") - F.col("_start") + 1).alias("n_lines")
    )
