"""Jobs over single header fields of a line: the written hostname and the program tag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.functions.evaluation import with_column_once
from hostlogs.functions.stamps import MONTHS
from hostlogs.functions.text import (
    DEFAULT_ERROR_KEYWORD,
    ascii_lower,
    collapse_whitespace,
    is_error_line,
    program_of_tag,
    space_tokens,
)
from hostlogs.sources.tables import distinct_lines

_MONTH_NAMES = [MONTHS[i : i + 3] for i in range(0, len(MONTHS), 3)]


def written_host(line: F.Column) -> F.Column:
    """The hostname token of a syslog line, or null when the line has no syslog header.

    After collapsing whitespace and dropping a leading space, the line needs at
    least five tokens and a month name as its first token; the host is the
    fourth token.
    """
    tokens = F.split(F.ltrim(collapse_whitespace(line)), " ", -1)
    return F.when((F.size(tokens) >= 5) & F.get(tokens, 0).isin(*_MONTH_NAMES), F.get(tokens, 3))


def host_mismatch_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines whose written host is neither the source label nor its registered hostname.

    A host matches, ignoring ASCII case, when it equals the label or the
    hostname, or starts with either followed by a dot. The registry is joined
    after the hosts are reduced to the candidate lines, and it holds one row
    per source.
    """
    keyed = lines.select("source", "file_path", "line_no", "line")
    hosts = with_column_once(keyed, "host", written_host(F.col("line")))
    hosts = hosts.drop("line").filter(F.col("host").isNotNull())
    reg = registry.select("source", ascii_lower(F.col("hostname")).alias("_hostname"))
    h = ascii_lower(F.col("host"))

    def matches(name: F.Column) -> F.Column:
        return name.isNotNull() & ((h == name) | h.startswith(F.concat(name, F.lit("."))))

    joined = hosts.join(reg, "source", "left")
    own_label = F.coalesce(matches(ascii_lower(F.col("source"))), F.lit(False))
    registered = F.coalesce(matches(F.col("_hostname")), F.lit(False))
    kept = joined.filter(~(own_label | registered))
    return distinct_lines(kept.select("source", "file_path", "line_no", "host"), "host")


def tag_counts(lines: DataFrame, keyword: str = DEFAULT_ERROR_KEYWORD) -> DataFrame:
    """Lines and error lines per source and program tag: (source, program, n_lines, n_errors)."""
    tag = F.get(space_tokens(F.col("line")), 4)
    per_line = lines.select(
        "source", "file_path", "line_no",
        program_of_tag(tag).alias("program"),
        is_error_line("line", keyword).alias("_err"),
    )
    return (
        distinct_lines(per_line, "program", "_err")
        .groupBy("source", "program")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_if("_err").alias("n_errors"))
    )
