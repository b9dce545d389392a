"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest

from hostlogs.plans import batch
from hostlogs.plans.report import two_source_report


@pytest.fixture(scope="module")
def tables(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan: str) -> int:
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition)", plan))


def test_no_python_in_counting_jobs(spark, tables):
    for job in (batch.sessions_per_user, batch.top_errors, batch.line_counts, batch.word_counts, batch.users_on_one):
        plan = _plan(job(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_sessions_per_user_shuffles_twice(spark, tables):
    # One shuffle removes repeated deliveries of the selected lines, one counts.
    assert _exchanges(_plan(batch.sessions_per_user(spark, tables))) == 2


def test_questions_about_user_sets_shuffle_once(spark, tables):
    for job in (batch.users_on_one, batch.unique_users):
        assert _exchanges(_plan(job(spark, tables))) == 1


def test_top_errors_limits_before_the_shuffle(spark, tables):
    plan = _plan(batch.top_errors(spark, tables))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_line_counts_never_shuffles_text(spark, tables):
    plan = _plan(batch.line_counts(spark, tables))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line and "log_lines" in line]
    assert scan and all("line#" not in s.split("[", 1)[1].split("]", 1)[0] for s in scan)


def test_source_filter_reaches_the_scan(spark, tables):
    plan = _plan(two_source_report(spark, tables))
    assert "PushedFilters: [In(source" in plan or "PushedFilters: [IsNotNull(source), In(source" in plan


def test_selection_reaches_the_scan(spark, tables):
    plan = _plan(batch.sessions_per_user(spark, tables))
    assert "StringContains(line,Starting Session)" in plan


def _exchanged(plan: str) -> set[str]:
    """Names of the columns that go through a hash exchange."""
    found: set[str] = set()
    lines = plan.split("\n")
    for above, below in zip(lines, lines[1:]):
        if "Exchange hashpartitioning" in above:
            found |= set(re.findall(r"(\w+)#\d+", below))
    return found


def test_parse_outcomes_and_words_never_shuffle_text(spark, tables):
    for job in (batch.parse_quality_report, batch.log_word_counts, batch.distinct_messages_per_source):
        exchanged = _exchanged(_plan(job(spark, tables)))
        assert exchanged and "line" not in exchanged, job.__name__


def test_distinct_counts_keep_copies(spark, tables):
    assert "line_no" not in _plan(batch.distinct_messages_per_source(spark, tables))
    assert "line_no" not in _plan(batch.approx_distinct_messages_per_source(spark, tables))
