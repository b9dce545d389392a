"""Remote logins, error cascades, merged logs and word searches on small made-up logs."""

from __future__ import annotations

import pytest
from log_rows import make_rows
from hostlogs.operators.parse import extract_errors
from hostlogs.operators.search import find_lines, word_index


def test_search_reads_the_index_alone(spark, data_dir):
    from hostlogs.plans import batch

    terms = ["Starting", "Session", "opsbatch"]
    found = find_lines(batch.log_search_index(spark, f"{data_dir}/sf0.001"), terms)
    expected = batch.lines_containing_all(spark, f"{data_dir}/sf0.001", terms).select("source", "file_path", "line_no")
    assert sorted(found.collect()) == sorted(expected.collect()) != []
    one = word_index(make_rows(spark, [("s", "/f", 1, "a\tb  a"), ("s", "/f", 2, "   ")]))
    assert {(r.word, *r.line_nos) for r in one.collect()} == {("a\tb", 1), ("a", 1)}
    with pytest.raises(ValueError):
        find_lines(one, ["a b"])


def test_long_and_short_files_have_the_same_index(spark):
    rows = [("s", f"/{n}", i, f"line  {i % 3} of\t{n} line") for n in (2, 9) for i in range(n)]
    expected = {}
    for source, path, number, line in rows:
        for word in set(line.split(" ")) - {""}:
            expected.setdefault((source, path, word), []).append(number)
    for long_file in (1, 5, 100):
        got = word_index(make_rows(spark, rows + rows[:3]), long_file).collect()
        assert len(got) == len(expected) and {tuple(r)[:3]: r.line_nos for r in got} == expected
