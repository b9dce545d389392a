"""Reading text folders and writing source-partitioned tables."""

from __future__ import annotations

import gzip

import pytest
from log_rows import make_rows

from hostlogs.plans.batch import land_logs, read_landed, word_counts_sink
from hostlogs.sources.deliveries import first_deliveries
from hostlogs.sources.folders import read_lines, read_log_folders


def test_line_endings_and_blank_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\ntwo\r\nthree\rfour\n\nlast")
    got = [r.line for r in read_lines(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(["one", "two", "three", "four", "", "last"])


def test_gzip_hidden_and_marker_files(spark, tmp_path):
    (tmp_path / "plain.txt").write_text("a\n")
    with gzip.open(tmp_path / "packed.gz", "wt") as fh:
        fh.write("b\nc\n")
    (tmp_path / ".DS_Store").write_text("hidden\n")
    (tmp_path / "_SUCCESS").write_text("")
    got = sorted(r.line for r in read_lines(spark, str(tmp_path)).collect())
    assert got == ["a", "b", "c"]


def test_folders_label_rows_by_folder(spark, tmp_path):
    root = tmp_path / "logs"
    (root / "alpha" / "nested").mkdir(parents=True)
    (root / "beta").mkdir()
    (root / "empty").mkdir()
    (root / "a+b c").mkdir()
    # Made-up lines; the host written inside the text differs from the folder label.
    (root / "alpha" / "part-0").write_text("Mar 20 03:20:01 beta app: x\nsecond\n")
    (root / "alpha" / "nested" / "part-1").write_text("deep\n")
    (root / "beta" / "part-0").write_text("Mar 20 03:20:01 alpha app: y\r\n")
    (root / "a+b c" / "x.log").write_text("odd\n")
    got = sorted((r.source, r.line) for r in read_log_folders(spark, str(root)).collect())
    assert got == [
        ("a+b c", "odd"),
        ("alpha", "Mar 20 03:20:01 beta app: x"),
        ("alpha", "deep"),
        ("alpha", "second"),
        ("beta", "Mar 20 03:20:01 alpha app: y"),
    ]


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        read_lines(spark, str(tmp_path / "missing")).count()


def test_landing_is_idempotent(spark, tmp_path):
    rows = [("s", "f", 1, "x"), ("s", "f", 1, "x"), ("t", "g", 1, "y"), ("s", "f", 2, "x")]
    path = str(tmp_path / "logs")
    land_logs(make_rows(spark, rows), path)
    first = sorted(read_landed(spark, path).collect())
    land_logs(make_rows(spark, rows), path)
    second = sorted(read_landed(spark, path).collect())
    assert first == second and len(first) == 3


def test_read_labelled_locations(spark, tmp_path):
    # Two made-up locations given explicitly, one of them as a list of paths.
    (tmp_path / "a").mkdir()
    (tmp_path / "b1").mkdir()
    (tmp_path / "b2").mkdir()
    (tmp_path / "a" / "x").write_text("1\n2\n")
    (tmp_path / "b1" / "y").write_text("3\n")
    (tmp_path / "b2" / "z").write_text("4\n")
    from hostlogs.sources.folders import read_labelled

    df = read_labelled(spark, {"left": str(tmp_path / "a"), "right": [str(tmp_path / "b1"), str(tmp_path / "b2")]})
    assert sorted((r.source, r.line) for r in df.collect()) == [("left", "1"), ("left", "2"), ("right", "3"), ("right", "4")]


def test_publish_twice_gives_the_same_tables(spark, tmp_path):
    from hostlogs.plans.batch import publish_parsed_tables

    tables = tmp_path / "tables"
    tables.mkdir()
    # Made-up deliveries, with one repeated delivery and one unparsable session line.
    rows = [
        ("s", "f", 1, "Mar 20 03:20:01 h systemd: Starting Session 1 of user ann."),
        ("s", "f", 1, "Mar 20 03:20:01 h systemd: Starting Session 1 of user ann."),
        ("s", "f", 2, "Mar 20 03:20:02 h app[3]: ERROR x"),
        ("t", "g", 1, "Mar 20 03:20:03 h systemd: Starting Session 2 of user"),
    ]
    make_rows(spark, rows).coalesce(1).write.parquet(str(tables / "log_lines.parquet"))
    out = str(tmp_path / "published")
    first = sorted(publish_parsed_tables(spark, str(tables), out).collect())
    snapshot = {n: sorted(spark.read.parquet(f"{out}/{n}").collect()) for n in ("logs", "sessions", "errors", "rejects")}
    second = sorted(publish_parsed_tables(spark, str(tables), out).collect())
    assert first == second
    assert [(r.table_name, r.source, r.n_rows) for r in first] == sorted(
        [("logs", "s", 2), ("logs", "t", 1), ("sessions", "s", 1), ("errors", "s", 1), ("rejects", "t", 1)]
    )
    for name, rows_before in snapshot.items():
        assert sorted(spark.read.parquet(f"{out}/{name}").collect()) == rows_before


def test_byte_order_mark_and_nested_folders(spark, tmp_path):
    (tmp_path / "nested").mkdir()
    (tmp_path / "bom.txt").write_bytes("﻿first\nsecond\n".encode("utf-8"))
    (tmp_path / "nested" / "deep.txt").write_text("deep\n")
    flat = sorted(r.line for r in read_lines(spark, str(tmp_path), recursive=False).collect())
    assert flat == ["first", "second"]
    everything = sorted(r.line for r in read_lines(spark, str(tmp_path)).collect())
    assert everything == ["deep", "first", "second"]


def test_empty_folder_gives_no_rows(spark, tmp_path):
    (tmp_path / "logs" / "quiet").mkdir(parents=True)
    (tmp_path / "logs" / "busy").mkdir()
    (tmp_path / "logs" / "busy" / "x").write_text("a\n")
    got = [(r.source, r.line) for r in read_log_folders(spark, str(tmp_path / "logs")).collect()]
    assert got == [("busy", "a")]


def test_publish_again_after_a_correction_and_with_fewer_sources(spark, tmp_path):
    from hostlogs.plans.batch import publish_parsed_tables

    # Made-up deliveries. Source "a b" first has a line without a user, later the corrected one.
    broken = ("a b", "f", 1, "Mar 20 03:20:01 h systemd: Starting Session 1 of user")
    mended = ("a b", "f", 1, "Mar 20 03:20:01 h systemd: Starting Session 1 of user ann.")
    other = ("t", "g", 1, "Mar 20 03:20:02 h app[3]: ERROR x")
    out = str(tmp_path / "published")
    seen = []
    for name, rows in (("first", [broken, other]), ("second", [mended])):
        make_rows(spark, rows).write.parquet(str(tmp_path / name / "log_lines.parquet"))
        counts = publish_parsed_tables(spark, str(tmp_path / name), out).collect()
        seen.append(sorted((r.table_name, r.source, r.n_rows) for r in counts))
    assert seen[0] == [("errors", "t", 1), ("logs", "a b", 1), ("logs", "t", 1), ("rejects", "a b", 1)]
    assert seen[1] == [("logs", "a b", 1), ("sessions", "a b", 1)]
    assert spark.read.parquet(f"{out}/rejects").count() == 0
    assert spark.read.parquet(f"{out}/errors").count() == 1
    assert sorted(p.name for p in (tmp_path / "published").iterdir()) == ["errors", "logs", "rejects", "sessions"]


def test_eight_questions_from_two_folders(spark, tmp_path):
    from hostlogs.plans.report import answer_questions

    # Made-up lines of two hosts; the repeated one is a line of its own.
    start = "Mar 20 03:20:01 h systemd: Starting Session 1 of user {}.\n"
    texts = {"left": start.format("opsbatch") * 2 + start.format("ann"), "right": start.format("ann") + "Mar 20 03:20:02 h app: error x\n"}
    for source, text in texts.items():
        (tmp_path / "logs" / source).mkdir(parents=True)
        (tmp_path / "logs" / source / "syslog").write_text(text)
    registry = spark.createDataFrame([("left",), ("right",)], "source string")
    rows = answer_questions(read_log_folders(spark, str(tmp_path / "logs")), registry, "left", "right").collect()
    assert {tuple(r) for r in rows} == {
        ("q1", "left", None, 3), ("q1", "right", None, 2),
        ("q2", "left", None, 2), ("q2", "right", None, 0),
        ("q3", "left", "opsbatch", None), ("q3", "left", "ann", None), ("q3", "right", "ann", None),
        ("q4", "left", "opsbatch", 2), ("q4", "left", "ann", 1), ("q4", "right", "ann", 1),
        ("q5", "left", None, 0), ("q5", "right", None, 1),
        ("q6", "right", "app: error x", 1),
        ("q7", None, "ann", None),
        ("q8", "left", "opsbatch", None),
    }


def test_folder_report_covers_all_folders(spark, tmp_path):
    from hostlogs.plans.report import folder_report

    # Log text made up for the test.
    start = "Mar 20 03:20:01 h systemd: Starting Session 7 of user {}.\n"
    texts = {"a": start.format("ann") * 2 + "Mar 20 03:20:01 h app: error 1\n", "b": start.format("ann") + start.format("bob"), "c": ""}
    for name, text in texts.items():
        (tmp_path / name).mkdir()
        if text:
            (tmp_path / name / "log.txt").write_text(text)
    got = {tuple(r) for r in folder_report(spark, str(tmp_path), user="bob").collect()}
    assert got == {
        ("q1", "a", None, 3), ("q1", "b", None, 2), ("q1", "c", None, 0),
        ("q2", "a", None, 0), ("q2", "b", None, 1), ("q2", "c", None, 0),
        ("q5", "a", None, 1), ("q5", "b", None, 0), ("q5", "c", None, 0),
        ("q3", "a", "ann", None), ("q3", "b", "ann", None), ("q3", "b", "bob", None),
        ("q4", "a", "ann", 2), ("q4", "b", "ann", 1), ("q4", "b", "bob", 1),
        ("q6", "a", "app: error 1", 1), ("q7", None, "ann", None), ("q8", "b", "bob", None),
    }
    only = folder_report(spark, str(tmp_path), folders=["b"])
    assert {r.source for r in only.filter("question = 'q8'").collect()} == {"b"}


def test_first_deliveries_keep_each_line_once(spark, tmp_path):
    rows = [("f", i, f"line {i}\r") for i in range(20)] + [("f", 3, "line 3\r")] * 5 + [("g", 3, "line 3\r")]
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    lines.repartition(3).write.parquet(str(tmp_path / "lines"))
    wanted = sorted({tuple(r) for r in rows})
    landed = spark.read.parquet(str(tmp_path / "lines"))
    for found in (first_deliveries(landed), first_deliveries(landed, listed_lines=0), first_deliveries(lines)):
        assert sorted(tuple(r) for r in found.collect()) == wanted


def test_counted_words_with_carriage_returns_are_read_back_whole(spark, tmp_path):
    lines = spark.createDataFrame([("f", 1, "one\r two"), ("f", 2, "one\r one three\r")], "file_path string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "word_lines.parquet"))
    found = {r.line for r in word_counts_sink(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert found == {"(one\r,2)", "(two,1)", "(one,1)", "(three\r,1)"}


def test_report_without_names_takes_registered_sources(spark, tmp_path):
    from hostlogs.plans.report import two_source_report

    lines = [("b", "/b", i) for i in range(3)] + [("c", "/c", i) for i in range(2)] + [("a", "/a", 0)] + [("x", "/x", i) for i in range(9)]
    rows = spark.createDataFrame(lines, "source string, file_path string, line_no long")
    rows.selectExpr("*", "CAST(NULL AS TIMESTAMP) AS received_at", "'plain' AS line").write.parquet(str(tmp_path / "log_lines.parquet"))
    spark.createDataFrame([("a",), ("b",), ("c",)], "source string").write.parquet(str(tmp_path / "log_sources.parquet"))
    counts = {r.source: r.value for r in two_source_report(spark, str(tmp_path)).collect() if r.question == "q1"}
    assert counts == {"b": 3, "c": 2}
    with pytest.raises(ValueError, match="not registered"):
        two_source_report(spark, str(tmp_path), "b", "x")


def test_landing_more_lines_takes_more_tasks(spark, tmp_path):
    lines = spark.range(450_000).selectExpr("'s' AS source", "'/f' AS file_path", "id AS line_no", "CAST(NULL AS TIMESTAMP) AS received_at", "'x' AS line")
    land_logs(lines, str(tmp_path / "logs"))
    assert len(list((tmp_path / "logs" / "source=s").glob("*.parquet"))) > 1
