"""Connected components: chains, stars, repeats and separate parts."""

from __future__ import annotations

from hostlogs.operators.graph import connected_components, source_components


def test_long_chain_and_separate_pair(spark):
    edges = [(i, i + 1) for i in range(200)] + [(900, 901), (901, 900), (901, 901), (None, 3), (950, 950)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(201)}, 900: 900, 901: 900, 950: 950}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_chain_of_sources_is_one_component(spark):
    rows = [(f"s{i:03}", f"u{i + d}") for i in range(120) for d in (0, 1)] + [("zz", "alone")]
    got = {r.source: tuple(r)[1:] for r in source_components(spark.createDataFrame(rows, "source string, username string")).collect()}
    assert got.pop("zz") == ("zz", 1, 1)
    assert len(got) == 120 and set(got.values()) == {("s000", 120, 121)}


def test_edges_are_never_broadcast(spark):
    edges = spark.range(1000).selectExpr("id AS a", "id + 1000 AS b")
    assert "Broadcast" not in connected_components(edges)._jdf.queryExecution().executedPlan().toString()
