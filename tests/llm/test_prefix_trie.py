from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from hostlogs.llm.prefix_trie import conversation_trie
from hostlogs.llm.rows import join_groups

SCHEMA = "conv_id long, turn int, role string, text string, path string, head int"


def brute_force(conversations):
    """The nodes of {id: [(role, text), ...]}, by listing every beginning."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        turns = tuple(turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    leaves, saved, nodes = {}, {}, []
    for start in sorted(members, key=len, reverse=True):
        inside = members[start]
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        own = (len(inside) - 1) * len(start[-1][1]) if start else 0
        saved[start] = own + sum(saved[c] for c in children[start])
        ends = sorted(c for c in inside if len(conversations[c]) == len(start))
        digest = hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()
        parent = min(members[start[:-1]]) if start else None
        nodes.append((min(inside), len(start), parent, len(inside), len(children[start]), leaves[start], saved[start], digest))
    return sorted(nodes)


def rows_of(conversations):
    return [(conv, i, role, text, "x", 1) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def alike():
    """Conversations made up for the test: many copies, common beginnings, one inside another, a long one and an empty one."""
    rng = random.Random(5)
    opening = [("system", "Be brief."), ("user", "Häufig 🙂")]
    made = {i: [("user", "same"), ("assistant", "answer")] for i in range(100, 160)}
    made |= {i: opening + [(rng.choice("ab"), rng.choice("xyz") * rng.randrange(1, 3)) for _ in range(rng.randrange(6))] for i in range(80)}
    made |= {500: [("user", "again")] * 300, 501: [("user", "again")] * 299 + [("user", "!")], 502: [], 503: [("", "")], 504: opening[:1]}
    return made


@pytest.mark.parametrize("container_bytes", [1, 400, 1 << 20])
def test_figures_do_not_depend_on_the_size_of_containers(spark, alike, container_bytes):
    turns = spark.createDataFrame(rows_of(alike), SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in alike], "conv_id long")
    found = conversation_trie(turns, ids, container_bytes=container_bytes).collect()
    assert sorted(tuple(r) for r in found) == brute_force(alike)


def test_missing_values(spark):
    rows = [(1, None, None, None, "x", 1), (1, 0, "user", "b", "x", 1), (2, 3, "", "", "x", 1), (None, 0, "user", "b", "x", 1)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in found) == brute_force({1: [("", ""), ("user", "b")], 2: [("", "")]})


def test_no_conversations(spark):
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_frequent_keys_are_joined_apart(spark):
    rows = spark.createDataFrame([("hot", i) for i in range(90)] + [(f"k{i}", i) for i in range(10)] + [("none", 0)], "key string, n int")
    groups = rows.filter("key != 'none'").groupBy("key").count()
    inner = join_groups(rows, groups, "key", "count", spread=10)
    assert sorted((r.key, r["count"]) for r in inner.collect()) == sorted([("hot", 90)] * 90 + [(f"k{i}", 1) for i in range(10)])
    outer = join_groups(rows, groups, "key", "count", how="left", spread=10)
    assert outer.count() == 101 and outer.filter("count IS NULL").count() == 1
