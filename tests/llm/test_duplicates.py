"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import xxhash
from pyspark.sql import functions as F

from hostlogs.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from hostlogs.llm.rows import keep_rows, row_key
from hostlogs.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_duplicates(odd_docs, odd_rows):
    groups = {}
    for doc_id, text in odd_rows:
        groups.setdefault(plain(text), []).append(doc_id)
    expected = []
    for doc_id, text in odd_rows:
        ids = groups[plain(text)]
        keep = min((i for i in ids if i is not None), default=None)
        expected.append((doc_id, keep, len(ids), hashlib.sha256(plain(text).encode()).hexdigest()))
    rows = exact_duplicates(odd_docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == Counter(expected)
    kept = [r for r in rows if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_drop_exact_duplicates_keeps_one_whole_row_per_text(odd_docs, odd_rows):
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(plain(r.text) for r in kept.collect()) == Counter({plain(t) for _, t in odd_rows})


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints):
    """Smallest id reachable over links of at most two bits."""
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for a, x in prints:
            for b, y in prints:
                if (x ^ y).bit_count() <= 2 and group[b] > group[a]:
                    group[b], changed = group[a], True
    return group


def test_fingerprints_and_groups(spark):
    rng = random.Random(3)
    base = [rng.choice(["sun", "Moon", "tide", "É", "rock"]) + str(rng.randrange(99)) for _ in range(300)]
    texts = [None, "", "two words", "ONE", *(" ".join(base[: 300 - i]) for i in range(12)), " ".join(base[::-1])]
    rows = list(enumerate(texts))
    got = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    prints = [(i, slow_fingerprint(t)) for i, t in rows]
    assert {i: r.fingerprint for i, r in got.items()} == {i: f"{x:016x}" for i, x in prints}
    assert {i: r.component_id for i, r in got.items()} == slow_groups(prints)
    assert all(fingerprint((t or "").encode()) == x for (_, t), (_, x) in zip(rows, prints, strict=True))


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(5)
    prints = [0, 1 << 63, (1 << 63) + 1, 3, 7, 15, 31]
    for _ in range(20):
        x = rng.getrandbits(64)
        prints += [x, x ^ (1 << rng.randrange(64)), x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64))]
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    df = spark.createDataFrame(signed, "fp long")
    for distance in (1, 2):
        parent = {x: x for (x,) in signed}

        def top(x):
            while parent[x] != x:
                x = parent[x]
            return x

        for r in near_links(df, distance).collect():
            parent[top(r.fp)] = top(r.hub)
        slow = {x: x for (x,) in signed}
        for _ in prints:
            for a in slow:
                for b in slow:
                    if ((a ^ b) & (2**64 - 1)).bit_count() <= distance:
                        slow[a] = slow[b] = min(slow[a], slow[b])
        assert {(a, b) for a in slow for b in slow if slow[a] == slow[b]} == {(a, b) for a in slow for b in slow if top(a) == top(b)}


def test_drop_near_duplicates_on_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert kept.count() == len({r.component_id if r.component_id is not None else r.fingerprint for r in rows})
    assert near_duplicates(no_docs).collect() == [] == exact_duplicates(no_docs).collect()


def test_ids_that_hold_colons_lose_no_document(spark):
    rows = [("a", "b:c", "x"), ("a:b", "c", "y"), (None, "d", "z"), ("", "d e", "z"), ("none", ":d", "z")]
    docs = spark.createDataFrame(rows, "doc_id string, text string, _key string")
    assert sorted(map(tuple, drop_exact_duplicates(docs).collect()), key=str) == sorted(rows, key=str)
    assert len({r[0] for r in docs.select(row_key(F.col("doc_id"), F.col("text"))).collect()}) == len(rows)
    kept = drop_near_duplicates(docs, max_distance=1)
    assert kept.columns == docs.columns and kept.filter("_key IS NULL").isEmpty()


def test_no_rows_stay_none(no_docs):
    assert drop_exact_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_growing_tables_are_never_broadcast(spark):
    # Tables of known small size, which Spark would send to every task.
    prints = spark.range(1000).select(F.xxhash64("id").alias("fp"))
    for distance in (1, 2):
        assert "Broadcast" not in near_links(prints, distance)._jdf.queryExecution().executedPlan().toString()


def test_rows_to_keep_are_never_broadcast(spark):
    docs = spark.range(1000).select(F.col("id").cast("string").alias("key"))
    assert "Broadcast" not in keep_rows(docs, F.col("key"), docs)._jdf.queryExecution().executedPlan().toString()
