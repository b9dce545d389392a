"""Vector search and licence scan against brute force."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from hostlogs.llm.license_scan import BASE_PHRASES, MORE_PHRASES, NOTICES, scan_licenses
from hostlogs.llm.vector_search import top_k


def test_top_k_equals_brute_force(spark):
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(20)]) for i in range(900)]
    rows += [(i, rows[7][1]) for i in range(900, 960)]  # many equal vectors
    odd = [(1000, None), (1050, [None] + [0.1] * 19), (1100, [float("nan")] * 20), (1101, [float("inf")] * 20), (None, [0.1] * 20)]
    odd += [(1150, []), (1200, [0.5, 0.5]), (1201, [0.1, -0.5])]
    df = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, score string")
    got = top_k(df.repartition(4), F.col("id") % 50 == 0, queries_per_block=7).collect()
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows}
    expected = {(1200, 1, 1201, 128 * 25 - 128 * 128)}
    for query in (i for i in whole if i % 50 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query]
        expected |= {(query, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert top_k(df.filter("false"), F.col("id") % 50 == 0).collect() == []


def test_licenses_equal_a_word_by_word_search(odd_docs, odd_rows, no_docs):
    got = {r.doc_id: r for r in scan_licenses(odd_docs).collect() if r.doc_id is not None}
    for doc_id, text in odd_rows:
        if doc_id is None:
            continue
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (i, label)
            for label, phrase in BASE_PHRASES.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        row = got[doc_id]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == (min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert (row.score > 0) == bool(row.labels) and 0 <= row.score <= 1
    assert scan_licenses(no_docs).collect() == []


def test_further_licenses(spark):
    text = "This work is licensed under the GNU General Public License, version 3"
    (row,) = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.base_labels, row.labels, row.score) == ("", "gpl", 1.0)


def test_notices_need_no_name(spark):
    filler = "The stone bridge was granted a new copy of its software files. "
    texts = {label: f"{filler * 3}Copyright 2020\n\n{text.upper() if label == 'bsd' else text}. {filler}" for label, (text, _) in NOTICES.items()}
    rows = [(label, text) for label, text in texts.items()]
    rows += [
        ("half", filler + " ".join(NOTICES["mit"][0].split()[:20])),
        ("shuffled", " ".join(sorted(NOTICES["isc"][0].split()))),
        ("mention", "I don't like the MIT License at all"),
        ("heading", "BSD 3-Clause License"),
        ("long", filler * 20_000 + NOTICES["mit"][0]),
        ("edited", NOTICES["mit"][0].replace("any person", "all people")),
    ]
    found = {r.doc_id: (r.labels.split(","), r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    for label in NOTICES:
        assert label in found[label][0] and found[label][1] > 0.99, label
    assert found["half"] == found["shuffled"] == ([""], 0.0)
    assert found["mention"] == (["mit"], 0.25) and found["heading"][0] == ["bsd-3-clause"]
    assert found["long"][0] == found["edited"][0] == ["mit"]


def test_all_labels_equal_a_word_by_word_search(odd_docs, odd_rows):
    got = {r.doc_id: r.labels for r in scan_licenses(odd_docs).collect() if r.doc_id is not None}
    for doc_id, text in odd_rows:
        if doc_id is not None:
            words = " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
            wanted = {label for label, phrase in (BASE_PHRASES | MORE_PHRASES).items() if f" {phrase} " in f" {words} "}
            assert got[doc_id] == ",".join(sorted(wanted))


def test_the_base_label_needs_the_statement(spark):
    rows = [(1, "Released under the MIT License, twice: under the mit license."), (2, "See the MIT License")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels, got[1].labels) == (2, 1, 6, "mit", "mit")
    assert (got[2].n_base, got[2].first_word, got[2].last_word, got[2].base_labels, got[2].labels) == (0, None, None, "", "mit")
