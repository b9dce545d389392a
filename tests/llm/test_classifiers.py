"""Toxicity and quality: held-out accuracy on small texts and odd rows."""

from __future__ import annotations

import random
import zlib

import numpy as np

from hostlogs.llm import quality, toxicity

PLAIN = ["river", "stone", "walks", "under", "light", "green", "paper", "seven", "quiet", "morning", "bridge", "over"]
# Invented insults: one stem with endings that differ between texts.
ENDINGS = ["", "o", "er", "ish", "tum", "ling", "ab", "ek"]


def make_texts(bad, n=400):
    """(id, text, label) where ``bad`` turns a plain text into one of the rarer class."""
    rng = random.Random(4)
    rows = []
    for i in range(n):
        words = [rng.choice(PLAIN) + rng.choice(["", "s", "a"]) for _ in range(rng.randrange(5, 200))]
        label = int(rng.random() < 0.3)
        rows.append((i, " ".join(bad(words, rng) if label else words), label))
    return rows


def insult(words, rng):
    for _ in range(1 + len(words) // 60):
        words.insert(rng.randrange(len(words) + 1), "grombl" + rng.choice(ENDINGS))
    return words


def check(rows, result, label_of, least):
    by_id = {r.doc_id: r for r in result}
    for i, _, _ in rows:
        assert by_id[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0)
        assert 0 <= by_id[i].score <= 1
    tested = [(by_id[i].predicted, label_of(y)) for i, _, y in rows if by_id[i].held_out]
    assert np.mean([a == b for a, b in tested]) >= least


def test_toxicity_on_unseen_texts_and_forms(spark, odd_docs):
    rows = make_texts(insult)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    check(rows, toxicity.score_toxicity(docs, labels).collect(), lambda y: y, 0.95)
    model = toxicity.train([(t.encode(), y) for _, t, y in rows])
    seen, unseen, clean = model.score([b"over the gromblish bridge", b"over the GROMBLxi bridge", b"over the green bridge"])
    assert seen > 0.5 and unseen > 0.5 > clean
    assert toxicity.score_toxicity(odd_docs, labels).count() == odd_docs.count()


def test_quality_on_unseen_texts(spark, odd_docs, no_docs):
    rows = make_texts(lambda words, rng: [w.upper() + "!!" for w in words])
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1 - y) for i, _, y in rows], "doc_id long, quality int")
    check(rows, quality.score_quality(docs, labels).collect(), lambda y: 1 - y, 0.98)
    kept = quality.drop_low_quality(docs, labels)
    good = {i for i, _, y in rows if not y}
    assert kept.columns == docs.columns and len(good ^ {r.doc_id for r in kept.collect()}) <= 4
    assert quality.drop_low_quality(odd_docs, labels).columns == odd_docs.columns
    # Without usable labels every text passes.
    assert quality.drop_low_quality(odd_docs, labels.filter("false")).count() == odd_docs.count()
    assert quality.score_quality(no_docs, labels).collect() == []


def test_pair_terms_equal_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    x, vectors, weights = rng.normal(size=(3, 6)), rng.normal(size=(6, 2)), rng.normal(size=6)
    machine = quality.FactorisationMachine(np.zeros(6), np.ones(6), 0.5, weights, vectors)
    slow = [
        0.5 + row @ weights + sum(row[i] * row[j] * (vectors[i] @ vectors[j]) for i in range(6) for j in range(i))
        for row in x
    ]
    assert np.allclose(machine.margin(x), slow)
