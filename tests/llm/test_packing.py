"""Packing: no overfull or conflicting sequence, nothing lost, and the tightest fit each time."""

from __future__ import annotations

import random
from collections import defaultdict
from pathlib import Path

from hostlogs.llm.packing import best_fit, pack_documents


def slow_best_fit(sizes, conflicts, capacity):
    bins, chosen = [], []
    for size, bits in zip(sizes, conflicts, strict=True):
        fits = [(room, n) for n, (room, taken) in enumerate(bins) if room >= size and not taken & bits]
        n = min(fits)[1] if fits else len(bins)
        if not fits:
            bins.append((capacity, 0))
        bins[n] = (bins[n][0] - size, bins[n][1] | bits)
        chosen.append(n)
    return chosen


def test_best_fit_equals_brute_force():
    rng = random.Random(6)
    for _ in range(30):
        sizes = sorted((rng.randrange(1, 101) for _ in range(200)), reverse=True)
        conflicts = [1 << rng.randrange(6) if rng.random() < 0.7 else 0 for _ in sizes]
        assert best_fit(sizes, conflicts, 100) == slow_best_fit(sizes, conflicts, 100)


def test_pack_documents(spark, no_docs, tokenizer_dir):
    vocabulary = Path(tokenizer_dir, "word_bpe_49k.json").read_text()
    rng = random.Random(8)
    rows = [(i, "word " * rng.randrange(0, 90), rng.choice(["a", "a", "b", "c", None]), 1) for i in range(300)]
    rows += [(300, "word " * 1000, "a", 1), (301, None, "b", 1), (302, "same text", None, 1), (303, "same text", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, part int")
    packed = pack_documents(docs, vocabulary, capacity=64, group_size=100).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append(r)
        pieces[r.doc_id].append(r)
    texts = {i: (text or "", source) for i, text, source, _ in rows}
    for doc_id, (text, _) in texts.items():
        parts = sorted(pieces[doc_id], key=lambda r: r.piece)
        assert [r.first_token for r in parts] == [64 * n for n in range(len(parts))]
        assert sum(r.n_tokens for r in parts) == len(text.split()) + 1
    for rs in sequences.values():
        rs.sort(key=lambda r: r.position)
        assert [r.position for r in rs] == [sum(x.n_tokens for x in rs[:n]) for n in range(len(rs))]
        assert sum(r.n_tokens for r in rs) <= 64
        sources = [s for r in rs if (s := texts[r.doc_id][1]) is not None]
        assert len(set(sources)) == len(sources)
        assert len({texts[r.doc_id][0].strip() for r in rs}) == len(rs)
    assert pack_documents(no_docs.selectExpr("*", "'a' AS source"), vocabulary).collect() == []
