from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from hostlogs.llm.context_mixing import GROUP_BYTES, BitCode, ContextMixer, count_bits, empty_counts, predictions
from hostlogs.llm.text_likelihood import fit_words, score_likelihood

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokens(text):
    return [w.translate(str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})) for w in WORD.findall(text or "")] + [None]


def test_plain_scores_match_a_count_by_hand(spark, odd_rows, odd_docs, monkeypatch):
    monkeypatch.setattr("hostlogs.llm.text_likelihood.FREQUENT", 12)
    more = [(100 + i, f"Word{i % 7} and word{i}") for i in range(40)]
    docs = odd_docs.select("doc_id", "text", "id").unionByName(
        spark.createDataFrame(more, "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS id")
    )
    rows = [*odd_rows, *more]
    apart = [i is None or zlib.crc32(str(i).encode()) % 5 == 1 for i, _ in rows]
    counts = Counter(w for (_, text), out in zip(rows, apart, strict=True) if not out for w in tokens(text))
    total, distinct = counts.total(), len(counts)
    wanted = []
    for (i, text), out in zip(rows, apart, strict=True):
        words = tokens(text)
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        wanted.append((str(i), out, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)))
    found = score_likelihood(docs).collect()
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in found) == sorted(wanted)
    assert all(-math.inf < r.score < 0 for r in found)


def test_only_very_rare_words_are_joined_to_texts(spark):
    counts = [(b"often", 2_999_997, 2_999_997), (b"seldom", 4, 3), (b"once", 1, 1)]
    words = fit_words(spark.createDataFrame(counts, "word binary, n long, n_train long"))
    assert words.frequent == {b"often": 2_999_997, b"seldom": 3}


def test_no_documents(no_docs):
    assert score_likelihood(no_docs).count() == 0


@pytest.fixture(scope="module")
def mixer():
    rng = np.random.default_rng(3)
    words = ["stone", "river", "lamp", "quiet", "under", "window", "Straße"]
    texts = [" ".join(rng.choice(words, 60)).encode() for _ in range(80)]
    code = BitCode(np.bincount(np.frombuffer(b"".join(texts), np.uint8), minlength=256))
    counts = empty_counts()
    count_bits(code, texts[:60], counts)
    return ContextMixer(code, [predictions(c) for c in counts]), texts[60:]


def test_unseen_texts_of_the_same_kind_are_likelier_than_others(mixer):
    model, texts = mixer
    bits = -model.score(texts) / math.log10(2) / [len(t) for t in texts]
    shuffled = [bytes(np.random.default_rng(i).permutation(np.frombuffer(t, np.uint8))) for i, t in enumerate(texts)]
    other = -model.score(shuffled) / math.log10(2) / [len(t) for t in texts]
    assert bits.max() < 1.5 and other.min() > 3


def test_scores_do_not_depend_on_other_texts(mixer):
    model, texts = mixer
    texts = [*texts, b"", b"x", b"stone river " * (GROUP_BYTES // 10)]
    together = model.score(texts)
    assert np.allclose(together, [model.score([t])[0] for t in texts], rtol=1e-4)
    assert np.allclose(together[::-1], model.score(texts[::-1]), rtol=1e-4)


def test_probabilities_of_all_short_texts_do_not_exceed_one(mixer):
    model, _ = mixer
    short = [b"", *(bytes([a]) for a in range(255))]
    assert 0 < (10 ** model.score(short)).sum() <= 1.001


def test_every_byte_has_a_code_of_its_own():
    code = BitCode(np.arange(256) ** 3)
    paths = {tuple(code.steps[s : s + n]) for s, n in zip(code.starts, code.lengths, strict=True)}
    assert len(paths) == 256 and np.isclose((0.5 ** code.lengths).sum(), 1)
