"""Toxic texts, by averaged subword embeddings and a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelt or
inflected insult is close to the forms seen in training. A passage of a few
words is the mean of its words, and a softmax over the two classes scores it.
A text is as toxic as its worst passage: one insult in a long text counts.
Vectors and softmax are trained together on texts that are labelled as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame

from hostlogs.llm.training import apply_model, training_texts

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4, 5, 6)
VECTOR_SIZE = 8
#: Words in a passage; the next passage starts half-way through.
PASSAGE = 8
NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def subwords(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(word number, bucket) of every character n-gram of the words, boundaries included, and of each whole word."""
    text = np.frombuffer(b"".join(b"<" + w + b">" for w in words), np.uint8).astype(np.uint64)
    lengths = np.array([len(w) + 2 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), lengths)
    owners, grams, rolling = [], [], np.zeros(len(text), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        rolling = rolling[: len(text) - size + 1] * np.uint64(1_000_003) + text[size - 1 :]
        if size in GRAM_SIZES:
            inside = owner[: len(rolling)] == owner[size - 1 :]
            owners.append(owner[: len(rolling)][inside])
            grams.append(rolling[inside] + np.uint64(size))
    mixed = np.concatenate(grams) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate(owners), (mixed >> np.uint64(64 - 17)).astype(np.int64)


def text_words(text: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text, without the ASCII signs and digits around them."""
    return text.decode(errors="replace").lower().encode().split()


def passages(scores: np.ndarray) -> np.ndarray:
    """Mean score of each passage of a text, given the scores of its words."""
    if len(scores) <= PASSAGE:
        return np.array([scores.sum() / PASSAGE])
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    starts = np.append(np.arange(0, len(scores) - PASSAGE, PASSAGE // 2), len(scores) - PASSAGE)
    return (sums[starts + PASSAGE] - sums[starts]) / PASSAGE


@dataclass
class ToxicityModel:
    """Scores of n-gram buckets (embedding times softmax weights, class 1 less class 0) and the bias."""

    gram_scores: np.ndarray
    bias: float
    max_remembered: int = 500_000
    remembered: dict[bytes, float] = field(default_factory=dict)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        owner, gram = subwords([w.strip(NOT_LETTERS) for w in words])
        counts = np.maximum(np.bincount(owner, minlength=len(words)), 1)
        return np.bincount(owner, self.gram_scores[gram], len(words)) / counts

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of class 1 for each whole text."""
        cut = [text_words(text) for text in texts]
        if len(self.remembered) > self.max_remembered:
            self.remembered.clear()
        new = list({w for words in cut for w in words if w not in self.remembered})
        if new:
            self.remembered.update(zip(new, self.word_scores(new).tolist(), strict=True))
        known = self.remembered.__getitem__
        worst = [passages(np.fromiter(map(known, words), float, len(words))).max() for words in cut]
        return 1 / (1 + np.exp(-np.clip(np.array(worst, float) + self.bias, -50, 50)))


def train(samples: list[tuple[bytes, int]], rounds: int = 120, seed: int = 7) -> ToxicityModel:
    """Fit vectors and softmax together by gradient descent on whole texts.

    Early rounds weigh all passages of a text alike; later ones look more and
    more at its worst passage alone. Without texts of both classes the model is
    sure of the only one it knows.
    """
    labels = np.array([y for _, y in samples], float)
    if labels.size == 0 or labels.min() == labels.max():
        return ToxicityModel(np.zeros(BUCKETS), 4.0 if labels.sum() else -4.0)
    cut = [text_words(text) or [b""] for text, _ in samples]
    numbers: dict[bytes, int] = {}
    words = np.concatenate([[numbers.setdefault(w.strip(NOT_LETTERS), len(numbers)) for w in ws] for ws in cut])
    owner, gram = subwords(list(numbers))
    per_word = np.maximum(np.bincount(owner, minlength=len(numbers)), 1)
    sizes = np.array([len(ws) for ws in cut])
    ends = np.cumsum(sizes)
    spans = [np.unique(np.minimum(np.arange(0, n, PASSAGE // 2), max(n - PASSAGE, 0))) for n in sizes]
    start = np.concatenate([s + e - n for s, e, n in zip(spans, ends, sizes, strict=True)])
    text_of = np.repeat(np.arange(len(cut)), [len(s) for s in spans])
    stop = np.minimum(start + PASSAGE, ends[text_of])
    first = np.searchsorted(text_of, np.arange(len(cut)))
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)

    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, VECTOR_SIZE))
    softmax = rng.normal(0, 0.5, (VECTOR_SIZE, 2))
    bias = np.zeros(2)
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax, bias)]
    for step in range(1, rounds + 1):
        direction = softmax[:, 1] - softmax[:, 0]
        scores = np.bincount(owner, (vectors @ direction)[gram], len(numbers)) / per_word
        sums = np.concatenate([[0.0], np.cumsum(scores[words])])
        means = (sums[stop] - sums[start]) / PASSAGE
        focus = 4 * step / rounds
        share = np.exp(np.clip(focus * (means - np.maximum.reduceat(means, first)[text_of]), -50, 0))
        share /= np.add.reduceat(share, first)[text_of]
        logits = np.add.reduceat(share * means, first) + bias[1] - bias[0]
        error = weight * (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - labels)
        # Back to passages, words, n-grams.
        slope = error[text_of] * share / PASSAGE
        edges = np.bincount(start, slope, len(words) + 1) - np.bincount(stop, slope, len(words) + 1)
        to_words = np.bincount(words, np.cumsum(edges)[:-1], len(numbers)) / per_word
        to_grams = np.bincount(gram, to_words[owner], BUCKETS)
        pull = vectors.T @ to_grams
        gradients = (
            to_grams[:, None] * direction + 1e-7 * vectors,
            np.stack([-pull, pull], axis=1),
            np.array([-error.sum(), error.sum()]),
        )
        for value, slope, (mean, square) in zip((vectors, softmax, bias), gradients, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 2500,
    threshold: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on ``labels.toxic`` outside the held-out fold and score every whole text.

    Returns one row per row of ``docs``: the id, held_out, score (0 to 1) and
    predicted (1 from ``threshold`` on). Only the text is an input of the score;
    null and empty texts score like a text without words.
    """
    model = train(training_texts(docs, labels, "toxic", rows_per_class, id_col=id_col, text_col=text_col))
    return apply_model(docs, model, threshold, id_col, text_col)
