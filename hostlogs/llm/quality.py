"""Text quality, by a factorisation machine.

A text is described by its hashed words, figures on its structure (letter case,
signs, lines, repetition) and its size. The machine weighs these and, through
low-rank vectors, every pair of them. The sum over all pairs is half of the
squared sum less the sum of squares, so a text costs no more than its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.llm.training import add_score, apply_model, training_texts

WORD_BUCKETS = 1 << 11
RANK = 8
SIGNS = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])
DIGITS = np.array([48 <= b < 58 for b in range(256)])
CAPITALS = np.array([65 <= b < 91 for b in range(256)])
SMALL = np.array([97 <= b < 123 for b in range(256)])


def describe(text: bytes) -> tuple[np.ndarray, list[float]]:
    """(share of each word bucket, structure and size) of a UTF-8 text."""
    words = text.split()
    n_words, n_bytes = max(len(words), 1), max(len(text), 1)
    buckets = np.bincount([crc32(w) % WORD_BUCKETS for w in words] or [0], minlength=WORD_BUCKETS)
    bytes_ = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    signs = bytes_ * SIGNS
    shares = [signs.sum(), signs.max(), bytes_ @ DIGITS, bytes_ @ CAPITALS, bytes_ @ SMALL, bytes_[128:].sum()]
    structure = [
        *(x / n_bytes for x in shares),
        bytes_[10] / n_words,
        len(set(words)) / n_words,
        buckets.max() / n_words,
        (np.count_nonzero(buckets) + 1) / (min(n_words, WORD_BUCKETS) + 1),
        n_bytes / n_words / 10,
        np.log1p(n_words),
        np.log1p(n_bytes),
    ]
    return buckets / np.sqrt(max(buckets @ buckets, 1)), structure


def features(texts: list[bytes]) -> np.ndarray:
    """One row per text: word buckets, then structure."""
    rows = [np.concatenate(describe(text)) for text in texts]
    return np.array(rows, np.float32) if rows else np.zeros((0, WORD_BUCKETS + 13), np.float32)


@dataclass
class FactorisationMachine:
    """Weights, pair vectors, and the centre and spread that structure figures are scaled by."""

    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """Structure figures in spreads from their centre, at most 4 either way."""
        return np.clip((x - self.centre) / self.spread, -4, 4)

    def margin(self, x: np.ndarray) -> np.ndarray:
        pairs = ((x @ self.vectors) ** 2 - x**2 @ self.vectors**2).sum(axis=1) / 2
        return self.bias + x @ self.weights + pairs

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of class 1 for each whole text."""
        return 1 / (1 + np.exp(-np.clip(self.margin(self.scaled(features(texts))).astype(float), -50, 50)))


def train(samples: list[tuple[bytes, int]], epochs: int = 40, seed: int = 7) -> FactorisationMachine:
    """Fit by stochastic gradient descent on the logistic loss; each class weighs the same in total.

    Without texts of both classes the machine is sure of the only one it knows,
    and without any text it takes every text for class 1.
    """
    x, y = features([text for text, _ in samples]), np.array([label for _, label in samples], np.float32)
    size = x.shape[1]
    centre, spread = np.zeros(size, np.float32), np.ones(size, np.float32)
    rng = np.random.default_rng(seed)
    machine = FactorisationMachine(centre, spread, 0.0, np.zeros(size, np.float32), np.zeros((size, RANK), np.float32))
    if len(y) == 0 or y.min() == y.max():
        machine.bias = -4.0 if len(y) and y[0] == 0 else 4.0
        return machine
    centre[WORD_BUCKETS:] = x[:, WORD_BUCKETS:].mean(axis=0)
    spread[WORD_BUCKETS:] = x[:, WORD_BUCKETS:].std(axis=0) + 1e-3
    x = machine.scaled(x)
    machine.vectors += rng.normal(0, 0.02, machine.vectors.shape)
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    squares = [np.float32(1e-6), np.full(size, 1e-6, np.float32), np.full((size, RANK), 1e-6, np.float32)]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(y)), -(-len(y) // 128)):
            part = x[rows]
            error = weight[rows] * (1 / (1 + np.exp(-np.clip(machine.margin(part), -50, 50))) - y[rows]) / len(rows)
            sums = part @ machine.vectors
            slopes = (
                error.sum(),
                part.T @ error + 1e-4 * machine.weights,
                part.T @ (error[:, None] * sums) - (part**2).T @ error[:, None] * machine.vectors + 1e-3 * machine.vectors,
            )
            squares = [s + g**2 for s, g in zip(squares, slopes, strict=True)]
            steps = [0.05 * g / np.sqrt(s) for s, g in zip(squares, slopes, strict=True)]
            machine.bias -= float(steps[0])
            machine.weights -= steps[1]
            machine.vectors -= steps[2]
    return machine


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on ``labels.quality`` outside the held-out fold and score every whole text.

    Returns one row per row of ``docs``: the id, held_out, score (0 to 1) and
    predicted (1 from ``threshold`` on). Only the text is an input of the score;
    null and empty texts are scored as texts without words.
    """
    model = train(training_texts(docs, labels, "quality", rows_per_class, id_col=id_col, text_col=text_col))
    return apply_model(docs, model, threshold, id_col, text_col)


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 3000,
    threshold: float = 0.3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    model = train(training_texts(docs, labels, "quality", rows_per_class, id_col=id_col, text_col=text_col))
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text_col).alias("_body"))
    return add_score(whole, model, "_body").filter(F.col("score") >= threshold).select("_row.*")
