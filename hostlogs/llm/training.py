"""Labelled texts for fitting a classifier, and the fold that is held out."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TextModel(Protocol):
    def score(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each whole UTF-8 text."""


def held_out(id_value: Column) -> Column:
    """Whether a document is kept for testing: a fixed fifth of all ids. Null ids are held out."""
    return F.coalesce(F.crc32(id_value.cast("string")) % 5 == 0, F.lit(True))


def training_texts(
    docs: DataFrame,
    labels: DataFrame,
    target: str,
    rows_per_class: int,
    max_text_bytes: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> list[tuple[bytes, int]]:
    """A bounded sample of labelled texts outside the held-out fold, for the driver to fit on.

    Each of the labels 0 and 1 gives up to ``rows_per_class`` texts, chosen by a
    hash of their ids; longer texts than ``max_text_bytes`` are not used for
    fitting. An id with several labels counts as 1 if one of them is.
    """
    known = labels.filter(F.col(target).isin(0, 1) & ~held_out(F.col("doc_id")))
    known = known.groupBy("doc_id").agg(F.max(target).alias("label"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [known.filter(F.col("label") == y).orderBy(*order).limit(rows_per_class) for y in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).toDF("_labelled", "_label")
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("_id"), body.alias("_body")).filter(F.length("_body") <= max_text_bytes)
    # The sample has a fixed greatest size, so each task can hold its ids.
    found = rows.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
    return sorted({(bytes(r["_body"]), int(r["_label"])) for r in found.select("_body", "_label").collect()})


def add_score(docs: DataFrame, model: TextModel, text_col: str) -> DataFrame:
    """Add ``score``, the model's probability of label 1, to every row; no other column may have that name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            parts = [shared.value.score(batch[start : start + 500].tolist()) for start in range(0, len(batch), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("score", score(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))


def apply_model(docs: DataFrame, model: TextModel, threshold: float, id_col: str, text_col: str) -> DataFrame:
    """Score every row: the id, held_out, score and predicted (1 from ``threshold`` on)."""
    rows = docs.select(F.col(id_col), held_out(F.col(id_col)).alias("held_out"), F.col(text_col).alias("_body"))
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return add_score(rows, model, "_body").select(id_col, "held_out", "score", predicted)
