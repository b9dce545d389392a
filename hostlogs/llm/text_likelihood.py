"""How likely texts are under two models of the whole collection.

The plain model knows how often each word occurs. The other one is
:mod:`hostlogs.llm.context_mixing`, which predicts a text bit by bit. Both learn
from all documents outside the held-out fold: Spark counts words over them, and
every task counts bits in tables of one fixed size that are then summed place by
place. Only these tables and words with a fixed least share of all tokens go to
every task; how often the other words occur is joined to them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from math import log10

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hostlogs.llm.context_mixing import BitCode, ContextMixer, count_bits, empty_counts, predictions
from hostlogs.runtime import write_and_reload

LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Stands for the end of a text among its words.
END = b""
#: A word with more than one in this many tokens goes to every task, so fewer words than that do.
FREQUENT = 1_000_000
#: Distinct words that a task counts before it hands the counts on.
WORDS_IN_TASK = 500_000
#: Counts are summed in blocks of this many.
BLOCK = 1 << 17


def held_out(id_value: Column) -> Column:
    """Whether a document is not learnt from: a fixed fifth of all ids, and rows without one."""
    return F.coalesce(F.crc32(id_value.cast("string").cast("binary")) % 5 == 1, F.lit(True))


def words_of(text: bytes) -> list[bytes]:
    """The words of a text with A-Z in lower case, then its end."""
    return [*text.translate(LOWER_ASCII).split(), END]


def count_words(rows: DataFrame) -> DataFrame:
    """(word, n, n_train) over all rows (body, held_out)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            for apart, found in enumerate(counts):
                n = pa.array(list(found.values()), pa.int64())
                n_train = pa.array(np.zeros(len(found), np.int64)) if apart else n
                yield pa.record_batch({"word": pa.array(list(found), pa.binary()), "n": n, "n_train": n_train})
                found.clear()

        for batch in batches:
            for text, apart in zip(batch["body"], batch["held_out"].to_pylist(), strict=True):
                counts[apart].update(words_of(text.as_py()))
                if len(counts[0]) + len(counts[1]) > WORDS_IN_TASK:
                    yield from counted()
        yield from counted()

    counted = rows.mapInArrow(run, "word binary, n long, n_train long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"), F.sum("n_train").alias("n_train"))


def count_bytes(bodies: DataFrame) -> np.ndarray:
    """How often each byte value occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(256, np.int64)
        for batch in batches:
            for text in batch["body"]:
                counts += np.bincount(np.frombuffer(text.as_buffer() or b"", np.uint8), minlength=256)
        yield pa.record_batch({"byte": pa.array(range(256), pa.int32()), "n": pa.array(counts)})

    found = np.zeros(256, np.int64)
    for row in bodies.mapInArrow(run, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        found[row["byte"]] = row["n"]
    return found


def train_mixer(bodies: DataFrame) -> ContextMixer:
    """The mixing model of all texts, in the only column ``body``; its size does not depend on them."""
    code = BitCode(count_bytes(bodies))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = empty_counts()
        for batch in batches:
            count_bits(code, batch["body"].to_pylist(), tables)
        for number, table in enumerate(tables):
            for start in range(0, len(table), BLOCK):
                packed = pa.compress(table[start : start + BLOCK].tobytes(), "zstd", asbytes=True)
                yield pa.record_batch({"number": pa.array([number], pa.int32()), "start": pa.array([start], pa.int32()), "counts": pa.array([packed], pa.binary())})

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, total = None, None

        def block() -> pa.RecordBatch:
            values = pa.array([predictions(total).tobytes()], pa.binary())
            return pa.record_batch({"number": pa.array([place[0]], pa.int32()), "start": pa.array([place[1]], pa.int32()), "predictions": values})

        for batch in batches:
            for number, start, packed in zip(*(batch[c].to_pylist() for c in ("number", "start", "counts")), strict=True):
                if (number, start) != place:
                    if place:
                        yield block()
                    place, total = (number, start), np.zeros(BLOCK, np.uint64)
                total += np.frombuffer(pa.decompress(packed, 4 * BLOCK, "zstd"), np.uint32)
        if place:
            yield block()

    counted = bodies.mapInArrow(count, "number int, start int, counts binary").repartition("number", "start")
    summed = counted.sortWithinPartitions("number", "start").mapInArrow(add_up, "number int, start int, predictions binary")
    tables = [np.zeros(len(t) // 2, np.int8) for t in empty_counts()]
    for row in summed.collect():  # a fixed number of blocks
        tables[row["number"]][row["start"] // 2 :][: BLOCK // 2] = np.frombuffer(row["predictions"], np.int8)
    return ContextMixer(code, tables)


@dataclass
class WordModel:
    """Totals of the training texts, and the count there of each frequent word."""

    n_tokens: int
    n_words: int
    frequent: dict[bytes, int]

    def log_total(self) -> float:
        return log10(self.n_tokens + 0.5 * (self.n_words + 1))


def fit_words(counts: DataFrame) -> WordModel:
    sums = counts.agg(F.sum("n"), F.sum("n_train"), F.count_if(F.col("n_train") > 0)).first()
    total, n_tokens, n_words = (x or 0 for x in sums)
    frequent = counts.filter(F.col("n") * FREQUENT > total).select("word", "n_train").collect()
    return WordModel(n_tokens, n_words, {bytes(r["word"]): r["n_train"] for r in frequent})


def _score_texts(rows: DataFrame, words: WordModel, mixer: ContextMixer) -> DataFrame:
    """Each row's scores, with the plain one lacking its rare words, which come as a list; ``row`` names the row."""
    shared = rows.sparkSession.sparkContext.broadcast((words, mixer))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, mixer = shared.value
        logs = {w: log10(n + 0.5) for w, n in words.frequent.items()}
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = part["body"].to_pylist()
                split = [words_of(text) for text in texts]
                ends = np.cumsum([len(w) for w in split])
                starts = np.concatenate([[0], ends[:-1]])
                tokens = list(chain.from_iterable(split))
                found = np.fromiter(map(logs.get, tokens, repeat(np.nan)), float, len(tokens))
                rare = np.flatnonzero(np.isnan(found))
                # A word that the training texts have is counted at least once, so its logarithm is above 0.
                known = np.add.reduceat(found > 0, starts, dtype=np.int64)
                places = pa.array(np.searchsorted(rare, np.append(starts, len(tokens))), pa.int32())
                yield pa.record_batch(
                    {
                        "id": part["id"],
                        "held_out": part["held_out"],
                        "row": pa.array(range(number, number + len(texts)), pa.int64()),
                        "n_tokens": pa.array(ends - starts),
                        "known": pa.array(known),
                        "plain": pa.array(np.add.reduceat(np.nan_to_num(found), starts)),
                        "rare": pa.ListArray.from_arrays(places, pa.array([tokens[i] for i in rare], pa.binary())),
                        "score": pa.array(mixer.score(texts)),
                    }
                )
                number += len(texts)

    figures = "row long, n_tokens long, known long, plain double, rare array<binary>, score double"
    return rows.mapInArrow(run, f"id {kind}, held_out boolean, {figures}")


def score_likelihood(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text, learning from all texts outside the held-out fold.

    Returns one row per row of ``docs``: the id, held_out, n_tokens (words and the
    end of the text), n_known (those that the training texts have), train_tokens,
    base_score (the base-10 logarithm of the text's probability by its words, each
    count raised by a half) and score (the same by context mixing, for all bytes of
    the text and its end). Null and empty texts are only an end. Rows without an id
    are scored and not learnt from; other columns are ignored.
    """
    body = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), body.alias("body"), held_out(F.col(id_col)).alias("held_out"))
    counts = write_and_reload(count_words(rows.select("body", "held_out")), "word-counts")
    words = fit_words(counts)
    scored = write_and_reload(_score_texts(rows, words, train_mixer(rows.filter("NOT held_out").select("body"))), "likelihoods")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n_train"), "word")
    seen = F.count_if(F.col("n_train") > 0).alias("rare_known")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.col("n_train") + 0.5)).alias("rare_plain"), seen)
    plain = F.col("plain") + F.coalesce("rare_plain", F.lit(0.0)) - F.col("n_tokens") * words.log_total()
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        plain.alias("base_score"),
        "score",
    )
