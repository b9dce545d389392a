"""Packing documents into training sequences of one size.

Documents go into the fullest sequence that still has room, longest first. Two
documents of one source, or two copies of one text, never share a sequence.
Each open sequence therefore carries a bitmap of its sources and of its groups
of copies; the search starts at the tightest fit and goes on to roomier ones
until a sequence without a conflict is found.

Documents are dealt by a hash of their ids to groups of a few thousand, which
are packed apart from each other. That is enough to fill sequences well, and
work and memory of a group stay the same however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.llm.exact_dedup import normalised
from hostlogs.llm.token_files import word_encoder
from hostlogs.runtime import write_and_reload


def best_fit(sizes: list[int], conflicts: list[int], capacity: int) -> list[int]:
    """The bin of each item, in the order given; bins hold ``capacity`` and only items whose bitmaps share no bit."""
    rooms: list[tuple[int, int]] = []  # (free room, bin), tightest first
    taken: list[int] = []
    chosen = []
    for size, bits in zip(sizes, conflicts, strict=True):
        at = bisect_left(rooms, (size, -1))
        while at < len(rooms) and taken[rooms[at][1]] & bits:
            at += 1
        if at < len(rooms):
            room, number = rooms.pop(at)
        else:
            room, number = capacity, len(taken)
            taken.append(0)
        taken[number] |= bits
        chosen.append(number)
        if room > size:
            insort(rooms, (room - size, number))
    return chosen


def bitmaps(sources: list, copies: list) -> list[int]:
    """A bit for each source and each text that several items have; null sources conflict with nothing."""
    seen = Counter([("source", s) for s in sources if s is not None] + [("copy", c) for c in copies])
    bit = {key: 1 << i for i, key in enumerate(k for k, n in seen.items() if n > 1)}
    return [bit.get(("source", s), 0) | bit.get(("copy", c), 0) for s, c in zip(sources, copies, strict=True)]


def measure_documents(docs: DataFrame, tokenizer_json: str, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """(id, source, copy, n_tokens) per row; copy names the text, and the end of a document counts as a token."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    text = F.coalesce(F.col(text_col), F.lit(""))
    source = F.col(source_col).cast("string").alias("source")
    rows = docs.select(F.col(id_col).alias("id"), source, F.xxhash64(normalised(text)).alias("copy"), text.cast("binary").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = [len(x) // encoder.dtype.itemsize + 1 for x in encoder.encode(part["body"].to_pylist())]
                kept = {c: part[c] for c in ("id", "source", "copy")}
                yield pa.record_batch({**kept, "n_tokens": pa.array(counts, pa.int64())})

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, source string, copy long, n_tokens long")


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    capacity: int = 4096,
    group_size: int = 4000,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Assign every document to sequences of ``capacity`` tokens.

    Documents longer than a sequence are cut into whole sequences and a rest.
    Returns one row per piece: the id, piece (from 0), first_token (where it
    starts in its document), n_tokens, sequence_id and position (where it starts
    in the sequence). Null and empty texts are one token, the end of a document.
    Rows without an id and rows that repeat one are packed like others.
    """
    items = write_and_reload(measure_documents(docs, tokenizer_json, id_col, text_col, source_col), "lengths")
    last = F.floor((F.col("n_tokens") - 1) / capacity)
    pieces = items.withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    pieces = pieces.withColumn("first_token", F.col("piece") * capacity)
    pieces = pieces.withColumn("n_tokens", F.least(F.lit(capacity), F.col("n_tokens") - F.col("first_token")))
    n_groups = max(1, -(-items.count() // group_size))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("id", "copy", "piece"), F.lit(n_groups)))
    order = ["part", F.desc("n_tokens"), "id", "copy", "piece"]
    kind = pieces.schema["id"].dataType.simpleString()
    packed = pieces.repartition("part").sortWithinPartitions(*order).mapInPandas(
        _packer(capacity), f"id {kind}, piece long, first_token long, n_tokens long, sequence_id long, position long"
    )
    return packed.withColumnRenamed("id", id_col)


def _packer(capacity: int):
    """The task that packs the groups of a partition one after the other."""

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        sources = [None if pd.isna(s) else s for s in rows["source"]]
        sizes = rows["n_tokens"].tolist()
        numbers = best_fit(sizes, bitmaps(sources, rows["copy"].tolist()), capacity)
        filled = np.zeros(len(rows), np.int64)
        position = []
        for number, size in zip(numbers, sizes, strict=True):
            position.append(filled[number])
            filled[number] += size
        out = rows[["id", "piece", "first_token", "n_tokens"]]
        return out.assign(sequence_id=rows["part"] * (1 << 32) + numbers, position=position)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for part, rows in batch.groupby("part", sort=False):
                if waiting and waiting[0]["part"].iloc[0] != part:
                    yield pack(pd.concat(waiting, ignore_index=True))
                    waiting = []
                waiting.append(rows)
        if waiting:
            yield pack(pd.concat(waiting, ignore_index=True))

    return run
