"""Fill-in-the-middle training texts, made and undone with a piece table.

A model learns to fill gaps from texts whose middle stands at the end. A text
is not copied for that: it becomes a list of descriptors, each a stretch of an
immutable buffer. Cutting splits a descriptor, an arrangement puts them in a new
order between descriptors of the sentinel buffer, and the inverse order restores
the text. Bytes are copied once, when a finished text is written, and checksums
are taken by streaming over the descriptors.

Cuts never split a word: a text is measured in units, each a run of the letters
A-Z and a-z or any other single code point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
#: The parts of each form in the order in which they stand, named by their sentinels.
ORDERS = {PREFIX_FIRST: (PREFIX, SUFFIX, MIDDLE), SUFFIX_FIRST: (SUFFIX, PREFIX, MIDDLE)}
SENTINEL_BUFFER = memoryview(b"".join(SENTINELS))
#: Texts are measured together in blocks of about this many bytes.
BLOCK_BYTES = 4_000_000


class Piece(NamedTuple):
    """The stretch of a buffer from ``start`` to ``end``."""

    buffer: memoryview
    start: int
    end: int


SENTINEL_PIECES = {name: Piece(SENTINEL_BUFFER, 3 * i, 3 * i + 3) for i, name in enumerate(SENTINELS)}


def cut(piece: Piece, *places: int) -> list[Piece]:
    """Split a piece at ascending places of its buffer."""
    ends = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(ends, ends[1:])]


def arrange(parts: dict[bytes, Piece], form: str) -> list[Piece]:
    """The pieces of a form: every part behind its sentinel."""
    return [piece for name in ORDERS[form] for piece in (SENTINEL_PIECES[name], parts[name])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text in their original order, without sentinels."""
    whole = Piece(memoryview(output), 0, len(output))
    if form == PLAIN:
        return [whole]
    at, places = 0, []
    for name in ORDERS[form]:
        at = output.index(name, at)
        places += [at, at + len(name)]
    stretches = cut(whole, *places)[2::2]
    parts = dict(zip(ORDERS[form], stretches, strict=True))
    return [parts[name] for name in (PREFIX, MIDDLE, SUFFIX)]


def joined(pieces: list[Piece]) -> bytes:
    return b"".join(p.buffer[p.start : p.end] for p in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of the text that the pieces stand for, without putting it together."""
    state = hashlib.sha256()
    for p in pieces:
        state.update(p.buffer[p.start : p.end])
    return state.hexdigest()


def measure(body: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where units and code points start in UTF-8 texts that lie one behind the other.

    ``ends`` holds the end of each text. Returns the places where a unit starts
    and, for every byte, how many code points start before it, with the total last.
    """
    letters = ((body | 32) >= 97) & ((body | 32) <= 122)
    points = (body & 0xC0) != 0x80
    inside = np.zeros(len(body), bool)
    inside[1:] = letters[1:] & letters[:-1]
    inside[ends[:-1][ends[:-1] < len(body)]] = False
    return np.flatnonzero(points & ~inside), np.concatenate([[0], np.cumsum(points)])


def _blocks(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``BLOCK_BYTES`` together, at least one text each."""
    first = 0
    while first < len(ends):
        start = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, start + BLOCK_BYTES)))
        yield first, last
        first = last


def _rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch["body"].to_pylist()
    forms = batch["form"].to_pylist()
    cuts = np.stack([batch["cut_a"].to_numpy(), batch["cut_b"].to_numpy()], axis=1).astype(np.int64)
    lengths = np.array([len(t) for t in texts], np.int64)
    out: dict[str, list] = {name: [] for name in ("n_units", "prefix_chars", "middle_chars", "output", "output_sha256")}
    for first, last in _blocks(np.cumsum(lengths)):
        body = b"".join(texts[first:last])
        ends = np.cumsum(lengths[first:last])
        starts, points = measure(np.frombuffer(body, np.uint8), ends)
        limits = np.concatenate([[0], np.searchsorted(starts, ends)])
        places = np.append(starts, len(body))
        view = memoryview(body)
        for i in range(last - first):
            begin, end, low, n = int(ends[i] - lengths[first + i]), int(ends[i]), limits[i], int(limits[i + 1] - limits[i])
            pieces, chars = [Piece(view, begin, end)], [None, None]
            form = forms[first + i]
            if form != PLAIN:
                a, b = (end if k == n else int(places[low + k]) for k in sorted(cuts[first + i] % (n + 1)))
                parts = dict(zip((PREFIX, MIDDLE, SUFFIX), cut(pieces[0], a, b), strict=True))
                pieces = arrange(parts, form)
                chars = [int(points[a] - points[begin]), int(points[b] - points[a])]
            for name, value in zip(out, (n, *chars, joined(pieces), digest(pieces)), strict=True):
                out[name].append(value)
    kinds = {"n_units": pa.int64(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.binary(), "output_sha256": pa.string()}
    return pa.record_batch({"id": batch["id"], "form": batch["form"], **{c: pa.array(v, kinds[c]) for c, v in out.items()}})


def _draw(seed: Column, group: int) -> Column:
    """One of the first numbers of 32 bits of a hexadecimal digest."""
    return F.conv(F.substring(seed, 8 * group + 1, 8), 16, 10).cast("long")


def fill_in_middle(
    docs: DataFrame, rate: int = 90, suffix_first: int = 20, seed: str = "1", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document as a training text for filling gaps.

    Of 100 documents about ``rate`` are cut in three at random places; of these,
    ``suffix_first`` in 100 start with the suffix, the others with the prefix.
    The choice depends on ``seed`` and the document's id only. Returns one row
    per row of ``docs``: the id, form (psm, spm, or plain for a text left as it
    is), n_units, prefix_chars and middle_chars (code points; null if plain),
    output (the UTF-8 text) and output_sha256. Null and empty texts, and texts
    that contain a sentinel, are plain. A missing id draws like an empty one.
    Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest_of_id = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    marked = text.contains("<P>") | text.contains("<S>") | text.contains("<M>")
    rows = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("body"), digest_of_id.alias("draws"), marked.alias("marked"))
    form = (
        F.when((F.length("body") == 0) | F.col("marked") | (_draw(F.col("draws"), 2) % 100 >= rate), PLAIN)
        .when(_draw(F.col("draws"), 3) % 100 < suffix_first, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    rows = rows.select("id", "body", form.alias("form"), _draw(F.col("draws"), 0).alias("cut_a"), _draw(F.col("draws"), 1).alias("cut_b"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(_rearranged, batches)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, form string, n_units long, prefix_chars long, middle_chars long, output binary, output_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def restore_texts(arranged: DataFrame) -> DataFrame:
    """Add text (UTF-8) and text_sha256, rebuilt from the columns output and form of :func:`fill_in_middle`.

    All other columns stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["output"].to_pylist(), batch["form"].to_pylist(), strict=True)
            pieces = [restore(output, form) for output, form in pairs]
            texts = pa.array([joined(p) for p in pieces], pa.binary())
            yield batch.append_column("text", texts).append_column("text_sha256", pa.array([digest(p) for p in pieces], pa.string()))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in arranged.schema)
    return arranged.mapInArrow(run, f"{fields}, text binary, text_sha256 string")
