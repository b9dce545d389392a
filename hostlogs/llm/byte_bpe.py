"""Byte-level BPE: encode texts to token ids by a rank table, and decode ids.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
merged on its own. The pieces of a batch are merged together: pieces of like
length form a padded matrix, every row merges its leftmost pair of smallest
rank in each round, and finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_RANK = 2**31 - 1
PADDING = -1
#: Longer pieces are merged one by one, with a queue of their pairs.
LONG_PIECE = 128
PLACE_BITS = 32
PLACE_MASK = (1 << PLACE_BITS) - 1
#: A space before a visible character always starts a new piece, so texts can be cut there first.
WORD_START = re.compile(r" (?=\S)")


class PairTable:
    """Looks up the rank of two neighbouring tokens in a table addressed by their hash."""

    def __init__(self, left: np.ndarray, right: np.ndarray, rank: np.ndarray):
        keys = (left.astype(np.int64) << 32) | right
        self.mask = np.int64((1 << int(4 * len(keys)).bit_length()) - 1)
        self.keys = np.full(self.mask + 1, PADDING)
        self.ranks = np.full(self.mask + 1, NO_RANK, np.int32)
        slot, self.probes = self._slot(keys), 0
        while len(keys):
            free = self.keys[slot] == PADDING
            self.keys[slot[free]] = keys[free]
            self.ranks[slot[free]] = rank[free]
            wait = self.keys[slot] != keys
            keys, rank, slot = keys[wait], rank[wait], (slot[wait] + 1) & self.mask
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(32)).astype(np.int64) & self.mask

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank per pair, NO_RANK where the two do not merge or one is padding."""
        keys = np.where((left < 0) | (right < 0), np.int64(-2), (left.astype(np.int64) << 32) | right)
        slot = self._slot(keys)
        found = np.where(self.keys[slot] == keys, self.ranks[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] != PADDING))
        for step in range(1, self.probes):
            if not len(open_):
                break
            at = (slot.ravel()[open_] + step) & self.mask
            hit = self.keys[at] == keys.ravel()[open_]
            found.ravel()[open_[hit]] = self.ranks[at[hit]]
            open_ = open_[~hit & (self.keys[at] != PADDING)]
        return found


class BytePairCodec:
    """Encodes and decodes with one vocabulary, given as the bytes of its rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN, max_remembered: int = 500_000):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.rank_of = {(left, right): rank for left, right, rank in pairs}
        self.pairs = PairTable(*np.array(pairs, dtype=np.int64).reshape(-1, 3).T)
        self.split = regex.compile(pattern).findall
        self.whole = ranks
        self.remembered: dict[str, bytes] = {}
        self.max_remembered = max_remembered

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge every row of a padded id matrix to its end; rows stay in order, padding on the right."""
        done = np.full_like(rows, PADDING)
        at = np.arange(len(rows))
        while len(rows):
            ranks = self.pairs.find(rows[:, :-1], rows[:, 1:])
            place = ranks.argmin(axis=1)
            low = ranks[np.arange(len(rows)), place] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            over = low == NO_RANK
            done[at[over], : rows.shape[1]] = rows[over]
            rows, at, place, low = rows[~over], at[~over], place[~over], low[~over]
            if not len(rows):
                break
            rows[np.arange(len(rows)), place] = low
            column = np.arange(rows.shape[1] - 1)
            rows = np.take_along_axis(rows, column + (column > place[:, None]), axis=1)
        return done

    def merge_long(self, ids: np.ndarray) -> np.ndarray:
        """Merge one long piece: a queue yields the leftmost pair of smallest rank, links join the tokens left over."""
        size = len(ids)
        ranks = self.pairs.find(ids[:-1], ids[1:])
        # An entry holds rank and place in one number, so the smallest comes first and ties go to the left.
        queue = ((ranks.astype(np.int64) << PLACE_BITS) | np.arange(size - 1))[ranks != NO_RANK].tolist()
        heapify(queue)
        token, rank = array("q", ids.tolist()), array("q", [*ranks.tolist(), NO_RANK])
        after, before = array("q", range(1, size + 1)), array("q", range(-1, size - 1))
        while queue:
            entry = heappop(queue)
            low, at = entry >> PLACE_BITS, entry & PLACE_MASK
            if rank[at] != low:  # this pair has changed since it was queued
                continue
            gone = after[at]
            token[at], rank[gone], token[gone] = low, NO_RANK, PADDING
            after[at] = after[gone]
            if after[at] < size:
                before[after[at]] = at
            for left in (before[at], at):
                if left < 0:
                    continue
                right = after[left]
                new = self.rank_of.get((token[left], token[right]), NO_RANK) if right < size else NO_RANK
                rank[left] = new
                if new != NO_RANK:
                    heappush(queue, (new << PLACE_BITS) | left)
        merged = np.array(token)
        return merged[merged != PADDING]

    def encode_pieces(self, pieces: Iterable[bytes]) -> dict[bytes, bytes]:
        """Ids, as little-endian 32-bit integers, of each distinct piece."""
        found: dict[bytes, bytes] = {}
        by_width: dict[int, list[bytes]] = {}
        for piece in set(pieces):
            if piece in self.whole:
                found[piece] = self.whole[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                found[piece] = self.merge_long(self.byte_ids[np.frombuffer(piece, np.uint8)]).astype("<u4").tobytes()
            else:
                by_width.setdefault(-(-len(piece) // 4) * 4, []).append(piece)
        for width, group in by_width.items():
            lengths = np.array([len(p) for p in group])
            flat = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in group), np.uint8).reshape(-1, width)
            rows = np.where(np.arange(width) < lengths[:, None], self.byte_ids[flat], PADDING)
            rows = self.merge_rows(rows)
            sizes = 4 * (rows != PADDING).sum(axis=1)
            packed = rows.astype("<u4")
            found.update((p, packed[i, : sizes[i] // 4].tobytes()) for i, p in enumerate(group))
        return found

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, as little-endian 32-bit integers."""
        cut = [WORD_START.split(text) for text in texts]
        # A text's first word has no space before it; the others get theirs back.
        for words in cut:
            words[1:] = [" " + w for w in words[1:]]
        if len(self.remembered) > self.max_remembered:
            self.remembered.clear()
        new = {w for words in cut for w in words if w not in self.remembered}
        pieces = {w: [p.encode() for p in self.split(w)] for w in new}
        ids = self.encode_pieces(p for ps in pieces.values() for p in ps)
        self.remembered.update((w, b"".join(map(ids.__getitem__, ps))) for w, ps in pieces.items())
        return [b"".join(map(self.remembered.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(rank_file: bytes, pattern: str) -> BytePairCodec:
    """One codec per worker process and vocabulary."""
    return BytePairCodec(rank_file, pattern)


def encode_documents(
    docs: DataFrame, rank_file: bytes, id_col: str = "doc_id", text_col: str = "text", pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per row of ``docs``: the id, ids (little-endian unsigned
    32-bit integers), n_tokens and decoded, the UTF-8 bytes that the ids stand
    for. Null and empty texts have no ids. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = own.encode_batch(part["text"].to_pylist())
                yield pa.record_batch(
                    {
                        "id": part["id"],
                        "ids": pa.array(ids, pa.binary()),
                        "n_tokens": pa.array([len(x) // 4 for x in ids], pa.int64()),
                        "decoded": pa.array([own.decode(x) for x in ids], pa.binary()),
                    }
                )

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids binary, n_tokens long, decoded binary").withColumnRenamed("id", id_col)
