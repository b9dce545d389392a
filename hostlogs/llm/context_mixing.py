"""A language model by online logistic context mixing.

A text is read as the bits of a prefix code, short for frequent bytes. Several
predictors look at the last two, four and six bytes before a bit. Each hashes
its context to a place in a table of bit counts taken over all training texts.
Their predictions are mixed on the logistic scale, by weights that a gate picks
after how many of the predictors know the place, and what comes out is refined by
how often such predictions were right. Weights and refinement start the same for
every text and adapt as the text goes on, so a score depends on the text and the
training texts only.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes of each predictor's context, and bits of the places in its table.
ORDERS = (2, 4, 6)
TABLE_BITS = (20, 22, 22)
#: A byte that UTF-8 never has; it ends a text.
END = 0xFF
#: Symbols of a text between two updates of its weights.
STEP = 64
#: Predictions are kept in steps of 1/16 on the logistic scale.
SCALE = 16
#: Mixed predictions from -8 to 8 are refined in this many classes.
LEVELS = 17
SPREAD = np.uint64(0x9E3779B97F4A7C15)
#: Longer texts than this many bytes are read in parts of that size, as texts of their own.
PART_BYTES = 1 << 18
#: Texts and parts are read in groups of about this many bytes.
GROUP_BYTES = 1 << 19


class BitCode:
    """A prefix code for bytes: the decisions that lead to each byte, as twice the node plus the bit."""

    def __init__(self, byte_counts: np.ndarray):
        """Build the shortest code for the given counts of the 256 byte values; each counts once more."""
        heap = [(int(n) + 1, b) for b, n in enumerate(byte_counts)]
        heapq.heapify(heap)
        joined: list[tuple[int, int]] = []
        while len(heap) > 1:
            (n, low), (m, high) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (n + m, 256 + len(joined)))
            joined.append((low, high))
        paths: dict[int, list[tuple[int, int]]] = {255 + len(joined): []}
        # The last node joined is the root; its number is the smallest, and so on down.
        for i in range(len(joined) - 1, -1, -1):
            way = paths.pop(256 + i)
            for bit, child in enumerate(joined[i]):
                paths[child] = [*way, (len(joined) - 1 - i, bit)]
        self.lengths = np.array([len(paths[b]) for b in range(256)], np.int32)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]]).astype(np.int32)
        self.steps = np.array([2 * node + bit for b in range(256) for node, bit in paths[b]], np.int32)

    def decisions(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many decisions each symbol takes, and all of them."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths, dtype=np.int32)
        places = np.repeat(self.starts[symbols] - ends + lengths, lengths)
        places += np.arange(len(places), dtype=np.int32)
        return lengths, self.steps.take(places, mode="wrap")


def in_groups(texts: list[bytes]) -> Iterator[tuple[list[int], list[bytes]]]:
    """All texts, or the parts of long ones, in groups of similar length, with their places in the list."""
    parts = [(i, text[at : at + PART_BYTES]) for i, text in enumerate(texts) for at in range(0, max(len(text), 1), PART_BYTES)]
    parts.sort(key=lambda part: len(part[1]))
    group, size = [], 0
    for part in parts:
        group.append(part)
        size += len(part[1]) + 9
        if size >= GROUP_BYTES:
            yield tuple(map(list, zip(*group, strict=True)))
            group, size = [], 0
    if group:
        yield tuple(map(list, zip(*group, strict=True)))


def contexts(texts: list[bytes]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The symbols of texts with their ends, twice the first place of each one's contexts in the tables, and the symbols of each text.

    The decisions of a symbol take the places behind the first.
    """
    gap = bytes(8)
    body = gap + (bytes([END]) + gap).join(texts) + bytes([END])
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    coded = np.repeat(np.arange(1, len(texts) + 1) * len(gap), sizes) + np.arange(ends[-1])
    # Every eight neighbouring bytes as one number; the last byte counts most.
    before = np.ndarray(len(body) - 8, "<u8", body, strides=(1,))[coded - 8]
    firsts = [((before >> np.uint64(64 - 8 * order)) * SPREAD) >> np.uint64(64 - bits) for order, bits in zip(ORDERS, TABLE_BITS, strict=True)]
    return np.frombuffer(body, np.uint8)[coded], [f.astype(np.int32) * 2 for f in firsts], sizes


def empty_counts() -> list[np.ndarray]:
    """For each predictor, how often a bit was 0 or 1 at every place."""
    return [np.zeros(2 << bits, np.uint32) for bits in TABLE_BITS]


def count_bits(code: BitCode, texts: list[bytes], counts: list[np.ndarray]) -> None:
    """Add the bits of training texts to the counts."""
    for _, group in in_groups(texts):
        symbols, firsts, _ = contexts(group)
        lengths, steps = code.decisions(symbols)
        for table, first in zip(counts, firsts, strict=True):
            place = np.repeat(first, lengths)
            place += steps
            place &= len(table) - 1
            np.add.at(table, place, np.uint32(1))


def predictions(counts: np.ndarray) -> np.ndarray:
    """Counts of 0 and 1 by turns to predictions on the logistic scale; unknown places give 0."""
    zeros, ones = counts.reshape(-1, 2).astype(np.float32).T
    return np.clip(np.rint(SCALE * np.log((ones + 0.4) / (zeros + 0.4))), -127, 127).astype(np.int8)


@dataclass
class ContextMixer:
    """A trained model: the prefix code and each predictor's table."""

    code: BitCode
    tables: list[np.ndarray]
    rate: float = 0.002

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The base-10 logarithm of each text's probability, its end included."""
        total = np.zeros(len(texts))
        for places, group in in_groups(texts):
            np.add.at(total, places, self._score(group))
        return total

    def _score(self, texts: list[bytes]) -> np.ndarray:
        symbols, firsts, sizes = contexts(texts)
        # Texts are read in turns, STEP symbols of each: first the beginnings of all texts, then what follows, and so on.
        steps = -(-sizes // STEP)
        text = np.repeat(np.arange(len(texts)), steps)
        turn = np.arange(len(text)) - np.repeat(np.cumsum(steps) - steps, steps)
        width = np.minimum(STEP, np.repeat(sizes, steps) - turn * STEP)
        order = np.argsort(turn, kind="stable")
        start, width, text = (np.cumsum(width) - width)[order], width[order], text[order]
        ends = np.cumsum(width)
        places = np.repeat(start - ends + width, width) + np.arange(len(symbols))
        lengths, decisions = self.code.decisions(symbols[places])
        bits_before = np.concatenate([[0], np.cumsum(lengths)])
        part_ends = bits_before[ends]
        part_starts = np.concatenate([[0], part_ends[:-1]])
        nodes, bit = decisions >> 1, decisions.astype(np.int8) & 1
        inputs = np.empty((len(self.tables), len(bit)), np.int8)
        known = np.zeros(len(bit), np.int8)
        for row, table, first in zip(inputs, self.tables, firsts, strict=True):
            place = np.repeat(first[places] >> 1, lengths)
            place += nodes
            row[:] = table.take(place, mode="wrap")
            known += (row != 0).view(np.int8)
        right = self._mix(inputs, known, bit, text, part_starts, part_ends, np.cumsum(np.bincount(turn)), len(texts))
        return np.bincount(text, np.add.reduceat(np.log(right, out=right), part_starts), len(texts)) / np.log(10)

    def _mix(self, inputs, known, bit, text, part_starts, part_ends, turn_ends, n_texts: int) -> np.ndarray:
        """The probability given to each bit that came.

        The bits lie in parts, each of one text; ``turn_ends`` tells how many parts there are by the end of each turn.
        """
        n_inputs, chances = len(inputs), 1 / (1 + np.exp(-np.linspace(-8, 8, LEVELS)))
        # All weights of a text move alike, so a weight is what its gate starts with plus the text's own shift.
        gates = np.linspace(1, 1.6, n_inputs + 1, dtype=np.float32) / n_inputs
        shifts = np.zeros((n_inputs, n_texts), np.float32)
        seen = np.tile(32 * np.stack([1 - chances, chances], axis=1), (n_texts, 1))
        right = np.empty(len(bit), np.float32)
        first = start = 0
        for last in turn_ends.tolist():
            end = int(part_ends[last - 1])
            x, y, here = inputs[:, start:end].astype(np.float32), bit[start:end], text[first:last]
            x *= np.float32(1 / SCALE)
            widths = part_ends[first:last] - part_starts[first:last]
            mixed = x.sum(axis=0)
            mixed *= gates[known[start:end]]
            if first:
                for i in range(n_inputs):
                    mixed += x[i] * np.repeat(shifts[i][here], widths)
            np.clip(mixed, -8, 8, out=mixed)
            level = np.repeat(2 * LEVELS * here, widths)
            nearest = np.rint(mixed + 8).astype(np.int8)
            nearest *= 2
            nearest += y
            level += nearest
            # The chance of the bit that came; y is 1 or 0.
            sign = (1 - 2 * y).astype(np.float32)
            mixed *= sign
            p = np.exp(mixed, out=mixed)
            p += 1
            np.reciprocal(p, out=p)
            refined = (seen / seen.sum(axis=1, keepdims=True)).astype(np.float32)
            np.add(refined.take(level, mode="wrap"), p, out=right[start:end])
            p -= 1
            p *= sign
            for i in range(n_inputs):
                shifts[i][here] += np.float32(self.rate) * np.add.reduceat(p * x[i], part_starts[first:last] - start)
            seen += np.bincount(level, minlength=seen.size).reshape(seen.shape)
            first, start = last, end
        right *= 0.5
        return right
