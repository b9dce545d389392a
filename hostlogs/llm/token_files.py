"""Training sequences in Arrow files.

Documents are encoded, joined in id order and cut into sequences of one length.
A file holds them as batches of fixed-size lists: ``ids`` and ``mask``, which
is false on the padding that fills a file's last sequence. Every batch has the
same number of sequences, so the place of any token follows from its position
and is read without copying or scanning. A Parquet index beside the files says
where each document starts.

Tasks write files under names of their own and hand them over in their index
rows. A file of a task that was lost or ran twice is in no index.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BATCH_SEQUENCES = 64
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


class WordEncoder:
    """Encodes texts with a tokenizer that lower-cases them and drops white space.

    Such a tokenizer gives a text the ids of its words in turn, keeps a run of
    letters together and cuts it from the punctuation after it. So each distinct
    word is encoded once and remembered.
    """

    def __init__(self, tokenizer_json: str, max_remembered: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core already
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.remembered: dict[bytes, bytes] = {}
        self.max_remembered = max_remembered

    def _learn(self, words: set[bytes]) -> None:
        """Remember words that aren't known yet."""
        letters = self.tokenizer.model.tokenize
        plain = [w for w in words if w.isalpha()]
        ids = [[token.id for token in letters(w.decode())] for w in plain]
        other = [w for w in words if not w.isalpha()]
        ids += [x.ids for x in self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)]
        self.remembered.update((w, np.array(x, self.dtype).tobytes()) for w, x in zip(plain + other, ids, strict=True))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each UTF-8 text, as bytes of ``dtype``."""
        cut = [text.translate(LOWER_ASCII).split() for text in texts]
        known = self.remembered
        if len(known) > self.max_remembered:
            known.clear()
        new = {w for words in cut for w in words if w not in known}
        closed = {w for w in new if w[-1:] in (b",", b".") and w[-2:-1].isalpha()}
        self._learn({x for x in (new - closed) | {w[:-1] for w in closed} | {b",", b"."} if x not in known})
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in closed)
        return [b"".join(map(known.__getitem__, words)) for words in cut]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(tokenizer_json)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The store and path behind a Spark path such as file:/x, /x or hdfs://host/x."""
    return fs.FileSystem.from_uri("file://" + uri.removeprefix("file:") if uri.startswith("file:/") and uri[6:7] != "/" else uri)


class TokenWriter:
    """Appends ids to a new file and cuts them into sequences."""

    def __init__(self, uri: str, dtype: np.dtype, length: int):
        self.length, self.dtype, self.waiting, self.n_waiting, self.n_tokens = length, dtype, [], 0, 0
        lists = {"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)}
        self.schema = pa.schema(lists)
        store, path = file_system(uri)
        store.create_dir(path.rpartition("/")[0], recursive=True)
        self.sink = store.open_output_stream(path)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def append(self, ids: bytes) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids) // self.dtype.itemsize
        self.n_tokens += len(ids) // self.dtype.itemsize
        if self.n_waiting >= self.length * BATCH_SEQUENCES:
            self._write(last=False)

    def _write(self, last: bool) -> None:
        ids = np.frombuffer(b"".join(self.waiting), self.dtype)
        size = self.length * BATCH_SEQUENCES
        whole = len(ids) if last else len(ids) // size * size
        for start in range(0, whole, size):
            part = ids[start : min(start + size, whole)]
            padded = np.zeros(-(-len(part) // self.length) * self.length, self.dtype)
            padded[: len(part)] = part
            real = pa.array(np.arange(len(padded)) < len(part))
            columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(padded), real)]
            self.file.write_batch(pa.record_batch(columns, schema=self.schema))
        self.waiting, self.n_waiting = [ids[whole:].tobytes()], len(ids) - whole

    def close(self) -> None:
        self._write(last=True)
        self.file.close()
        self.sink.close()


class TokenFile:
    """Random access to a written file."""

    def __init__(self, uri: str):
        store, path = file_system(uri)
        local = isinstance(store, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else store.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, number: int) -> tuple[pa.Array, pa.Array]:
        """Ids and mask of one sequence, as views of the file."""
        batch = self.file.get_batch(number // BATCH_SEQUENCES)
        at = (number % BATCH_SEQUENCES) * self.length
        return tuple(batch[name].flatten().slice(at, self.length) for name in ("ids", "mask"))

    def tokens(self, first: int, count: int) -> np.ndarray:
        """``count`` ids from position ``first`` on, across sequences and batches."""
        size = self.length * BATCH_SEQUENCES
        parts = []
        for number in range(first // size, -(-(first + count) // size)):
            start = number * size
            ids = self.file.get_batch(number)["ids"].flatten().to_numpy()
            parts.append(ids[max(first - start, 0) : first + count - start])
        return np.concatenate(parts) if len(parts) != 1 else parts[0]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_json: str,
    end_id: int,
    sequence_length: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> None:
    """Encode every whole text, end it with ``end_id`` and write all in ascending id order.

    ``folder`` gets the files and their index: id, part, file, first (position
    of the document's first token in its file) and n_tokens. Null and empty
    texts are the end id alone. Rows without an id come first; rows that repeat
    an id follow each other in the order of a hash of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("tie"), text.cast("binary").alias("body"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, writer = word_encoder(shared.value), TaskContext.get().partitionId(), None
        uri = f"{folder}/files/part-{part:06}-{uuid.uuid4().hex}.arrow"
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            writer = writer or TokenWriter(uri, encoder.dtype, sequence_length)
            for start in range(0, batch.num_rows, 500):
                rows = batch.slice(start, 500)
                first, counts = [], []
                for ids in encoder.encode(rows["body"].to_pylist()):
                    first.append(writer.n_tokens)
                    writer.append(ids + end)
                    counts.append(writer.n_tokens - first[-1])
                n = rows.num_rows
                places = {"part": pa.array([part] * n, pa.int32()), "file": pa.array([uri] * n)}
                counted = {"first": pa.array(first, pa.int64()), "n_tokens": pa.array(counts, pa.int64())}
                yield pa.record_batch({"id": rows["id"], **places, **counted})
        if writer:
            writer.close()

    kind = rows.schema["id"].dataType.simpleString()
    index = rows.mapInArrow(run, f"id {kind}, part int, file string, first long, n_tokens long")
    index.write.parquet(f"{folder}/index")


def read_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with one more column, start: the number of tokens of all documents before."""
    index = spark.read.parquet(f"{folder}/index")
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per file
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("part", F.coalesce(before, F.lit(0)).alias("offset"))
    return index.join(offsets, "part").withColumn("start", F.col("offset") + F.col("first")).drop("offset")


def checksum_documents(index: DataFrame) -> DataFrame:
    """Read each document's ids back from its file: (id, start, n_tokens, ids_crc32).

    The checksum is over the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, opened = None, None
        for batch in batches:
            sums = []
            for row in batch.select(["file", "first", "n_tokens"]).to_pylist():
                if row["file"] != name:
                    name, opened = row["file"], TokenFile(row["file"])
                sums.append(zlib.crc32(opened.tokens(row["first"], row["n_tokens"]).astype("<u4").tobytes()))
            kept = {c: batch[c] for c in ("id", "start", "n_tokens")}
            yield pa.record_batch({**kept, "ids_crc32": pa.array(sums, pa.int64())})

    kind = index.schema["id"].dataType.simpleString()
    return index.mapInArrow(run, f"id {kind}, start long, n_tokens long, ids_crc32 long")
