"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint takes 64 votes from the hashes of all word shingles of a text.
Two fingerprints are linked when they differ in few bits. To find the links,
a fingerprint is cut into segments, and the small Hamming ball around each
segment's value is listed: every table entry is the fingerprint with one
segment replaced by a member of its ball. Two fingerprints that differ in one
or two bits meet in an entry, wherever these bits lie.

An entry holds the other segments too, so all that meet in it are near each
other. Each is therefore linked with the entry's smallest fingerprint only, and
a group of n near copies costs n rows, not n squared.

Joins of tables that grow with the documents are shuffled. Spark would take the
entries for as small as the fingerprints they are made from, and send them all
through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostlogs.llm.rows import join_groups, keep_rows, row_key
from hostlogs.operators.graph import connected_components
from hostlogs.runtime import write_and_reload

BITS = 64
SEGMENTS = 4
HASH_SEED = 42
LOWER_ASCII = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Row 256 * i + v tells which of the 64 bits are set when byte i of a hash is v.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
BYTE_OFFSETS = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text: a bit is set if over half of the shingle hashes have it.

    A text with fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.translate(LOWER_ASCII).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype="<u8")
    seen = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + BYTE_OFFSETS).ravel(), minlength=8 * 256)
    votes = seen.reshape(8, 256) @ BYTE_BITS
    return int.from_bytes(np.packbits(2 * votes.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, key, fp) per row of ``docs``; key names id and text, fp holds the 64 bits as a signed long."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), text).alias("key"), text.cast("binary").alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(x.as_py(), shingle_words) for x in batch["body"]], dtype=np.uint64)
            yield pa.record_batch({"id": batch["id"], "key": batch["key"], "fp": pa.array(values.view(np.int64))})

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, key string, fp long")


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (fp, hub) that connect the same fingerprints as all pairs within ``max_distance`` (1 or 2) bits."""
    if max_distance not in (1, 2):
        raise ValueError("max_distance must be 1 or 2")
    width = BITS // SEGMENTS
    ball = [1 << (segment * width + bit) for segment in range(SEGMENTS) for bit in range(width)]
    flips = F.array(*(F.lit(x if x < 1 << (BITS - 1) else x - (1 << BITS)).cast("long") for x in [0, *ball]))
    # Each fingerprint becomes many entries, so the few bytes they take now are spread over all tasks first.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    table = prints.select("fp").distinct().repartition(tasks)
    entries = table.select("fp", F.explode(flips).alias("flip"))
    entries = entries.select("fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("entry"))
    if max_distance == 1:
        met = entries.join(table.toDF("entry").hint("merge"), "entry").select("fp", F.col("entry").alias("hub"))
    else:
        hubs = entries.groupBy("entry").agg(F.min("fp").alias("hub"), F.max("fp").alias("last")).filter("hub < last")
        met = entries.join(hubs.hint("merge"), "entry").select("fp", "hub")
    return met.filter("fp > hub").distinct().filter(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub"))) <= max_distance)


def _grouped(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int) -> DataFrame:
    """(id, key, fp, root) per row of ``docs``; rows of one group share root, a fingerprint."""
    prints = write_and_reload(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    groups = write_and_reload(connected_components(near_links(prints, max_distance), "simhash-rounds"), "simhash-groups")
    # Most fingerprints have no link; they are groups of their own.
    return prints.join(groups.hint("merge"), prints["fp"] == groups["node"], "left").select(
        "id", "key", "fp", F.coalesce("component", "fp").alias("root")
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``docs``: the id, fingerprint (16 hexadecimal
    digits) and component_id, the smallest id of the group. Null and empty texts
    have fingerprint zero and are linked like any other. Rows without an id get
    their group's smallest id, or null if it has none. Other columns are ignored.
    """
    rows = write_and_reload(_grouped(docs, id_col, text_col, shingle_words, max_distance).drop("key"), "simhash-rows")
    lowest = write_and_reload(rows.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("n")), "simhash-lowest")
    return join_groups(rows, lowest, "root", "n").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """The documents that stay, with all their columns: the row with the smallest id of each group."""
    rows = _grouped(docs, id_col, text_col, shingle_words, max_distance)
    first = F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key"))
    stay = rows.groupBy("root").agg(first.alias("first")).select("first.key")
    return keep_rows(docs, row_key(F.col(id_col), F.col(text_col)), stay)
