"""Exact duplicates: which documents hold the same text.

Documents are grouped by a 128-bit hash of their text and, inside a group, by
the text itself, so two texts that share a hash stay apart. The grouping is
combined before the shuffle: of thousands of copies, each task sends one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostlogs.llm.rows import keep_rows, row_key

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def text_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per distinct text: (_hash, _sha, _key, keep_id, group_size).

    keep_id is the smallest id of the group, null only if none has an id; _key
    names the row that stays.
    """
    body = normalised(F.col(text_col))
    return (
        docs.select(F.col(id_col).alias("_id"), F.md5(body).alias("_hash"), body.alias("_body"))
        .groupBy("_hash", "_body")
        .agg(F.min("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select(
            "_hash",
            F.sha2("_body", 256).alias("_sha"),
            row_key(F.col("keep_id"), F.col("_body")).alias("_key"),
            "keep_id",
            "group_size",
        )
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark every document as kept or as a copy of the one that stays.

    Returns one row per row of ``docs``: the id, keep_id, group_size, kept and
    text_sha256, the digest of the normalised text. Null and empty texts are
    equal. Of rows that repeat both id and text, one is kept. Other columns are
    ignored, and no rows give no rows.
    """
    groups = text_groups(docs, id_col, text_col).drop("_key")
    body = normalised(F.col(text_col))
    rows = docs.select(F.col(id_col).alias("_id"), F.md5(body).alias("_hash"), F.sha2(body, 256).alias("_sha"))
    # A row finds its own text's group by two independent digests, 384 bits together.
    rows = rows.join(groups, ["_hash", "_sha"])
    repeat = F.row_number().over(Window.partitionBy("_id", "_sha").orderBy("_hash"))
    return rows.select(
        F.col("_id").alias(id_col),
        "keep_id",
        "group_size",
        (F.col("_id").eqNullSafe(F.col("keep_id")) & (repeat == 1)).alias("kept"),
        F.col("_sha").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, with all their columns: one for each distinct text."""
    stay = text_groups(docs, id_col, text_col).select("_key")
    return keep_rows(docs, row_key(F.col(id_col), normalised(F.col(text_col))), stay)
