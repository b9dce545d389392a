"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and is written before the next one
reads it. All stages but the last return documents, with the columns they got.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hostlogs.llm.exact_dedup import drop_exact_duplicates
from hostlogs.llm.packing import pack_documents
from hostlogs.llm.quality import drop_low_quality
from hostlogs.llm.queries import surrogate_key
from hostlogs.llm.simhash import drop_near_duplicates
from hostlogs.llm.surrogates import replace_personal_data
from hostlogs.runtime import write_and_reload
from hostlogs.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with surrogates in place of personal data and secrets."""
    return replace_personal_data(docs, surrogate_key(spark), count_col=None)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequence of each piece of a document."""
    return pack_documents(docs, Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text())


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_distinct),
    ("near copies", keep_unlike),
    ("personal data", hide_people),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
