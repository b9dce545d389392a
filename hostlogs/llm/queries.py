"""Ready-made jobs over the tables ``documents``, ``labels`` and ``embeddings`` of a folder.

Each takes (spark, tables_dir) and returns the whole result of one operator,
with digests in place of long values such as token ids.
"""

from __future__ import annotations

import os
import secrets
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hostlogs.llm.byte_bpe import encode_documents
from hostlogs.llm.exact_dedup import exact_duplicates
from hostlogs.llm.fill_in_middle import fill_in_middle, restore_texts
from hostlogs.llm.license_scan import scan_licenses
from hostlogs.llm.packing import pack_documents
from hostlogs.llm.quality import score_quality
from hostlogs.llm.simhash import near_duplicates
from hostlogs.llm.surrogates import replace_personal_data
from hostlogs.llm.text_likelihood import score_likelihood
from hostlogs.llm.token_files import checksum_documents, read_token_index, write_token_files
from hostlogs.llm.toxicity import score_toxicity
from hostlogs.llm.vector_search import top_k
from hostlogs.runtime import new_run_dir
from hostlogs.sources.tables import table_path

#: Names the key for surrogates, in a way that Spark hides in its logs; without it each session draws its own.
SURROGATE_KEY_SETTING = "spark.hostlogs.surrogate.secret"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer_file(folder: str | None, name: str) -> Path:
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token sequences and check them: doc_id, start, n_tokens, ids_crc32."""
    vocabulary = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json").read_text()
    folder = new_run_dir(spark, "tokens")
    write_token_files(_table(spark, tables_dir, "documents"), folder, vocabulary, end_id=2)
    return checksum_documents(read_token_index(spark, folder)).withColumnRenamed("id", "doc_id")


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents: doc_id, keep_id, group_size, kept, text_sha256."""
    return exact_duplicates(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best inner products of every 50th embedding: query_id, rank, vec_id, score."""
    return top_k(_table(spark, tables_dir, "embeddings"), F.col("id") % 50 == 0, k=5)


def document_byte_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of all documents, there and back: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    ranks = _tokenizer_file(tokenizer_dir, "byte_bpe_50k.tiktoken").read_bytes()
    encoded = encode_documents(_table(spark, tables_dir, "documents"), ranks)
    digests = (F.sha2(c, 256).alias(f"{c}_sha256") for c in ("ids", "decoded"))
    return encoded.select("doc_id", "n_tokens", *digests)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents; see :func:`hostlogs.llm.license_scan.scan_licenses`."""
    return scan_licenses(_table(spark, tables_dir, "documents"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with like fingerprints: doc_id, fingerprint, component_id."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=2)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents: doc_id, held_out, score, predicted."""
    return score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all documents: doc_id, held_out, score, predicted."""
    return score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def surrogate_key(spark: SparkSession) -> str:
    """The secret key for surrogates from the session's settings, drawn and kept there if it is missing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(16)
        spark.conf.set(SURROGATE_KEY_SETTING, key)
    return key


def document_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with surrogates for personal data, and n_replaced."""
    return replace_personal_data(_table(spark, tables_dir, "documents"), surrogate_key(spark))


def document_packing(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The training sequence of each piece of all documents; see :func:`hostlogs.llm.packing.pack_documents`."""
    vocabulary = _tokenizer_file(tokenizer_dir, "word_bpe_49k.json").read_text()
    return pack_documents(_table(spark, tables_dir, "documents"), vocabulary)


def document_gap_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as fill-in-the-middle texts, there and back.

    Returns doc_id, n (units), form, prefix_chars, middle_chars, output_sha256
    and restored_sha256, the digest of the text rebuilt from the output.
    """
    restored = restore_texts(fill_in_middle(_table(spark, tables_dir, "documents")))
    figures = F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", "output_sha256"
    return restored.select("doc_id", *figures, F.col("text_sha256").alias("restored_sha256"))


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The likelihood of all documents; see :func:`hostlogs.llm.text_likelihood.score_likelihood`."""
    return score_likelihood(_table(spark, tables_dir, "documents"))
